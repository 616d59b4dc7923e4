"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.plans import (
    assortment,
    audits,
    baskets,
    cleaning_steps,
    companions,
    customers,
    distributions,
    estimates,
    evaluation,
    exploration,
    ingestion,
    learning,
    maintenance,
    preparation,
    recommendations,
    recommender_steps,
    release,
    study,
    study_steps,
)
from tillwise.streaming import jobs as streams

_MODULES = (
    recommendations,
    companions,
    release,
    evaluation,
    learning,
    preparation,
    ingestion,
    maintenance,
    streams,
    exploration,
    study,
    distributions,
    audits,
    assortment,
    customers,
    baskets,
    estimates,
    recommender_steps,
    cleaning_steps,
    study_steps,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
