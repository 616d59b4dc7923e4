"""Repeat-purchase propensity model."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, log, log1p, when

from tillwise.functions.dates import days_between, decay_weight
from tillwise.models.linear import fit_logistic
from tillwise.session import materialize


def activity_features(
    days_ago: Column, half_lives: Sequence[int] = (3, 14, 60, 240)
) -> dict[str, Column]:
    """Return recency and frequency aggregates over a customer's visits. Null ``days_ago`` values are ignored."""
    return {
        "recency": log(F.min(days_ago)),
        "tenure": log(F.max(days_ago)),
        "visits": log(count(days_ago)),
        **{
            f"visits_{days}d": log1p(F.sum(decay_weight(days_ago, days)))
            for days in half_lives
        },
    }


def return_propensity(
    purchases: DataFrame,
    customers: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    training_periods: int = 3,
) -> DataFrame:
    """Predict each existing buyer's probability of purchasing within ``horizon_days`` from ``cutoff``.

    The result holds the predicted ``chance`` and the observed label ``returned``. The model is trained on
    ``training_periods`` earlier snapshots, one horizon apart, whose labels are fully observed by the cutoff. This
    bounds the number of training examples per buyer, while each example still uses the buyer's full history.
    """
    snapshot_dates = [
        cutoff - timedelta(days=horizon_days * period)
        for period in range(training_periods + 1)
    ]
    visits = (
        purchases.select("customer_id", "t_dat")
        .distinct()
        .withColumn("as_of", explode(lit(snapshot_dates)))
    )
    days_ago = days_between("as_of", "t_dat")
    activity = activity_features(when(days_ago > 0, days_ago))
    flags = {
        "gets_news": col("fn"),
        "responds": col("active"),
        "member": col("club_member_status") == "ACTIVE",
    }
    examples = (
        visits.groupBy("customer_id", "as_of")
        .agg(
            *(feature.alias(name) for name, feature in activity.items()),
            bool_or(days_ago.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter(col("recency").isNotNull())
        .join(customers, "customer_id", "left")
        .withColumns(
            {
                name: flag.cast("double").eqNullSafe(1).cast("double")
                for name, flag in flags.items()
            }
        )
    )
    features = [*activity, *flags]
    examples = materialize(
        examples.select("customer_id", "as_of", "returned", *features)
    )
    model = fit_logistic(examples.filter(col("as_of") < cutoff), features, "returned")
    return examples.filter(col("as_of") == cutoff).select(
        "customer_id", model.chance().alias("chance"), "returned"
    )
