"""SparkSession configuration and the shared directory for intermediate job results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same steps, so compile the generated code once and share it with streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="tillwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return the directory for a job's tables: ``work_dir`` to resume earlier runs, otherwise a new shared path."""
    return work_dir or f"{get_shared_dir(spark)}/tillwise/runs/{uuid.uuid4().hex}"


def get_dataset_work_dir(spark: SparkSession, data_dir: str) -> str:
    """Return a shared work directory that is stable across runs on the same ``data_dir``."""
    return f"{get_shared_dir(spark)}/tillwise/shops/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage. The result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run independent steps concurrently to make use of idle executors, and return their results in order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def choose_num_partitions(df: DataFrame, target_partitions: float) -> int:
    """Choose a partition count for a step that expands its input, which Spark would partition by input size alone.

    Clamps ``target_partitions`` to at least enough to occupy the cores (the smaller of the default parallelism and
    ``spark.sql.shuffle.partitions``) and at most 16 times the shuffle partition count.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(math.ceil(target_partitions), 16 * shuffle_partitions),
        min(df.sparkSession.sparkContext.defaultParallelism, shuffle_partitions),
    )
