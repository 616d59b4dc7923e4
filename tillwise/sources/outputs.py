"""Read and write the recommender's outputs: the companion pairs table and the submission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.sources.csv_files import read_csv_table, write_csv
from tillwise.sources.schemas import AUDIENCE
from tillwise.sources.store import Table

_SUBMISSION_SCHEMA = StructType([*AUDIENCE, StructField("prediction", StringType())])


def save_pairs(pairs: DataFrame, path: str) -> None:
    """Save the companion pairs, overwriting any existing ones."""
    Table(pairs.sparkSession, path).replace(
        pairs.select("article_id", "companion_id", "score")
    )


def load_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Load the saved companion pairs so that scoring can skip pair mining."""
    return Table(spark, path).read()


def write_submission(predictions: DataFrame, path: str, label: str = "") -> str:
    """Publish ``customer_id,prediction`` as CSV in ``seq`` order and return the folder of its files.

    It replaces the earlier submission only once it is complete. The order runs across the files in name order.
    """
    submission = Table(predictions.sparkSession, path)
    submission.replace(
        predictions.orderBy("seq").select("customer_id", "prediction"), label, write_csv
    )
    return get_submission_dir(predictions.sparkSession, path)


def get_submission_dir(spark: SparkSession, path: str) -> str:
    """Return the directory containing the current submission's CSV files."""
    commits = Table(spark, path).commits()
    if not commits:
        raise FileNotFoundError(f"No submission at {path}")
    return commits[-1].path


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read the current submission, with ``seq`` as a zero-based row number."""
    submission_df = read_csv_table(
        spark, get_submission_dir(spark, path), _SUBMISSION_SCHEMA
    )
    return submission_df.withColumn("prediction", coalesce("prediction", lit("")))
