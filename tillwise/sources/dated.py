"""Date-partitioned tables that support date range reads with partition pruning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tillwise.sources.store import Table


class DatePartitionedTable:
    """A table partitioned by month, with files sorted by date. Requires ``t_dat`` and ``seq`` columns."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by=["month"])

    def append(self, df: DataFrame) -> None:
        """Append rows to the partitions for their dates."""
        self.table.append(_laid_out(df))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table. Readers see the previous version until the write completes."""
        self.table.replace(_laid_out(df))

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the rows from ``first_day`` to ``last_day``, inclusive."""
        df = self.table.read()
        if first_day:
            df = df.filter(
                (col("month") >= first_day.replace(day=1)) & (col("t_dat") >= first_day)
            )
        if last_day:
            df = df.filter((col("month") <= last_day) & (col("t_dat") <= last_day))
        return df.drop("month")


def _laid_out(df: DataFrame) -> DataFrame:
    """Add ``month``, range-partition and sort. Unlike one task per day, this splits high-volume days across files."""
    df = df.withColumn("month", trunc("t_dat", "month"))
    return df.repartitionByRange("t_dat", "seq").sortWithinPartitions(
        "month", "t_dat", "seq"
    )
