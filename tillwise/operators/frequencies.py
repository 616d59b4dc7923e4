"""Label frequency counts. Labels are compared exactly, and ``ratio`` is a percentage of all rows, including nulls."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, count, desc, inline

from tillwise.functions.values import nan_to_null, named_struct
from tillwise.operators.ordering import rank_all, top_k


def percent_of_rows(df: DataFrame, count_column: str = "n") -> Column:
    """Express ``count_column`` as a percentage of the rows in ``df``."""
    return 100 * col(count_column) / df.agg(count("*")).scalar()


def value_counts(df: DataFrame, column: str, dropna: bool = True) -> DataFrame:
    """Return each value's count ``n`` and ``rank`` by descending frequency. Nulls count if ``dropna`` is false."""
    values = nan_to_null(df.select(column))
    counts = (
        (values.na.drop() if dropna else values)
        .groupBy(column)
        .agg(count("*").alias("n"))
    )
    return rank_all(counts, [], [desc("n"), asc_nulls_last(column)])


def subgroup_counts(df: DataFrame, column: str, sub_column: str) -> DataFrame:
    """Return the count ``n`` of each observed pair of values, excluding rows where either is missing."""
    return (
        df.na.drop(subset=[column, sub_column])
        .groupBy(column, sub_column)
        .agg(count("*").alias("n"))
    )


def top_categories(
    df: DataFrame, column: str, id_column: str, n: int = 20
) -> DataFrame:
    """Return the top ``n`` values by number of non-null ids, with their count, ``rank`` and ``ratio``."""
    counts = (
        df.na.drop(subset=[column]).groupBy(column).agg(count(id_column).alias("n"))
    )
    return top_k(counts, [], [desc("n"), column], n).withColumn(
        "ratio", percent_of_rows(df)
    )


def build_frequency_tables(
    df: DataFrame, reports: Mapping[str, tuple[str, str | None]]
) -> DataFrame:
    """Build multiple frequency tables in one scan, each ranked by descending frequency.

    A report counts one column, in ``label``, and optionally a second, in ``sub_label``. Rows with a missing value in a
    counted column are excluded from that report.
    """
    entries = [
        named_struct(
            report=name,
            label=col(column).cast("string"),
            sub_label=col(sub_column).cast("string") if sub_column else "",
        )
        for name, (column, sub_column) in reports.items()
    ]
    grouped = (
        nan_to_null(df)
        .select(inline(array(entries)))
        .na.drop()
        .groupBy("report", "label", "sub_label")
    )
    ranked = rank_all(
        grouped.agg(count("*").alias("n")),
        ["report"],
        [desc("n"), "label", "sub_label"],
    )
    return ranked.select(
        "report", "label", "sub_label", "n", percent_of_rows(df).alias("ratio"), "rank"
    )


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, ``ratio`` and ``rank`` of each ``label`` in each column."""
    shares = build_frequency_tables(df, {column: (column, None) for column in columns})
    return shares.drop("sub_label").withColumnRenamed("report", "column_name")
