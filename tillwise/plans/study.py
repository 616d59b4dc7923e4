"""Profiling report with configurable columns, percentiles and outlier fences."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit
from pyspark.sql.types import DataType, NumericType

from tillwise.functions.values import nan_to_null, named_struct
from tillwise.operators.frequencies import percent_of_rows
from tillwise.operators.outliers import QuantileRange, outlier_fences, outlier_rows
from tillwise.operators.quantiles import Distribution
from tillwise.operators.reshaping import union_all
from tillwise.session import run_concurrently, resolve_work_dir
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.store import Table
from tillwise.sources.tables import read_table

NUMERIC = ("purchases.price", "customers.age")
CATEGORICAL = (
    "articles.section_name",
    "articles.colour_group_code",
    "customers.club_member_status",
)
TAIL_PERCENTS = (0.1, 2.5, 97.5, 99.9)


def study_chosen_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
    percents: Sequence[float] = TAIL_PERCENTS,
    lower: float = 0.05,
    upper: float = 0.95,
) -> DataFrame:
    """Report percentiles and outlier fences for numeric columns, and category shares for categorical columns.

    Columns are specified as ``table.column``, and the median is always included. The fences are derived from the
    ``lower`` and ``upper`` quantiles; outlier rows are written to ``beyond_fences/TABLE.COLUMN``. Invalid arguments
    raise ``ValueError`` before any table is read.
    """
    numeric_cols = _resolve_columns(numeric, NumericType)
    categorical_cols = _resolve_columns(categorical, DataType)
    if not numeric_cols + categorical_cols:
        raise ValueError("Choose at least one column")
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(
            f"Percentiles lie between 0 and 100, unlike some of {list(percents)}"
        )
    if not 0 <= lower <= upper <= 1:
        raise ValueError(
            f"Fence quantiles rise from 0 to 1, unlike {lower} and {upper}"
        )

    output_dir = resolve_work_dir(spark, work_dir)
    tables = {
        name: read_table(spark, data_dir, name)
        for name in dict(numeric_cols + categorical_cols)
    }
    probs_by_label = {
        f"{Decimal(str(percent)).normalize():f}": percent / 100
        for percent in (*percents, 50)
    }

    def profile_numeric_column(table: str, column: str) -> DataFrame:
        distribution = Distribution(
            tables[table], column, prefetch=list(probs_by_label.values())
        )
        outliers_df = nan_to_null(outlier_rows(distribution, (lower, upper)))
        Table(spark, f"{output_dir}/beyond_fences/{table}.{column}").replace(
            outliers_df
        )
        return _compute_percentiles_and_fences(
            distribution, probs_by_label, (lower, upper)
        )

    reports = run_concurrently(
        spark,
        [
            partial(profile_numeric_column, table, column)
            for table, column in numeric_cols
        ],
    )
    reports += [
        _compute_category_shares(tables[table], column)
        for table, column in categorical_cols
    ]
    return union_all(
        report.select(
            lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for (table, column), report in zip(numeric_cols + categorical_cols, reports)
    )


def _resolve_columns(
    choices: Sequence[str], kind: type[DataType]
) -> list[tuple[str, str]]:
    """Validate ``table.column`` names and types against the schemas and return distinct (table, column) pairs."""
    resolved = []
    for qualified_name in dict.fromkeys(choices):
        table, _, column = qualified_name.partition(".")
        if table not in SCHEMAS or column not in SCHEMAS[table].names:
            raise ValueError(
                f"Unknown column {qualified_name!r}; expected TABLE.COLUMN"
            )
        if not isinstance(SCHEMAS[table][column].dataType, kind):
            raise ValueError(f"{qualified_name} does not hold numbers")
        resolved.append((table, column))
    return resolved


def _compute_percentiles_and_fences(
    distribution: Distribution, probs: dict[str, float], quantile_range: QuantileRange
) -> DataFrame:
    n_values = lit(distribution.n).cast("long")
    rows = [
        named_struct(
            measure="percentile",
            label=label,
            figure=lit(value).cast("double"),
            n=n_values,
        )
        for label, value in zip(probs, distribution.quantiles(list(probs.values())))
    ]
    rows += [
        named_struct(measure="fence", label=fence, figure=col(fence), n=col(count_col))
        for fence, count_col in (("low", "n_below"), ("high", "n_above"))
    ]
    return outlier_fences(distribution, quantile_range).select(inline(array(rows)))


def _compute_category_shares(df: DataFrame, column: str) -> DataFrame:
    counts = (
        nan_to_null(df.select(column))
        .na.drop()
        .groupBy(column)
        .agg(count("*").alias("n"))
    )
    return counts.select(
        lit("share").alias("measure"),
        col(column).cast("string").alias("label"),
        percent_of_rows(df).alias("figure"),
        "n",
    )
