"""Ranking, top-k and running totals that never send an entire large group to a single task."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillwise.functions.values import as_column, nan_to_null
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.session import materialize, choose_num_partitions

SortOrder = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]

# A task sorts a group of this many narrow rows in about a second.
MAX_GROUP_ROWS = 1_000_000

# A task aggregates and sorts this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small_group_fn: Transform,
    large_group_fn: Transform,
    n_rows: int | None = None,
) -> DataFrame:
    """Apply ``small_group_fn`` to groups that fit in one task and ``large_group_fn`` to the rest.

    The two transforms must be equivalent. ``large_group_fn`` is the more expensive one.
    """
    group_key = struct(*keys).alias("_group")
    oversized_keys_df = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > MAX_GROUP_ROWS)
        .select(group_key)
    )
    n_rows = df.count() if n_rows is None else n_rows
    if (
        n_rows <= MAX_GROUP_ROWS
        or (oversized_keys_df := materialize(oversized_keys_df)).isEmpty()
    ):
        return small_group_fn(df)
    keyed_df, oversized_keys_df = df.select("*", group_key), broadcast_if_small(
        oversized_keys_df
    )
    small_df, large_df = (
        join_lookup(keyed_df, oversized_keys_df, "_group", how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return small_group_fn(small_df).unionByName(large_group_fn(large_df))


def colocate_groups(
    df: DataFrame,
    keys: Sequence[str],
    small_group_fn: Transform,
    large_group_fn: Transform | None = None,
) -> DataFrame:
    """Repartition by ``keys`` once for all aggregates and windows in ``small_group_fn``, which must preserve the keys.

    Rows flagged ``is_whole`` are contiguous with the rest of their group in one partition. This also keeps later
    shuffles and checkpoints small, since repeated keys compress well. Groups that may not fit in one task are not
    colocated and use ``large_group_fn``, which defaults to ``small_group_fn``. ``df`` is read several times, so it
    should be stored or materialized.
    """
    n_rows = df.count()

    def transform_small_groups(groups_df: DataFrame) -> DataFrame:
        transformed_df = small_group_fn(
            groups_df.drop("_bucket").repartition(
                choose_num_partitions(df, n_rows / ROWS_PER_TASK), *keys
            )
        )
        return transformed_df.withColumn(
            "is_whole",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)) > 0,
        )

    def transform_large_groups(groups_df: DataFrame) -> DataFrame:
        return (large_group_fn or small_group_fn)(groups_df.drop("_bucket")).withColumn(
            "is_whole", lit(False)
        )

    # Counting by hash bucket shuffles very little, and only penalizes groups that share a bucket with an oversized one.
    bucket = pmod(xxhash64(*keys), lit(1 + 1000 * n_rows // MAX_GROUP_ROWS))
    return transform_by_group_size(
        df.withColumn("_bucket", bucket),
        ["_bucket"],
        transform_small_groups,
        transform_large_groups,
        n_rows,
    )


def with_rank(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Each group must fit in one task unless a rank limit follows."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_k(df: DataFrame, keys: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ``keys`` is empty, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    if not keys:
        df = df.orderBy(*order).limit(k)
    return with_rank(df, keys, order).filter(col("rank") <= k)


def keep_first(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``. ``dropDuplicates`` would keep an arbitrary row."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def collect_by_rank(value: Column | str) -> Column:
    """Return an aggregate expression that collects a group's values into an array ordered by ``rank``."""
    return sort_array(
        collect_list(struct("rank", as_column(value).alias("value")))
    ).getField("value")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Mapping[str, Column | str],
) -> DataFrame:
    """For each entry of ``sums``, add the group's inclusive running total ``NAME`` and overall total ``total_NAME``.

    Rows are range-partitioned into evenly sized slices and summed within each slice. Groups that span several slices
    are then offset by the subtotals of their other slices.
    """
    sliced_df = materialize(
        df.withColumns({name: as_column(value) for name, value in sums.items()})
        .repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
    )
    slice_sums = _window_sums(Window.partitionBy(*keys, "_slice").orderBy(*order), sums)
    if sliced_df.rdd.getNumPartitions() <= 1:
        # Spark fit the rows into one partition. Making that explicit with coalesce(1) avoids a second shuffle.
        return sliced_df.coalesce(1).withColumns(slice_sums).drop("_slice")
    return _add_slice_offsets(
        sliced_df.withColumns(slice_sums), sliced_df, keys, list(sums)
    ).drop("_slice")


def _window_sums(window: WindowSpec, names: Iterable[str]) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in names:
        sums |= {
            name: F.sum(name).over(running_window),
            f"total_{name}": F.sum(name).over(full_window),
        }
    return sums


def _add_slice_offsets(
    summed_df: DataFrame, sliced_df: DataFrame, keys: Sequence[str], names: list[str]
) -> DataFrame:
    slice_key = struct(*keys, "_slice").alias("_part")
    group_window = Window.partitionBy(*keys)
    subtotals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in names)
    )
    offsets = {
        output_name: inclusive_sum - col(name)
        for name in names
        for output_name, inclusive_sum in _window_sums(
            group_window.orderBy("_slice"), [name]
        ).items()
    }
    offsets_df = subtotals_df.select(
        slice_key,
        struct(
            *(offset.alias(output_name) for output_name, offset in offsets.items())
        ).alias("_elsewhere"),
        count("*").over(group_window).alias("_n_slices"),
    ).filter(col("_n_slices") > 1)
    # Only a slice's first and last groups can span other slices, so this broadcasts at most two rows per slice.
    joined_df = summed_df.select("*", slice_key).join(
        broadcast(offsets_df), "_part", "left"
    )
    adjusted_sums = {
        output_name: col(output_name) + coalesce(col("_elsewhere")[output_name], lit(0))
        for output_name in offsets
    }
    return joined_df.withColumns(adjusted_sums).select(summed_df.columns)


def rank_all(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add a 1-based ``rank`` within each group, supporting groups of any size."""

    def rank_in_slices(groups_df: DataFrame) -> DataFrame:
        return with_running_totals(groups_df, keys, order, {"rank": lit(1)}).select(
            *df.columns, col("rank").cast("int")
        )

    if not keys:
        return rank_in_slices(df)
    return transform_by_group_size(
        materialize(df),
        keys,
        lambda groups_df: with_rank(groups_df, keys, order),
        rank_in_slices,
    )


def head_tail(df: DataFrame, order: str = "seq", n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, with their ``side`` (head or tail) and ascending position ``place``."""
    head_df = df.orderBy(order).limit(n).withColumn("side", lit("head"))
    tail_df = df.orderBy(desc(order)).limit(n).withColumn("side", lit("tail"))
    row_number = F.row_number().over(Window.partitionBy("side").orderBy(order))
    return nan_to_null(head_df.unionByName(tail_df)).select(
        "side", row_number.alias("place"), *df.columns
    )
