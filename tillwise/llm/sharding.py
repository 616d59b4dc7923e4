"""Shard rows along a Hilbert curve over several metadata columns, using only built-in Spark functions.

Rows that are close on the curve are close in every dimension. Each file therefore covers a narrow range of each
dimension, and a filter on any of them can skip most files using Parquet statistics.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    getbit,
    greatest,
    lit,
    sequence,
    shiftleft,
    size,
    transform,
    when,
)

from tillwise.llm.expressions import let, integer_divide
from tillwise.llm.rows import fetch_rows, with_row_number, row_key
from tillwise.operators.ordering import with_running_totals
from tillwise.session import materialize, run_concurrently

_MAX_BITS = 12


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Assign each row a ``curve_index``, a zero-based ``shard`` and a consecutive zero-based ``slot`` within the shard.

    Each dimension is quantised into ``2**bits`` cells with roughly equal row counts, nulls first. Shards are contiguous
    ranges of the curve whose row counts differ by at most one. Given a positive integer ``weight`` such as size in bytes
    (null counts as 1), each shard's weight instead differs from the mean by at most that of one row. Ties are broken by
    row hash, so a skewed cell can span shards and results are deterministic. Duplicate rows each get their own slot,
    the three added columns replace any of the same name, and empty input produces empty output.
    """
    if (
        n_shards < 1
        or not 1 <= bits <= _MAX_BITS
        or not 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"Need a shard, 1 to {_MAX_BITS} bits per dimension and 1 to 63 bits in all"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    points = materialize(
        df.select(
            row_key(df),
            greatest(lit(weight).cast("long"), lit(1)).alias("weight"),
            *(col(name).alias(axis) for name, axis in zip(dimensions, axes)),
        )
    )
    cells = run_concurrently(
        df.sparkSession,
        [partial(_quantise_dimension, points, axis, 2**bits) for axis in axes],
    )
    indexed = with_row_number(
        materialize(
            points.withColumn("curve_index", hilbert_index(cells, bits)).drop(*axes)
        )
    )
    ordered = with_running_totals(
        indexed,
        [],
        ["curve_index", "row_key", "row_no"],
        {"place": lit(1), "load": "weight"},
    )
    shard = integer_divide(
        (col("load") - col("weight")).cast("decimal(20)") * n_shards, col("total_load")
    )
    assignments = materialize(
        ordered.select(
            "row_key", "curve_index", "place", shard.cast("int").alias("shard")
        )
    )
    shard_offsets = broadcast(
        assignments.groupBy("shard").agg(F.min("place").alias("first_place"))
    )
    slot = (col("place") - col("first_place")).alias("slot")
    return fetch_rows(
        df,
        assignments.join(shard_offsets, "shard").select(
            "row_key", "curve_index", "shard", slot
        ),
    )


def _quantise_dimension(points: DataFrame, axis: str, n_cells: int) -> Column:
    """Map each value of ``axis`` to an equal-frequency cell. Only each cell's lower bound is collected to the driver."""
    counts = points.groupBy(axis).count()
    ranked = with_running_totals(counts, [], [axis], {"reached": "count"}).filter(
        col(axis).isNotNull()
    )
    cell = integer_divide(
        (col("reached") - col("count")) * n_cells, col("total_reached")
    )
    boundaries = sorted(ranked.groupBy(cell.alias("cell")).agg(F.min(axis)).collect())
    if not boundaries:
        return lit(0)
    cells, lower_bounds = (lit(list(values)) for values in zip(*boundaries))
    insertion_index = size(F.filter(lower_bounds, lambda bound: bound <= col(axis)))
    return coalesce(get(cells, insertion_index - 1), lit(0))


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a point with coordinates below ``2**bits`` (Skilling, 2004)."""
    n_axes = len(cells)

    def reflect_or_swap(point: Column, step: Column) -> Column:
        """Reflect the first axis if the current axis's next bit is set; otherwise swap the low bits of the two axes."""
        axis = step % n_axes
        bit = call_function(
            "shiftright", lit(1 << (bits - 1)), integer_divide(step, n_axes).cast("int")
        )
        should_reflect = point[axis].bitwiseAND(bit) != 0
        xor_mask = when(should_reflect, bit - 1).otherwise(
            point[0].bitwiseXOR(point[axis]).bitwiseAND(bit - 1)
        )
        swap_axis = when(should_reflect, 0).otherwise(axis)
        return transform(
            point,
            lambda value, i: value.bitwiseXOR(
                when(i.isin(0, swap_axis), xor_mask).otherwise(0)
            ),
        )

    def interleave_bits(point: Column) -> Column:
        return reduce(
            add,
            (
                shiftleft(
                    getbit(point[axis], lit(bit)).cast("long"),
                    bit * n_axes + n_axes - 1 - axis,
                )
                for bit in range(bits)
                for axis in range(n_axes)
            ),
        )

    steps = sequence(lit(0), lit(bits * n_axes - 1))
    gray_code = let(
        aggregate(steps, array(*cells).cast("array<int>"), reflect_or_swap),
        interleave_bits,
    )
    shifts = lit([1, 2, 4, 8, 16, 32])
    return aggregate(
        shifts,
        gray_code,
        lambda acc, shift: acc.bitwiseXOR(call_function("shiftright", acc, shift)),
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet partitions ``path/shard=N/`` with one contiguous curve range per file. ``path`` must not exist yet."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
