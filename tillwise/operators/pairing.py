"""Count article co-occurrences across customers or baskets without materializing all pairs.

An owner (a customer or a basket) links an ``item`` to a ``partner``. ``count_cooccurrences`` partitions the pair space
into ``tiles`` and sends each tile only the items and partners it needs. Pairs are generated and aggregated within the
tile, and the task emits only the sums that can reach a threshold or the top k.

The cost is linear for typical shoppers, but quadratic for a trade account that buys the whole catalog. Such *wide*
owners are deferred wherever they cannot make a pair qualify on their own, and are then checked only against the
remaining candidate pairs. No row is dropped and all counts are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.functions.values import total
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.operators.ordering import top_k
from tillwise.operators.pair_sums import SUMS_SCHEMA
from tillwise.operators.teams import TASK_GROUP_SIZE, apply_in_task_groups
from tillwise.operators.tiles import PACKS, deal, plan_grid, sum_tiles
from tillwise.session import materialize, choose_num_partitions

# Maximum number of wide owners deferred per item, since each costs a lookup per candidate pair.
_MAX_SET_ASIDE = 16

# Looking up one pair costs about as much as aggregating this many.
_LOOKUP_COST = 8

# A few seconds of work for one task.
_ROWS_PER_TASK = 2_000_000

# Under a minute of work. Smaller tiles would increase row replication.
_PAIRS_PER_TASK = 500_000_000

_SIDES = ("item", "partner")


@dataclass(frozen=True)
class Routing:
    """Thresholds for skew handling. These values affect performance only, never the result."""

    # Items or partners of one group that a task distributes together. Larger groups are split into chunks.
    piece_size: int = 65_536
    # Groups count as regular (not wide), smallest first, while the table averages at most this many partners per row.
    partners_per_row: int = 128
    # An item with more partner contributions than this in one tile is a hot key and is aggregated in several shards.
    crowd: int = 4_000_000


class GroupStats:
    """Group size statistics, used to identify wide groups and split large groups into chunks.

    A group is an ``owner``, or one ``day`` of an owner if ``day`` is among the keys. ``sizes`` holds every group's
    ``size``. ``wide`` holds the sizes of the wide groups, or is None if there are none.
    """

    def __init__(self, members_df: DataFrame, keys: Sequence[str], routing: Routing):
        self.keys = list(keys)
        self.owner = [key for key in keys if key != "day"]
        self.are_days = "day" in keys
        self.routing = routing
        self.sizes = materialize(
            members_df.groupBy(*keys).agg(count("*").alias("size"))
        )
        size = col("size")
        size_histogram_df = self.sizes.groupBy(ceil(log2(size))).agg(
            F.max(size).alias("largest"),
            count("*").alias("n_groups"),
            F.sum(size).alias("n_rows"),
            F.sum(size**2).alias("n_pairs"),
        )
        self._bands = sorted(size_histogram_df.collect())
        self.n_rows = sum(band.n_rows for band in self._bands)
        self.largest = max((band.largest for band in self._bands), default=0)

        self._ordinary_pairs = max_regular_size = 0
        for band in self._bands:
            if (
                self._ordinary_pairs + band.n_pairs
                > routing.partners_per_row * self.n_rows
            ):
                break
            self._ordinary_pairs += band.n_pairs
            max_regular_size = band.largest
        self.wide = self.larger_than(max_regular_size)

    def wide_owners(self) -> DataFrame:
        """Return the owners with at least one wide group."""
        return self.wide.select(*self.owner).distinct() if self.are_days else self.wide

    def in_cells(self, rows: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Salt rows with a ``cell`` of bounded size, so each item-partner pair of a group occurs in exactly one cell.

        Both sides of a large group are split into chunks. A cell combines one item chunk with one partner chunk.
        """
        chunk_counts_df = self._pieces(queries_df)
        if chunk_counts_df is None:
            return rows.withColumn("cell", lit(0))
        n_chunks = {side: greatest(f"{side}_pieces", lit(1)) for side in _SIDES}
        base_chunk = {side: pmod(xxhash64(side), n_chunks[side]) for side in _SIDES}
        # Positive steps replicate the item to the other partner chunks, and negative steps the partner to item chunks.
        steps = explode(sequence(1 - n_chunks["item"], n_chunks["partner"] - 1))
        offsets = {
            "item": greatest(-col("step"), lit(0)),
            "partner": greatest("step", lit(0)),
        }
        target_chunk = {
            side: (base_chunk[side] + offsets[side]) % n_chunks[side] for side in _SIDES
        }
        replicated_df = (
            join_lookup(rows, chunk_counts_df, self.keys, "left")
            .withColumn("step", steps)
            .withColumns(
                {
                    "cell": target_chunk["item"] * n_chunks["partner"]
                    + target_chunk["partner"],
                    **{side: when(offsets[side] == 0, col(side)) for side in _SIDES},
                }
            )
        )
        return replicated_df.select(*rows.columns, "cell").na.drop("all", subset=_SIDES)

    def tasks_for(self, queries_df: DataFrame) -> int:
        """Estimate the number of tasks needed to aggregate the pairs for the query items."""
        n_pairs = self._ordinary_pairs
        if self.wide is not None:
            n_pairs += (
                join_lookup(queries_df, self.wide, self.keys)
                .agg(total(col("size").cast("double")))
                .first()[0]
            )
        return choose_num_partitions(queries_df, n_pairs / _PAIRS_PER_TASK)

    def larger_than(self, size: int) -> DataFrame | None:
        """Return the groups with more than ``size`` rows, or None if there are none."""
        max_groups = sum(band.n_groups for band in self._bands if band.largest > size)
        return (
            broadcast_if_small(self.sizes.where(col("size") > size), max_groups)
            if max_groups
            else None
        )

    def _pieces(self, queries_df: DataFrame) -> DataFrame | None:
        """Return the chunk counts ``item_pieces`` and ``partner_pieces`` for groups whose owner has a large group.

        Returns None if there are no large groups.
        """
        large_groups_df = self.larger_than(self.routing.piece_size)
        if large_groups_df is None:
            return None
        matched_queries_df = join_lookup(
            queries_df, large_groups_df.select(self.owner), self.owner, "left_semi"
        )
        side_sizes_df = matched_queries_df.select(
            *self.keys, lit(1).alias("item")
        ).unionByName(
            large_groups_df.withColumnRenamed("size", "partner"),
            allowMissingColumns=True,
        )
        chunk_counts = (
            ceil(F.sum(side) / self.routing.piece_size).alias(f"{side}_pieces")
            for side in _SIDES
        )
        return broadcast_if_small(
            materialize(side_sizes_df.groupBy(self.keys).agg(*chunk_counts))
        )


def pack_partners(members_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each group's ``partners`` and optional ``units`` into parallel arrays. Group sizes must be bounded."""
    units_aggs = (
        [collect_list("units").alias("units")] if "units" in members_df.columns else []
    )
    return members_df.groupBy(*keys).agg(
        collect_list(col("partner").cast("long")).alias("partners"), *units_aggs
    )


def select_query_items(members_df: DataFrame, group_stats: GroupStats) -> DataFrame:
    """Return the group keys and ``item`` of the members that are also query items (non-null ``item``)."""
    return members_df.where(col("item").isNotNull()).select(*group_stats.keys, "item")


def count_cooccurrences(
    queries_df: DataFrame | None,
    members_df: DataFrame,
    group_stats: GroupStats,
    k: int | None = None,
    extra: DataFrame | None = None,
) -> DataFrame:
    """Count each ``item``'s co-occurrences with the other ``partner`` articles in its groups.

    Args:
        queries_df: The group keys and an ``item``. May also include ``needed``, the minimum score for the item's pairs,
            and ``slack``, the most that the caller may later add to any of its scores. Pass None if ``members_df`` has
            its own ``item`` column, which halves the rows to shuffle.
        members_df: The group keys and a ``partner``, optionally with its ``units``. Without ``queries_df``, each group
            flagged ``is_whole`` must be in a single partition, and is distributed to tiles directly from there.
        group_stats: Group size statistics. If ``day`` is among the keys, the other keys identify the owner, who counts
            once per pair regardless of how many days it occurs on.
        k: If set, pairs that cannot be in an item's top ``k`` may be pruned. Ties go to the smallest partner.
        extra: One additional query row for some items, with its own packed members instead of a reference to a group.

    Returns:
        ``item``, ``partner``, the summed units as ``score`` and the owner count ``n``.
    """
    keys = [*group_stats.keys, "cell"]
    once_per = group_stats.owner if group_stats.are_days else []
    query_defaults = {"item": None, "needed": 0, "slack": 0}
    member_defaults = {"partner": None, "units": 1}
    flag_columns = (
        ["is_whole"] if queries_df is None and "is_whole" in members_df.columns else []
    )
    if queries_df is None:
        queries_df = select_query_items(members_df, group_stats)
        rows = members_df.select(
            *group_stats.keys,
            *flag_columns,
            *_long_columns_with_defaults(
                members_df, **query_defaults, **member_defaults
            ),
        )
    else:
        rows = queries_df.select(
            *group_stats.keys,
            *_long_columns_with_defaults(queries_df, **query_defaults),
        ).unionByName(
            members_df.select(
                *group_stats.keys,
                *_long_columns_with_defaults(members_df, **member_defaults),
            ),
            allowMissingColumns=True,
        )
    rows = group_stats.in_cells(rows.na.drop(subset=group_stats.keys), queries_df)
    grid = plan_grid(
        group_stats.n_rows, group_stats.tasks_for(queries_df), TASK_GROUP_SIZE
    )
    if extra is not None:
        keys.append("is_extra")
        rows = rows.withColumn("is_extra", lit(False))
        rows = rows.unionByName(
            _build_item_groups(extra, group_stats.owner), allowMissingColumns=True
        )

    if flag_columns:
        is_colocated = col("is_whole").eqNullSafe(True) & (col("cell") == 0)
        rows = (
            rows.where(is_colocated)
            .union(rows.where(~is_colocated).repartition(*keys))
            .drop(*flag_columns)
        )
    else:
        rows = rows.repartition(
            choose_num_partitions(rows, 2 * group_stats.n_rows / _ROWS_PER_TASK), *keys
        )
    packed_df = rows.sortWithinPartitions(*keys).mapInArrow(
        partial(deal, grid=grid, keys=keys, once_per=once_per), from_arrow_schema(PACKS)
    )
    aggregate_tiles = partial(
        sum_tiles, k=k, once_per=once_per, crowd=group_stats.routing.crowd
    )
    return apply_in_task_groups(
        packed_df.withColumn("tile", sequence("tile", "last_tile")).drop("last_tile"),
        "tile",
        grid.item_blocks * grid.partner_blocks,
        lambda tile_df: tile_df.sortWithinPartitions("tile", "slice").mapInArrow(
            aggregate_tiles, SUMS_SCHEMA
        ),
    )


def _long_columns_with_defaults(df: DataFrame, **defaults: int | None) -> list[Column]:
    """Return the named columns cast to long, using the default for any column missing from ``df``."""
    columns = {
        name: col(name) if name in df.columns else lit(default)
        for name, default in defaults.items()
    }
    return [column.cast("long").alias(name) for name, column in columns.items()]


def _build_item_groups(extra: DataFrame, owner: Sequence[str]) -> DataFrame:
    """Explode each item's packed members into a separate group, with ``item`` set only on the first row."""
    exploded_members = posexplode(arrays_zip("partners", "units")).alias(
        "place", "member"
    )
    return extra.select(
        *owner,
        *_long_columns_with_defaults(extra, item=None, needed=0, slack=0),
        exploded_members,
    ).select(
        *owner,
        lit(True).alias("is_extra"),
        col("item").alias("cell"),
        when(col("place") == 0, col("item")).alias("item"),
        "needed",
        "slack",
        col("member.partners").alias("partner"),
        "member.units",
    )


def find_frequent_pairs(
    members_df: DataFrame, owner: Sequence[str], routing: Routing
) -> DataFrame:
    """Return the (``item``, ``partner``) pairs whose owner count ``n`` meets the item's minimum support ``needed``.

    ``members_df`` has distinct rows of the ``owner`` columns, ``item`` and ``needed``. If it has a ``day`` column,
    articles must co-occur on the same day. It is read several times, so it should be materialized.

    A frequent pair still has at least one owner after any ``needed - 1`` are removed. Each item can therefore defer up
    to that many wide owners without losing any pairs.
    """
    targets = members_df.drop("needed").withColumnRenamed("item", "partner")
    group_stats = GroupStats(
        targets, [*owner, "day"] if "day" in targets.columns else owner, routing
    )
    return count_links(
        members_df.withColumn("spare", col("needed") - 1), targets, group_stats
    )


def count_links(
    sources: DataFrame,
    targets: DataFrame,
    group_stats: GroupStats,
    k: int | None = None,
) -> DataFrame:
    """Count owners per pair as ``n`` via ``count_cooccurrences``, deferring up to ``spare`` wide owners per item.

    Deferred owners are counted in a second pass. With ``k``, one owner may be deferred. A partner linked only by that
    owner has a count of 1, so only the ``k`` smallest such partners can reach the top k. These are added to the
    candidate pairs from the other owners.
    """
    if group_stats.wide is None:
        return count_cooccurrences(sources, targets, group_stats, k).drop("score")

    owner = group_stats.owner
    wide_owners_df = group_stats.wide_owners()
    deferred_df = materialize(
        _select_deferred_owners(
            join_lookup(sources, wide_owners_df, owner, "left_semi"), group_stats, owner
        )
    )
    wide_targets_df = materialize(
        join_lookup(targets, wide_owners_df, owner, "left_semi")
    )

    slack_df = deferred_df.groupBy("item").agg(count("*").alias("slack"))
    queries_df = join_lookup(
        sources.join(deferred_df, [*owner, "item"], "left_anti"),
        slack_df,
        "item",
        "left",
    ).na.fill(0, ["slack"])
    candidates_df = count_cooccurrences(
        materialize(queries_df), targets, group_stats, k
    ).drop("score")
    if k:
        smallest_partners_df = top_k(
            wide_targets_df, group_stats.keys, ["partner"], k + 1
        )
        seed_pairs_df = join_lookup(
            deferred_df.withColumn("day", explode("days")),
            smallest_partners_df,
            group_stats.keys,
        )
        seed_pairs_df = seed_pairs_df.where(col("item") != col("partner")).select(
            "item", "partner", lit(0).alias("n")
        )
        candidates_df = (
            candidates_df.unionByName(seed_pairs_df)
            .groupBy("item", "partner")
            .agg(F.sum("n").alias("n"))
        )
    return _ask(candidates_df, deferred_df, wide_targets_df, owner)


def _select_deferred_owners(
    wide_sources_df: DataFrame, group_stats: GroupStats, owner: Sequence[str]
) -> DataFrame:
    """Select up to ``spare`` of each item's widest owners, if they have far more partners than its other wide owners.

    Otherwise the remaining owners would generate so many candidate pairs that the lookups cost more than they save.
    """
    item_owners_df = join_lookup(
        wide_sources_df, group_stats.wide, group_stats.keys, "left"
    ).groupBy("item", "needed", "spare", *owner)
    item_owners_df = materialize(
        item_owners_df.agg(_collect_days(wide_sources_df), total("size").alias("size"))
    )
    widest_df = top_k(
        item_owners_df, ["item"], [desc("size"), *owner], _MAX_SET_ASIDE
    ).where(col("rank") <= col("spare"))
    widest_df = widest_df.join(
        item_owners_df.groupBy("item").agg(F.sum("size").alias("all_sizes")), "item"
    )
    widest_df = widest_df.withColumn(
        "others", col("all_sizes") - F.sum("size").over(Window.partitionBy("item"))
    )
    return widest_df.where(col("size") >= _LOOKUP_COST * col("others")).select(
        "item", "needed", *owner, "days"
    )


def _collect_days(rows: DataFrame) -> Column:
    """Return an aggregate that collects the days for one owner and article. The date range bounds the array size."""
    return collect_list("day" if "day" in rows.columns else lit(0)).alias("days")


def _ask(
    candidates_df: DataFrame,
    deferred_df: DataFrame,
    wide_targets_df: DataFrame,
    owner: Sequence[str],
) -> DataFrame:
    """Increase each candidate pair's count by the number of the item's deferred owners that also link the pair."""
    deferred_by_item_df = deferred_df.groupBy("item", "needed").agg(
        collect_list(struct(*owner, "days")).alias("to_ask")
    )
    joined_df = materialize(
        join_lookup(candidates_df, deferred_by_item_df, "item", "left")
    )
    probe_df = joined_df.select(*candidates_df.columns, "needed", inline("to_ask"))
    partner_days_df = wide_targets_df.groupBy(*owner, "partner").agg(
        _collect_days(wide_targets_df).alias("partner_days")
    )
    updated_df = join_lookup(
        probe_df, partner_days_df, [*owner, "partner"], "left"
    ).groupBy("item", "partner", "needed")
    updated_df = updated_df.agg(
        (F.max("n") + count_if(arrays_overlap("days", "partner_days"))).alias("n")
    )
    unchanged_df = joined_df.where(col("to_ask").isNull()).select(candidates_df.columns)
    return unchanged_df.unionByName(
        updated_df.where(col("n") >= col("needed")).drop("needed")
    )
