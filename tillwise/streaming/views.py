"""Materialized views that are updated incrementally from micro-batches of purchases.

Every write is tagged with the batch's label, so a batch replayed after a restart retries only its uncommitted writes.
A view with a separate state table writes its state first and derives the result from it.

Large tables are partitioned by time or by customer bucket, and each batch reads only the affected partitions.
"""

from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.defaults import LIST_LENGTH
from tillwise.functions.dates import days_between
from tillwise.functions.values import known, total
from tillwise.operators.history import (
    CUSTOMER_KEY_COLUMNS,
    aggregate_daily_units,
    aggregate_history,
    history_lists,
    filter_recent_purchases,
    with_customer_key,
)
from tillwise.operators.joins import join_lookup, build_surrogate_key, filter_new_rows
from tillwise.operators.ordering import top_k
from tillwise.operators.popularity import sales_order
from tillwise.session import materialize
from tillwise.sources import files
from tillwise.sources.store import Table
from tillwise.streaming.running import start_foreach_batch

_DAYS_PER_PERIOD = 28


class MaterializedView(ABC):
    """Base class for views that store a ``result`` table, state and a checkpoint in a dedicated directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir
        self.result = Table(spark, f"{base_dir}/result")

    @abstractmethod
    def absorb(self, batch: DataFrame, label: str) -> None:
        """Update the result with a micro-batch."""

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process a stream from its last checkpoint, every ``interval`` if given or else until it has caught up."""
        return start_foreach_batch(stream, self.absorb, self.folder, interval)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.follow(stream).awaitTermination()
        if not self.result.exists():
            self.absorb(self.spark.createDataFrame([], stream.schema), "empty")
        return self.read()

    def read(self) -> DataFrame:
        """Return the current result without its partition columns."""
        return self.result.read().drop(*self.result.partition_by)


class CustomerBucketedView(MaterializedView):
    """A view whose state is partitioned by a hash ``bucket`` of the customer key.

    As with Spark's state store, the bucket count is fixed on the first run and defaults to the shuffle partition count.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, n_buckets: int | None = None
    ):
        super().__init__(spark, base_dir)
        n_buckets_path = f"{base_dir}/n_buckets"
        if not files.exists(spark, n_buckets_path):
            files.publish_text(
                spark,
                n_buckets_path,
                str(n_buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.n_buckets = int(files.read_text(spark, n_buckets_path))

    def _with_bucket(self, df: DataFrame, key: list[str]) -> DataFrame:
        return df.withColumn("bucket", pmod(xxhash64(*key), lit(self.n_buckets)))


def _union_with_stored_rows(
    updates: DataFrame, table: Table, key: list[str], label: str
) -> DataFrame:
    """Union a batch's updates with the rows committed before that batch that have a matching key."""
    if not table.commits(before=label):
        return updates
    updates = materialize(updates)
    partition_filter = lit(True)
    for column in table.partition_by:
        partition_filter &= col(column).isin(
            [value for (value,) in updates.select(column).distinct().collect()]
        )
    stored = table.read(before=label, where=partition_filter)
    return updates.unionByName(
        join_lookup(stored, updates.select(key).distinct(), key, "left_semi")
    )


def _append_new_rows(df: DataFrame, table: Table, key: list[str], label: str) -> None:
    table.append(
        filter_new_rows(materialize(df), table.read(), key) if table.exists() else df,
        label,
    )


class DeduplicatedFeed(MaterializedView):
    """Raw feed records, deduplicated regardless of how often or how late they are redelivered."""

    def absorb(self, batch: DataFrame, label: str) -> None:
        _append_new_rows(batch.distinct(), self.result, ["record_id"], label)


class CompanionOffers(MaterializedView):
    """The companion of each purchased article, offered once per customer and day.

    A customer ID is several times larger than the rest of an offer, so a surrogate key is shuffled instead. Restoring
    the IDs with a sort-merge join clusters each customer's offers, so the repeated IDs compress well.
    """

    def __init__(self, spark: SparkSession, base_dir: str, pairs: DataFrame):
        super().__init__(spark, base_dir)
        self.pairs = pairs

    def absorb(self, batch: DataFrame, label: str) -> None:
        customer_ids = materialize(batch.select("customer_id").distinct())
        surrogate_key = build_surrogate_key(customer_ids).alias("code")
        purchases = batch.select(surrogate_key, "t_dat", "article_id")
        encoded = (
            join_lookup(purchases, self.pairs, "article_id")
            .select("code", "t_dat", "companion_id")
            .distinct()
        )
        decoded = join_lookup(
            encoded,
            customer_ids.select(surrogate_key, "customer_id").hint("merge"),
            "code",
        )
        offers = decoded.select("customer_id", "t_dat", "companion_id")
        _append_new_rows(
            offers, self.result, ["t_dat", "customer_id", "companion_id"], label
        )


class DailySales(MaterializedView):
    """Units and revenue per day and channel. Late-arriving rows update the totals for their purchase date."""

    def absorb(self, batch: DataFrame, label: str) -> None:
        group_cols = ["t_dat", "sales_channel_id"]
        price = known("price")
        measures = {
            "units": count("*"),
            "n_priced": count(price),
            "revenue": total(price),
        }
        updates = batch.groupBy(group_cols).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
        grouped = _union_with_stored_rows(
            updates, self.result, ["t_dat"], label
        ).groupBy(group_cols)
        self.result.upsert(
            grouped.agg(*(F.sum(name).alias(name) for name in measures)),
            ["t_dat"],
            label,
        )


class RollingBestSellers(MaterializedView):
    """Best sellers for the ``days``-day window ending on each date. Each batch recomputes only the affected windows."""

    def __init__(
        self, spark: SparkSession, base_dir: str, days: int = 7, k: int = LIST_LENGTH
    ):
        super().__init__(spark, base_dir)
        self.sales = Table(spark, f"{base_dir}/sales", partition_by=["period"])
        self.calendar = Table(spark, f"{base_dir}/calendar")
        self.span = [timedelta(days=offset) for offset in range(days)]
        self.k = k

    def absorb(self, batch: DataFrame, label: str) -> None:
        updates = materialize(
            batch.groupBy("t_dat", "article_id").agg(count("*").alias("units"))
        )
        with_period = updates.withColumn(
            "period", floor(unix_date("t_dat") / _DAYS_PER_PERIOD)
        )
        self.sales.append(
            with_period.hint("rebalance", "period").sortWithinPartitions(
                "period", "t_dat"
            ),
            label,
        )
        end_days = self._changed_spans(
            [day for (day,) in updates.select("t_dat").distinct().collect()], label
        )
        covered_days = {
            end_day - offset for end_day in end_days for offset in self.span
        }
        periods = {
            (day - date(1970, 1, 1)).days // _DAYS_PER_PERIOD for day in covered_days
        }
        sales = self.sales.read(
            where=col("period").isin(periods) & _is_in_days("t_dat", covered_days)
        )

        window_end = explode(
            array(*(date_add("t_dat", offset.days) for offset in self.span))
        )
        windowed_sales = sales.withColumn("end_day", window_end).filter(
            _is_in_days("end_day", end_days)
        )
        window_totals = windowed_sales.groupBy("end_day", "article_id").agg(
            F.sum("units").alias("units")
        )
        best_sellers = top_k(window_totals, ["end_day"], sales_order(), self.k)
        self.result.upsert(
            best_sellers.select("end_day", "rank", "article_id", "units"),
            ["end_day"],
            label,
        )

    def _changed_spans(self, new_days: list[date], label: str) -> set[date]:
        """Return the end dates of windows to recompute. Track the latest date in ``calendar`` to avoid a sales scan."""
        stored = (
            self.calendar.read(before=label).collect()
            if self.calendar.commits(before=label)
            else []
        )
        previous_last_days = [day for (day,) in stored if day]
        last_day = max([*new_days, *previous_last_days], default=None)
        self.calendar.replace(
            self.spark.sql("SELECT CAST(:day AS date) AS last_day", {"day": last_day}),
            label,
        )
        # Windows that end just after the previous last day are new even if none of their own days changed.
        changed_days = new_days + [day for day in previous_last_days if day < last_day]
        return {
            day + offset
            for day in changed_days
            for offset in self.span
            if day + offset <= last_day
        }


def _is_in_days(column: str, days: set[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"{column} IN ({date_literals})") if days else lit(False)


class RepurchaseLists(CustomerBucketedView):
    """Each customer's repurchase list. State retains only their latest week, since that window only moves forward."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        k: int = LIST_LENGTH,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, base_dir, n_buckets)
        self.recent = Table(spark, f"{base_dir}/recent", partition_by=["bucket"])
        self.k = k

    def absorb(self, batch: DataFrame, label: str) -> None:
        key_cols = list(CUSTOMER_KEY_COLUMNS)
        updates = self._with_bucket(
            aggregate_daily_units(with_customer_key(batch)), key_cols
        )
        combined = materialize(
            _union_with_stored_rows(updates, self.recent, key_cols, label)
        )
        recent = materialize(filter_recent_purchases(combined).select(combined.columns))
        self.recent.upsert(recent.hint("rebalance", "bucket"), key_cols, label)

        totals = recent.groupBy(key_cols).agg(
            F.max("t_dat").alias("last_day"), F.sum("units").alias("recent_units")
        )
        repurchase_lists = history_lists(
            aggregate_history(recent, units="units"), self.k
        )
        self.result.upsert(totals.join(repurchase_lists, key_cols), key_cols, label)


class ShoppingSessions(CustomerBucketedView):
    """Customer purchase sessions, which end after ``pause_days`` of inactivity. A late row can merge two sessions."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        pause_days: int = 7,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, base_dir, n_buckets)
        self.result = Table(spark, self.result.path, partition_by=["bucket"])
        self.pause_days = pause_days

    def absorb(self, batch: DataFrame, label: str) -> None:
        by_day = batch.groupBy(
            "customer_id",
            col("t_dat").alias("first_day"),
            col("t_dat").alias("last_day"),
        )
        updates = self._with_bucket(
            by_day.agg(count("*").alias("units")), ["customer_id"]
        )
        date_ranges = _union_with_stored_rows(
            updates, self.result, ["customer_id"], label
        )
        # A customer has at most one stored session and one new row per calendar day, regardless of purchase volume.
        window = Window.partitionBy("customer_id").orderBy("first_day", "last_day")
        previous_end = F.max("last_day").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = coalesce(
            days_between("first_day", previous_end) >= self.pause_days, lit(True)
        )
        numbered = date_ranges.withColumn("opens", is_new_session).withColumn(
            "spell", count_if("opens").over(window)
        )
        sessions = numbered.groupBy("customer_id", "spell").agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("units").alias("units"),
        )
        sessions = self._with_bucket(sessions.drop("spell"), ["customer_id"])
        self.result.upsert(sessions.hint("rebalance", "bucket"), ["customer_id"], label)
