"""Merge a delivery into stored tables. Every merge is idempotent and safe to interrupt."""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, struct, when

from tillwise.defaults import LAST_WEEK_START, LIST_LENGTH
from tillwise.functions.dates import WEEK
from tillwise.functions.values import nan_to_null
from tillwise.operators.companions import companion_pairs
from tillwise.operators.history import CUSTOMER_KEY_COLUMNS, filter_by_customers
from tillwise.operators.joins import filter_new_rows
from tillwise.operators.ordering import keep_first
from tillwise.operators.recommend import build_personal_lists
from tillwise.session import materialize
from tillwise.sources.dated import DatePartitionedTable
from tillwise.sources.schemas import CUSTOMER_ATTRIBUTES, PURCHASES
from tillwise.sources.store import Table

# A date counts as a trading day if both it and its trailing week reach this fraction of typical sales volume.
_MIN_TRADING_DAY_RATIO = 0.1


def split_by_arrival(purchases: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split by arrival order at the first row dated on or after ``cutoff``. Late-arriving rows go in the second part."""
    (first_seq,) = purchases.filter(col("t_dat") >= cutoff).agg(F.min("seq")).first()
    is_new = lit(False) if first_seq is None else col("seq") >= first_seq
    return purchases.filter(~is_new), purchases.filter(is_new)


def make_delivery_label(delivery: DataFrame) -> str:
    """Build a label that is stable when the same purchases are redelivered and changes when more rows arrive."""
    first_seq, last_seq, n_rows = delivery.agg(
        F.min("seq"), F.max("seq"), count("*")
    ).first()
    return f"{n_rows}.rows.{first_seq}.to.{last_seq}"


def get_latest_week_start(purchases: DataFrame) -> date:
    """Return the start of the week ending on the last trading day, ignoring an isolated row with a mistyped date."""
    units_by_day = dict(purchases.groupBy("t_dat").count().collect())
    min_units = _MIN_TRADING_DAY_RATIO * median(units_by_day.values() or [0])

    def is_trading_day(day: date) -> bool:
        weekly_units = sum(
            units
            for sale_day, units in units_by_day.items()
            if 0 <= (day - sale_day).days < WEEK.days
        )
        return (
            units_by_day[day] >= max(min_units, 2)
            and weekly_units >= WEEK.days * min_units
        )

    last_day = next(filter(is_trading_day, sorted(units_by_day, reverse=True)), None)
    return last_day - timedelta(days=6) if last_day else LAST_WEEK_START


class PurchaseStore(DatePartitionedTable):
    """Purchases partitioned by date, each stored once and tagged with its ``delivery`` label."""

    def add(self, purchases: DataFrame, delivery_label: str) -> None:
        """Append rows with a new ``seq``, tagged with the delivery label. Late rows go to their own date partition."""
        rows = purchases.select(PURCHASES.names)
        if self.table.exists():
            rows = materialize(filter_new_rows(rows, self.table.read(), ["seq"]))
        self.append(rows.withColumn("delivery", lit(delivery_label)))

    def daily_counts(self, delivery_label: str) -> DataFrame:
        """Return the row count, the number of rows added by the delivery and the ``seq`` range for each stored day."""
        return (
            self.read()
            .groupBy("t_dat")
            .agg(
                count("*").alias("n_rows"),
                count_if(col("delivery") == delivery_label).alias("n_added"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
            )
        )


class CustomerStore:
    """Current customer records, maintained from updates that may be out of order or duplicated.

    Each row records the update that produced it, and a deleted customer is kept as a tombstone. A stale update that
    arrives later therefore can neither overwrite a record nor restore a deleted one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def register(self, customers: DataFrame) -> None:
        """Upsert customer records, replacing earlier registrations but preserving any state set by an update."""
        rows = nan_to_null(customers).select(
            "customer_id",
            *CUSTOMER_ATTRIBUTES.names,
            lit(None).cast("timestamp").alias("changed_at"),
            lit(None).cast("long").alias("update_id"),
            lit(False).alias("is_deleted"),
            lit(True).alias("registered"),
        )
        if self.table.exists():
            stored = self.table.read()
            updated = stored.filter(col("update_id").isNotNull()).join(
                rows, "customer_id", "left_semi"
            )
            updated = updated.withColumn("registered", lit(True))
            rows = rows.join(updated, "customer_id", "left_anti").unionByName(updated)
            rows = rows.subtract(stored.select(rows.columns))
        self.table.upsert(rows, ["customer_id"])

    def apply(self, updates: DataFrame) -> None:
        """Upsert each customer's latest update if newer than the stored row, breaking ties by highest ``update_id``."""
        stored = self.table.read()
        version = struct("changed_at", "update_id")
        latest_updates = keep_first(
            nan_to_null(updates),
            ["customer_id"],
            [desc("changed_at"), desc("update_id")],
        )
        stored_versions = stored.select(
            "customer_id", "registered", version.alias("stored")
        )
        joined = latest_updates.join(stored_versions, "customer_id", "left")
        newer_updates = joined.filter(
            col("stored.update_id").isNull() | (version > col("stored"))
        )
        self.table.upsert(
            newer_updates.na.fill(False, ["registered"]).select(stored.columns),
            ["customer_id"],
        )

    def removed(self) -> DataFrame:
        """Return the ids of customers whose latest update is a deletion."""
        return self.table.read().filter("is_deleted").select("customer_id")

    def read(self) -> DataFrame:
        """Return non-deleted customers with their ``outcome`` and last applied ``update_id``."""
        outcome = (
            when(col("update_id").isNull(), "kept")
            .when(col("registered"), "updated")
            .otherwise("inserted")
        )
        remaining = self.table.read().filter(~col("is_deleted"))
        return remaining.select(
            "customer_id",
            *CUSTOMER_ATTRIBUTES.names,
            outcome.alias("outcome"),
            "update_id",
        )


def update_companions(
    table: Table, purchases: DataFrame, delivery: DataFrame, label: str
) -> None:
    """Incrementally update the stored companions from ``purchases``, which must include the delivery.

    Scores can change only for articles ever bought by a customer in the delivery, so only those are recomputed.
    """
    if table.has(label):
        return
    affected_articles = (
        filter_by_customers(purchases, delivery).select("article_id").distinct()
    )
    table.upsert(
        companion_pairs(purchases, only=affected_articles), ["article_id"], label
    )


def diff_companions(table: Table, label: str) -> DataFrame:
    """Join the stored companions to the version before the labelled update and add the ``outcome``."""
    previous = table.read(before=label).toDF(
        "article_id", "old_companion_id", "old_score"
    )
    return _with_outcome(
        table.read().join(previous, "article_id", "left"),
        "companion_id",
        "old_companion_id",
    )


def update_personal_lists(
    table: Table,
    purchases: DataFrame,
    delivery: DataFrame,
    pairs: DataFrame,
    label: str,
    k: int = LIST_LENGTH,
) -> None:
    """Rebuild the stored lists of the delivery's customers from ``purchases``, which must include the delivery."""
    lists = build_personal_lists(filter_by_customers(purchases, delivery), pairs, k)
    table.upsert(
        lists.select(*CUSTOMER_KEY_COLUMNS, "article_ids"), CUSTOMER_KEY_COLUMNS, label
    )


def diff_personal_lists(table: Table, label: str) -> DataFrame:
    """Return the stored lists, each with the ``outcome`` of the labelled update."""
    previous = table.read(before=label).withColumnRenamed("article_ids", "old_ids")
    return _with_outcome(
        table.read().join(previous, list(CUSTOMER_KEY_COLUMNS), "left"),
        "article_ids",
        "old_ids",
    ).drop("old_ids")


def _with_outcome(df: DataFrame, new_col: str, old_col: str) -> DataFrame:
    outcome = (
        when(col(old_col).isNull(), "inserted")
        .when(col(old_col) != col(new_col), "changed")
        .otherwise("kept")
    )
    return df.withColumn("outcome", outcome)
