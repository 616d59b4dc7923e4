"""Incrementally update stored tables and report what a delivery changed.

The latest delivery is every row, in arrival order, starting at the first purchase dated on or after ``since``. If a
job's table does not exist yet, it is first initialized from the preceding rows.
"""

import warnings
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import LAST_WEEK_START
from tillwise.operators import deliveries, erasure
from tillwise.operators.companions import companion_pairs
from tillwise.operators.recommend import build_personal_lists
from tillwise.session import resolve_work_dir
from tillwise.sources.store import Table
from tillwise.sources.tables import read_table


def _ensure_companions_table(prior_purchases: DataFrame, output_dir: str) -> Table:
    table = Table(prior_purchases.sparkSession, f"{output_dir}/current_companions")
    if not table.exists():
        table.replace(companion_pairs(prior_purchases))
    return table


def load_delivery(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: date = LAST_WEEK_START,
) -> DataFrame:
    """Idempotently append the latest delivery to the date-partitioned purchases, and count the rows added per day."""
    prior_purchases, delivery = deliveries.split_by_arrival(
        read_table(spark, data_dir, "purchases"), since
    )
    store = deliveries.PurchaseStore(
        spark, f"{resolve_work_dir(spark, work_dir)}/purchases_by_day"
    )
    if not store.table.exists():
        store.add(prior_purchases, "initial")
    label = deliveries.make_delivery_label(delivery)
    store.add(delivery, label)
    return store.daily_counts(label)


def upsert_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored customers, tolerating late and duplicate change events."""
    store = deliveries.CustomerStore(
        spark, f"{resolve_work_dir(spark, work_dir)}/current_customers"
    )
    store.register(read_table(spark, data_dir, "customers"))
    store.apply(read_table(spark, data_dir, "customer_updates"))
    return store.read()


def refresh_companions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: date = LAST_WEEK_START,
) -> DataFrame:
    """Update the stored companions with the latest delivery, and report which were inserted, changed or kept."""
    purchases = read_table(spark, data_dir, "purchases")
    prior_purchases, delivery = deliveries.split_by_arrival(purchases, since)
    companions_table = _ensure_companions_table(
        prior_purchases, resolve_work_dir(spark, work_dir)
    )
    label = deliveries.make_delivery_label(delivery)
    deliveries.update_companions(companions_table, purchases, delivery, label)
    return deliveries.diff_companions(companions_table, label)


def refresh_personal_lists(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: date = LAST_WEEK_START,
) -> DataFrame:
    """Update the stored lists of the customers in the latest delivery, reusing the stored companions."""
    output_dir = resolve_work_dir(spark, work_dir)
    purchases = read_table(spark, data_dir, "purchases")
    prior_purchases, delivery = deliveries.split_by_arrival(purchases, since)

    def load_or_mine_pairs(df: DataFrame) -> DataFrame:
        return _ensure_companions_table(df, output_dir).read()

    lists_table = Table(spark, f"{output_dir}/current_lists")
    if not lists_table.exists():
        lists_table.replace(
            build_personal_lists(prior_purchases, load_or_mine_pairs).drop("n_history")
        )
    label = deliveries.make_delivery_label(delivery)
    deliveries.update_personal_lists(
        lists_table, purchases, delivery, load_or_mine_pairs(prior_purchases), label
    )
    return deliveries.diff_personal_lists(lists_table, label)


def erase_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Erase deleted customers from the stored purchases, customers and audience, and update the saved companions.

    The tables are stored under ``personal_data``; the input is not modified. Pre-erasure versions written by this run
    are deleted. Versions from previous runs, such as the output of an earlier erasure, are listed in a warning and
    must be expired separately.
    """
    with erasure.PersonalData(
        spark, f"{resolve_work_dir(spark, work_dir)}/personal_data"
    ) as personal_data:
        personal_data.store(
            {
                name: read_table(spark, data_dir, name)
                for name in erasure.PERSONAL_TABLES
            }
        )
        report = personal_data.erase(
            erasure.get_deleted_customer_ids(
                read_table(spark, data_dir, "customer_updates")
            )
        )
    if stale_versions := personal_data.leftovers():
        warnings.warn(
            f"Expire these older versions, which may hold erased customers: {stale_versions}",
            stacklevel=2,
        )
    return report
