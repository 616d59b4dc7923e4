from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql, get_reference_sql
from tests.faults import stopping_at
from tests.shop import make_df, collect_sorted_rows
from tillwise.defaults import LAST_WEEK_START
from tillwise.functions.values import nan_to_null
from tillwise.jobs import JOBS
from tillwise.operators.deliveries import CustomerStore, PurchaseStore, split_by_arrival
from tillwise.sources.tables import read_table


def test_interrupted_repeated_and_overlapping_deliveries_store_each_purchase_once(
    spark, odd_shop, tmp_path
):
    purchases_df = nan_to_null(read_table(spark, odd_shop, "purchases"))
    old_df, new_df = split_by_arrival(purchases_df, LAST_WEEK_START)
    store = PurchaseStore(spark, str(tmp_path))
    store.add(old_df, "old")
    with stopping_at("append"):
        store.add(new_df, "new")
    assert store.read().count() == old_df.count()
    store.add(new_df, "new")
    store.add(purchases_df, "again")

    assert collect_sorted_rows(
        store.read().select(purchases_df.columns)
    ) == collect_sorted_rows(purchases_df)
    added_counts_df = (
        store.daily_counts("new").filter("n_added > 0").select("t_dat", "n_added")
    )
    assert collect_sorted_rows(added_counts_df) == collect_sorted_rows(
        new_df.groupBy("t_dat").count()
    )


def test_date_range_read_prunes_month_partitions(spark, odd_shop, tmp_path):
    purchases_df = read_table(spark, odd_shop, "purchases")
    store = PurchaseStore(spark, str(tmp_path))
    store.add(purchases_df, "all")
    for out_of_range_file in tmp_path.glob("*/month=2020-09-01/*.parquet"):
        out_of_range_file.write_bytes(b"deliberately unreadable")
    date_range = date(2020, 7, 20), date(2020, 8, 5)
    expected_df = purchases_df.filter(col("t_dat").between(*date_range)).select("seq")
    assert collect_sorted_rows(
        store.read(*date_range).select("seq")
    ) == collect_sorted_rows(expected_df)


def test_late_update_does_not_overwrite_newer_rows_or_undo_deletes(spark, tmp_path):
    def make_updates_df(*changes):
        rows = [
            (
                update_id,
                customer_id,
                datetime(2020, 10, day, tzinfo=timezone.utc),
                age is None,
                None,
                None,
                None,
                None,
                age,
                None,
            )
            for update_id, customer_id, day, age in changes
        ]
        return make_df(spark, rows, "customer_updates")

    customers_df = make_df(
        spark,
        [
            (customer_id, 1, 1, "ACTIVE", "NONE", 20, "ZZ-1", 0)
            for customer_id in "abcd"
        ],
        "customers",
    )
    store = CustomerStore(spark, str(tmp_path))
    store.register(customers_df)
    store.apply(
        make_updates_df(
            (1, "a", 5, 31), (2, "b", 5, None), (3, "c", 5, None), (4, "e", 5, 50)
        )
    )
    store.apply(
        make_updates_df(
            (5, "a", 4, 99), (6, "b", 4, 99), (7, "c", 6, 33), (8, "e", 5, 51)
        )
    )
    store.register(customers_df)
    assert collect_sorted_rows(
        store.read().select("customer_id", "fn", "age", "outcome", "update_id")
    ) == [
        ("a", None, 31, "updated", 1),
        ("c", None, 33, "updated", 7),
        ("d", 1, 20, "kept", None),
        ("e", None, 51, "inserted", 8),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "load_delivery",
        "upsert_customers",
        "refresh_companions",
        "refresh_personal_lists",
    ],
)
def test_refresh_is_resumable_and_idempotent(spark, odd_shop, tmp_path, name):
    job = JOBS[name]
    with stopping_at("commit=00000002"):
        job(spark, odd_shop, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            job(spark, odd_shop, str(tmp_path)), get_reference_sql(job), odd_shop
        )
