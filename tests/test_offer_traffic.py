"""Offers are shuffled without their customer ids, which are then restored exactly. All test ids are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.shop import LAST_DAY, customer, make_df, collect_sorted_rows
from tests.traffic import measure_shuffle_bytes
from tillwise.streaming.views import CompanionOffers


def test_customer_id_is_not_shuffled_or_stored_per_offer(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n = 50_000
    batch = spark.range(0, n, 1, 2).selectExpr(
        "sha2(string(id % 2000), 256) AS customer_id",
        "date_from_unix_date(int(id div 2000)) AS t_dat",
        "pmod(xxhash64(id), 100) AS article_id",
    )
    view = CompanionOffers(
        spark,
        str(tmp_path),
        spark.range(100).selectExpr("id article_id", "id + 1 companion_id"),
    )
    assert measure_shuffle_bytes(spark, lambda: view.absorb(batch, "batch-0")) < 70 * n
    assert (
        sum(part_file.stat().st_size for part_file in tmp_path.rglob("*.parquet"))
        < 10 * n
    )
    assert view.read().count() == n


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_distinct_customer_ids_keep_separate_offers(
    spark, tmp_path, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda column: F.hash(column) % 2)
    customer_ids = [None, *(customer(1, prefix) for prefix in "abcd")]
    batch = make_df(
        spark,
        [(customer_id, LAST_DAY, 1) for customer_id in customer_ids * 2],
        "customer_id string, t_dat date, article_id long",
    )
    view = CompanionOffers(
        spark,
        str(tmp_path),
        make_df(spark, [(1, 2)], "article_id long, companion_id long"),
    )
    view.absorb(batch, "batch-0")
    assert collect_sorted_rows(view.read()) == [
        (customer_id, LAST_DAY, 2) for customer_id in customer_ids
    ]
