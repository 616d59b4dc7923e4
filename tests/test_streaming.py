"""Tests that streaming results match batch results regardless of arrival order, failures and restarts."""

import random
from datetime import date

import pytest

from tests.comparing import assert_matches_sql, get_reference_sql
from tests.faults import stopping_at
from tests.shop import (
    LAST_DAY,
    bought,
    customer,
    make_df,
    edge_case_tables,
    collect_sorted_rows,
    write_file,
)
from tillwise.operators.companions import companion_pairs
from tillwise.sources.outputs import save_pairs
from tillwise.sources.tables import read_table
from tillwise.streaming import alerts, jobs, jobs_sql, views
from tillwise.streaming.running import read_stream


def write_incremental_batches(data_dir, table_name, n_batches=3):
    """Split an edge-case table into randomly ordered batches and write one part file per iteration."""
    rows = edge_case_tables()[table_name]
    random.Random(4).shuffle(rows)
    for batch_id in range(n_batches):
        write_file(
            data_dir / f"{table_name}.parquet" / f"part-{batch_id}.parquet",
            table_name,
            rows[batch_id::n_batches],
        )
        yield batch_id


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_feed_intake, "purchase_feed"),
        (jobs.stream_daily_sales, "purchases"),
        (jobs.stream_best_sellers, "purchases"),
        (jobs.stream_history_lists, "purchases"),
        (jobs.stream_shopping_spells, "purchases"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(spark, tmp_path, job, table):
    source_dir = str(tmp_path / "in")
    work_dir = str(tmp_path / "work")
    for batch_id in write_incremental_batches(tmp_path / "in", table):
        if batch_id == 1:
            with stopping_at("/result/"):
                job(spark, source_dir, work_dir)
        else:
            job(spark, source_dir, work_dir)
    assert_matches_sql(
        job(spark, source_dir, work_dir), get_reference_sql(job), source_dir
    )


@pytest.mark.parametrize(
    "view",
    [
        views.DailySales,
        views.RollingBestSellers,
        views.RepurchaseLists,
        views.ShoppingSessions,
    ],
)
def test_replaying_committed_batch_is_idempotent(spark, odd_shop, tmp_path, view):
    view_instance = view(spark, str(tmp_path))
    batch_df = read_table(spark, odd_shop, "purchases")
    view_instance.absorb(batch_df, "batch-0")
    expected = collect_sorted_rows(view_instance.result.read())
    view_instance.absorb(batch_df, "batch-0")
    assert collect_sorted_rows(view_instance.result.read()) == expected


def test_offers_and_alerts_are_appended_exactly_once(spark, odd_shop, tmp_path):
    purchases_df = read_table(spark, odd_shop, "purchases")
    offers = views.CompanionOffers(
        spark, f"{tmp_path}/offers", companion_pairs(purchases_df).checkpoint()
    )
    limits = alerts.price_limits(purchases_df)
    for batch_id in write_incremental_batches(tmp_path / "in", "purchases"):
        if batch_id:
            stream = read_stream(
                spark, f"{tmp_path}/in", "purchases", files_per_batch=1
            )
            offers.catch_up(stream)
            alerts.append_alerts(
                alerts.price_alerts(stream, limits), f"{tmp_path}/alerts"
            ).awaitTermination()
    assert len(offers.result.commits()) == 3
    assert_matches_sql(offers.result.read(), jobs_sql.STREAM_COMPANION_OFFERS, odd_shop)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/alerts/result"),
        jobs_sql.STREAM_PRICE_ALERTS,
        odd_shop,
    )


def test_read_stream_requires_parquet_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, str(tmp_path), "purchases")
    (tmp_path / "purchases.csv").touch()
    with pytest.raises(ValueError, match="Only Parquet"):
        read_stream(spark, str(tmp_path), "purchases")


@pytest.mark.parametrize(
    "job",
    [jobs.stream_best_sellers, jobs.stream_companion_offers, jobs.stream_price_alerts],
)
def test_stream_can_start_with_empty_source(spark, tmp_path, job):
    source_dir = tmp_path / "in"
    (source_dir / "purchases.parquet").mkdir(parents=True)
    assert job(spark, str(source_dir), f"{tmp_path}/work").isEmpty()
    next(write_incremental_batches(source_dir, "purchases"))
    assert_matches_sql(
        job(spark, str(source_dir), f"{tmp_path}/work"),
        get_reference_sql(job),
        str(source_dir),
    )


def apply_daily_batches(spark, view, *batches):
    for batch_id, days in enumerate(batches):
        view.absorb(
            make_df(
                spark, bought((date(2020, 1, day), 1, day) for day in days), "purchases"
            ),
            f"batch-{batch_id}",
        )
    return collect_sorted_rows(view.read())


def test_late_event_merges_two_sessions(spark, tmp_path):
    sessions = apply_daily_batches(
        spark, views.ShoppingSessions(spark, str(tmp_path)), [1, 13, 20], [7], [2]
    )
    assert [(start.day, end.day, units) for _, start, end, units in sessions] == [
        (1, 13, 4),
        (20, 20, 1),
    ]


def test_event_time_gap_backfills_intermediate_windows(spark, tmp_path):
    windows = apply_daily_batches(
        spark, views.RollingBestSellers(spark, str(tmp_path)), [1], [], [20]
    )
    assert [(end.day, article) for end, _, article, _ in windows] == [
        *((day, 1) for day in range(1, 8)),
        (20, 20),
    ]


def test_companion_pairs_and_price_limits_are_fixed_on_first_run(
    spark, tmp_path, monkeypatch
):
    source_dir = str(tmp_path / "in")
    work_dir = str(tmp_path / "work")

    def write_batch(first_seq: int, purchases) -> None:
        rows = [
            (seq, LAST_DAY, customer(key), *fields, 1)
            for seq, (key, *fields) in enumerate(purchases, first_seq)
        ]
        write_file(
            tmp_path / "in" / "purchases.parquet" / f"{first_seq}.parquet",
            "purchases",
            rows,
        )

    write_batch(0, [(1, 10, 9.0), (1, 20, 11.0)])
    assert jobs.stream_companion_offers(spark, source_dir, work_dir).count() == 2
    assert jobs.stream_price_alerts(spark, source_dir, work_dir).isEmpty()

    # If pairs and limits were recomputed, article 10 would pair with 30 and these prices would not be outliers.
    write_batch(100, [(2, 10, 1000.0), *[(2, 30, 1000.0)] * 9])
    monkeypatch.delattr(jobs, "SavedPairs")
    offers_df = jobs.stream_companion_offers(spark, source_dir, work_dir).select(
        "customer_id", "companion_id"
    )
    assert collect_sorted_rows(offers_df) == [
        (customer(1), 10),
        (customer(1), 20),
        (customer(2), 20),
    ]
    flagged_df = jobs.stream_price_alerts(spark, source_dir, work_dir).select(
        "seq", "reason"
    )
    assert collect_sorted_rows(flagged_df) == [
        (seq, "outlier") for seq in range(100, 110)
    ]

    save_pairs(
        make_df(spark, [(30, 77, 1)], "article_id long, companion_id long, score long"),
        f"{tmp_path}/pairs",
    )
    custom_offers_df = jobs.stream_companion_offers(
        spark, source_dir, f"{tmp_path}/other", pairs_path=f"{tmp_path}/pairs"
    )
    assert collect_sorted_rows(custom_offers_df) == [(customer(2), LAST_DAY, 77)]


@pytest.mark.parametrize(
    "kind", [views.RollingBestSellers, views.RepurchaseLists, views.ShoppingSessions]
)
def test_single_row_batch_reads_only_affected_state_partitions(spark, tmp_path, kind):
    history = bought((date(2020, 1 + key % 12, 10), key, 1) for key in range(40))
    single_row = [(99, *history[5][1:])]

    def apply_batch(name: str, rows, label: str) -> set:
        kind(spark, f"{tmp_path}/{name}").absorb(
            make_df(spark, rows, "purchases"), label
        )
        return set(tmp_path.glob(f"{name}/*/commit=*/*=*/*.parquet"))

    affected_partitions = {
        path.parent.name for path in apply_batch("probe", single_row, "batch-0")
    }
    unaffected_files = {
        path: path.read_bytes()
        for path in apply_batch("view", history, "batch-0")
        if path.parent.name not in affected_partitions
    }
    assert len(affected_partitions) == 1 and len(unaffected_files) >= 3
    for path in unaffected_files:
        path.write_bytes(b"deliberately corrupted for the test")
    apply_batch("view", single_row, "batch-1")
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    apply_batch("probe", history, "batch-1")
    assert collect_sorted_rows(
        kind(spark, f"{tmp_path}/view").read()
    ) == collect_sorted_rows(kind(spark, f"{tmp_path}/probe").read())
