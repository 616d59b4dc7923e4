"""Tests for erasing customers from stored tables, using synthetic data."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests.faults import stopping_at
from tests.shop import LAST_DAY, customer, read_rows, collect_sorted_rows, write_tables
from tillwise.plans.maintenance import erase_customers

# TWIN's customer key collides with GONE's. BACK is deleted and restored at the same timestamp.
GONE = customer(1)
TWIN = customer(1, "b")
BACK = customer(2)
PURCHASE_LINES = [
    (GONE, 10),
    (GONE, 20),
    (GONE, 20),
    (GONE, 40),
    (TWIN, 50),
    (BACK, 10),
    (BACK, 30),
]
EXPECTED_REPORT = [
    (10, 1, 1, 30, 1, True),
    (20, 2, 0, None, None, True),
    (30, 0, 1, 10, 1, False),
    (40, 1, 0, None, None, True),
    (50, 0, 1, None, None, True),
]


def write_shop(data_dir, *extra_deleted_ids: str) -> str:
    timestamp = datetime(2020, 9, 23, tzinfo=timezone.utc)
    null_attributes = (None,) * 6
    changes = [
        (GONE, True),
        (BACK, True),
        (BACK, False),
        *((customer_id, True) for customer_id in extra_deleted_ids),
    ]
    return write_tables(
        data_dir,
        purchases=[
            (seq, LAST_DAY, customer_id, article_id, 1.0, 1)
            for seq, (customer_id, article_id) in enumerate(PURCHASE_LINES)
        ],
        customers=[
            (customer_id, *null_attributes, seq)
            for seq, customer_id in enumerate([GONE, TWIN, BACK])
        ],
        audience=list(enumerate([GONE, BACK, GONE])),
        customer_updates=[
            (update_id, customer_id, timestamp, is_deleted, *null_attributes)
            for update_id, (customer_id, is_deleted) in enumerate(changes)
        ]
        * 2,
    )


def read_all_customer_ids(data_dir) -> set[str]:
    tables = [pq.ParquetFile(path).read() for path in data_dir.rglob("part-*.parquet")]
    return {
        row["customer_id"]
        for table in tables
        if "customer_id" in table.schema.names
        for row in table.to_pylist()
    }


def test_erases_deleted_customer_from_all_output_files(spark, tmp_path):
    input_dir = write_shop(tmp_path / "in")
    for _ in range(2):
        assert (
            collect_sorted_rows(erase_customers(spark, input_dir, f"{tmp_path}/out"))
            == EXPECTED_REPORT
        )
        assert read_all_customer_ids(tmp_path / "out") == {TWIN, BACK}
    assert len(read_rows(input_dir, "purchases")) == len(PURCHASE_LINES)


@pytest.mark.parametrize(
    "table, write", [("audience", 1), ("customers", 2), ("companions", 2)]
)
def test_interrupted_erasure_resumes(spark, tmp_path, table, write):
    input_dir = write_shop(tmp_path / "in")
    with stopping_at(f"{table}/commit={write:08d}"):
        erase_customers(spark, input_dir, f"{tmp_path}/out")
    assert (
        collect_sorted_rows(erase_customers(spark, input_dir, f"{tmp_path}/out"))
        == EXPECTED_REPORT
    )
    assert read_all_customer_ids(tmp_path / "out") == {TWIN, BACK}


def test_versions_from_earlier_run_are_retained_with_warning(spark, tmp_path):
    erase_customers(spark, write_shop(tmp_path / "in"), f"{tmp_path}/out")
    with pytest.warns(UserWarning, match="purchases/commit=00000002"):
        report_df = erase_customers(
            spark, write_shop(tmp_path / "later", TWIN), f"{tmp_path}/out"
        )
    assert collect_sorted_rows(report_df) == [
        (10, 0, 1, 30, 1, False),
        (30, 0, 1, 10, 1, False),
        (50, 1, 0, None, None, False),
    ]
    assert TWIN in read_all_customer_ids(tmp_path / "out")
