import pytest

from tests.faults import stopping_at
from tests.shop import make_df, collect_sorted_rows
from tillwise.sources import store
from tillwise.sources.store import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "key int, value string")


def test_interrupted_write_preserves_previous_version(table, rows):
    with stopping_at("table"):
        table.replace(rows((0, "lost")))
    assert not table.exists()
    table.replace(rows((1, "a")))
    with stopping_at("table"):
        table.replace(rows((2, "lost")), "second")
    assert collect_sorted_rows(table.read()) == [(1, "a")] and not table.has("second")
    table.replace(rows((2, "b")), "second")
    assert collect_sorted_rows(table.read()) == [(2, "b")]
    assert collect_sorted_rows(table.read(before="second")) == [(1, "a")]


def test_labelled_write_is_idempotent(table, rows):
    for label in ("monday", "tuesday", "monday"):
        table.append(rows((1, label)), label)
    assert collect_sorted_rows(table.read()) == [(1, "monday"), (1, "tuesday")]


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.upsert(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")), ["key"])
    table.upsert(rows((1, "e"), (3, "f")), ["key"])
    table.upsert(rows(), ["key"])
    table.upsert(rows((None, "g"), (3, "h"), (3, "i")), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (None, "g"),
        (1, "e"),
        (2, "c"),
        (3, "h"),
        (3, "i"),
    ]


def test_upserts_are_compacted_without_rewriting_base_commit(table, rows, monkeypatch):
    monkeypatch.setattr(store, "MERGE_FACTOR", 2)
    for step, key in enumerate([9, None, 1, 2, None, 1]):
        table.upsert(rows((key, str(step))), ["key"], f"step-{step}")
    table.upsert(rows((2, "replayed")), ["key"], "step-3")
    assert collect_sorted_rows(table.read()) == [
        (None, "4"),
        (1, "5"),
        (2, "3"),
        (9, "0"),
    ]
    assert collect_sorted_rows(table.read(before="step-4")) == [
        (None, "1"),
        (1, "2"),
        (2, "3"),
        (9, "0"),
    ]
    assert [(commit.number, commit.tier) for commit in table.commits()] == [
        (1, 0),
        (5, 2),
        (6, 0),
    ]
    assert len(table.superseded()) == 3


def test_appends_are_compacted_in_tiers_and_survive_interrupted_compaction(
    table, rows, monkeypatch
):
    monkeypatch.setattr(store, "MERGE_FACTOR", 3)
    for step in range(13):
        if step == 8:
            with stopping_at("table"):
                table.append(rows((step, "lost")))
        table.append(rows((step, "kept")))
    assert collect_sorted_rows(table.read()) == [(step, "kept") for step in range(13)]
    assert [(commit.number, commit.tier) for commit in table.commits()] == [
        (9, 2),
        (12, 1),
        (13, 0),
    ]


def test_rejects_invalid_operations(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")
    table.append(rows((1, "a")))
    with pytest.raises(ValueError, match="grows by append"):
        table.upsert(rows((1, "b")), ["key"])
