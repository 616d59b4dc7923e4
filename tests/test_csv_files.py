"""Tests for reading and writing CSV. All files, including the malformed ones, are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.shop import customer, make_df, collect_sorted_rows
from tillwise.functions.values import nan_to_null
from tillwise.plans.recommendations import popular_articles
from tillwise.sources import tables
from tillwise.sources.csv_files import write_csv
from tillwise.sources.outputs import read_submission, write_submission
from tillwise.sources.tables import read_table

HEADER = "t_dat,customer_id,article_id,price,sales_channel_id\n"


@pytest.mark.parametrize(
    "name", ["purchases", "customers", "articles", "audience", "customer_updates"]
)
def test_csv_round_trip(spark, settings, odd_shop, tmp_path, name):
    settings({tables.MULTI_LINE_SETTING.format("articles"): "true"})
    source_df = read_table(spark, odd_shop, name)
    write_csv(source_df, f"{tmp_path}/{name}.csv")
    reloaded_df = read_table(spark, str(tmp_path), name)
    assert reloaded_df.dtypes == source_df.dtypes
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
        nan_to_null(source_df).replace("", None)
    )


def test_rows_are_numbered_in_file_order_across_files_and_splits(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    (tmp_path / "purchases.csv").mkdir()
    for part, articles in enumerate(
        [range(5), range(5, 400), range(400, 400), range(400, 520)]
    ):
        lines = "".join(
            f"2020-09-01,{customer(1)},{article:010d},1.5,2\n" for article in articles
        )
        (tmp_path / "purchases.csv" / f"part-{part}.csv").write_text(HEADER + lines)
    actual_df = read_table(spark, str(tmp_path), "purchases").select(
        "seq", "article_id"
    )
    assert collect_sorted_rows(actual_df) == [(i, i) for i in range(520)]


def test_headers_match_in_any_case_and_order_and_extra_columns_are_ignored(
    spark, tmp_path
):
    (tmp_path / "customers.csv").write_text(
        "age,customer_id,FN,Active,club_member_status,fashion_news_frequency,postal_code,note\n"
        '3.1e1,c1,1.0,NA,,None,"x, ""y"", z\\",hello\n'
    )
    expected = ("c1", 1, None, None, "None", 31, 'x, "y", z\\', 0)
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "customers")) == [
        expected
    ]


@pytest.mark.parametrize(
    "line, message",
    [
        ("2020-02-30,c,1,1,1", "Unreadable t_dat: 2020-02-30"),
        ("2020-9-1,c,1,1,1", "Unreadable t_dat: 2020-9-1"),
        (",c,1,1,1", "Unreadable t_dat: null"),
        ("2020-09-01,c,sock,1,1", "Unreadable article_id: sock"),
        ("2020-09-01,c,1,free,1", "Unreadable price: free"),
        ("2020-09-01,c,1", "MALFORMED"),
        ("2020-09-01,c,1,1,1,1", "MALFORMED"),
    ],
)
def test_malformed_row_raises_even_if_invalid_column_is_not_selected(
    spark, tmp_path, line, message
):
    (tmp_path / "purchases.csv").write_text(f"{HEADER}{line}\n")
    with pytest.raises((PySparkException, Py4JJavaError), match=message):
        read_table(spark, str(tmp_path), "purchases").select("customer_id").collect()


def test_error_names_missing_column_or_table(spark, tmp_path):
    (tmp_path / "audience.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="customer_id"):
        read_table(spark, str(tmp_path), "audience")
    with pytest.raises(FileNotFoundError, match="articles.csv"):
        read_table(spark, str(tmp_path), "articles")


def test_submission_is_ordered_across_files_and_replaces_previous_version(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (1000 - 7 * i, customer(i), "" if i % 9 else "0000000001 0000000002")
        for i in range(60)
    ]
    predictions_df = make_df(
        spark, rows, "seq long, customer_id string, prediction string"
    )
    write_submission(
        predictions_df.withColumn("prediction", lit("stale")), str(tmp_path)
    )
    submission_dir = write_submission(predictions_df, str(tmp_path))

    parts = [
        part.read_text().splitlines()
        for part in sorted((tmp_path / submission_dir).glob("*.csv"))
    ]
    assert len(parts) > 1 and {part[0] for part in parts} == {"customer_id,prediction"}
    assert [line for part in parts for line in part[1:]] == [
        f"{row[1]},{row[2]}" for row in sorted(rows)
    ]
    assert [
        row[1:] for row in collect_sorted_rows(read_submission(spark, str(tmp_path)))
    ] == [row[1:] for row in sorted(rows)]


def test_csv_at_custom_path_is_parsed_once_per_version(
    spark, settings, monkeypatch, tmp_path, capsys
):
    sales_path = tmp_path / "All sales.CSV"
    sales_path.write_text(f"{HEADER}2020-09-01,c,1,1,1\n2020-09-20,c,2,1,1\n")
    settings({tables.PATH_SETTING.format("purchases"): str(sales_path)})
    assert read_table(spark, "nowhere", "purchases").count() == 2

    with monkeypatch.context() as patch:
        patch.delattr(tables, "read_csv_table")
        popular_df = popular_articles(spark, "nowhere")
        popular_df.explain("formatted")
        assert [row.article_id for row in popular_df.collect()] == [2]
    assert "GreaterThanOrEqual(t_dat,2020-09-16)" in capsys.readouterr().out

    sales_path.write_text(HEADER)
    assert read_table(spark, "nowhere", "purchases").count() == 0
