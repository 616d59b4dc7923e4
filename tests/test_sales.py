"""Tests for price history, the sales table, delivery screening and column studies, with hand-computed results."""

from datetime import date

import pytest

from tests.comparing import assert_same_rows
from tests.faults import stopping_at
from tests.shop import (
    LAST_DAY,
    NAN,
    customer,
    make_df,
    collect_sorted_rows,
    write_file,
    write_tables,
)
from tillwise.cli import main
from tillwise.operators.prices import compute_weekly_prices
from tillwise.plans.ingestion import screen_deliveries
from tillwise.plans.preparation import build_sales_table
from tillwise.plans.study import study_chosen_columns
from tillwise.sources.dated import DatePartitionedTable
from tillwise.sources.schemas import ARTICLES
from tillwise.sources.store import Table
from tillwise.sources.tables import PATH_SETTING

ANN = customer(1)
BO = customer(2)
CY = customer(3)
CUSTOMERS = [
    (ANN, NAN, 1.0, None, "None", NAN, None, 0),
    (BO, 1.0, 1.0, "ACTIVE", "Monthly", 20.0, None, 1),
    (CY, None, None, "ACTIVE", None, 31.0, None, 2),
]


def article(article_id: int, description: str | None = "x") -> tuple:
    attributes = (
        "x" if field.dataType.typeName() == "string" else 1 for field in ARTICLES[1:-2]
    )
    return article_id, *attributes, description, article_id


def test_weekly_prices_are_compared_with_running_max_and_previous_week(spark):
    sales = [
        (2, 10.0),
        (8, 30.0),
        (9, 40.0),
        (16, 0.0),
        (17, NAN),
        (18, None),
        (23, 10.0),
        (24, 10.0),
        (29, 99.0),
    ]
    rows = [
        (seq, date(2020, 9, day), ANN, 7, price, 1)
        for seq, (day, price) in enumerate(sales)
    ]
    assert collect_sorted_rows(
        compute_weekly_prices(make_df(spark, rows, "purchases"))
    ) == [
        (7, date(2020, 9, 2), 2, 20.0, 20.0, 1.0, None, 0),
        (7, date(2020, 9, 9), 1, 40.0, 40.0, 1.0, 20.0, 2),
        (7, date(2020, 9, 23), 3, 10.0, 40.0, 0.25, None, 0),
    ]


def test_sales_table_keeps_unmatched_purchases_and_is_replaced_atomically(
    spark, tmp_path
):
    rows = [
        (0, date(2020, 8, 31), ANN, 7, 1.0, 1),
        (1, LAST_DAY, customer(1, "b"), 8, NAN, None),
    ]
    dimensions = {"customers": CUSTOMERS, "articles": [article(7), article(8, None)]}
    expected = [
        (
            *rows[0][:4],
            1,
            1.0,
            0.0,
            True,
            0.0,
            1.0,
            "NONE",
            "NONE",
            25.5,
            True,
            1,
            *["x"] * 6,
        ),
        (*rows[1][:4], None, None, None, False, *[None] * 5, False, *[None] * 7),
    ]
    output_dir = f"{tmp_path}/out"
    sales = DatePartitionedTable(spark, f"{tmp_path}/out/sales")
    assert (
        collect_sorted_rows(
            build_sales_table(
                spark,
                write_tables(tmp_path / "a", purchases=rows, **dimensions),
                output_dir,
            )
        )
        == expected
    )
    assert collect_sorted_rows(sales.read(first_day=date(2020, 9, 1))) == expected[1:]

    updated_dir = write_tables(tmp_path / "b", purchases=rows[:1], **dimensions)
    with stopping_at("sales/commit"):
        build_sales_table(spark, updated_dir, output_dir)
    assert collect_sorted_rows(sales.read()) == expected
    assert (
        collect_sorted_rows(build_sales_table(spark, updated_dir, output_dir))
        == expected[:1]
    )


def test_screening_counts_per_file_and_deduplicates_flagged_records(spark, tmp_path):
    records = [
        (0, "usual", f"2020-09-29,{ANN.upper()},07,1,1"),
        (1, "usual", f"2020-09-22,{BO},07,3.5,1"),
        (2, "odd", f"2020-09-30,{customer(1, 'b')},09,400,1"),
        (3, "broken", "not a record"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        purchases=[
            (price, LAST_DAY, ANN, 7, float(price), 1) for price in (1, 2, 3, 4)
        ],
        customers=CUSTOMERS,
        articles=[article(7)],
        purchase_feed=records * 2,
    )
    assert collect_sorted_rows(screen_deliveries(spark, data_dir, str(tmp_path))) == [
        ("broken", 1, 1, 0, 0, 0, 0, None),
        ("odd", 1, 0, 1, 1, 1, 1, 1.0),
        ("usual", 2, 0, 0, 0, 0, 0, 0.25),
    ]
    flagged_df = (
        Table(spark, f"{tmp_path}/flagged_records")
        .read()
        .select("record_id", "file_name", "reasons")
    )
    assert collect_sorted_rows(flagged_df) == [
        (2, "odd", ["ahead", "unknown_article", "unknown_customer", "outlier"]),
        (3, "broken", ["rejected"]),
    ]


def test_study_reads_custom_table_paths_and_stores_outlier_rows(
    spark, settings, tmp_path
):
    settings({PATH_SETTING.format(name): "" for name in ("purchases", "customers")})
    lines = [f"2020-09-22,{ANN},7,{price},1" for price in (1, 2, 3, 4, 104, "")]
    header = "t_dat,customer_id,article_id,price,sales_channel_id"
    (tmp_path / "till export.txt").write_text("\n".join([header, *lines]))
    write_file(tmp_path / "members" / "all", "customers", CUSTOMERS)
    options = [
        "numeric=purchases.price",
        "categorical=customers.club_member_status",
        "percents=0,87.5,50.0",
    ]
    main(
        [
            "study",
            f"--output={tmp_path}/out",
            f"--table=purchases={tmp_path}/till export.txt",
            f"--table=customers={tmp_path}/members",
            *(f"--set={option}" for option in [*options, "lower=0.25", "upper=0.75"]),
        ],
        spark,
    )
    assert_same_rows(
        collect_sorted_rows(
            Table(spark, f"{tmp_path}/out/results/study_chosen_columns").read()
        ),
        [
            ("purchases", "price", "percentile", "0", 1.0, 5),
            ("purchases", "price", "percentile", "50", 3.0, 5),
            ("purchases", "price", "percentile", "87.5", 54.0, 5),
            ("purchases", "price", "fence", "low", -1.0, 0),
            ("purchases", "price", "fence", "high", 7.0, 1),
            ("customers", "club_member_status", "share", "ACTIVE", 200 / 3, 2),
        ],
    )
    outliers_df = Table(spark, f"{tmp_path}/out/beyond_fences/purchases.price").read()
    assert collect_sorted_rows(outliers_df) == [(4, LAST_DAY, ANN, 7, 104.0, 1)]


@pytest.mark.parametrize(
    "choice",
    [
        {"numeric": ["purchases.cost"]},
        {"numeric": ["articles.section_name"]},
        {"categorical": ["section_name"]},
        {"numeric": [], "categorical": []},
        {"percents": [100.5]},
        {"percents": [NAN]},
        {"lower": -0.1},
        {"lower": 0.9, "upper": 0.1},
    ],
)
def test_study_rejects_invalid_options_before_reading_tables(choice):
    with pytest.raises(ValueError):
        study_chosen_columns(None, "nowhere", **choice)
