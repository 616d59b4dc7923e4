"""Tests for predicate pushdown and column pruning in Parquet scans."""

import pytest

from tillwise.jobs import JOBS


@pytest.mark.parametrize(
    "name, expected",
    [
        ("popular_articles", "GreaterThanOrEqual(t_dat,2020-09-16)"),
        ("popular_articles", "ReadSchema: struct<t_dat:date,article_id:bigint>"),
        ("best_sellers_by_age_band", "GreaterThanOrEqual(t_dat,2020-09-16)"),
        ("price_outlier_rows", "Or(LessThan(price,"),
        ("distinct_buyers", "EqualTo(article_id,"),
        (
            "category_sales_rollup",
            "struct<article_id:bigint,product_group_name:string,index_name:string,index_group_",
        ),
        ("table_shape", "ReadSchema: struct<>"),
    ],
)
def test_filters_and_projections_are_pushed_down(
    spark, small_shop, capsys, name, expected
):
    JOBS[name](spark, small_shop).explain("formatted")
    assert expected in capsys.readouterr().out
