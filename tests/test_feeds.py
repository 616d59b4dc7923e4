"""Tests for feed record validation. All records, including the corrupted ones, are synthetic."""

from datetime import date

from tests.shop import csv_line, customer, make_df, collect_sorted_rows
from tillwise.sources import feeds
from tillwise.sources.store import Table

CUSTOMER_ID = customer(171)


def make_feed_df(spark, texts, first_id=0):
    return make_df(
        spark,
        [(first_id + i, "a.csv", text) for i, text in enumerate(texts)],
        "purchase_feed",
    )


def parse(spark, record_spec, texts):
    return (
        feeds.parse_records(make_feed_df(spark, texts), record_spec)
        .orderBy("record_id")
        .collect()
    )


def make_purchase_line(
    day="2020-09-01", buyer=CUSTOMER_ID, article="0100000001", price="9.5", channel="2"
):
    return ",".join([day, buyer, article, price, channel])


def test_reports_first_validation_error_per_purchase(spark):
    cases = {
        None: [
            make_purchase_line(),
            make_purchase_line(day="2020-02-29"),
            make_purchase_line(article="0" * 30 + "2147483647"),
            make_purchase_line(price="5."),
        ],
        "shape": [
            None,
            "",
            make_purchase_line() + ",",
            make_purchase_line(price='"9'),
            make_purchase_line(price='9"'),
            make_purchase_line(price='"9"1'),
        ],
        "date": [
            make_purchase_line(day=day, buyer="x")
            for day in ("", "2019-02-29", "2020-9-01", " 2020-09-01", "0000-01-01")
        ],
        "customer": [
            make_purchase_line(buyer=buyer)
            for buyer in (
                "NULL",
                CUSTOMER_ID + " ",
                CUSTOMER_ID[:15],
                f'"{CUSTOMER_ID}\n"',
                CUSTOMER_ID[:-1] + "g",
            )
        ],
        "article": [
            make_purchase_line(article=article)
            for article in ("", "2147483648", "-1", "+1", "1.0", "١٢", "9" * 40)
        ],
        "price": [
            make_purchase_line(price=price)
            for price in ("1e999", "inf", "1d", "0x1p3", " 1", ".", '"1,5"', "None")
        ],
        "channel": [
            make_purchase_line(channel=channel)
            for channel in ("web", "-1", "1234567890", "2.0")
        ],
    }
    expected = [(text, error) for error, texts in cases.items() for text in texts]
    rows = parse(spark, feeds.PURCHASE_RECORD, [text for text, _ in expected])
    assert [(row.csv_text, row.problem) for row in rows] == expected
    assert all(row[4:] == (None,) * 5 for row in rows if row.problem)


def test_parses_quoted_fields_and_null_tokens_to_typed_values(spark):
    texts = [
        f'"2020-09-01","{CUSTOMER_ID.upper()}","007","-.5E+1","#N/A N/A"',
        make_purchase_line(price='""', channel=""),
    ]
    assert [row[3:] for row in parse(spark, feeds.PURCHASE_RECORD, texts)] == [
        (None, date(2020, 9, 1), CUSTOMER_ID.upper(), 7, -5, None),
        (None, date(2020, 9, 1), CUSTOMER_ID, 100_000_001, None, None),
    ]


def test_preserves_literal_none_and_whitespace(spark):
    valid_row, invalid_row = parse(
        spark,
        feeds.CUSTOMER_RECORD,
        [f"{CUSTOMER_ID},1,nan, ACTIVE ,None,NA,na", f"{CUSTOMER_ID},,,,,old,"],
    )
    assert valid_row[3:] == (None, CUSTOMER_ID, 1, None, " ACTIVE ", "None", None, "na")
    assert invalid_row.problem == "number"


def test_parses_long_description_with_embedded_quotes(spark):
    description = 'é "a",\r\n\\' * 30_000
    fields = ["1", "-3000000000", *["1"] * 22, description]
    texts = [
        csv_line(fields),
        csv_line(fields)[:-1],
        csv_line(["1", "1", "1", "3000000000", *fields[4:]]),
    ]
    valid_row, unclosed_quote_row, overflow_row = parse(
        spark, feeds.ARTICLE_RECORD, texts
    )
    assert (valid_row.problem, valid_row.product_code, valid_row.detail_desc) == (
        None,
        -3_000_000_000,
        description,
    )
    assert (unclosed_quote_row.problem, overflow_row.problem) == ("shape", "number")


def test_ingest_deduplicates_overlapping_deliveries(spark, tmp_path):
    first_batch_df = make_feed_df(
        spark, [make_purchase_line(), make_purchase_line(), "broken"]
    )
    feeds.ingest(
        first_batch_df.union(first_batch_df), feeds.PURCHASE_RECORD, str(tmp_path)
    )
    stored_df = feeds.ingest(
        first_batch_df.union(make_feed_df(spark, [make_purchase_line(), None], 3)),
        feeds.PURCHASE_RECORD,
        str(tmp_path),
    )
    assert [row[:2] for row in collect_sorted_rows(stored_df)] == [
        (0, None),
        (1, None),
        (2, "shape"),
        (3, None),
        (4, "shape"),
    ]
    quarantined_rows = collect_sorted_rows(
        Table(spark, f"{tmp_path}/quarantine").read()
    )
    assert quarantined_rows == [
        (2, "a.csv", "broken", "shape"),
        (4, "a.csv", None, "shape"),
    ]
