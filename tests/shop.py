"""Small retail test datasets and helpers. All customers, articles and malformed records are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from tillwise.sources.schemas import ARTICLES, SCHEMAS

NAN = float("nan")
LAST_DAY = date(2020, 9, 22)


def customer(key: int, prefix: str = "a") -> str:
    """Return a customer ID whose 64-bit customer key is ``key``."""
    return prefix * 48 + f"{key % 2**64:016x}"


def expected_customer_key(customer_id: str) -> int:
    return int.from_bytes(bytes.fromhex(customer_id[-16:]), "big", signed=True)


def arrow_table(rows, schema: StructType) -> pa.Table:
    nullable_schema = pa.schema(
        [field.with_nullable(True) for field in to_arrow_schema(schema)]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], nullable_schema
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is an input table name or a DDL string."""
    resolved_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        arrow_table(rows, resolved_schema), resolved_schema.toNullable()
    )


def bought(lines) -> list[tuple]:
    """Build purchase rows from (day, customer key, article ID) tuples, numbered in input order."""
    return [
        (seq, day, customer(key), article_id, 1.0, 1)
        for seq, (day, key, article_id) in enumerate(lines)
    ]


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def write_file(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables) -> str:
    for table_name, rows in tables.items():
        write_file(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate tables with ties, nulls, NaN, late-arriving rows, key collisions and variable-width IDs.

    The data is skewed: one customer accounts for about a third of the purchases.
    """
    rng = random.Random(seed)
    customer_ids = [
        customer(key)
        for key in (
            0,
            -1,
            2**63 - 1,
            -(2**63),
            *(rng.getrandbits(64) for _ in range(36)),
        )
    ]
    customer_ids += [customer(-1, "b"), customer(-1, "c")]
    article_ids = [7, 12_345_678, *range(100_000_001, 100_000_027), 2_147_483_647]

    def make_customer_attributes() -> tuple:
        return (
            rng.choice([1.0, 0.0, None, NAN]),
            rng.choice([1.0, None, NAN]),
            rng.choice(["ACTIVE", "active", "PRE-CREATE", "", None]),
            rng.choice(["Regularly", "NONE", "None", "NONE ", None]),
            rng.choice(
                [
                    None,
                    NAN,
                    99.0,
                    30.5,
                    *(float(rng.randint(20, 40)) for _ in range(12)),
                ]
            ),
            rng.choice(["ZZ-1", "ZZ-2", None]),
        )

    def make_article(article_id: int) -> tuple:
        labels = [
            "Knit",
            "knit",
            "Knit ",
            "Bouclé",
            'Zip, 2" wide\nand long',
            "\U0001f9e5",
            "ｚ",
            "None",
            "",
        ]
        choices = [
            labels if isinstance(field.dataType, StringType) else [1, 2, 3, -1]
            for field in ARTICLES[1:-1]
        ]
        return article_id, *(
            None if rng.random() < 0.04 else rng.choice(options) for options in choices
        )

    def make_basket(customer_id: str, size: int) -> list[tuple]:
        day = LAST_DAY - timedelta(
            days=rng.choice([rng.randrange(16), rng.randrange(60), rng.randrange(150)])
        )
        sampled_ids = rng.choices(
            article_ids, [1 / (i + 1) for i in range(len(article_ids))], k=size
        )
        prices = [
            None,
            NAN,
            0.0,
            -5.125,
            *(rng.randint(500, 3000) / 100 for _ in range(30)),
        ]
        lines = [
            (
                day,
                customer_id,
                article_id,
                rng.choice(prices),
                rng.choice([1, 2, 2, None]),
            )
            for article_id in sampled_ids
        ]
        return lines + lines[: rng.randrange(3)]

    lines = [
        line
        for _ in range(170)
        for line in make_basket(
            rng.choice(customer_ids[1:34] + customer_ids[-2:-1]), rng.randint(1, 5)
        )
    ]
    lines += [line for _ in range(12) for line in make_basket(customer_ids[0], 28)]
    lines += [
        (LAST_DAY, customer_ids[0], article_id, 9.99, 2) for article_id in article_ids
    ]
    lines += [(date(2019, 12, 31), customer_ids[34], 555, 4000.0, 1)]
    lines.sort(key=lambda line: line[0] + timedelta(days=rng.choice([0] * 9 + [40])))

    def make_feed(records: list[tuple]) -> list[tuple]:
        texts = [csv_line(record) for record in records]
        # Deliberately corrupted copies of the records.
        texts += [
            None,
            "",
            '"' + texts[0].replace('"', ""),
            texts[1] + ",x",
            "x" + texts[2],
            texts[3] + " ",
            texts[4],
        ]
        rows = [(3 * i, f"part_{i % 3}.csv", text) for i, text in enumerate(texts)]
        return rows + rows[::4]

    base_timestamp = datetime(2020, 9, 23, tzinfo=timezone.utc)
    updates = [
        (
            update_id,
            rng.choice(customer_ids[:12]),
            base_timestamp + timedelta(hours=rng.randrange(3)),
            rng.random() < 0.3,
            *make_customer_attributes(),
        )
        for update_id in range(30)
    ]
    return {
        "purchases": [(5 * i - 20, *line) for i, line in enumerate(lines)],
        "customers": [
            (customer_id, *make_customer_attributes(), 2 * i)
            for i, customer_id in enumerate(customer_ids[3:])
        ],
        "articles": [
            (*make_article(article_id), i)
            for i, article_id in enumerate(
                [*article_ids[2:], 31, 32, 33, 98_765_432_101]
            )
        ],
        "audience": list(
            enumerate(
                [
                    *customer_ids[::-1][:-2],
                    customer_ids[0],
                    customer_ids[5],
                    customer(404),
                ]
            )
        ),
        "customer_updates": updates + updates[::5],
        "purchase_feed": make_feed(
            [
                line
                for customer_id in customer_ids[:8]
                for line in make_basket(customer_id, 3)
            ]
        ),
        "customer_feed": make_feed(
            [
                (customer(900 + key).upper(), *make_customer_attributes())
                for key in range(12)
            ]
        ),
        "article_feed": make_feed([make_article(900 + i) for i in range(12)]),
    }
