"""CSV feed ingestion: parse and validate records, store the valid ones and quarantine the rest."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, struct, transform, when
from pyspark.sql.types import IntegralType, StructField, StructType

from tillwise.functions.ids import has_hex_suffix
from tillwise.functions.parsing import (
    DIGITS,
    null_unless_matches,
    null_if_token,
    try_parse,
    try_split_record,
    unquote,
)
from tillwise.operators.joins import filter_new_rows
from tillwise.session import materialize
from tillwise.sources.schemas import ARTICLES, CUSTOMERS, FEED, PURCHASES
from tillwise.sources.store import Table


@dataclass(frozen=True)
class RecordFormat:
    """Parsing and validation rules for one record type.

    The record's fields are the columns of ``table``, excluding ``seq``. ``problems`` maps a field to the rejection
    reason used when it is unparseable, or required but null; the first match is reported. ``parsers`` holds custom
    parsers for fields that need stricter validation than their data type provides.
    """

    table: StructType
    problems: Mapping[str, str]
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    @property
    def fields(self) -> list[StructField]:
        """The record's fields, in order."""
        return [column for column in self.table if column.name != "seq"]

    @property
    def names(self) -> list[str]:
        """The field names, in order."""
        return [column.name for column in self.fields]

    def parse(self, name: str, text: Column) -> Column:
        """Parse a field to its declared type, returning null if parsing fails."""
        return (
            self.parsers[name](text)
            if name in self.parsers
            else try_parse(text, self.table[name].dataType)
        )


def _parse_customer_id(text: Column) -> Column:
    return when(has_hex_suffix(text), text)


def _parse_article_id(text: Column) -> Column:
    return null_unless_matches(text, DIGITS).try_cast("int").cast("long")


def _parse_channel(text: Column) -> Column:
    return null_unless_matches(text, "[0-9]{1,9}").cast("int")


PURCHASE_RECORD = RecordFormat(
    PURCHASES,
    problems={
        "t_dat": "date",
        "customer_id": "customer",
        "article_id": "article",
        "price": "price",
        "sales_channel_id": "channel",
    },
    parsers={
        "customer_id": _parse_customer_id,
        "article_id": _parse_article_id,
        "sales_channel_id": _parse_channel,
    },
)

CUSTOMER_RECORD = RecordFormat(
    CUSTOMERS,
    problems={
        "customer_id": "customer",
        "fn": "number",
        "active": "number",
        "age": "number",
    },
    parsers={"customer_id": _parse_customer_id},
)

ARTICLE_RECORD = RecordFormat(
    ARTICLES,
    problems={
        column.name: "article" if column.name == "article_id" else "number"
        for column in ARTICLES
        if isinstance(column.dataType, IntegralType) and column.name != "seq"
    },
    parsers={"article_id": _parse_article_id},
)

FORMATS = {
    "purchase_feed": PURCHASE_RECORD,
    "customer_feed": CUSTOMER_RECORD,
    "article_feed": ARTICLE_RECORD,
}


def parse_records(feed_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Add ``problem`` and the typed fields to each feed row. All typed fields are null for rejected records."""
    fields = transform(
        try_split_record(col("csv_text")), lambda text: null_if_token(unquote(text))
    )
    raw_values = {
        name: get("fields", index) for index, name in enumerate(record_format.names)
    }
    typed_df = feed_df.withColumn("fields", fields).withColumns(
        {name: record_format.parse(name, raw_values[name]) for name in raw_values}
    )

    rejection_reason = when(~array_size("fields").eqNullSafe(len(raw_values)), "shape")
    for name, label in record_format.problems.items():
        is_null = col(name).isNull()
        rejection_reason = rejection_reason.when(
            (
                is_null & raw_values[name].isNotNull()
                if record_format.table[name].nullable
                else is_null
            ),
            label,
        )
    values = when(col("problem").isNull(), struct(record_format.names))
    return (
        typed_df.withColumn("problem", rejection_reason)
        .withColumn("values", values)
        .select(*FEED.names, "problem", "values.*")
    )


def ingest(
    feed_df: DataFrame, record_format: RecordFormat, output_dir: str
) -> DataFrame:
    """Append a feed to the ``accepted`` and ``quarantine`` tables in ``output_dir`` and return all stored records.

    Ingestion is idempotent: each table only receives new record ids, so redeliveries, reruns and a failure between the
    two writes create no duplicates. Quarantined records keep their file name and raw text so they can be repaired.
    """
    accepted = Table(feed_df.sparkSession, f"{output_dir}/accepted")
    quarantine = Table(feed_df.sparkSession, f"{output_dir}/quarantine")
    parsed_df = materialize(parse_records(feed_df.distinct(), record_format))
    is_valid = col("problem").isNull()
    for table, df in (
        (
            accepted,
            parsed_df.filter(is_valid).select("record_id", *record_format.names),
        ),
        (quarantine, parsed_df.filter(~is_valid).select(*FEED.names, "problem")),
    ):
        table.append(
            filter_new_rows(df, table.read(), ["record_id"]) if table.exists() else df
        )
    stored_df = accepted.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return stored_df.select("record_id", "problem", *record_format.names)
