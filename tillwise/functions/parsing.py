"""Strict parsers for CSV text. The ``try_`` functions return null for invalid input.

Spark's casts trim spaces and accept forms such as ``2020-9``, ``1d`` or ``Infinity``, so each cast is guarded by a
regex.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType

from tillwise.functions.values import as_column, fail_if_null

# Null markers written by spreadsheets and DataFrame libraries. "None" is excluded: it is a valid newsletter setting.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

DIGITS = r"[0-9]++"
_INTEGER = rf"-?{DIGITS}"
_DECIMAL = rf"[+-]?(?:{DIGITS}\.?[0-9]*+|\.{DIGITS})(?:[eE][+-]?{DIGITS})?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def null_if_token(text: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values listed in ``null_tokens`` with null."""
    return when(~text.isin(*null_tokens), text)


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, an integer that fits its type, a finite decimal number or plain text."""
    if isinstance(data_type, DateType):
        return null_unless_matches(text, _DATE).try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return null_unless_matches(text, _INTEGER).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        number = null_unless_matches(text, _DECIMAL).try_cast(data_type)
        return when(F.abs(number) < float("inf"), number)
    return text.try_cast(data_type)


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, failing the job on any other value."""
    return fail_if_null(try_parse(as_column(text), DateType()), text, "date")


def try_split_record(text: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null if the quoting is malformed."""
    record = null_unless_matches(text, rf"(?:{_FIELD})(?:,(?:{_FIELD}))*+")
    return regexp_extract_all(concat(record, lit(",")), lit(rf"({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), content).otherwise(field)
