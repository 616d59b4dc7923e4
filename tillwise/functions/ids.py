"""Column expressions for customer keys, article ids and recommendation list formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    conv,
    greatest,
    length,
    lit,
    lpad,
    octet_length,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillwise.defaults import LIST_LENGTH
from tillwise.functions.values import as_column, fail_if_null

KEY_DIGITS = 16
TOKEN_DIGITS = 10

# Field names of the two 64-bit hashes in a digest.
DIGEST_FIELDS = ("high", "low")


def _suffix(customer_id: Column | str) -> Column:
    # Substring is several times faster on binary than on strings, and is safe because each hex digit is one byte.
    return substring(
        as_column(customer_id).cast("binary"), -KEY_DIGITS, KEY_DIGITS
    ).cast("string")


def has_hex_suffix(customer_id: Column | str) -> Column:
    """Return whether the id ends in 16 hex digits (case-insensitive). Null ids return false."""
    suffix = _suffix(customer_id)
    return unhex(suffix).isNotNull() & (octet_length(suffix) == KEY_DIGITS)


def hex_suffix_key(customer_id: Column | str) -> Column:
    """Parse the last 16 hex digits as a signed 64-bit key, 1/8 of the id's size. An invalid suffix fails the job."""
    key = when(
        has_hex_suffix(customer_id), conv(_suffix(customer_id), 16, -10).cast("long")
    )
    # The unreachable 0 makes the key non-nullable, so joins don't evaluate it again in an IsNotNull filter.
    return coalesce(fail_if_null(key, customer_id, "customer id"), lit(0))


def digest(value: Column | str) -> dict[str, Column]:
    """Return two 64-bit hashes by field name. Using two makes collisions negligible even for trillions of values."""
    return {field: xxhash64(lit(field), value) for field in DIGEST_FIELDS}


def narrow_article_id(article_id: Column | str) -> Column:
    """Cast the id to a 32-bit integer, failing the job if it doesn't fit."""
    return fail_if_null(as_column(article_id).try_cast("int"), article_id, "article id")


def article_token(article_id: Column | str) -> Column:
    """Format the id as a decimal string, zero-padded to at least ten digits."""
    digits = as_column(article_id).cast("string")
    return lpad(digits, greatest(length(digits), lit(TOKEN_DIGITS)), "0")


def format_article_ids(article_ids: Column | str) -> Column:
    """Format an array of ids as a space-separated string of zero-padded tokens."""
    return array_join(transform(article_ids, article_token), " ")


def pad_and_truncate(
    personalized_ids: Column | str,
    popular_ids: Column | str,
    k: int = LIST_LENGTH,
    distinct: bool = False,
) -> Column:
    """Pad a nullable list of personalized recommendations with popular articles and keep the first ``k``.

    An article in both lists is duplicated unless ``distinct`` is set.
    """
    padded = concat(coalesce(personalized_ids, array()), popular_ids)
    return F.slice(array_distinct(padded) if distinct else padded, 1, k)
