"""Input table schemas. ``seq`` is a row's position in its source file; values are unique but not contiguous."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SEQ = StructField("seq", LongType(), nullable=False)
_CUSTOMER_ID = StructField("customer_id", StringType(), nullable=False)
_ARTICLE_ID = StructField("article_id", LongType(), nullable=False)

# One row per unit purchased: rows that differ only in seq are additional units, not duplicates.
PURCHASES = StructType(
    [
        _SEQ,
        StructField("t_dat", DateType(), nullable=False),
        _CUSTOMER_ID,
        _ARTICLE_ID,
        StructField("price", DoubleType()),
        StructField("sales_channel_id", IntegerType()),
    ]
)

CUSTOMER_ATTRIBUTES = StructType(
    [
        StructField("fn", DoubleType()),
        StructField("active", DoubleType()),
        StructField("club_member_status", StringType()),
        StructField("fashion_news_frequency", StringType()),
        StructField("age", DoubleType()),
        StructField("postal_code", StringType()),
    ]
)

CUSTOMERS = StructType([_CUSTOMER_ID, *CUSTOMER_ATTRIBUTES, _SEQ])

ARTICLES = StructType(
    [
        _ARTICLE_ID,
        StructField("product_code", LongType()),
        StructField("prod_name", StringType()),
        StructField("product_type_no", IntegerType()),
        StructField("product_type_name", StringType()),
        StructField("product_group_name", StringType()),
        StructField("graphical_appearance_no", IntegerType()),
        StructField("graphical_appearance_name", StringType()),
        StructField("colour_group_code", IntegerType()),
        StructField("colour_group_name", StringType()),
        StructField("perceived_colour_value_id", IntegerType()),
        StructField("perceived_colour_value_name", StringType()),
        StructField("perceived_colour_master_id", IntegerType()),
        StructField("perceived_colour_master_name", StringType()),
        StructField("department_no", IntegerType()),
        StructField("department_name", StringType()),
        StructField("index_code", StringType()),
        StructField("index_name", StringType()),
        StructField("index_group_no", IntegerType()),
        StructField("index_group_name", StringType()),
        StructField("section_no", IntegerType()),
        StructField("section_name", StringType()),
        StructField("garment_group_no", IntegerType()),
        StructField("garment_group_name", StringType()),
        StructField("detail_desc", StringType()),
        _SEQ,
    ]
)

# The customers to generate recommendations for. May contain duplicate customer ids.
AUDIENCE = StructType([_SEQ, _CUSTOMER_ID])

CUSTOMER_UPDATES = StructType(
    [
        StructField("update_id", LongType(), nullable=False),
        _CUSTOMER_ID,
        StructField("changed_at", TimestampType(), nullable=False),
        StructField("is_deleted", BooleanType(), nullable=False),
        *CUSTOMER_ATTRIBUTES,
    ]
)

# Raw CSV records. Rows with the same record_id are duplicates caused by redelivery.
FEED = StructType(
    [
        StructField("record_id", LongType(), nullable=False),
        StructField("file_name", StringType(), nullable=False),
        StructField("csv_text", StringType()),
    ]
)

SCHEMAS = {
    "purchases": PURCHASES,
    "customers": CUSTOMERS,
    "articles": ARTICLES,
    "audience": AUDIENCE,
    "customer_updates": CUSTOMER_UPDATES,
    "purchase_feed": FEED,
    "customer_feed": FEED,
    "article_feed": FEED,
}
