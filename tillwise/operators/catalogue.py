"""Sales rollups and similarity matching based on article attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    lit,
    sequence,
    struct,
    when,
)

from tillwise.functions.values import known, total
from tillwise.operators.frequencies import percent_of_rows
from tillwise.operators.joins import join_lookup
from tillwise.operators.ordering import keep_first
from tillwise.operators.popularity import sales_order, count_units_sold
from tillwise.session import materialize, choose_num_partitions

HIERARCHY_COLUMNS = ("index_group_name", "index_name", "product_group_name")

SIMILARITY_ATTRIBUTES = (
    "product_code",
    "product_type_no",
    "section_no",
    "garment_group_no",
    "colour_group_code",
    "graphical_appearance_no",
)

_SUBSETS_PER_TASK = 2_000_000


def join_article_attribute(
    purchases: DataFrame, articles: DataFrame, attribute: str
) -> DataFrame:
    """Join an article attribute onto purchases, dropping those whose article has no value for it."""
    return join_lookup(
        purchases, articles.select("article_id", attribute).na.drop(), "article_id"
    )


def rollup_sales(
    purchases: DataFrame, articles: DataFrame, levels: Sequence[str] = HIERARCHY_COLUMNS
) -> DataFrame:
    """Roll up units, revenue and distinct buyers at every hierarchy ``depth``. Unknown articles have null labels."""
    enriched = join_lookup(
        purchases, articles.select("article_id", *levels), "article_id", "left"
    )
    per_buyer = enriched.groupBy(*levels, "customer_id").agg(
        count("*").alias("units"), F.sum(known("price")).alias("revenue")
    )
    rolled_up = per_buyer.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
        count_distinct("customer_id").alias("n_buyers"),
    )
    ratio = percent_of_rows(purchases, "units").alias("ratio")
    return rolled_up.select("depth", *levels, "units", "revenue", "n_buyers", ratio)


def find_lookalike_articles(
    articles: DataFrame,
    purchases: DataFrame,
    attributes: Sequence[str] = SIMILARITY_ATTRIBUTES,
) -> DataFrame:
    """Match each unsold article to the sold article sharing the most attributes, breaking ties by most units sold.

    To avoid pairwise comparison, every subset of an article's attribute values is used as a join key. Only the best
    seller per subset is kept, and each unsold article takes the one from its largest matching subset.
    """
    catalogue = materialize(
        articles.select("article_id", *attributes).join(
            count_units_sold(purchases), "article_id", "left"
        )
    )
    n_subsets = catalogue.count() * 2 ** len(attributes)
    catalogue = catalogue.repartition(
        choose_num_partitions(catalogue, n_subsets / _SUBSETS_PER_TASK), "article_id"
    )
    sold = catalogue.filter(col("units").isNotNull())
    unsold = catalogue.filter(col("units").isNull())

    unsold_subsets = _explode_attribute_subsets(unsold, attributes)
    sold_subsets = join_lookup(
        _explode_attribute_subsets(sold, attributes),
        unsold_subsets.select("subset").distinct(),
        "subset",
        "left_semi",
    )
    best_sellers = keep_first(sold_subsets, ["subset"], sales_order())
    best_sellers = best_sellers.select(
        "subset",
        col("article_id").alias("lookalike_id"),
        col("units").alias("lookalike_units"),
    )
    match_order = [desc("n_agree"), desc("lookalike_units"), "lookalike_id"]
    matches = keep_first(
        join_lookup(unsold_subsets, best_sellers, "subset"), ["article_id"], match_order
    )
    all_unsold = (
        unsold.select("article_id")
        .join(matches, "article_id", "left")
        .na.fill(0, ["n_agree"])
    )
    return all_unsold.select("article_id", "lookalike_id", "n_agree", "lookalike_units")


def _explode_attribute_subsets(
    articles: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per non-empty subset of an article's non-null attributes; the others are null in ``subset``."""
    mask = col("mask")
    null_mask = sum(
        col(name).isNull().cast("int") * 2**bit for bit, name in enumerate(attributes)
    )
    subset_fields = [
        when(mask.bitwiseAND(2**bit) > 0, col(name)).alias(name)
        for bit, name in enumerate(attributes)
    ]
    return (
        articles.withColumn(
            "mask", explode(sequence(lit(1), lit(2 ** len(attributes) - 1)))
        )
        .filter(mask.bitwiseAND(null_mask) == 0)
        .select(
            "article_id",
            "units",
            struct(subset_fields).alias("subset"),
            bit_count(mask).alias("n_agree"),
        )
    )
