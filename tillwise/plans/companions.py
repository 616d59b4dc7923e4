"""Jobs for mining companions (articles with shared buyers) and analyzing the co-purchase graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.defaults import LIST_LENGTH
from tillwise.operators import companions, graph
from tillwise.operators.popularity import get_all_time_best_seller, count_units_sold
from tillwise.session import get_shared_dir
from tillwise.sources import files
from tillwise.sources.outputs import load_pairs, save_pairs
from tillwise.sources.store import Table
from tillwise.sources.tables import read_table, resolve_table_path


class SavedPairs:
    """Persistent cache of companion pairs, keyed by a fingerprint of the purchase files to avoid stale results."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        digest = files.fingerprint(
            spark, resolve_table_path(spark, data_dir, "purchases")
        )
        self.path = (
            f"{work_dir or get_shared_dir(spark) + '/tillwise'}/companions/{digest}"
        )

    def exists(self) -> bool:
        """Return whether cached pairs exist for this input."""
        return Table(self.spark, self.path).exists()

    def mine(self, purchases: DataFrame) -> DataFrame:
        """Mine companion pairs, overwrite the cached table and read it back."""
        save_pairs(companions.companion_pairs(purchases), self.path)
        return load_pairs(self.spark, self.path)

    def load_or_mine(self, purchases: DataFrame) -> DataFrame:
        """Load the cached pairs, mining them first on a cache miss."""
        return (
            load_pairs(self.spark, self.path) if self.exists() else self.mine(purchases)
        )


def companion_pairs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mine each article's top companion from the full purchase history and save the pairs for scoring."""
    return SavedPairs(spark, data_dir, work_dir).mine(
        read_table(spark, data_dir, "purchases")
    )


def top_companions(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` companions per article for "customers also bought" recommendations."""
    return companions.top_companions(read_table(spark, data_dir, "purchases"), k)


def product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute companions at the product level rather than per colour variant."""
    purchases = read_table(spark, data_dir, "purchases")
    articles = read_table(spark, data_dir, "articles")
    return companions.product_companions(purchases, articles)


def co_buyer_purchases(
    spark: SparkSession, data_dir: str, article: int | None = None
) -> DataFrame:
    """Return purchases of other articles by buyers of ``article`` (default: the all-time best seller)."""
    purchases = read_table(spark, data_dir, "purchases")
    anchor_id = lit(article or get_all_time_best_seller(purchases)).cast("long")
    co_purchases = companions.get_co_buyer_purchases(purchases, anchor_id)
    return co_purchases.select(
        "seq", "t_dat", "customer_id", "article_id", anchor_id.alias("anchor_id")
    )


def companion_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-hop companions to pad recommendation lists that are too short after one hop."""
    return graph.build_companion_chains(
        companions.companion_pairs(read_table(spark, data_dir, "purchases"))
    )


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the companion graph to group articles for merchandising."""
    purchases = read_table(spark, data_dir, "purchases")
    return graph.build_companion_groups(
        companions.companion_pairs(purchases), count_units_sold(purchases)
    )


def article_centrality(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute each article's PageRank in the top-``k`` companion graph, as an alternative to best sellers."""
    purchases = read_table(spark, data_dir, "purchases")
    return graph.centrality(
        companions.top_companions(purchases, k),
        purchases.select("article_id").distinct(),
    )
