"""Erase customers from stored tables and recompute the companions derived from their purchases."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, desc, lit, xxhash64

from tillwise.operators.companions import companion_pairs
from tillwise.operators.history import filter_by_customers
from tillwise.operators.joins import broadcast_if_small, join_lookup
from tillwise.operators.ordering import keep_first
from tillwise.operators.popularity import count_units_sold
from tillwise.session import materialize, run_concurrently
from tillwise.sources.store import Table

PERSONAL_TABLES = ("purchases", "customers", "audience")


def get_deleted_customer_ids(updates: DataFrame) -> DataFrame:
    """Return the ids of customers whose latest update is a deletion, breaking ties by highest ``update_id``."""
    changes = updates.select("customer_id", "changed_at", "update_id", "is_deleted")
    latest_updates = keep_first(
        changes, ["customer_id"], [desc("changed_at"), desc("update_id")]
    )
    return latest_updates.filter("is_deleted").select("customer_id")


class PersonalData:
    """The stored tables that contain customer ids, and the companions derived from them.

    Use as a context manager. On exit, including on error, it deletes the unerased copies that ``store`` wrote inside
    the block. Versions written by other runs are never deleted; ``leftovers`` lists them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables = {name: Table(spark, f"{path}/{name}") for name in PERSONAL_TABLES}
        self.companions = Table(spark, f"{path}/companions")

    def __enter__(self) -> "PersonalData":
        return self

    def __exit__(self, *exc_info) -> None:
        for table in self.tables.values():
            table.take_back(label="")

    def store(self, inputs: Mapping[str, DataFrame]) -> None:
        """Write any tables that do not exist yet, including the companions."""
        missing_tables = [
            name for name, table in self.tables.items() if not table.exists()
        ]
        writes = [
            partial(self.tables[name].replace, inputs[name]) for name in missing_tables
        ]
        if not self.companions.exists():
            writes.append(
                lambda: self.companions.replace(companion_pairs(inputs["purchases"]))
            )
        run_concurrently(self.spark, writes)

    def erase(self, customers: DataFrame) -> DataFrame:
        """Erase all rows that match these ids exactly, and report erased units and companion changes per article.

        Every write is labelled with a hash of the ids, so a retried or resumed erasure skips completed writes.
        """
        ids = materialize(customers.select("customer_id").distinct())
        n_ids, digest = ids.agg(count("*"), bit_xor(xxhash64("customer_id"))).first()
        ids, label = broadcast_if_small(ids, n_ids), f"without.{n_ids}.{digest or 0:x}"
        snapshot = Table(self.spark, f"{self.path}/erasures/{label}")
        if not snapshot.exists():
            snapshot.replace(self._articles_before(ids))
        run_concurrently(
            self.spark,
            [
                partial(table.replace, _exclude_customers(table.read(), ids), label)
                for table in self.tables.values()
            ],
        )
        if not self.companions.has(label):
            stale_articles = snapshot.read().filter("is_stale").select("article_id")
            recomputed_pairs = companion_pairs(
                self.tables["purchases"].read(), only=stale_articles
            )
            unaffected_pairs = self.companions.read().join(
                stale_articles, "article_id", "left_anti"
            )
            self.companions.replace(
                unaffected_pairs.unionByName(recomputed_pairs), label
            )
        return self._report(snapshot.read())

    def leftovers(self) -> list[str]:
        """List the directories of superseded versions from other runs. They may still contain erased customers."""
        return [
            folder for table in self.tables.values() for folder in table.superseded()
        ]

    def _articles_before(self, ids: DataFrame) -> DataFrame:
        """Snapshot the article state that erasure destroys. Only articles bought by an erased key can change score."""
        purchases = self.tables["purchases"].read()
        stale = (
            filter_by_customers(purchases, ids)
            .select("article_id", lit(True).alias("is_stale"))
            .distinct()
        )
        old_pairs = self.companions.read().select(
            "article_id", col("companion_id").alias("old_companion_id")
        )
        return (
            count_units_sold(purchases)
            .join(stale, "article_id", "left")
            .join(old_pairs, "article_id", "left")
        )

    def _report(self, snapshot: DataFrame) -> DataFrame:
        units_left = count_units_sold(
            self.tables["purchases"].read()
        ).withColumnRenamed("units", "units_left")
        articles = snapshot.join(units_left, "article_id", "left").join(
            self.companions.read(), "article_id", "left"
        )
        return articles.na.fill(0, ["units_left"]).select(
            "article_id",
            (col("units") - col("units_left")).alias("units_erased"),
            "units_left",
            "companion_id",
            "score",
            (~col("companion_id").eqNullSafe(col("old_companion_id"))).alias("changed"),
        )


def _exclude_customers(df: DataFrame, ids: DataFrame) -> DataFrame:
    return join_lookup(df, ids, "customer_id", "left_anti").select(df.columns)
