"""The weekly release pipeline, from ingesting deliveries to publishing recommendations.

Each stage checkpoints its output to a table labelled with the release name. A restarted release skips completed stages,
and the previous submission remains current until the new one is complete.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from tillwise.functions.dates import WEEK
from tillwise.functions.ids import format_article_ids
from tillwise.models import ranking
from tillwise.models.linear import LinearModel
from tillwise.operators import cleaning, recommend
from tillwise.operators.companions import companion_pairs
from tillwise.operators.deliveries import (
    CustomerStore,
    get_latest_week_start,
    update_companions,
)
from tillwise.operators.evaluation import compute_ranking_metrics, split_train_test
from tillwise.operators.history import distinct_customers, filter_by_customers
from tillwise.operators.joins import join_lookup
from tillwise.operators.ordering import keep_first
from tillwise.operators.reshaping import union_with_source
from tillwise.session import materialize, run_concurrently, resolve_work_dir
from tillwise.sources import feeds, files
from tillwise.sources.outputs import write_submission
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.store import Table
from tillwise.sources.tables import read_table, resolve_table_path

RULES, LEARNED = "rules", "learned"


def weekly_release(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str | None = None,
    week: date | None = None,
) -> DataFrame:
    """Ingest, merge and clean data, refresh companions, retrain, and publish the better recommender's output.

    ``week`` is the first day of the latest week and defaults to the result of ``get_latest_week_start``. Purchases
    dated after that week are excluded, quarantined in ``release/postdated`` and counted in ``n_postdated``. If the week
    has no purchases, the job fails rather than overwrite a previous submission. Customers whose latest update is a
    delete are omitted.

    The result has each remaining audience row's ``prediction``, the ``recommender`` (rule-based or learned) that made
    it, and both recommenders' MAP@12 for the week. ``name`` defaults to a fingerprint of the input files plus ``week``,
    so unchanged input resumes the same release and new input starts a new one.
    """
    input_paths = (resolve_table_path(spark, data_dir, table) for table in SCHEMAS)
    name = name or f"{files.fingerprint(spark, *input_paths)}.{week or 'latest'}"
    release = ReleasePipeline(spark, data_dir, resolve_work_dir(spark, work_dir), name)
    all_purchases, *dimensions = run_concurrently(
        spark, [release.purchases, release.customers, release.articles]
    )
    profiles = ranking.Profiles(*dimensions)

    week = week or get_latest_week_start(all_purchases)
    purchases = all_purchases.filter(col("t_dat") < week + WEEK)
    submission_path = f"{release.folder}/submission"
    if cleaning.filter_since(purchases, week).isEmpty() and Table(
        spark, submission_path
    ).commits(before=name):
        raise ValueError(
            f"Nobody bought in the week from {week}, so the earlier submission stays"
        )
    (prior_pairs, pairs), ranker, n_postdated = run_concurrently(
        spark,
        [
            partial(release.companions, purchases, week),
            partial(release.ranker, purchases, week, profiles),
            partial(release.postdated, all_purchases, week),
        ],
    )
    map12 = release.comparison(purchases, week, prior_pairs, ranker)
    recommendations = release.lists(purchases, week + WEEK, pairs, ranker, map12)
    write_submission(recommendations, submission_path, name)
    return recommendations.withColumns(
        {"week": lit(week), "n_postdated": lit(n_postdated).cast("long")}
    )


class Ranker(NamedTuple):
    """A purchase-probability model for candidates, and the profiles used to compute its features."""

    model: LinearModel
    profiles: ranking.Profiles | None = None


class ReleasePipeline:
    """The stages of one release. A stage is skipped if its table already has this release's label."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str, name: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.name = name
        self.customer_store = CustomerStore(spark, f"{folder}/current_customers")

    def purchases(self) -> DataFrame:
        """Return the cleaned purchases, including those ingested from the feed."""
        return self._stage(
            "purchases",
            lambda: cleaning.clean_purchases(
                self._with_feed("purchases", "purchase_feed")
            ),
        )

    def articles(self) -> DataFrame:
        """Return the cleaned articles, with feed records upserted by ``article_id``."""

        def build() -> DataFrame:
            merged = keep_first(
                self._with_feed("articles", "article_feed"),
                ["article_id"],
                [desc("seq")],
            )
            return cleaning.clean_articles(merged)

        return self._stage("articles", build)

    def customers(self) -> DataFrame:
        """Return the cleaned customers. Updates override any record, and feed records override earlier records."""

        def build() -> DataFrame:
            store = self.customer_store
            store.register(
                keep_first(
                    self._with_feed("customers", "customer_feed"),
                    ["customer_id"],
                    [desc("seq")],
                )
            )
            store.apply(self._input("customer_updates"))
            return cleaning.clean_customers(store.read())

        return self._stage("customers", build)

    def postdated(self, purchases: DataFrame, week: date) -> int:
        """Quarantine the purchases dated after the week, and return their count."""
        return self._stage(
            "postdated", lambda: cleaning.filter_since(purchases, week + WEEK)
        ).count()

    def companions(
        self, purchases: DataFrame, week: date
    ) -> tuple[DataFrame, DataFrame]:
        """Return the companion pairs without and with the latest week. The former avoid leakage during evaluation."""
        prior_pairs = self._stage(
            "earlier_companions",
            lambda: companion_pairs(purchases.filter(col("t_dat") < week)),
        )
        companions_table = self._table("companions")
        companions_table.replace(prior_pairs, f"{self.name}.earlier")
        update_companions(
            companions_table,
            purchases,
            cleaning.filter_since(purchases, week),
            self.name,
        )
        return prior_pairs, companions_table.read()

    def ranker(
        self, purchases: DataFrame, week: date, profiles: ranking.Profiles
    ) -> Ranker:
        """Retrain the candidate ranker, holding out the latest week."""
        weights = self._stage(
            "ranker",
            lambda: ranking.train_ranker(purchases, week, profiles).to_table(
                self.spark
            ),
        )
        return Ranker(LinearModel.from_table(weights), profiles)

    def comparison(
        self, purchases: DataFrame, week: date, pairs: DataFrame, ranker: Ranker
    ) -> dict[str, float]:
        """Return each recommender's MAP@12 on the latest week, or 0 if the week has no purchases."""

        def build() -> DataFrame:
            train, ground_truth = split_train_test(purchases, week)
            audience_purchases = materialize(
                filter_by_customers(
                    train.select("seq", "t_dat", "customer_key", "article_id"),
                    ground_truth,
                )
            )
            predict = partial(
                _build_recommendations,
                train,
                distinct_customers(ground_truth),
                pairs,
                week,
                theirs=audience_purchases,
            )
            metrics = {
                RULES: compute_ranking_metrics(predict(None), ground_truth),
                LEARNED: compute_ranking_metrics(predict(ranker), ground_truth),
            }
            return union_with_source(metrics, "recommender")

        return {
            row.recommender: row.map12 or 0.0
            for row in self._stage("comparison", build).collect()
        }

    def lists(
        self,
        purchases: DataFrame,
        week: date,
        pairs: DataFrame,
        ranker: Ranker,
        map12: dict[str, float],
    ) -> DataFrame:
        """Build next week's recommendations for the audience, using the learned ranker only if it beat the rules."""
        best_recommender = LEARNED if map12[LEARNED] > map12[RULES] else RULES

        def build() -> DataFrame:
            audience = self._input("audience")
            if self.customer_store.table.exists():
                audience = join_lookup(
                    audience, self.customer_store.removed(), "customer_id", "left_anti"
                )
            recommendations = _build_recommendations(
                purchases,
                audience,
                pairs,
                week,
                ranker if best_recommender == LEARNED else None,
            )
            return recommendations.select(
                "seq",
                "customer_id",
                format_article_ids("article_ids").alias("prediction"),
                lit(best_recommender).alias("recommender"),
                *(lit(map12[name]).alias(f"{name}_map12") for name in (RULES, LEARNED)),
            )

        return self._stage("lists", build)

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _table(self, stage: str) -> Table:
        return Table(self.spark, f"{self.folder}/release/{stage}")

    def _stage(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = self._table(stage)
        if not table.has(self.name):
            table.replace(build(), self.name)
        return table.read()

    def _with_feed(self, name: str, feed: str) -> DataFrame:
        """Union a table with all valid feed records from this and earlier releases, continuing its ``seq`` order."""
        base_df = self._input(name)
        feed_df = feeds.ingest(
            self._input(feed), feeds.FORMATS[feed], f"{self.folder}/{feed}"
        )
        next_seq = base_df.agg(coalesce(F.max("seq") + 1, lit(0))).scalar()
        seq = next_seq + (col("record_id") - feed_df.agg(F.min("record_id")).scalar())
        return base_df.unionByName(
            feed_df.filter(col("problem").isNull())
            .withColumn("seq", seq)
            .select(base_df.columns)
        )


def _build_recommendations(
    purchases: DataFrame,
    audience: DataFrame,
    pairs: DataFrame,
    week: date,
    ranker: Ranker | None,
    theirs: DataFrame | None = None,
) -> DataFrame:
    """Build the audience's ``article_ids`` for a week, ordered by ``ranker``, or by the rules if it is ``None``.

    For a small audience, pass its purchases as ``theirs`` so the rule-based recommender skips other customers' history.
    """
    if ranker is None:
        personal_lists = recommend.build_personal_lists(
            purchases if theirs is None else theirs, pairs
        )
    else:
        candidates = ranking.candidate_features(
            purchases, week, pairs, audience, ranker.profiles
        )
        personal_lists = ranking.ranked_lists(candidates, ranker.model)
    audience_lists = recommend.join_audience(audience, personal_lists)
    return recommend.fill_with_best_sellers(
        audience_lists, purchases, week - WEEK, distinct=ranker is not None
    )
