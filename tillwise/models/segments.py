"""Cluster buyers by the distribution of their purchases across store sections."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from tillwise.functions.values import named_struct
from tillwise.functions.vectors import array_sum
from tillwise.operators.catalogue import join_article_attribute
from tillwise.operators.joins import join_lookup
from tillwise.operators.ordering import rank_all
from tillwise.session import materialize, run_concurrently


def section_profiles(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Return each buyer's ``units`` and sparse ``profile``: their ``share`` of units per section index (``place``)."""
    sections = rank_all(
        articles.select("section_no").na.drop().distinct(), [], ["section_no"]
    )
    counts = (
        join_article_attribute(purchases, articles, "section_no")
        .groupBy("customer_id", "section_no")
        .count()
    )
    buyers = (
        join_lookup(counts, sections, "section_no")
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("units"),
            sort_array(collect_list(struct("rank", "count"))).alias("counts"),
        )
    )
    profile = transform(
        "counts",
        lambda x: struct(
            (x["rank"] - 1).alias("place"), (x["count"] / col("units")).alias("share")
        ),
    )
    return buyers.select("customer_id", "units", profile.alias("profile"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector by parsing its fields from JSON, which avoids a Python UDF."""
    fields = named_struct(type=0, size=size, indices=indices, values=values)
    return from_json(
        to_json(named_struct(vector=fields)), StructType().add("vector", VectorUDT())
    )["vector"]


def customer_segments(
    purchases: DataFrame, articles: DataFrame, k: int = 8, n_init: int = 2
) -> DataFrame:
    """Return each buyer's k-means ``segment`` and the squared ``distance`` from their profile to its centroid.

    k-means can converge to a poor local optimum, so the lowest-cost model of ``n_init`` runs is used.
    """
    profiles = materialize(section_profiles(purchases, articles))
    (size,) = profiles.agg(F.max(array_max("profile.place")) + 1).first()
    if size is None:
        return profiles.select(
            "customer_id", "units", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    profiles = profiles.withColumn(
        "features", _sparse_vector(size, col("profile.place"), col("profile.share"))
    )
    estimators = [
        KMeans(k=k, seed=seed, tol=5e-3, maxIter=30, predictionCol="segment")
        for seed in range(n_init)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, profiles) for estimator in estimators],
    )
    assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
        profiles
    )
    centroids = assigned.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    centroids = centroids.withColumn(
        "mean_square", array_sum(transform("mean", lambda share: share * share))
    )
    profile_terms = transform(
        "profile", lambda x: x["share"] * (x["share"] - 2 * col("mean")[x["place"]])
    )
    distance = greatest(col("mean_square") + array_sum(profile_terms), lit(0.0)).alias(
        "distance"
    )
    # Safe to broadcast: these k rows are the same size as the model's cluster centres.
    return assigned.join(broadcast(centroids), "segment").select(
        "customer_id", "units", "segment", distance
    )
