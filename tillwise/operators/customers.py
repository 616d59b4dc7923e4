"""Customer value, retention and age metrics, keyed by the full ``customer_id``.

Purchases are deduplicated by day or month before any window function, so the date range bounds every window's size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    map_from_entries,
    months_between,
    posexplode,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from tillwise.functions.dates import days_between
from tillwise.functions.values import known, total
from tillwise.operators.joins import join_lookup
from tillwise.operators.popularity import latest_date_subquery
from tillwise.operators.quantiles import cumulative_counts, nth_smallest, quantile
from tillwise.session import materialize


def compute_rfm_scores(purchases: DataFrame, n_buckets: int = 5) -> DataFrame:
    """Compute recency, frequency and spend per customer, each scored from 1 by the share who rank strictly lower.

    Scores change only at a few quantile thresholds, so computing those first avoids a global ranking of customers.
    """
    cents = F.round(100 * known("price")).cast("long")
    visits = purchases.groupBy("customer_id", "t_dat").agg(F.sum(cents).alias("cents"))
    rfm = visits.groupBy("customer_id").agg(
        F.max("t_dat").alias("last_day"),
        count("*").alias("n_visits"),
        total("cents").alias("spend_cents"),
    )
    recency = days_between(latest_date_subquery(purchases), "last_day").alias(
        "recency_days"
    )
    rfm = materialize(rfm.select("customer_id", recency, "n_visits", "spend_cents"))

    metrics = {
        "recency_score": -col("recency_days").cast("long"),
        "frequency_score": col("n_visits"),
        "spend_score": col("spend_cents"),
    }
    values = rfm.select(posexplode(array(*metrics.values())).alias("measure", "merit"))
    # Exceeding a threshold means that at least bucket / n_buckets of all customers rank lower.
    threshold_aggs = [
        nth_smallest(f"ceil({bucket} * total_upto / {n_buckets}) - 1")
        for bucket in range(1, n_buckets)
    ]
    thresholds_df = (
        cumulative_counts(values, col("merit"), ["measure"])
        .groupBy("measure")
        .agg(array(threshold_aggs))
    )
    thresholds = dict(thresholds_df.collect())
    return rfm.withColumns(
        {
            name: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(index, ())
                ),
                lit(1),
            )
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def compute_repurchase_intervals(purchases: DataFrame) -> DataFrame:
    """Compute the distribution of days between a customer's consecutive purchases of the same article."""
    purchase_dates = purchases.select("customer_id", "article_id", "t_dat").distinct()
    previous_date = lag("t_dat").over(
        Window.partitionBy("article_id", "customer_id").orderBy("t_dat")
    )
    gaps = purchase_dates.select(
        "customer_id", days_between("t_dat", previous_date).alias("gap_days")
    ).na.drop()
    counts = gaps.groupBy("gap_days").agg(
        count("*").alias("n_repurchases"),
        count_distinct("customer_id").alias("n_customers"),
    )
    cumulative_window = Window.orderBy("gap_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    repurchases = F.sum("n_repurchases")
    return counts.withColumn(
        "cumulative_share",
        repurchases.over(cumulative_window) / repurchases.over(total_window),
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort, up to the latest month in the data."""
    customer_months = purchases.select(
        "customer_id", trunc("t_dat", "month").alias("month")
    ).distinct()
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    active_counts = (
        customer_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .count()
    )
    cohorts = active_counts.groupBy("cohort_month").agg(
        map_from_entries(collect_list(struct("month", "count"))).alias("active")
    )
    last_month = trunc(latest_date_subquery(purchases), "month")
    cohorts = cohorts.withColumn(
        "age", months_between(last_month, "cohort_month").cast("int")
    )
    grid = cohorts.withColumn("months_since", explode(sequence(lit(0), "age")))
    n_active = try_element_at("active", add_months("cohort_month", col("months_since")))
    return grid.select(
        "cohort_month",
        "months_since",
        try_element_at("active", "cohort_month").alias("cohort_size"),
        coalesce(n_active, lit(0)).alias("n_active"),
    ).withColumn("retention", col("n_active") / col("cohort_size"))


def with_units(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the ``units`` that each customer bought, 0 if none."""
    unit_counts = purchases.groupBy("customer_id").agg(count("*").alias("units"))
    return customers.join(unit_counts, "customer_id", "left").na.fill(0, ["units"])


def impute_ages(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Impute missing ages and return each customer's ``age`` with its ``source``.

    A missing age is imputed by averaging the mean buyer age of each article the customer bought, falling back to the
    median of all known ages.
    """
    ages = customers.select("customer_id", known("age").alias("age"))
    buyer_ages = materialize(
        join_lookup(
            purchases.select("customer_id", "article_id").distinct(),
            ages,
            "customer_id",
        )
    )
    mean_ages = buyer_ages.groupBy("article_id").agg(avg("age").alias("typical_age"))
    inferred = join_lookup(
        buyer_ages.filter(col("age").isNull()), mean_ages, "article_id"
    ).groupBy("customer_id")
    inferred = inferred.agg(avg("typical_age").alias("inferred"))
    median = cumulative_counts(ages, col("age")).agg(quantile(0.5)).scalar()
    source = when(col("age").isNotNull(), "given").when(
        col("inferred").isNotNull(), "purchases"
    )
    return ages.join(inferred, "customer_id", "left").select(
        "customer_id",
        coalesce("age", "inferred", median).alias("age"),
        source.otherwise("median").alias("source"),
    )
