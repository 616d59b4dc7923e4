"""Predict a customer's age from the ages of other customers who shop in the same sections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
    substring,
    when,
)

from tillwise.functions.values import known
from tillwise.models.linear import fit_linear
from tillwise.operators.catalogue import join_article_attribute
from tillwise.operators.joins import join_lookup
from tillwise.operators.quantiles import Distribution
from tillwise.session import materialize

# Customers whose id ends in one of these digits are held out for evaluation.
TEST_ID_SUFFIXES = ("0", "1", "2")

# Smooth each section's mean age towards the overall median by adding this many pseudo-customers of median age.
_PRIOR_CUSTOMERS = 2

# Linear spline knots for the mean age of a customer's sections, in years from the median.
_SPLINE_KNOTS = (-8, -4, 0, 4, 8, 12)


def predict_ages(
    customers: DataFrame, purchases: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return each customer's ``split``, ``predicted_age`` and ``filled_age``, fitting only on ages in 'train'."""
    age = known("age")
    split = when(age.isNull(), "missing").when(
        substring("customer_id", -1, 1).isin(*TEST_ID_SUFFIXES), "test"
    )
    customer_ages = customers.select(
        "customer_id", age.alias("age"), split.otherwise("train").alias("split")
    )
    training = customer_ages.filter(col("split") == "train")
    min_age, median, max_age = Distribution(training, "age").quantiles([0, 0.5, 1])

    predicted = lit(median).cast("double")
    if median is not None:
        age_offsets = training.select(
            "customer_id", (col("age") - median).alias("offset")
        )
        buyers = materialize(_buyer_features(age_offsets, purchases, articles))
        feature_cols = [
            name for name in buyers.columns if name not in age_offsets.columns
        ]
        model = fit_linear(
            buyers.filter(col("offset").isNotNull()), feature_cols, "offset", ridge=0.1
        )
        customer_ages = customer_ages.join(
            buyers.select("customer_id", model.value().alias("offset")),
            "customer_id",
            "left",
        )
        predicted = least(
            greatest(median + coalesce("offset", lit(0)), lit(min_age)), lit(max_age)
        )
    return customer_ages.select(
        "customer_id",
        "split",
        predicted.alias("predicted_age"),
        coalesce("age", predicted).alias("filled_age"),
    )


def _buyer_features(
    age_offsets: DataFrame, purchases: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return each buyer's target-encoded section features and, if known, their age ``offset`` from the median."""
    buyer_sections = join_article_attribute(purchases, articles, "section_no").groupBy(
        "customer_id", "section_no"
    )
    # Log-scale the purchase counts so that a bulk buyer cannot dominate a section's mean age.
    buyer_sections = materialize(
        join_lookup(
            buyer_sections.agg(log1p(count("*")).alias("weight")),
            age_offsets,
            "customer_id",
            "left",
        )
    )
    weight = col("weight")
    label_weight = when(col("offset").isNotNull(), weight).otherwise(0)
    weighted_offset = coalesce(weight * col("offset"), lit(0))
    section_totals = buyer_sections.groupBy("section_no").agg(
        F.sum(label_weight).alias("votes"), F.sum(weighted_offset).alias("years")
    )

    # Leave-one-out encoding: exclude the customer's own age to avoid target leakage.
    section_mean = (col("years") - weighted_offset) / (
        col("votes") - label_weight + _PRIOR_CUSTOMERS
    )
    buyers = (
        join_lookup(buyer_sections, section_totals, "section_no")
        .groupBy("customer_id", "offset")
        .agg(
            (F.sum(section_mean * weight**2) / F.sum(weight**2)).alias("typical"),
            (F.sum(section_mean**2 * weight**2) / F.sum(weight**2)).alias(
                "typical_square"
            ),
            (1 / sqrt(F.sum(weight))).alias("doubt"),
        )
    )
    spline_terms = {
        f"bend_{i}": greatest(col("typical") - knot, lit(0))
        for i, knot in enumerate(_SPLINE_KNOTS)
    }
    return buyers.withColumns(
        {"doubtful": col("doubt") * col("typical"), **spline_terms}
    )
