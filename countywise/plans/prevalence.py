"""Derive the published prevalence fields from raw counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.draws import DEFAULT_SEED, uniform
from countywise.functions.rates import (
    prevalence_rate,
    rate_category,
    rate_label,
    round_exact,
)
from countywise.sources.inputs import read_table
from countywise.sources.synthetic import generate_synthetic_counts

# Sampling range for the random margins in `rate_bounds`.
MARGIN_RANGE = (0.05, 0.15)


def with_prevalence(counts: DataFrame) -> DataFrame:
    """Add the prevalence rate, plus a label and category derived from the rounded rate.

    Supports batch and streaming DataFrames. All three columns are null if the rate is undefined.
    """
    rate = F.col("prevalence_asd")
    with_rate = counts.withColumn(
        "prevalence_asd", prevalence_rate(F.col("cases_asd"), F.col("pop"))
    )
    return with_rate.withColumns(
        {"prevalence_asd_ci": rate_label(rate), "map_category": rate_category(rate)}
    )


def prevalence_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the rate, label and map category for every row in ``county_counts``."""
    counts = read_table(spark, data_dir, "county_counts")
    return with_prevalence(counts.select("count_id", "cases_asd", "pop"))


def rate_bounds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate reproducible random lower and upper bounds for each rate.

    The bounds are jitter for test data and are not clamped; use ``county_rate_intervals`` for real
    confidence intervals.
    """

    def sample_margin(name: str) -> Column:
        return uniform(F.col("count_id"), name, seed, *MARGIN_RANGE).alias(name)

    rate = F.col("prevalence_asd")
    with_margins = prevalence_fields(spark, data_dir).select(
        "count_id", rate, sample_margin("lower_margin"), sample_margin("upper_margin")
    )
    return with_margins.withColumns(
        {
            "lower_ci": round_exact(rate - F.col("lower_margin"), 1),
            "upper_ci": round_exact(rate + F.col("upper_margin"), 1),
        }
    )


def synthetic_records(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate reproducible synthetic data with the same row count as ``county_counts``."""
    return generate_synthetic_counts(
        spark, read_table(spark, data_dir, "county_counts").count(), seed
    )
