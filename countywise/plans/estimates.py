"""Fast profiling of the stored records using sketches and other bounded-size aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import state_prefix
from countywise.functions.sketches import distinct_estimate, distinct_sketch
from countywise.sources.records import (
    has_county_code,
    has_report_key,
    has_valid_counts,
    observed_rate,
    read_records,
)

PERCENTILES = [5, 25, 50, 75, 95, 99]
# A percentile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000


def approx_distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reporting areas per state and nationwide, by year and overall.

    Builds one HyperLogLog sketch per state and year, then merges the sketches for the rollups.
    """
    return (
        read_records(spark, data_dir)
        .filter(has_report_key() & has_county_code())
        .groupBy(state_prefix(F.col("fips_county")).alias("state"), "report_year")
        .agg(F.count("*").alias("records"), distinct_sketch("area_id").alias("areas"))
        .withColumn("place", _explode_rollup_keys(F.col("state")))
        .withColumn("period", _explode_rollup_keys(F.col("report_year").cast("string")))
        .groupBy("place", "period")
        .agg(
            F.sum("records").alias("records"),
            distinct_estimate(F.hll_union_agg("areas")).alias("approx_areas"),
        )
    )


def approx_rolling_reporting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct areas with records loaded per day and over a trailing 30-day window.

    Each day's sketch is built once and reused in the windows of the next 29 days.
    """
    is_load_day = F.col("days_later") == 0
    daily_sketch = F.when(is_load_day, F.col("areas"))
    return (
        read_records(spark, data_dir)
        .filter(F.col("area_id").isNotNull())
        .groupBy(F.col("loaded_at").cast("date").alias("day"))
        .agg(F.count("*").alias("records"), distinct_sketch("area_id").alias("areas"))
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("day", "days_later").alias("load_day"))
        .agg(
            F.sum(F.when(is_load_day, F.col("records"))).alias("records"),
            distinct_estimate(F.hll_union_agg(daily_sketch)).alias("approx_areas_day"),
            distinct_estimate(F.hll_union_agg("areas")).alias("approx_areas_30d"),
        )
        .filter(F.col("records").isNotNull())
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rate percentiles per state and nationwide, with a rank error of at most 0.1%."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("rate", fractions, _QUANTILE_ACCURACY)
    by_percentile = F.map_from_arrays(F.lit(PERCENTILES), "quantiles")
    return (
        read_records(spark, data_dir)
        .filter(has_valid_counts() & has_county_code())
        .select(
            _explode_rollup_keys(state_prefix(F.col("fips_county"))).alias("place"),
            observed_rate(),
        )
        .groupBy("place")
        .agg(F.count("*").alias("records"), quantiles.alias("quantiles"))
        .select(
            "place",
            "records",
            F.explode(by_percentile).alias("percentile", "approx_rate"),
        )
        .select("place", "percentile", "records", "approx_rate")
    )


def frequent_counties(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most frequent county codes: the hot keys that skew joins and aggregations.

    County codes have low cardinality, so partial aggregation in each task costs no more than a
    sketch would and gives exact counts.
    """
    top_counties = (
        read_records(spark, data_dir)
        .filter(F.col("fips_county").isNotNull())
        .groupBy("fips_county")
        .agg(F.count("*").alias("approx_records"))
        .orderBy(F.desc("approx_records"), "fips_county")
        .limit(top)
    )
    ranking = F.sort_array(
        F.collect_list(F.struct("approx_records", "fips_county")), asc=False
    )
    ranked = top_counties.agg(ranking.alias("ranking")).select(F.posexplode("ranking"))
    rank = (F.col("pos") + 1).alias("rank_no")
    return ranked.select(rank, "col.fips_county", "col.approx_records")


def _explode_rollup_keys(group_key: Column) -> Column:
    return F.explode(F.array(group_key, F.lit("all")))
