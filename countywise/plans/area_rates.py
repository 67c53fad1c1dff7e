"""County-level outlier detection and national rankings for area rates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.operators.cumulative import with_cumulative_sums
from countywise.operators.medians import exact_medians
from countywise.operators.sizing import broadcast_if_small
from countywise.sources.records import (
    COUNTY_YEAR,
    REPORT_KEY,
    observed_rate,
    read_usable_reports,
)
from countywise.storage.scratch import materialize

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MODIFIED_Z_SCALE = 0.6745
MODIFIED_Z_THRESHOLD = 3.5
# Maximum number of areas in a county-year window partition, which must fit in a single task.
MAX_WINDOW_AREAS = 50_000

_AddMedian = Callable[[DataFrame, str, str], DataFrame]


def area_rate_outliers(
    spark: SparkSession, data_dir: str, min_areas: int = 10
) -> DataFrame:
    """Return the areas whose rate is an outlier for their county and year.

    Scores are based on the median absolute deviation (MAD). Counties with fewer than ``min_areas``
    areas or a MAD of zero are skipped. Counties with up to ``MAX_WINDOW_AREAS`` areas get both
    medians from a single shuffle; larger ones use a ranking distributed across tasks.
    """
    reports = read_usable_reports(spark, data_dir)
    rates = materialize(reports.select(*REPORT_KEY, "fips_county", observed_rate()))
    eligible_counties = materialize(
        rates.groupBy(*COUNTY_YEAR).count().filter(F.col("count") >= min_areas)
    )

    def find_county_outliers(counties: DataFrame, with_median: _AddMedian) -> DataFrame:
        areas = rates.join(broadcast_if_small(counties), COUNTY_YEAR, "left_semi")
        return _find_outliers(areas, with_median)

    is_large = F.col("count") > MAX_WINDOW_AREAS
    outliers = find_county_outliers(
        eligible_counties.filter(~is_large), _with_window_median
    )
    if eligible_counties.filter(is_large).isEmpty():
        return outliers
    return outliers.unionByName(
        find_county_outliers(eligible_counties.filter(is_large), _with_sliced_median)
    )


def area_rate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's national rank per year and the population share at or below its rate.

    Ties share a rank and leave a gap after it, as with SQL ``RANK``.
    """
    reports = read_usable_reports(spark, data_dir)
    rates = materialize(reports.select(*REPORT_KEY, "pop", observed_rate()))
    weights = {"areas": F.lit(1), "people": F.col("pop")}
    return with_cumulative_sums(
        rates, ["report_year"], "rate", weights, "area_id"
    ).select(
        *REPORT_KEY,
        "rate",
        (F.col("areas_total") - F.col("areas_up_to") + 1).alias("national_rank"),
        (F.col("people_up_to") / F.col("people_total")).alias("population_share"),
    )


def _find_outliers(areas: DataFrame, with_median: _AddMedian) -> DataFrame:
    deviation = F.col("rate") - F.col("median_rate")
    with_distance = with_median(areas, "rate", "median_rate").withColumn(
        "distance", F.abs(deviation)
    )
    score = F.try_divide(MODIFIED_Z_SCALE * deviation, "spread").alias("score")
    return (
        with_median(with_distance, "distance", "spread")
        .select(*REPORT_KEY, "fips_county", "rate", "median_rate", score)
        .filter(F.abs("score") > MODIFIED_Z_THRESHOLD)
    )


def _with_window_median(areas: DataFrame, value: str, name: str) -> DataFrame:
    return areas.withColumn(
        name, F.median(value).over(Window.partitionBy(*COUNTY_YEAR))
    )


def _with_sliced_median(areas: DataFrame, value: str, name: str) -> DataFrame:
    medians = exact_medians(areas, COUNTY_YEAR, value, "area_id")
    medians = materialize(medians.select(*COUNTY_YEAR, F.col("median").alias(name)))
    return areas.join(broadcast_if_small(medians), COUNTY_YEAR)
