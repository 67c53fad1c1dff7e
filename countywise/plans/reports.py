"""Dashboard tables of rates by county, state and year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.functions import rates
from countywise.functions.codes import state_prefix
from countywise.sources.records import (
    COUNTY_YEAR,
    has_county_code,
    pooled_counts,
    pooled_rate,
    read_county_year_totals,
    read_current_reports,
    read_usable_reports,
)
from countywise.sources.states import read_state_codes, with_state_name
from countywise.storage.scratch import resolve_output_folder
from countywise.storage.tables import Table


def county_prevalence_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``county_prevalence_map`` with each county's pooled yearly rate and map category."""
    totals = read_county_year_totals(spark, data_dir).withColumn("fips_state", _state())
    prevalence = rates.prevalence_rate(F.col("cases"), F.col("population")).alias(
        "prevalence"
    )
    counties = (
        with_state_name(totals, read_state_codes(spark, data_dir))
        .select(*COUNTY_YEAR, "state_name", "areas", "cases", "population", prevalence)
        .withColumn("map_category", rates.rate_category(F.col("prevalence")))
    )
    return Table(
        spark, resolve_output_folder(spark, out_dir), "county_prevalence_map"
    ).refresh(counties)


def publishable_county_cases(
    spark: SparkSession, data_dir: str, min_cases: int = 11
) -> DataFrame:
    """Return each county's yearly cases and rate, with small-cell suppression for privacy.

    Counts from 1 to ``min_cases - 1`` are suppressed and flagged ``withheld``. Their sum could be
    derived from the state total, so complementary suppression is applied to the counties with the
    next smallest count in that state and year. The output does not distinguish primary from
    complementary suppression. If small counts have no complementary cell,
    ``state_total_publishable`` is false.
    """
    cases = F.col("cases")
    is_small_cell = cases.between(1, min_cases - 1)
    # Window partitions are small: each state has at most 1,000 county codes.
    state_year_window = Window.partitionBy(_state(), "report_year")
    has_small_cells = F.bool_or(is_small_cell).over(state_year_window)
    complementary_count = F.min(F.when(cases >= min_cases, cases)).over(
        state_year_window
    )
    flags = {
        "withheld": is_small_cell
        | has_small_cells & cases.eqNullSafe(complementary_count),
        "state_total_publishable": ~has_small_cells | complementary_count.isNotNull(),
    }
    return (
        read_county_year_totals(spark, data_dir)
        .withColumns(flags)
        .withColumn("cases", F.when(~F.col("withheld"), cases))
        .select(*COUNTY_YEAR, "cases", "population", pooled_rate(), *flags)
    )


def county_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly county rates with 95% Wilson intervals, flagging those within one category."""
    lower, upper = rates.wilson_interval(F.col("cases"), F.col("population"))
    same_category = rates.rate_category(F.col("lower_ci")) == rates.rate_category(
        F.col("upper_ci")
    )
    return (
        read_county_year_totals(spark, data_dir)
        .select(*COUNTY_YEAR, "cases", "population", pooled_rate())
        .withColumns({"lower_ci": lower, "upper_ci": upper})
        .withColumn("category_certain", same_category)
    )


def top_counties_per_state(
    spark: SparkSession, data_dir: str, top: int = 5, min_population: int = 1000
) -> DataFrame:
    """Return the top counties by rate per state and year, excluding those with low populations."""
    # Window partitions are small: each state has at most 1,000 county codes.
    state_year_window = Window.partitionBy("fips_state", "report_year")
    rank = F.row_number().over(state_year_window.orderBy(F.desc("rate"), "fips_county"))
    return (
        read_county_year_totals(spark, data_dir)
        .filter(F.col("population") >= min_population)
        .withColumns({"fips_state": _state(), "rate": pooled_rate()})
        .select(
            "fips_state",
            "report_year",
            rank.alias("rank_no"),
            "fips_county",
            "cases",
            "population",
            "rate",
        )
        .filter(F.col("rank_no") <= top)
    )


def county_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's year-over-year ratio and rolling three-calendar-year pooled rate."""
    county_window = Window.partitionBy("fips_county").orderBy(
        F.col("report_year").cast("long")
    )
    rolling_window = county_window.rangeBetween(-2, 0)
    previous_rate = F.max("rate").over(county_window.rangeBetween(-1, -1))
    rolling_rate = F.sum("cases").over(rolling_window) / F.sum("population").over(
        rolling_window
    )
    return (
        read_county_year_totals(spark, data_dir)
        .withColumn("rate", pooled_rate())
        .withColumn("previous_rate", previous_rate)
        .select(
            *COUNTY_YEAR,
            "rate",
            "previous_rate",
            F.try_divide("rate", "previous_rate").alias("rate_ratio"),
            rolling_rate.alias("three_year_rate"),
            F.count("*").over(rolling_window).cast("int").alias("years_pooled"),
        )
    )


def prevalence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up areas, cases and rate to county, state and national level, by year and overall.

    Distinct area counts are not additive across years, so each area's first report at each
    geographic level is flagged. The flags are additive, which means only the small table of
    county totals has to be exploded into the six grouping sets.
    """
    geo_keys = {
        "county": F.col("fips_county"),
        "state": _state(),
        "nation": F.lit("all"),
    }
    # Window partitions are small: each area has one current report per year.
    area_window = Window.partitionBy("area_id").orderBy(*COUNTY_YEAR)
    first_report_flags = {
        level: ~F.lag(key).over(area_window).eqNullSafe(key)
        for level, key in geo_keys.items()
    }
    totals = (
        read_usable_reports(spark, data_dir)
        .withColumns(first_report_flags)
        .groupBy(*COUNTY_YEAR)
        .agg(
            F.count("*").alias("reports"),
            *[F.count_if(level).alias(f"first_in_{level}") for level in geo_keys],
            *pooled_counts(),
        )
    )
    grouping_sets = [
        F.struct(F.lit(level), key, period, F.col(count_col)).cast(
            "struct<level: string, place: string, period: string, areas: bigint>"
        )
        for level, key in geo_keys.items()
        for period, count_col in [
            ("report_year", "reports"),
            (F.lit("all"), f"first_in_{level}"),
        ]
    ]
    return (
        totals.select(F.inline(F.array(*grouping_sets)), "cases", "population")
        .groupBy("level", "place", "period")
        .agg(*[F.sum(name).alias(name) for name in ("areas", "cases", "population")])
        .withColumn("rate", pooled_rate())
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the areas in each published map category, per state and year."""
    low, middle, high = (
        F.count_if(F.col("map_category") == label) for label in rates.CATEGORY_LABELS
    )
    return (
        read_current_reports(spark, data_dir, "fips_county", "map_category")
        .filter(has_county_code())
        .groupBy(_state().alias("fips_state"), "report_year")
        .agg(
            F.count("*").alias("areas"),
            low.alias("low_areas"),
            middle.alias("middle_areas"),
            high.alias("high_areas"),
            (F.count("*") - low - middle - high).alias("other_areas"),
            F.try_divide(high, low + middle + high).alias("high_share"),
        )
    )


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count areas for each year-over-year transition between published categories."""
    # Both windows are small: one current report per area and year, three targets per category.
    area_window = Window.partitionBy("area_id").orderBy("report_year")
    from_category_window = Window.partitionBy("report_year", "from_category")
    return (
        read_current_reports(spark, data_dir, "map_category")
        .filter(F.col("map_category").isin(*rates.CATEGORY_LABELS))
        .select(
            "report_year",
            F.lag("report_year").over(area_window).alias("from_year"),
            F.lag("map_category").over(area_window).alias("from_category"),
            F.col("map_category").alias("to_category"),
        )
        .filter("from_year + 1 = report_year")
        .groupBy("report_year", "from_category", "to_category")
        .agg(F.count("*").alias("areas"))
        .withColumn("share", F.col("areas") / F.sum("areas").over(from_category_window))
    )


def _state() -> Column:
    return state_prefix(F.col("fips_county"))
