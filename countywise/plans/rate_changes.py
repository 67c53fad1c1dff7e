"""Analyze changes in published rates over time and differences between regions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.functions.codes import state_prefix
from countywise.functions.times import month_start
from countywise.operators.latest import latest_per_key
from countywise.sources import records
from countywise.sources.records import (
    COUNTY_YEAR,
    REPORT_KEY,
    STATE_YEAR,
    pooled_counts,
    pooled_rate,
)


def rate_change_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's year-over-year rate change into rate and composition effects.

    ``within_areas`` is the change in the areas that report in both years, at their mean weights
    (Kitagawa, 1955). ``population_shift`` comes from changes in those weights; ``areas_joining``
    and ``areas_leaving`` come from areas that report in only one year. The four components sum to
    ``rate_change`` and are null if no area reports in both years.
    """
    reports = records.read_usable_reports(spark, data_dir)
    totals = _aggregate_with_continuing_rates(
        reports.withColumn("fips_state", _state())
    )
    # Window partitions are small: each state has one row per year.
    state_window = Window.partitionBy("fips_state").orderBy(
        F.col("report_year").cast("long")
    )
    rate = F.col("rate")
    previous_rate = F.col("previous_rate")
    continuing_change = F.col("continuing_rate") - F.col("continuing_rate_before")
    return (
        totals.withColumn("rate", pooled_rate())
        .withColumn(
            "previous_rate", F.max(rate).over(state_window.rangeBetween(-1, -1))
        )
        .filter(previous_rate.isNotNull())
        .select(
            *STATE_YEAR,
            "continuing_areas",
            previous_rate,
            rate,
            (rate - previous_rate).alias("rate_change"),
            "within_areas",
            (continuing_change - F.col("within_areas")).alias("population_shift"),
            (rate - F.col("continuing_rate")).alias("areas_joining"),
            (F.col("continuing_rate_before") - previous_rate).alias("areas_leaving"),
        )
    )


def rate_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's yearly rate as of the end of every month in which a load affected it.

    This shows how long a yearly rate takes to stabilize. Totals are cumulative sums of monthly
    deltas, so no month is recomputed: a valid report is added in the month it is loaded and
    subtracted in the month it is revised.
    """
    keyed_records = records.read_records(spark, data_dir).filter(
        records.has_report_key()
    )
    month_end_reports = latest_per_key(
        keyed_records.withColumn("load_month", month_start(F.col("loaded_at"))),
        [*REPORT_KEY, "load_month"],
        records.LOAD_ORDER,
        records.REPORT_VALUE_COLUMNS,
    )
    # In both windows, each partition has at most one row per calendar month.
    revision_window = Window.partitionBy(*REPORT_KEY).orderBy("load_month")
    cumulative_window = Window.partitionBy(*STATE_YEAR).orderBy("load_month")
    month_by_sign = F.create_map(F.lit(1), "load_month", F.lit(-1), "revised_in")
    measures = {
        "areas": F.lit(1),
        "cases": F.col("cases_asd"),
        "population": F.col("pop"),
    }
    return (
        month_end_reports.withColumn(
            "revised_in", F.lead("load_month").over(revision_window)
        )
        .filter(records.has_valid_counts() & records.has_county_code())
        .select("*", F.explode(month_by_sign).alias("sign", "month"))
        .filter(F.col("month").isNotNull())
        .groupBy(
            _state().alias("fips_state"),
            "report_year",
            F.col("month").alias("load_month"),
        )
        .agg(
            *[
                F.sum(F.col("sign") * measure).alias(name)
                for name, measure in measures.items()
            ]
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
        .withColumn("rate", pooled_rate())
    )


def rate_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly Theil index of case rates and decompose it by geographic level.

    ``theil_index`` is 0 if all areas have the same rate. It is the sum of ``between_states``,
    ``between_counties`` (within a state) and ``within_counties`` (not visible on a county map).
    All four are null for a year without cases.
    """

    def weighted_log_rate(cases_col: str, pop_col: str) -> Column:
        log_rate = F.log(F.col(cases_col) / F.col(pop_col))
        return F.when(F.col(cases_col) > 0, F.col(cases_col) * log_rate).otherwise(0)

    def roll_up(df: DataFrame, level: str, *keys: Column | str) -> DataFrame:
        sum_columns = [
            name for name in df.columns if name not in (*COUNTY_YEAR, *STATE_YEAR)
        ]
        level_term = F.sum(weighted_log_rate("cases", "population")).alias(level)
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in sum_columns], level_term
        )

    def theil_component(finer_level: str, coarser_level: str) -> Column:
        return F.try_divide(F.col(finer_level) - F.col(coarser_level), "cases")

    county_totals = (
        records.read_usable_reports(spark, data_dir)
        .groupBy(*COUNTY_YEAR)
        .agg(
            *pooled_counts(),
            F.sum(weighted_log_rate("cases_asd", "pop")).alias("by_area"),
        )
    )
    state_totals = roll_up(
        county_totals, "by_county", _state().alias("fips_state"), "report_year"
    )
    national_totals = roll_up(state_totals, "by_state", "report_year")
    return national_totals.withColumn(
        "by_nation", weighted_log_rate("cases", "population")
    ).select(
        "report_year",
        pooled_rate(),
        theil_component("by_area", "by_nation").alias("theil_index"),
        theil_component("by_state", "by_nation").alias("between_states"),
        theil_component("by_county", "by_state").alias("between_counties"),
        theil_component("by_area", "by_county").alias("within_counties"),
    )


def _aggregate_with_continuing_rates(reports: DataFrame) -> DataFrame:
    """Aggregate totals by state and year, with rates for areas also present the previous year."""
    # Window partitions are small: each area has one current report per year.
    area_window = Window.partitionBy("area_id").orderBy("report_year")
    prev_report = F.lag(F.struct(*STATE_YEAR, "cases_asd", "pop")).over(area_window)
    is_continuing = F.expr(
        "before.fips_state = fips_state and before.report_year + 1 = report_year"
    )
    cases, pop, prev_cases, prev_pop = (
        F.when(is_continuing, F.col(name))
        for name in ("cases_asd", "pop", "before.cases_asd", "before.pop")
    )
    delta = cases / pop - prev_cases / prev_pop
    rate_effect = (
        F.sum(pop * delta) / F.sum(pop) + F.sum(prev_pop * delta) / F.sum(prev_pop)
    ) / 2
    return (
        reports.withColumn("before", prev_report)
        .groupBy(*STATE_YEAR)
        .agg(
            *pooled_counts(),
            F.count_if(is_continuing).alias("continuing_areas"),
            (F.sum(cases) / F.sum(pop)).alias("continuing_rate"),
            (F.sum(prev_cases) / F.sum(prev_pop)).alias("continuing_rate_before"),
            rate_effect.alias("within_areas"),
        )
    )


def _state() -> Column:
    return state_prefix(F.col("fips_county"))
