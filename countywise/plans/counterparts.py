"""Comparisons between US states and Brazilian states of similar population."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import state_prefix
from countywise.functions.text import spaced_number
from countywise.operators.asof import asof_join
from countywise.operators.search import with_bisect_right
from countywise.operators.sizing import broadcast_if_small
from countywise.session import run_concurrently
from countywise.sources import populations
from countywise.sources.records import pooled_counts, read_usable_reports
from countywise.sources.states import StateLookups
from countywise.storage.scratch import materialize


def counterpart_case_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cases for each paired US state and its counterpart from the state's yearly rate."""
    totals = (
        read_usable_reports(spark, data_dir)
        .groupBy(state_prefix(F.col("fips_county")).alias("fips_state"), "report_year")
        .agg(*pooled_counts())
    )
    return (
        StateLookups.read(spark, data_dir)
        .describe_tolerantly(totals)
        .filter(F.col("br_state").isNotNull())
        .groupBy(
            "state_name", "report_year", "br_state", "usa_state_pop", "br_state_pop"
        )
        .agg((F.sum("cases") / F.sum("population")).alias("rate"))
        .select(
            "state_name",
            "report_year",
            "br_state",
            "rate",
            "usa_state_pop",
            "br_state_pop",
        )
        .withColumn("usa_expected_cases", F.col("rate") * F.col("usa_state_pop"))
        .withColumn("br_expected_cases", F.col("rate") * F.col("br_state_pop"))
    )


def nearest_population_counterpart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each state on every US page to the Brazilian state with the closest population.

    An as-of join pairs each US page with the latest usable Brazilian page at its fetch time. Each
    state's nearest neighbours are then found by binary search over that page's sorted populations.
    """
    usa, brasil = (
        populations.read_page_populations(spark, data_dir, country)
        for country in (populations.USA, populations.BRASIL)
    )
    usa_pages, brasil_pages = run_concurrently(
        spark,
        [
            partial(materialize, pages)
            for pages in (
                _collect_states_per_page(usa),
                _collect_sorted_candidates(brasil),
            )
        ],
    )
    constant_join_key = {"compared_with": F.lit(populations.BRASIL)}
    paired_pages = asof_join(
        usa_pages.withColumns(constant_join_key),
        brasil_pages.select("br_fetched_at", "br_page_id").withColumns(
            constant_join_key
        ),
        keys=list(constant_join_key),
        event_order=populations.PAGE_ORDER,
        fact_order=["br_fetched_at", "br_page_id"],
        values=["br_page_id"],
    ).join(broadcast_if_small(brasil_pages), "br_page_id", "left")
    max_candidates = brasil_pages.agg(F.max(F.size("sizes"))).first()[0] or 0
    states = paired_pages.select("*", F.inline("states"))
    indexed_states = with_bisect_right(
        states, "smaller", "sizes", F.col("usa_state_pop"), max_candidates
    )
    return indexed_states.withColumn("nearest", _nearest_candidate()).select(
        "page_id",
        "row_no",
        "state_name",
        "usa_state_pop",
        "br_page_id",
        "nearest.br_state",
        "nearest.br_state_pop",
    )


def _collect_states_per_page(population_df: DataFrame) -> DataFrame:
    """Collect each page's valid populations into one row. The source page already fits in one."""
    state = F.struct("row_no", "state_name", "usa_state_pop")
    pages = population_df.dropna().groupBy(*populations.PAGE_ORDER)
    return pages.agg(F.collect_list(state).alias("states"))


def _collect_sorted_candidates(population_df: DataFrame) -> DataFrame:
    """Collect each page's valid populations in ascending order, keeping the first row on ties."""
    parsed = population_df.withColumn(
        "br_state_pop", spaced_number(F.col("br_state_pop"))
    ).dropna()

    def is_first_occurrence(candidate: Column, index: Column) -> Column:
        return ~F.get("sorted", index - 1)["br_state_pop"].eqNullSafe(
            candidate["br_state_pop"]
        )

    page_keys = [
        F.col("page_id").alias("br_page_id"),
        F.col("fetched_at").alias("br_fetched_at"),
    ]
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("br_state_pop", "row_no", "br_state"))
    )
    return (
        parsed.groupBy(*page_keys)
        .agg(sorted_candidates.alias("sorted"))
        .select(
            "br_page_id",
            "br_fetched_at",
            F.filter("sorted", is_first_occurrence).alias("candidates"),
        )
        .withColumn("sizes", F.col("candidates.br_state_pop"))
    )


def _nearest_candidate() -> Column:
    """Return the closer of the two adjacent candidates, breaking ties by lowest row number."""
    below = F.get("candidates", F.col("smaller") - 1)
    above = F.get("candidates", "smaller")

    def sort_key(candidate: Column) -> Column:
        distance = F.abs(candidate["br_state_pop"] - F.col("usa_state_pop"))
        return F.struct(distance.alias("distance"), candidate["row_no"].alias("row_no"))

    use_below = above.isNull() | (
        below.isNotNull() & (sort_key(below) < sort_key(above))
    )
    return F.when(use_below, below).otherwise(above)
