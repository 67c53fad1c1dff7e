"""Streaming aggregates of incoming counts. Late rows count toward their event-time hour or day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from countywise.functions.codes import code_from_number, state_prefix
from countywise.functions.rates import prevalence_rate, rate_category
from countywise.functions.sketches import distinct_estimate, distinct_sketch
from countywise.operators.sizing import broadcast_if_small
from countywise.sources.records import has_valid_counts, pooled_counts, pooled_rate
from countywise.storage.keyed import DELETED_COLUMN, KeyedTable
from countywise.storage.scratch import resolve_output_folder
from countywise.storage.tables import Table
from countywise.streaming.runner import (
    BACKLOG_CONFIG,
    Pace,
    upsert_streaming_aggregate,
    read_stream,
)

_COUNTY_DAY_KEY = ["fips_county", "event_day"]


def stream_hourly_state_prevalence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
) -> DataFrame:
    """Upsert hourly totals and prevalence per state into ``hourly_state_prevalence``."""
    state_code = state_prefix(code_from_number(F.col("fips_county"), least=1000))
    totals_df = (
        read_stream(spark, data_dir, "county_counts", pace)
        .filter(has_valid_counts() & state_code.isNotNull())
        .groupBy(F.window("produced_at", "1 hour"), state_code.alias("fips_state"))
        .agg(F.count("*").alias("records"), *pooled_counts())
        .select(F.col("window.start").alias("window_start"), "*", pooled_rate())
        .drop("window")
    )
    table = Table(
        spark, resolve_output_folder(spark, out_dir), "hourly_state_prevalence"
    )
    return upsert_streaming_aggregate(
        totals_df, table, ["window_start", "fips_state"], pace
    )


def stream_approx_active_counties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
) -> DataFrame:
    """Upsert each day's approximate count of distinct reporting counties to ``active_counties``."""
    totals_df = (
        read_stream(spark, data_dir, "county_counts", pace)
        .groupBy(_event_day())
        .agg(
            F.count("*").alias("records"),
            distinct_estimate(distinct_sketch("fips_county")).alias("approx_counties"),
        )
    )
    table = Table(spark, resolve_output_folder(spark, out_dir), "active_counties")
    return upsert_streaming_aggregate(totals_df, table, ["event_day"], pace)


def stream_category_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
) -> DataFrame:
    """Track the days on which a county's pooled rate changed category in ``category_changes``.

    A late row can add or retract a change on its event day and on the county's next day with data.
    Only those days are recomputed from ``daily_county_totals`` and upserted.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    changes_table = get_category_changes_table(spark, out_dir)
    counts_df = read_stream(spark, data_dir, "county_counts", pace).filter(
        has_valid_counts()
    )
    grouped_counts = counts_df.dropna(subset="fips_county").groupBy(
        "fips_county", _event_day()
    )

    def upsert_category_changes(daily_df: DataFrame, batch_id: int) -> None:
        is_current_batch = F.col("batch_id") == batch_id
        updated_counties_df = broadcast_if_small(
            daily_df.filter(is_current_batch).select("fips_county").distinct()
        )
        history_df = _with_previous_category(
            daily_df.join(updated_counties_df, "fips_county", "left_semi"), "batch_id"
        )
        latest_batch_id = F.greatest(
            "batch_id", F.lag("batch_id").over(_county_day_window())
        )
        affected_df = history_df.withColumn("batch_id", latest_batch_id).filter(
            is_current_batch
        )
        is_change = (F.col("map_category") != F.col("previous_category")).eqNullSafe(
            True
        )
        changes_table.upsert(
            affected_df.withColumn(DELETED_COLUMN, ~is_change), batch_id
        )

    totals_table = Table(spark, out_dir, "daily_county_totals")
    daily_df = upsert_streaming_aggregate(
        grouped_counts.agg(*pooled_counts()),
        totals_table,
        _COUNTY_DAY_KEY,
        pace,
        upsert_category_changes,
    )
    schema = _with_previous_category(daily_df).schema
    return changes_table.read(if_missing=schema).select(*schema.names)


def get_category_changes_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of ``stream_category_changes``, readable while the stream runs."""
    table = Table(spark, out_dir, "category_changes")
    return KeyedTable(table, _COUNTY_DAY_KEY, ["batch_id"], upserts_win=True)


def _with_previous_category(daily_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute the rate category for each county-day and for the previous day with data."""
    prevalence = prevalence_rate(F.col("cases"), F.col("population")).alias(
        "prevalence"
    )
    return (
        daily_df.select(*_COUNTY_DAY_KEY, *extra_columns, prevalence)
        .withColumn("map_category", rate_category(F.col("prevalence")))
        .withColumn("previous_day", F.lag("event_day").over(_county_day_window()))
        .withColumn(
            "previous_category", F.lag("map_category").over(_county_day_window())
        )
    )


def _county_day_window() -> WindowSpec:
    return Window.partitionBy("fips_county").orderBy("event_day")


def _event_day() -> Column:
    return F.col("produced_at").cast("date").alias("event_day")
