"""Plausibility checks that filter test traffic and data entry errors out of incoming counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.models.plausibility import SCORE_COLUMNS, score_counts
from countywise.sources.records import read_usable_reports
from countywise.storage.outside import Collection
from countywise.storage.scratch import resolve_output_folder
from countywise.storage.tables import QuarantineSplitter, Table
from countywise.streaming.runner import (
    BACKLOG_CONFIG,
    Pace,
    read_stream,
    start_append_stream,
)


def stream_plausible_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = BACKLOG_CONFIG,
    copy_to: Collection | None = None,
) -> DataFrame:
    """Append counts that are consistent with their county's baseline to ``plausible_counts``.

    Other rows are quarantined with their score and verdict. The baseline is computed from stored
    records each time the stream starts; scoring is stateless.
    """
    table = Table(spark, resolve_output_folder(spark, out_dir), "plausible_counts")
    counts_df = read_stream(spark, data_dir, "county_counts", pace)
    scored_df = score_counts(counts_df, read_usable_reports(spark, data_dir))
    splitter = QuarantineSplitter(
        F.col("verdict") != "usual",
        counts_df.columns,
        [*counts_df.columns, *SCORE_COLUMNS],
    )
    start_append_stream(
        scored_df, table, pace, screen=splitter, copy_to=copy_to
    ).awaitTermination()
    return table.read(if_missing=counts_df.schema)
