"""Ingest the four raw sources into their tables.

Each load writes invalid payloads to ``<table>_quarantine`` with a rejection reason and overwrites
the table with records from the valid ones. If no payload is valid, the table is left unchanged.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countywise.operators.literals import create_empty_df, create_literal_df
from countywise.session import run_concurrently
from countywise.sources import code_reports, feed, populations
from countywise.sources.inputs import SCHEMAS, read_payloads
from countywise.storage.scratch import resolve_output_folder
from countywise.storage.tables import EmptyLoadError, QuarantineSplitter, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """Configuration for reading a source's raw payloads and parsing them into records."""

    name: str
    landed_in: str
    id_column: str
    payload_column: str
    parse: Callable[[DataFrame], DataFrame]
    """Returns one row per payload with a rejection ``reason``, which is null if it is accepted."""
    unpack: Callable[[DataFrame], DataFrame]
    """Explodes parsed payloads into one row per record, keeping one row per rejected payload."""
    record_columns: Sequence[str]
    paged: bool = False
    """Whether the payloads are pages of one load. If not, each fetch supersedes the last."""
    country: str | None = None
    findings: Sequence[str] = ()
    """Diagnostic columns from parsing that help explain a rejection."""

    def payloads(self, spark: SparkSession, data_dir: str) -> DataFrame:
        payloads = read_payloads(spark, data_dir, self.landed_in)
        return (
            payloads.filter(F.col("country") == self.country)
            if self.country
            else payloads
        )

    def records(self, payloads: DataFrame) -> DataFrame:
        accepted = self.parse(payloads).filter(~_is_rejected())
        return self.unpack(accepted).select(*self.record_columns)

    def rejected_columns(self, payloads: DataFrame) -> list[str]:
        return [*payloads.columns, "reason", *self.findings]

    def stored(self, table: Table) -> DataFrame:
        """Read ``table``, or return an empty DataFrame if no load has succeeded yet."""
        if table.exists():
            return table.read()
        empty_payloads = create_empty_df(
            table.spark, StructType.fromDDL(SCHEMAS[self.landed_in])
        )
        return create_empty_df(table.spark, self.records(empty_payloads).schema)


@dataclass(frozen=True)
class LoadReport:
    source: str
    payloads: int
    accepted: int
    rejected: int
    newest_id: int | None
    rows_written: int

    SCHEMA = (
        "source string, payloads bigint, accepted bigint, rejected bigint, newest_id bigint,"
        " rows_written bigint"
    )


def _build_page_source(country: str) -> Source:
    return Source(
        name=f"{country}_population",
        landed_in="population_pages",
        id_column="page_id",
        payload_column="html",
        parse=partial(populations.parse_pages, country=country),
        unpack=lambda grids: populations.unpack_populations(grids, country),
        record_columns=populations.population_columns(country),
        country=country,
        findings=["names"],
    )


COUNTY_FEED = Source(
    name="county_feed",
    landed_in="feed_payloads",
    id_column="payload_id",
    payload_column="body",
    parse=lambda payloads: feed.with_whole_objects(feed.parse_payloads(payloads)),
    unpack=feed.unpack_whole_records,
    record_columns=[*feed.RECORD_COLUMNS, feed.OTHER_FIELDS],
    paged=True,
)
STATE_CODES = Source(
    name="state_codes",
    landed_in="code_reports",
    id_column="report_id",
    payload_column="text",
    parse=code_reports.parse_reports,
    unpack=code_reports.unpack_state_entries,
    record_columns=code_reports.STATE_COLUMNS,
)
USA_POPULATION = _build_page_source(populations.USA)
BRASIL_POPULATION = _build_page_source(populations.BRASIL)
SOURCES = (COUNTY_FEED, STATE_CODES, USA_POPULATION, BRASIL_POPULATION)


def load_all(source: Source, payloads: DataFrame, table: Table) -> LoadReport:
    """Load the records of all accepted payloads, parsing, counting and writing in a single pass."""
    parsed, observation = _parse_and_count(source, payloads)
    rejected_payload = F.when(_is_rejected(), F.col(source.payload_column))
    rows = source.unpack(parsed.withColumn(source.payload_column, rejected_payload))
    splitter = QuarantineSplitter(
        _is_rejected(), source.record_columns, source.rejected_columns(payloads)
    )
    try:
        rows_written = table.replace(rows, screen=splitter)
    except EmptyLoadError:
        rows_written = 0
    return _build_load_report(source, observation, rows_written)


def load_newest(source: Source, payloads: DataFrame, table: Table) -> LoadReport:
    """Load only the records of the latest accepted payload, which is re-read by its ID."""
    parsed, observation = _parse_and_count(source, payloads)
    rejected = parsed.filter(_is_rejected()).select(*source.rejected_columns(payloads))
    table.quarantine().replace(rejected, allow_empty=True)
    latest = payloads.filter(F.col(source.id_column) == observation.get["newest_id"])
    rows_written = (
        table.replace(source.records(latest)) if observation.get["accepted"] else 0
    )
    return _build_load_report(source, observation, rows_written)


def _is_rejected() -> Column:
    return F.col("reason").isNotNull()


def _parse_and_count(
    source: Source, payloads: DataFrame
) -> tuple[DataFrame, Observation]:
    recency_key = F.when(~_is_rejected(), F.struct("fetched_at", source.id_column))
    observation = Observation()
    parsed = source.parse(payloads).observe(
        observation,
        F.count("*").alias("payloads"),
        F.count(recency_key).alias("accepted"),
        F.count("reason").alias("rejected"),
        F.max_by(source.id_column, recency_key).alias("newest_id"),
    )
    return parsed, observation


def _build_load_report(
    source: Source, observation: Observation, rows_written: int
) -> LoadReport:
    if not rows_written:
        log.warning(
            "%s has no usable payload, so its table stays as it was", source.name
        )
    return LoadReport(source.name, **observation.get, rows_written=rows_written)


def ingest_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the snapshots of all four sources and return one load report per source.

    The feed snapshot contains all accepted responses; the others contain their latest valid
    fetch. The loads run concurrently. If one fails, the others still finish and are published
    before its error is raised.
    """
    out_dir = resolve_output_folder(spark, out_dir)

    def refresh_source(source: Source) -> LoadReport:
        load_fn = load_all if source.paged else load_newest
        return load_fn(
            source, source.payloads(spark, data_dir), Table(spark, out_dir, source.name)
        )

    reports = run_concurrently(
        spark, [partial(refresh_source, source) for source in SOURCES]
    )
    return create_literal_df(spark, map(astuple, reports), LoadReport.SCHEMA)


def ingest_county_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``county_feed`` with one typed record per object in the accepted feed responses.

    The table also stores each record's fetch time and any extra fields with their JSON types.
    """
    return _ingest(spark, data_dir, out_dir, COUNTY_FEED, "county_feed").drop(
        feed.OTHER_FIELDS
    )


def ingest_state_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``state_code_fetches`` with the state section of every raw code report."""
    return _ingest(spark, data_dir, out_dir, STATE_CODES, "state_code_fetches")


def ingest_usa_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``usa_population_fetches`` with the state populations from every US page."""
    return _ingest(spark, data_dir, out_dir, USA_POPULATION, "usa_population_fetches")


def ingest_brasil_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``brasil_population_fetches`` with population data from every Brazilian page."""
    return _ingest(
        spark, data_dir, out_dir, BRASIL_POPULATION, "brasil_population_fetches"
    )


def _ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None, source: Source, name: str
) -> DataFrame:
    table = Table(spark, resolve_output_folder(spark, out_dir), name)
    load_all(source, source.payloads(spark, data_dir), table)
    return source.stored(table).drop("fetched_at")
