"""Enrich county records with their state, its Brazilian counterpart and both populations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import (
    STATE_DIGITS,
    is_digits,
    repaired_code,
    state_prefix,
)
from countywise.operators.columns import quoted
from countywise.operators.sizing import broadcast_if_small
from countywise.plans import ingestion
from countywise.sources import documents
from countywise.sources.feed import OTHER_FIELDS
from countywise.sources.inputs import read_collection
from countywise.sources.records import read_records
from countywise.sources.states import StateLookups
from countywise.storage.outside import DocumentStore
from countywise.storage.scratch import resolve_output_folder
from countywise.storage.tables import Table

ENRICHED_TABLE = "enriched_counties"


def drop_store_ids(df: DataFrame) -> DataFrame:
    """Drop store-generated ids, which have no meaning outside the source table."""
    return df.drop("store_id", documents.STORE_KEY)


def with_state_code(facts: DataFrame, pad_to: int | None = None) -> DataFrame:
    """Cast ``fips_county`` to string and derive ``fips_state`` from it."""
    code = F.col("fips_county")
    return facts.withColumns(
        {"fips_county": code.cast("string"), "fips_state": state_prefix(code, pad_to)}
    )


def enrich(
    facts: DataFrame, lookups: StateLookups, pad_to: int | None = None
) -> DataFrame:
    """Add state names and populations to each fact row, passing extra columns through.

    Codes are used as is; pass ``pad_to=5`` to restore missing leading zeros. If the lookups are
    small enough to broadcast, the facts are never shuffled.
    """
    name_columns = ["br_state", "state_name"]
    pop_columns = ["usa_state_pop", "br_state_pop"]
    keyed_facts = with_state_code(drop_store_ids(facts), pad_to).drop(
        *name_columns, *pop_columns
    )
    return lookups.describe(keyed_facts).select(
        *name_columns, *map(quoted, keyed_facts.columns), *pop_columns
    )


def enrich_counties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Rebuild ``enriched_counties`` from the stored records and lookups, and return its rows.

    Safe to run on a schedule: every run is a full refresh, and readers see the previous version
    until the new one is complete.
    """
    table = Table(spark, resolve_output_folder(spark, out_dir), ENRICHED_TABLE)
    return table.refresh(_build_enriched_records(spark, data_dir, file_format))


def enrich_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rebuild ``enriched_counties`` from the snapshots that ingestion published in ``out_dir``."""

    def read_snapshot(source: ingestion.Source) -> DataFrame:
        return source.stored(Table(spark, out_dir, source.name))

    lookups = StateLookups(
        read_snapshot(ingestion.STATE_CODES),
        read_snapshot(ingestion.USA_POPULATION),
        read_snapshot(ingestion.BRASIL_POPULATION),
    )
    facts = read_snapshot(ingestion.COUNTY_FEED).drop("fetched_at")
    return Table(spark, out_dir, ENRICHED_TABLE).refresh(enrich(facts, lookups))


def raw_to_enriched(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full batch pipeline: ingest raw payloads into four snapshots, then enrich them.

    Enrichment reads only published snapshots, so it can be rerun on its own after an interruption.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    ingestion.ingest_sources(spark, data_dir, out_dir)
    return enrich_snapshots(spark, out_dir).drop(OTHER_FIELDS)


def evolve_final_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``enriched_feed`` from the landed feed, adding a typed column for each extra field.

    Uses the stored lookup tables. Returns the non-null values of the extra columns, read back from
    the written table and unpivoted to one value per row.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    source = ingestion.COUNTY_FEED
    ingestion.ingest_county_feed(spark, data_dir, out_dir)
    facts = source.stored(Table(spark, out_dir, source.name)).drop("fetched_at")
    facts = facts.withColumnRenamed(OTHER_FIELDS, "document")
    enriched = enrich(facts, StateLookups.read(spark, data_dir))
    flattened = documents.flatten_documents(enriched, documents.infer_fields(facts))
    written = Table(spark, out_dir, "enriched_feed").refresh(flattened)
    extra_columns = written.columns[len(enriched.columns) - 1 :]
    return documents.unpivot_fields(
        written, extra_columns, "payload_id", "position", "state_name"
    )


def enrich_counties_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record, with repaired codes, lenient name matching and numeric populations."""
    code = F.col("fips_county")
    repaired = read_records(spark, data_dir).withColumn(
        "fips_county", repaired_code(code)
    )
    enriched = StateLookups.read(spark, data_dir).describe_tolerantly(
        with_state_code(repaired)
    )
    return enriched.select(
        "store_id",
        "fips_county",
        "state_name",
        "usa_state_pop",
        "br_state",
        "br_state_pop",
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup matches and output rows per state code to reveal unmatched keys and fan-out."""
    lookups = StateLookups.read(spark, data_dir)

    def with_match_count(
        states: DataFrame, lookup: DataFrame, key: str, count_col: str
    ) -> DataFrame:
        match_counts = lookup.groupBy(F.upper(key).alias(key)).agg(
            F.count("*").alias(count_col)
        )
        return states.join(broadcast_if_small(match_counts), key, "left").fillna(
            0, count_col
        )

    def join_fanout(count_col: str) -> Column:
        return F.greatest(count_col, F.lit(1))

    records = with_state_code(read_records(spark, data_dir))
    states = lookups.with_names(
        records.groupBy("fips_state").agg(F.count("*").alias("records"))
    )
    states = with_match_count(states, lookups.usa, "state_name", "usa_matches")
    states = with_match_count(states, lookups.brasil, "br_state", "br_matches")
    return states.select(
        "fips_state",
        "records",
        "state_name",
        "br_state",
        "usa_matches",
        "br_matches",
        (
            F.col("records") * join_fanout("usa_matches") * join_fanout("br_matches")
        ).alias("output_rows"),
    )


def export_enriched_by_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the enriched records as JSON Lines partitioned by state, and return a manifest.

    Records without a known state go to the 'unknown' partition. The manifest is computed by reading
    the files back. A rerun overwrites the entire export at the same path, leaving no stale
    partitions. Each task writes its own rows for each state, regardless of the state's size.
    """
    state = F.col("fips_state")
    is_known = F.col("state_name").isNotNull() & is_digits(state, STATE_DIGITS)
    records = _build_enriched_records(spark, data_dir).withColumn(
        "folder", F.when(is_known, state).otherwise("unknown")
    )
    export = DocumentStore(resolve_output_folder(spark, out_dir)).collection(
        "enriched_by_state"
    )
    export.replace(records, partition_by=["folder"])
    return (
        export.read(spark, records.schema)
        .groupBy("folder")
        .agg(
            F.count("*").alias("documents"),
            F.coalesce(F.sum("cases_asd"), F.lit(0)).alias("cases"),
            F.count("usa_state_pop").alias("with_usa_pop"),
            F.count("br_state_pop").alias("with_br_pop"),
            F.coalesce(F.sum(F.length("county_name")), F.lit(0)).alias("name_chars"),
        )
    )


def _build_enriched_records(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    records = read_collection(spark, data_dir, "county_records", file_format)
    return enrich(records, StateLookups.read(spark, data_dir, file_format))
