"""Change history for records, code lists and populations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.functions.codes import (
    STATE_DIGITS,
    is_county_code,
    is_digits,
    state_prefix,
)
from countywise.operators.asof import asof_join
from countywise.operators.components import connected_components
from countywise.operators.versions import build_version_history
from countywise.sources import code_reports, populations, records
from countywise.sources.inputs import read_payloads
from countywise.sources.states import read_state_codes, with_state_name
from countywise.storage.scratch import materialize


def record_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each area's yearly values with its validity interval."""
    keyed_records = records.read_records(spark, data_dir).filter(
        records.has_report_key()
    )
    return build_version_history(
        keyed_records,
        records.REPORT_KEY,
        records.LOAD_ORDER,
        records.REPORT_VALUE_COLUMNS,
        "loads",
    )


def state_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each state code across all fetches of the code list."""
    code_entries = code_reports.extract_state_codes(
        read_payloads(spark, data_dir, "code_reports")
    )
    states = code_entries.filter(is_digits(F.col("fips_code"), STATE_DIGITS))
    names = materialize(states.withColumn("state_name", F.upper("state_name")))
    return build_version_history(
        names, ["fips_code"], code_reports.REPORT_ORDER, ["state_name"], "reports"
    )


def county_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every county in any code list, with its latest name and first and last seen times.

    Codes ending in 000 represent entire states and are excluded.
    """
    code = F.col("fips_county")
    counties = code_reports.listed_counties(
        read_payloads(spark, data_dir, "code_reports")
    )
    return (
        counties.filter(is_county_code(code) & ~code.endswith("000"))
        .groupBy(code)
        .agg(
            F.max_by("county_name", F.struct(*code_reports.REPORT_ORDER)).alias(
                "county_name"
            ),
            F.count("*").alias("reports"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def population_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to its state's latest published population as of the record's load time."""
    population_df = populations.read_page_populations(
        spark, data_dir, populations.USA
    ).dropna()
    loads = records.read_records(spark, data_dir).select(
        "store_id", "loaded_at", state_prefix(F.col("fips_county")).alias("fips_state")
    )
    joined = asof_join(
        with_state_name(loads, read_state_codes(spark, data_dir)),
        materialize(population_df.withColumn("state_name", F.upper("state_name"))),
        keys=["state_name"],
        event_order=records.LOAD_ORDER,
        fact_order=[*populations.PAGE_ORDER, "row_no"],
        values=["page_id", "usa_state_pop"],
    )
    return joined.select("store_id", "state_name", "page_id", "usa_state_pop")


def county_code_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group county codes connected by shared areas into regions, identified by their minimum code.

    A region keeps the same areas over the years, so its statistics stay comparable. Each area adds
    an edge from each of its codes to its minimum code, which avoids generating all pairs.
    """
    area_codes = (
        records.read_records(spark, data_dir)
        .filter(F.col("area_id").isNotNull() & records.has_county_code())
        .groupBy("area_id")
        .agg(F.collect_set("fips_county").alias("codes"))
        .withColumn("home", F.array_min("codes"))
        .select("home", F.explode("codes").alias("fips_county"))
    )
    edges = materialize(
        area_codes.groupBy("home", "fips_county").agg(F.count("*").alias("areas"))
    )
    regions = connected_components(edges.select("home", "fips_county"))
    code = F.col("fips_county")
    # Count each area only under its minimum code. Each window partition, like each collected set
    # above, is bounded by the 100,000 possible county codes.
    area_count = F.sum(F.when(F.col("home") == code, F.col("areas"))).alias("areas")
    region_window = Window.partitionBy("region_code")
    return (
        edges.groupBy(code)
        .agg(area_count)
        .join(regions, code == F.col("node"), "left")
        .withColumn("region_code", F.coalesce("component", code))
        .select(
            code,
            "region_code",
            F.count("*").over(region_window).alias("region_counties"),
            F.sum("areas").over(region_window).alias("region_areas"),
        )
    )
