"""Input table schemas and readers. Each table is a file or folder ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countywise.operators.columns import require_columns
from countywise.operators.sizing import spread

SCHEMAS = {
    # Raw payloads: one row per fetch.
    "feed_payloads": "payload_id bigint, fetched_at timestamp_ntz, status_code int, body string",
    "code_reports": "report_id bigint, fetched_at timestamp_ntz, text string",
    "population_pages": "page_id bigint, country string, fetched_at timestamp_ntz, html string",
    # Stored collections.
    "county_records": (
        "store_id bigint, area_id bigint, report_year int, fips_county string, county_name string,"
        " cases_asd bigint, pop bigint, prevalence_asd double, prevalence_asd_ci string,"
        " map_category string, loaded_at timestamp_ntz"
    ),
    "state_codes": "line_no bigint, fips_code string, state_name string",
    "usa_populations": "store_id bigint, state_name string, usa_state_pop bigint",
    "brasil_populations": "store_id bigint, br_state string, br_state_pop string",
    # Producer and consumer inputs for the message topic.
    "county_counts": (
        "count_id bigint, fips_county bigint, county_name string, cases_asd bigint, pop bigint,"
        " produced_at timestamp_ntz"
    ),
    "topic_messages": "partition_id bigint, msg_offset bigint, sent_at timestamp_ntz, value binary",
}


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    return f"{data_dir}/{name}.{file_format}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a payload or message table with enough partitions to parse it on all cores."""
    return spread(read_table(spark, data_dir, name))


def read_collection(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a stored table, merging the schemas of all its files.

    Applying the declared schema would drop extra columns and fill missing ones with nulls.
    """
    path = table_path(data_dir, name, file_format)
    return require_declared_columns(
        spark.read.load(path, file_format, mergeSchema=True), name
    )


def require_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Raise if ``df`` lacks any of the table's declared columns. Only ``store_id`` is optional."""
    declared_cols = StructType.fromDDL(SCHEMAS[name]).names
    return require_columns(
        df, [column for column in declared_cols if column != "store_id"], name
    )
