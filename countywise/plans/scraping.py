"""Schemaless views for inspecting raw source payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.sources import documents, feed, html_tables
from countywise.sources.inputs import read_payloads
from countywise.sources.populations import read_pages
from countywise.sources.strict_json import decode_utf8
from countywise.storage.scratch import materialize, resolve_output_folder
from countywise.storage.tables import Table


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each feed object's fields with their JSON types and values, assuming no schema."""
    return feed.extract_feed_values(read_payloads(spark, data_dir, "feed_payloads"))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's table as a rectangular grid of cell text, one row per grid position."""
    return html_tables.explode_grid_cells(_read_page_grids(spark, data_dir), "page_id")


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each page's multi-level table header into one name per column."""
    return html_tables.column_names(
        _read_page_grids(spark, data_dir, header_only=True), "page_id"
    )


def html_table_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named values from each page's table, typed as numeric if the entire column is."""
    return html_tables.extract_typed_values(
        _read_page_grids(spark, data_dir), "page_id"
    )


def infer_document_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the topic's JSON objects to the ``documents`` table and return the inferred schema."""
    messages = read_payloads(spark, data_dir, "topic_messages")
    parsed = documents.parse_documents(messages, decode_utf8(F.col("value")))
    fields = materialize(documents.infer_fields(parsed))
    table = Table(spark, resolve_output_folder(spark, out_dir), "documents")
    rows_written = table.replace(
        documents.flatten_documents(parsed, fields), allow_empty=True
    )
    return fields.withColumn("missing", rows_written - F.col("filled"))


def _read_page_grids(
    spark: SparkSession, data_dir: str, header_only: bool = False
) -> DataFrame:
    return html_tables.read_grids(read_pages(spark, data_dir), header_only=header_only)
