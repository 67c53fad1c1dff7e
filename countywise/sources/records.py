"""Views over the stored county records, which hold every report and revision per area and year."""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import is_county_code
from countywise.functions.rates import is_proportion
from countywise.operators.latest import latest_per_key
from countywise.operators.sizing import estimate_size_bytes
from countywise.sources.inputs import read_table, table_path
from countywise.storage.files import Location
from countywise.storage.outside import Collection

log = logging.getLogger(__name__)

REPORT_KEY = ["area_id", "report_year"]
LOAD_ORDER = ["loaded_at", "store_id"]
COUNTY_YEAR = ["fips_county", "report_year"]
STATE_YEAR = ["fips_state", "report_year"]
REPORT_VALUE_COLUMNS = ["fips_county", "cases_asd", "pop"]
_SOURCE_DIGEST_NAME = "_made_from"


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_records")


def has_report_key() -> Column:
    return F.col("area_id").isNotNull() & F.col("report_year").isNotNull()


def has_valid_counts() -> Column:
    return is_proportion(F.col("cases_asd"), F.col("pop"))


def has_county_code() -> Column:
    return is_county_code(F.col("fips_county"))


def observed_rate() -> Column:
    """Return the unrounded ``rate`` of each row."""
    return F.try_divide("cases_asd", "pop").alias("rate")


def pooled_counts() -> list[Column]:
    """Return the sum aggregates ``cases`` and ``population``."""
    return [F.sum("cases_asd").alias("cases"), F.sum("pop").alias("population")]


def pooled_rate() -> Column:
    """Return the unrounded ``rate`` computed from pooled counts."""
    return F.try_divide("cases", "population").alias("rate")


def current_reports(records_df: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the most recently loaded record for each area and year.

    Other columns are pruned before the shuffle.
    """
    return latest_per_key(
        records_df.filter(has_report_key()), REPORT_KEY, LOAD_ORDER, columns
    )


def materialize_current_reports(spark: SparkSession, data_dir: str) -> None:
    """Write the optional ``current_reports`` table so downstream jobs can skip deduplication."""
    path = table_path(data_dir, "current_reports")
    source_digest = _compute_records_digest(spark, data_dir)
    Collection("parquet", {"path": path}).replace(
        current_reports(read_records(spark, data_dir))
    )
    (Location(spark, path) / _SOURCE_DIGEST_NAME).write_text(source_digest)


def read_current_reports(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the ``current_reports`` table if up to date, else compute it from the stored records."""
    reports_df = current_reports(read_records(spark, data_dir), *columns)
    materialized_folder = Location(spark, table_path(data_dir, "current_reports"))
    if (materialized_folder / _SOURCE_DIGEST_NAME).exists():
        if (
            materialized_folder / _SOURCE_DIGEST_NAME
        ).read_text() == _compute_records_digest(spark, data_dir):
            return spark.read.schema(reports_df.schema).parquet(
                materialized_folder.path
            )
        log.warning(
            "the records have changed since %s was made, so it is not used",
            materialized_folder.path,
        )
    return reports_df


def read_usable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current reports that have a well-formed county code and valid counts.

    Validation deliberately runs after deduplication: an invalid revision withdraws the report
    rather than restoring the previous version.
    """
    reports_df = read_current_reports(spark, data_dir, *REPORT_VALUE_COLUMNS)
    return reports_df.filter(has_valid_counts() & has_county_code())


def read_county_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usable reports into ``areas``, ``cases`` and ``population`` per county and year."""
    reports_df = read_usable_reports(spark, data_dir)
    return reports_df.groupBy(*COUNTY_YEAR).agg(
        F.count("*").alias("areas"), *pooled_counts()
    )


def _compute_records_digest(spark: SparkSession, data_dir: str) -> str:
    """Compute a digest that changes when a county records file is added, deleted or rewritten."""
    records_df = read_records(spark, data_dir)
    root = table_path(data_dir, "county_records")
    metadata = (
        sorted(records_df.inputFiles()),
        estimate_size_bytes(records_df),
        Location(spark, root).modified(),
    )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()
