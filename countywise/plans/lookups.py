"""Predefined lookup queries on the stored records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions.codes import NUM_COUNTY_CODES, zero_pad
from countywise.operators.find import Filter, build_filter_condition, find
from countywise.operators.latest import first_per_key, latest_per_key
from countywise.sources.inputs import read_table
from countywise.sources.records import (
    LOAD_ORDER,
    REPORT_KEY,
    has_report_key,
    read_records,
)

HIGH_PREVALENCE = {"map_category": ">5%"}
SAVED_FILTERS: dict[str, Filter] = {
    "high_2022": {"report_year": 2022, **HIGH_PREVALENCE},
    "no_code": {"fips_county": None},
    "all": {},
}


def last_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per area and year, with its number of stored ``versions``."""
    keyed_records = read_records(spark, data_dir).filter(has_report_key())
    return latest_per_key(keyed_records, REPORT_KEY, LOAD_ORDER, count_as="versions")


def find_filter(
    spark: SparkSession, data_dir: str, filters: dict[str, Filter] | None = None
) -> DataFrame:
    """Return the records matching each named filter, evaluating all filters in a single scan."""
    records = read_records(spark, data_dir)
    filter_labels = [
        F.when(build_filter_condition(spec), name)
        for name, spec in (filters or SAVED_FILTERS).items()
    ]
    matches = records.select(
        F.explode(F.array(*filter_labels)).alias("filter_name"), *records.columns
    )
    return matches.filter(F.col("filter_name").isNotNull())


def find_limit(spark: SparkSession, data_dir: str, page_size: int = 100) -> DataFrame:
    """Union the first page of high-prevalence records with the full result (``row_limit`` 0)."""
    records = read_records(spark, data_dir)

    def query_with_limit(limit: int) -> DataFrame:
        matches = find(records, HIGH_PREVALENCE, limit, order_by=["store_id"])
        return matches.select(F.lit(limit).alias("row_limit"), "*")

    return query_with_limit(page_size).unionByName(query_with_limit(0))


def find_one(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Return the first stored record for ``year``, if any, for each county in ``county_counts``."""
    lookup_keys = (
        read_table(spark, data_dir, "county_counts")
        .select(F.col("fips_county").alias("requested_code"))
        .filter(F.col("requested_code").between(0, NUM_COUNTY_CODES - 1))
        .distinct()
        .withColumn("fips_county", zero_pad(F.col("requested_code")))
    )
    records = find(read_records(spark, data_dir), {"report_year": year})
    # Safe to broadcast: there are at most NUM_COUNTY_CODES lookup keys.
    matches = records.join(F.broadcast(lookup_keys), "fips_county")
    matches = matches.select("requested_code", *records.columns)
    return first_per_key(matches, ["requested_code"], ["store_id"])
