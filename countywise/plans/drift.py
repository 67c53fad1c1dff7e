"""Monitor sources for outages and for schema drift that would break a load."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions import json_values
from countywise.functions.arrays import first_index
from countywise.functions.codes import map_lookup
from countywise.functions.text import collapse_spaces, strip_footnote_marks
from countywise.functions.times import month_start
from countywise.operators.ordered import OrderedGroups, lag_value
from countywise.operators.versions import build_version_history
from countywise.plans.ingestion import SOURCES, Source
from countywise.sources import feed
from countywise.sources.html_tables import read_grids
from countywise.sources.inputs import read_payloads
from countywise.sources.populations import BRASIL, PAGE_ORDER, USA, read_pages
from countywise.sources.strict_json import DOCUMENT_TYPE
from countywise.storage.scratch import materialize

# Per-country patterns, matched against lowercased headers with footnote marks removed.
_NAME_HEADERS = {
    USA: r"\Astate or territory state or territory\z",
    BRASIL: r"\Aunidade federativa\z",
}
_ESTIMATE_HEADERS = {
    USA: r"\Acensus population july 1, ([0-9]{4}) \(est\.\)\z",
    BRASIL: r"\Apopulação \(estimativa ([0-9]{4})\)\z",
}


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's runs of consecutive fetches that ingestion rejects for the same reason.

    During an outage, the source's table goes stale without any job failing. ``ended_at`` is the
    time of the first fetch after the run, or null if the outage is ongoing.
    """

    def get_fetch_results(source: Source) -> DataFrame:
        parsed = source.parse(source.payloads(spark, data_dir))
        fetch_id = F.col(source.id_column).alias("fetch_id")
        return parsed.select(
            F.lit(source.name).alias("source"), "fetched_at", fetch_id, "reason"
        )

    fetches = materialize(
        reduce(DataFrame.unionByName, map(get_fetch_results, SOURCES))
    )
    runs = build_version_history(
        fetches, ["source"], ["fetched_at", "fetch_id"], ["reason"], "fetches"
    )
    return runs.filter(F.col("reason").isNotNull()).select(
        "source",
        F.col("version_no").alias("run_no"),
        "reason",
        F.col("valid_from").alias("began_at"),
        F.col("valid_to").alias("ended_at"),
        "fetches",
    )


def page_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns each page added or removed since the previous fetch for its country."""
    names = F.array_distinct(F.array_compact("names")).alias("names")
    grids = read_grids(read_pages(spark, data_dir), header_only=True)
    pages = grids.select("country", *PAGE_ORDER, names)
    fetches = OrderedGroups.of(
        materialize(pages.filter(F.size("names") > 0)), ["country"], PAGE_ORDER
    )
    with_previous = fetches.with_columns(
        before=lag_value(F.struct("page_id", "names"))
    ).rows
    changes = F.create_map(
        F.lit("added"),
        F.array_except("names", "before.names"),
        F.lit("removed"),
        F.array_except("before.names", "names"),
    )
    return with_previous.select(
        "*", F.explode(changes).alias("change_type", "changed")
    ).select(
        "page_id",
        F.explode("changed").alias("name"),
        "country",
        F.col("before.page_id").alias("previous_page_id"),
        "change_type",
    )


def match_drifted_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each page's name and estimate columns, tolerating footnote marks and year changes."""
    name_pattern = map_lookup(F.col("country"), _NAME_HEADERS)
    estimate_pattern = map_lookup(F.col("country"), _ESTIMATE_HEADERS)
    normalized_names = F.transform(
        "names", lambda name: F.lower(collapse_spaces(strip_footnote_marks(name)))
    )
    grids = read_grids(read_pages(spark, data_dir), header_only=True)
    matched = grids.withColumn("names", normalized_names).withColumns(
        {
            "name_col": first_index(
                F.col("names"), lambda name: F.rlike(name, name_pattern)
            ),
            "pop_col": first_index(
                F.col("names"), lambda name: F.rlike(name, estimate_pattern)
            ),
        }
    )
    years = F.regexp_extract_all(F.get("names", "pop_col"), estimate_pattern, 1)
    year = F.get(years, 0).cast("int").alias("estimate_year")
    column_positions = [
        F.get("name_starts", index_col).try_cast("int").alias(index_col)
        for index_col in ("name_col", "pop_col")
    ]
    return matched.select("page_id", "country", *column_positions, year)


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects by JSON value type for each month and every field ever seen in the feed."""
    counts = materialize(
        _count_monthly_field_types(read_payloads(spark, data_dir, "feed_payloads"))
    )
    # The collected list is bounded at one entry per calendar month.
    months = counts.filter(F.col("field").isNull()).agg(
        F.collect_list(F.struct("fetch_month", "objects"))
    )
    field_counts = counts.filter(F.col("field").isNotNull()).drop("objects")
    field_months = (
        field_counts.select("field")
        .distinct()
        .select("field", F.inline(months.scalar()))
    )
    return (
        field_months.join(field_counts, ["fetch_month", "field"], "left")
        .fillna(0)
        .withColumn("missing", F.expr("objects - as_string - as_number - as_other"))
    )


def _count_monthly_field_types(payloads: DataFrame) -> DataFrame:
    """Count value types per month and field. The null-field row holds the month's object total."""
    objects = feed.explode_feed_objects(feed.parse_keeping_kinds(payloads))
    entries = F.array_append(
        F.map_entries(F.col("object").cast(DOCUMENT_TYPE)), F.lit(None)
    )
    month = month_start(F.col("fetched_at")).alias("fetch_month")
    values = objects.select(month, "object").select("fetch_month", F.inline(entries))
    values = values.withColumn("kind", json_values.kind(F.col("value")))

    def count_types(*json_types: str) -> Column:
        return F.count_if(F.col("kind").isin(*json_types))

    return values.groupBy("fetch_month", F.col("key").alias("field")).agg(
        F.count("*").alias("objects"),
        count_types("string").alias("as_string"),
        count_types("number").alias("as_number"),
        count_types("boolean", "array", "object").alias("as_other"),
    )
