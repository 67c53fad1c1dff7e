"""Intermediate stages of the main jobs, each runnable independently on the full input.

Use these to inspect a stage's input and output when debugging a final table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions import text
from countywise.functions.codes import COUNTY_DIGITS, state_prefix
from countywise.plans.enrichment import with_state_code, drop_store_ids
from countywise.plans.prevalence import prevalence_fields, with_prevalence
from countywise.sources import code_reports, populations
from countywise.sources.code_reports import COUNTY_MARKER, STATE_MARKER
from countywise.sources.inputs import read_collection, read_payloads, read_table
from countywise.sources.messages import decode_messages, encode_record
from countywise.sources.states import StateLookups, read_state_codes, with_state_name

# Code report parsing


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each code report into lines, numbered from 1."""
    lines = F.posexplode(text.split_lines(F.col("text"))).alias("line_no", "line")
    lines_df = read_payloads(spark, data_dir, "code_reports").select("report_id", lines)
    return lines_df.withColumn("line_no", F.col("line_no") + 1)


def marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines containing the state section marker, the county section marker, or both."""
    line = F.col("line")
    flags = {
        "opens": line.contains(STATE_MARKER),
        "closes": line.contains(COUNTY_MARKER),
    }
    return report_lines(spark, data_dir).withColumns(flags).filter("opens or closes")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into tokens, indexed from 0."""
    tokens = F.posexplode(text.whitespace_tokens(F.col("line"))).alias(
        "token_idx", "token"
    )
    return report_lines(spark, data_dir).select("report_id", "line_no", tokens)


def line_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count, first token and remainder of each line."""
    tokens = text.whitespace_tokens(F.col("line"))
    head, rest = text.split_head_tail(tokens)
    columns = {"tokens": F.size(tokens), "head": head, "rest": rest}
    return report_lines(spark, data_dir).withColumns(columns).drop("line")


def state_section_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each code report's state section, including blank lines."""
    reports = read_payloads(spark, data_dir, "code_reports")
    sections = code_reports.with_section(reports, STATE_MARKER, COUNTY_MARKER)
    return sections.select("report_id", F.inline("section"))


def listed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that parses as a code and a name, regardless of section."""
    return code_reports.parse_code_name_entries(
        report_lines(spark, data_dir), "code", "name"
    )


# Population page parsing


def published_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both countries' populations, with page headers mapped to canonical column names."""
    return populations.read_page_populations(
        spark, data_dir, *populations.HEADERS
    ).drop("fetched_at")


def population_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and value columns used by the population join from each US page."""
    populations_df = populations.read_page_populations(spark, data_dir, populations.USA)
    return populations_df.select("page_id", "state_name", "usa_state_pop")


def population_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published state name with its join key, preserving accents and marks."""
    name = F.coalesce("state_name", "br_state")
    df = published_populations(spark, data_dir)
    return df.select(
        "page_id", "row_no", name.alias("name"), F.upper(name).alias("join_key")
    )


# Record enrichment


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the stored records, validating that the required ones are present."""
    return read_collection(spark, data_dir, "county_records")


def records_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored records without their store-generated IDs."""
    return drop_store_ids(stored_records(spark, data_dir))


def records_with_state_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each record's state code, derived from its county code prefix."""
    return with_state_code(records_without_ids(spark, data_dir))


def records_with_state_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current state name for each record's state code."""
    codes = read_state_codes(spark, data_dir)
    return with_state_name(records_with_state_code(spark, data_dir), codes)


def records_with_usa_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to every US population row matching its state name."""
    lookups = StateLookups.read(spark, data_dir)
    return lookups.with_usa_population(records_with_state_name(spark, data_dir))


def records_with_counterpart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the Brazilian counterpart that each record's state is compared with."""
    return StateLookups.read(spark, data_dir).with_names(
        records_with_state_code(spark, data_dir)
    )


def records_with_brasil_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to every population row matching its Brazilian counterpart's name."""
    lookups = StateLookups.read(spark, data_dir)
    return lookups.with_brasil_population(records_with_counterpart(spark, data_dir))


# Producing and consuming counts


def count_codes_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's integer codes as the unpadded strings enrichment would receive."""
    counts = with_state_code(read_table(spark, data_dir, "county_counts"))
    return counts.select("count_id", "fips_county")


def count_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each count's state code from both the raw and the zero-padded county code."""
    code = F.col("fips_county")
    return read_table(spark, data_dir, "county_counts").select(
        "count_id",
        state_prefix(code).alias("fips_state"),
        state_prefix(code, pad_to=COUNTY_DIGITS).alias("padded_state"),
    )


def count_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count with its rounded prevalence rate."""
    return prevalence_fields(spark, data_dir).drop("prevalence_asd_ci", "map_category")


def count_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count's prevalence rate and the label derived from it."""
    return prevalence_fields(spark, data_dir).drop("cases_asd", "pop", "map_category")


def count_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count's prevalence rate and map category."""
    return prevalence_fields(spark, data_dir).drop(
        "cases_asd", "pop", "prevalence_asd_ci"
    )


def encoded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each count as the producer would, without sending the message."""
    records = with_prevalence(read_table(spark, data_dir, "county_counts"))
    return records.select("count_id", encode_record().cast("string").alias("value"))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize each message as the consumer would, without storing the result."""
    return decode_messages(read_table(spark, data_dir, "topic_messages")).drop("value")
