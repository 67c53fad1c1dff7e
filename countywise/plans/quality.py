"""Data quality checks and repairs for the stored records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.functions import codes, rates
from countywise.functions.draws import DEFAULT_SEED
from countywise.functions.text import full_match
from countywise.operators.columns import with_column_no_pushdown
from countywise.operators.latest import first_per_key
from countywise.operators.near_matches import find_fuzzy_matches
from countywise.operators.ordered import OrderedGroups, position
from countywise.operators.profile import profile_columns
from countywise.operators.sampling import stratified_sample
from countywise.operators.sizing import broadcast_if_small
from countywise.sources.inputs import read_table
from countywise.sources.records import (
    has_county_code,
    has_report_key,
    has_valid_counts,
    read_records,
)
from countywise.sources.states import read_state_codes, with_state_name
from countywise.storage.scratch import materialize, resolve_output_folder
from countywise.storage.tables import QuarantineSplitter, Table

RATE_TOLERANCE = 1e-7


def published_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose published rate or category is inconsistent with their counts."""
    cases = F.col("cases_asd")
    pop = F.col("pop")
    expected = F.col("expected_rate")
    # Spark treats NaN as greater than any tolerance, so it is flagged as a mismatch, like null.
    rate_matches = F.abs(F.col("prevalence_asd") - expected) <= RATE_TOLERANCE
    records = read_records(spark, data_dir).filter(rates.has_rate(cases, pop))
    return (
        with_column_no_pushdown(
            records, "expected_rate", rates.prevalence_rate(cases, pop)
        )
        .select("store_id", "prevalence_asd", "map_category", expected)
        .withColumn("expected_category", rates.rate_category(expected))
        .withColumn("rate_wrong", ~rate_matches.eqNullSafe(True))
        .withColumn(
            "category_wrong",
            ~F.col("map_category").eqNullSafe(F.col("expected_category")),
        )
        .filter("rate_wrong or category_wrong")
    )


def parse_interval_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published label, such as '0.023 (0.017-0.029)' or '0.0 (-)', split into numbers."""
    number_re = r"[0-9]+(?:\.[0-9]+)?"
    label = F.replace(F.col("prevalence_asd_ci"), F.lit(" "))
    label_format = (
        F.when(label.isNull(), "missing")
        .when(
            full_match(label, rf"{number_re}\({number_re}[-–]{number_re}\)"), "interval"
        )
        .when(full_match(label, rf"{number_re}\(-\)"), "bare")
        .otherwise("malformed")
    )

    def parse_number(index: int, *formats: str) -> Column:
        return F.when(
            F.col("form").isin(*formats), F.get("parts", index).try_cast("double")
        )

    return (
        read_records(spark, data_dir)
        .select(
            "store_id",
            label_format.alias("form"),
            F.split(label, "[-–()]").alias("parts"),
        )
        .select(
            "store_id",
            "form",
            parse_number(0, "interval", "bare").alias("estimate"),
            parse_number(1, "interval").alias("lower_ci"),
            parse_number(2, "interval").alias("upper_ci"),
        )
        .withColumn(
            "in_order", F.col("estimate").between(F.col("lower_ci"), F.col("upper_ci"))
        )
    )


def with_rule_violations(records: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add a ``rules`` array listing the validation rules that each record violates."""
    code = F.col("fips_county")
    cases = F.col("cases_asd")
    pop = F.col("pop")
    dedup_columns = [name for name in records.columns if name != "store_id"]
    ranked = OrderedGroups.of(records, dedup_columns, ["store_id"]).with_columns(
        _copy_no=position()
    )
    states = state_codes.select(F.col("fips_code").alias("_state")).distinct()
    violations = {
        "missing_key": ~has_report_key(),
        "bad_code": ~has_county_code(),
        "unknown_state": has_county_code() & F.col("_state").isNull(),
        "bad_pop": pop.isNull() | (pop <= 0),
        "missing_cases": cases.isNull(),
        "bad_cases": (cases < 0) | (cases > pop),
        "repeated": F.col("_copy_no") > 1,
    }
    rules = F.array(
        *[F.when(cond, rule).otherwise("") for rule, cond in violations.items()]
    )
    join_condition = codes.state_prefix(code) == F.col("_state")
    joined = ranked.rows.join(broadcast_if_small(states), join_condition, "left")
    return joined.select(*records.columns, F.array_remove(rules, "").alias("rules"))


def validate_county_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split records into ``clean_records`` and its quarantine, and return all rule violations."""
    clean_table = Table(spark, resolve_output_folder(spark, out_dir), "clean_records")
    records = read_records(spark, data_dir)
    validated = with_rule_violations(records, read_state_codes(spark, data_dir))
    splitter = QuarantineSplitter(
        F.size("rules") > 0, records.columns, validated.columns
    )
    clean_table.replace(validated, allow_empty=True, screen=splitter)
    return (
        clean_table.quarantine()
        .read()
        .select("store_id", F.explode("rules").alias("rule"))
    )


def lost_zero_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four-digit county codes and the state each maps to before and after zero-padding."""
    code = F.col("fips_county")
    is_short = F.length(code) == 4
    short_codes = (
        read_records(spark, data_dir)
        .filter(full_match(code, "0?[0-9]{4}"))
        .groupBy(codes.zero_pad(code).alias("padded_code"))
        .agg(
            F.count_if(is_short).alias("records"),
            F.count_if(~is_short).alias("padded_records"),
        )
        .filter("records > 0")
        .withColumn("fips_county", F.substring("padded_code", 2, 4))
    )
    state_codes = read_state_codes(spark, data_dir)
    for name, column in {
        "state_unpadded": "fips_county",
        "state_padded": "padded_code",
    }.items():
        with_join_key = short_codes.withColumn(
            "fips_state", codes.state_prefix(F.col(column))
        )
        short_codes = with_state_name(with_join_key, state_codes, name=name)
    return short_codes.select(
        "fips_county",
        "records",
        "padded_code",
        "padded_records",
        "state_unpadded",
        "state_padded",
    )


def profile_county_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and string length for every record column."""
    return profile_columns(read_records(spark, data_dir))


def recover_missing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing or invalid county codes by fuzzy matching on county name.

    Each code's canonical name is its most frequent one. The maximum edit distance is two, and a
    code is recovered only if it is the unique best match. Each distinct name is matched once.
    """
    collapsed_name = F.regexp_replace(F.upper("county_name"), r"\s+", " ")
    normalized_name = F.nullif(F.trim(collapsed_name), F.lit("")).alias("name")
    records = read_records(spark, data_dir)
    invalid_records = records.filter(~has_county_code()).select(
        "store_id", normalized_name
    )

    name_variants = (
        records.groupBy("fips_county", "county_name")
        .count()
        .filter(has_county_code())
        .groupBy("fips_county", normalized_name)
        .agg((-F.sum("count")).alias("rarity"))
        .filter(F.col("name").isNotNull())
    )
    canonical_names = materialize(
        first_per_key(name_variants, ["fips_county"], ["rarity", "name"])
        .groupBy(F.col("name").alias("known_name"))
        .agg(F.count("*").alias("codes"), F.min("fips_county").alias("code"))
    )
    matches_by_distance = (
        find_fuzzy_matches(invalid_records, canonical_names, "name", "known_name")
        .join(broadcast_if_small(canonical_names), "known_name")
        .groupBy("name", "distance")
        .agg(
            F.sum("codes").cast("int").alias("candidates"), F.min("code").alias("code")
        )
    )
    best_matches = materialize(
        first_per_key(matches_by_distance, ["name"], ["distance"])
    )
    return invalid_records.join(
        broadcast_if_small(best_matches), "name", "left"
    ).select(
        "store_id",
        "distance",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("code")).alias("recovered_code"),
    )


def reconcile_counts_with_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source counts with the stored records for every county in either table."""

    def aggregate_by_county(table_name: str, code: Column, prefix: str) -> DataFrame:
        valid_rows = read_table(spark, data_dir, table_name).filter(has_valid_counts())
        county_totals = valid_rows.groupBy(code.alias("fips_county")).agg(
            F.count("*").alias(f"{prefix}_rows"),
            (F.sum("cases_asd") / F.sum("pop")).alias(f"{prefix}_rate"),
        )
        return county_totals.filter(F.col("fips_county").isNotNull())

    code = F.col("fips_county")
    counts = aggregate_by_county(
        "county_counts", codes.code_from_number(code, least=1000), "count"
    )
    records = aggregate_by_county(
        "county_records", codes.code_from_digits(code), "record"
    )
    match_status = (
        F.when(F.col("record_rows").isNull(), "counts_only")
        .when(F.col("count_rows").isNull(), "records_only")
        .otherwise("both")
    )
    return counts.join(records, "fips_county", "full").select(
        "fips_county",
        match_status.alias("side"),
        F.coalesce("count_rows", F.lit(0)).alias("count_rows"),
        F.coalesce("record_rows", F.lit(0)).alias("record_rows"),
        "count_rate",
        "record_rate",
        F.try_divide("count_rate", "record_rate").alias("rate_ratio"),
    )


def stratified_record_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible, weighted audit sample covering every state code and category."""
    state = codes.state_prefix(F.col("fips_county")).alias("fips_state")
    records = read_records(spark, data_dir).select("store_id", state, "map_category")
    return stratified_sample(
        records, ["fips_state", "map_category"], "store_id", one_in, seed
    )
