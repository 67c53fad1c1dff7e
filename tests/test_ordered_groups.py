"""Test that sliced windows match standard windows while splitting skewed groups across tasks."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from countywise.operators import ordered, sizing
from countywise.operators.asof import asof_join
from countywise.operators.cumulative import with_cumulative_sums
from countywise.operators.literals import create_literal_df
from countywise.operators.medians import exact_medians
from countywise.operators.versions import build_version_history
from countywise.plans import area_rates, quality
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    timestamp_at,
    get_physical_plan,
    read_rows,
)

SCHEMA = "key string, time timestamp_ntz, id long, value long"


@pytest.fixture(scope="module")
def rows():
    """Return rows with two hot keys (one null), many rare keys, tied timestamps and null values."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"cold {rng.randrange(300)}"]),
            timestamp_at(microseconds=rng.randrange(40)),
            row_id,
            rng.choice([None, 1, 1, 1, 1, 1, 1, rng.randrange(1000)]),
        )
        for row_id in range(-2000, 2000)
    ]


def with_ordered_aggregates(groups):
    value = F.col("value")
    value_or_zero = F.zeroifnull("value")
    return groups.with_columns(
        position=ordered.position(),
        so_far=ordered.running_sum(value_or_zero),
        total=ordered.group_sum(value_or_zero),
        greatest=ordered.running_max(value),
        last_large=ordered.running_last(F.when(value > 950, value)),
        before=ordered.lag_value(F.struct(value)),
        after=ordered.lead_value(F.struct(value)),
    ).rows


def with_reference_windows(df, order_cols):
    value = F.col("value")
    value_or_zero = F.zeroifnull("value")
    group_window = Window.partitionBy("key")
    running_window = group_window.orderBy(*order_cols)
    return df.select(
        "*",
        F.row_number().over(running_window),
        F.sum(value_or_zero).over(running_window),
        F.sum(value_or_zero).over(group_window),
        F.max(value).over(running_window),
        F.last(F.when(value > 950, value), ignorenulls=True).over(running_window),
        F.lag(F.struct(value)).over(running_window),
        F.lead(F.struct(value)).over(running_window),
    )


def test_sliced_groups_match_standard_windows(spark, rows):
    df = create_literal_df(spark, rows, SCHEMA)
    groups = ordered.OrderedGroups.of(df, ["key"], ["time", "id"])
    assert groups.is_cut
    assert_same_rows(
        with_ordered_aggregates(groups), with_reference_windows(df, ["time", "id"])
    )


def test_unsliced_groups_match_standard_windows(spark, rows, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", len(rows))
    df = create_literal_df(spark, rows, SCHEMA)
    groups = ordered.OrderedGroups.of(df, ["key"], ["id"])
    assert not groups.is_cut
    assert_same_rows(
        with_ordered_aggregates(groups), with_reference_windows(df, ["id"])
    )


def test_skewed_groups_are_split_into_small_slices(spark, rows):
    groups = ordered.OrderedGroups.of(
        create_literal_df(spark, rows, SCHEMA), ["key"], ["id"]
    )
    slice_sizes_df = groups.sliced.groupBy("key", "_slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < len(rows) / 15


def test_small_groups_are_not_sliced(spark):
    df = spark.range(5000).withColumn("key", F.col("id") % 1000)
    assert not ordered.OrderedGroups.of(df, ["key"], ["id"]).is_cut


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1], row[2]))
    return [
        (key, list(group))
        for key, group in groupby(sorted_rows, key=lambda row: row[0])
    ]


def test_version_history_spans_slice_boundaries(spark, rows):
    expected = []
    for key, group in group_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append((key, version, run[0][3], run[0][1], end_time, len(run)))
    df = create_literal_df(spark, rows, SCHEMA)
    assert_same_rows(
        build_version_history(df, ["key"], ["time", "id"], ["value"], "n"), expected
    )


def test_medians_are_exact(spark, rows):
    squares = [(key, time, row_id, row_id**2 // 9000) for key, time, row_id, _ in rows]
    expected = [
        (key, len(group), float(statistics.median(row[3] for row in group)))
        for key, group in group_by_key(squares)
    ]
    df = create_literal_df(spark, squares, SCHEMA)
    assert_same_rows(exact_medians(df, ["key"], "value", "id"), expected)


def test_outliers_match_sql_for_large_and_small_counties(spark, data_dir, monkeypatch):
    monkeypatch.setattr(area_rates, "MAX_WINDOW_AREAS", 20)
    outliers_df = area_rates.area_rate_outliers(spark, data_dir)
    assert "Union" in get_physical_plan(outliers_df)
    assert_matches_statement(outliers_df, data_dir, "area_rate_outliers")


def test_cumulative_sums_handle_ties_and_skewed_values(spark, rows):
    edge_values = [0.0, 5e-324, 1.0 + 2**-52, -3.5]
    non_null_rows = [
        (key or "", row_id, edge_values[row_id % 4] if value is None else float(value))
        for key, _, row_id, value in rows
    ]
    df = create_literal_df(spark, non_null_rows, "key string, id long, value double")
    actual_df = with_cumulative_sums(
        df, ["key"], "value", {"weight": F.abs("id")}, "id"
    )
    window = Window.partitionBy("key")
    weight_sum = F.sum(F.abs("id"))
    expected_df = df.select(
        "*", weight_sum.over(window.orderBy("value")), weight_sum.over(window)
    )
    assert_same_rows(actual_df, expected_df)


def test_validation_flags_all_but_first_of_many_duplicates(spark, sample_dir, inputs):
    records = read_rows(sample_dir, "county_records")[:2000]
    inputs.add("state_codes", read_rows(sample_dir, "state_codes"))
    inputs.add("county_records", records)
    for rate in (float("nan"), None):
        duplicate = {
            name: value for name, value in records[0].items() if name != "store_id"
        }
        inputs.add("county_records", [{**duplicate, "prevalence_asd": rate}] * 1000)
    violations_df = quality.validate_county_records(spark, inputs.path)
    assert_matches_statement(violations_df, inputs.path, "validate_county_records")


@pytest.mark.parametrize("broadcast", [True, False])
def test_asof_join_matches_latest_fact_at_or_before_event(
    spark, rows, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    facts = [row for row in rows[::40] if row[1] > timestamp_at(microseconds=4)]
    expected = []
    for event in rows:
        matches = [
            fact
            for fact in facts
            if event[0] and fact[0] == event[0] and fact[1] <= event[1]
        ]
        expected.append((*event, *max(matches, default=(None,) * 4)[2:]))
    joined_df = asof_join(
        create_literal_df(spark, rows, SCHEMA),
        create_literal_df(spark, facts, SCHEMA).toDF(
            "key", "since", "fact_id", "figure"
        ),
        keys=["key"],
        event_order=["time", "id"],
        fact_order=["since", "fact_id"],
        values=["fact_id", "figure"],
    )
    assert_same_rows(joined_df, expected)
    assert ("Window" not in get_physical_plan(joined_df)) == broadcast
