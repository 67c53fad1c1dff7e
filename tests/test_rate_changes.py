"""Test rate analysis reports against direct aggregations and hand-calculated examples."""

import math
from collections import defaultdict
from itertools import product

import pytest

from countywise.plans import rate_changes
from countywise.plans.reports import publishable_county_cases
from countywise.sources import records
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_physical_plan,
    run_named_statement,
    to_tuples,
)

COLUMNS = ["area_id", "report_year", "fips_county", "cases_asd", "pop", "loaded_at"]


def add_records(inputs, *rows):
    inputs.add("county_records", [dict(zip(COLUMNS, row)) for row in rows])


def compute_pooled_rate(reports, suffix=""):
    return reports[f"cases_asd{suffix}"].sum() / reports[f"pop{suffix}"].sum()


def test_change_components_match_year_over_year_join(spark, data_dir):
    by_year = dict(
        list(
            run_named_statement(data_dir, "usable_reports")
            .to_pandas()
            .groupby(COLUMNS[1])
        )
    )
    expected = []
    for year in sorted(year for year in by_year if year - 1 in by_year):
        for state, current in by_year[year].groupby("fips_state"):
            previous = by_year[year - 1].query("fips_state == @state")
            if previous.empty:
                continue
            matched = current.merge(previous, on="area_id", suffixes=("", "0"))
            effects = [None] * 4
            if not matched.empty:
                weight, prev_weight = (
                    matched[name] / matched[name].sum() for name in ("pop", "pop0")
                )
                effects = [
                    (weight + prev_weight) @ (matched["rate"] - matched["rate0"]) / 2,
                    (weight - prev_weight) @ (matched["rate"] + matched["rate0"]) / 2,
                    compute_pooled_rate(current) - compute_pooled_rate(matched),
                    compute_pooled_rate(matched, "0") - compute_pooled_rate(previous),
                ]
            rates = [
                compute_pooled_rate(previous),
                compute_pooled_rate(current),
                compute_pooled_rate(current) - compute_pooled_rate(previous),
            ]
            expected.append((state, year, len(matched), *rates, *effects))
    actual = sorted(to_tuples(rate_changes.rate_change_components(spark, data_dir)))
    assert actual == [pytest.approx(row, abs=1e-14) for row in sorted(expected)]


def test_area_moving_between_states_counts_as_exit_and_entry(spark, inputs):
    add_records(
        inputs,
        *[(1, year, "01001", 10, 1000) for year in (2020, 2021)],
        *[(2, year, "02001", 10, 1000) for year in (2020, 2021, 2023)],
        (3, 2020, "01001", 30, 1000),
        (3, 2021, "02001", 30, 1000),
        (4, 2021, "01001", None, 1000),
    )
    assert sorted(
        to_tuples(rate_changes.rate_change_components(spark, inputs.path))
    ) == [
        pytest.approx(("01", 2021, 1, 0.02, 0.01, -0.01, 0, 0, 0, -0.01)),
        pytest.approx(("02", 2021, 1, 0.01, 0.02, 0.01, 0, 0, 0.01, 0)),
    ]


def test_inequality_matches_theil_decomposition_at_every_level(spark, data_dir):
    expected = []
    for year, reports in (
        run_named_statement(data_dir, "usable_reports")
        .to_pandas()
        .groupby("report_year")
    ):
        level_rates = [
            reports.groupby(key)[["cases_asd", "pop"]]
            .transform("sum")
            .eval("cases_asd / pop")
            for key in ("report_year", "fips_state", "fips_county", "area_id")
        ]
        shares = reports["cases_asd"] / reports["cases_asd"].sum()
        components = [
            sum(
                share * math.log(a / b)
                for share, a, b in zip(shares, finer, coarser)
                if share
            )
            for coarser, finer in zip(level_rates, level_rates[1:])
        ]
        expected.append(
            pytest.approx(
                (year, compute_pooled_rate(reports), sum(components), *components),
                abs=1e-12,
            )
        )
    assert sorted(to_tuples(rate_changes.rate_inequality(spark, data_dir))) == expected


def test_inequality_with_zero_cases_or_all_cases_in_one_area(spark, inputs):
    add_records(inputs, (1, 2020, "01001", 0, 50))
    add_records(inputs, (1, 2021, "01001", 0, 50), (2, 2021, "01001", 5, 50))
    assert sorted(to_tuples(rate_changes.rate_inequality(spark, inputs.path))) == [
        (2020, 0.0, None, None, None, None),
        pytest.approx((2021, 0.05, math.log(2), 0, 0, math.log(2))),
    ]


def test_vintages_track_revised_moved_and_withdrawn_report(spark, inputs):
    add_records(
        inputs,
        (1, 2020, "01001", 99, 100, timestamp_at(days=0)),
        (1, 2020, "01001", 1, 100, timestamp_at(days=1)),
        (1, 2020, "02001", 2, 100, timestamp_at(days=31)),
        (1, 2020, "02001", None, 100, timestamp_at(days=92)),
    )
    march, april, june = (timestamp_at(days=days).date() for days in (0, 31, 92))
    assert_same_rows(
        rate_changes.rate_vintages(spark, inputs.path),
        [
            ("01", 2020, march, 1, 1, 100, 0.01),
            ("01", 2020, april, 0, 0, 0, None),
            ("02", 2020, april, 1, 2, 100, 0.02),
            ("02", 2020, june, 0, 0, 0, None),
        ],
    )


def test_suppressed_counts_cannot_be_inferred_from_published_data(spark, inputs):
    """Each suppressed cell must vary across tables with identical published output.

    Each year holds a separate test table for a single state.
    """
    counts = [*range(14), 500]
    tables = [*product(counts), *product(counts, repeat=3), (1,) * 11, (2,) * 11]
    rows = [
        (n, year, f"01{n:03d}", cases, 1000)
        for year, table in enumerate(tables)
        for n, cases in enumerate(table)
    ]
    add_records(inputs, *rows)
    published = defaultdict(list)
    tables_by_output = defaultdict(list)
    for row in sorted(publishable_county_cases(spark, inputs.path).collect()):
        table = tables[row.report_year]
        assert row.cases == (None if row.withheld else table[int(row.fips_county[2:])])
        assert row.withheld == (row.rate is None) and row.cases not in range(1, 11)
        published[table].append((row.cases, row.state_total_publishable and sum(table)))
    for table, output in published.items():
        tables_by_output[tuple(output)].append(table)
    for output, candidates in tables_by_output.items():
        assert all(
            len(set(values)) > 1
            for (cases, _), values in zip(output, zip(*candidates))
            if cases is None
        )
    assert published[3, 12, 500] == [(None, 515), (None, 515), (500, 515)]
    assert published[0, 11, 500] == [(0, 511), (11, 511), (500, 511)]


def test_materialized_reports_are_reused_until_records_change(spark, inputs):
    add_records(
        inputs,
        (1, 2020, "01001", 20, 100, timestamp_at()),
        (1, 2020, "01001", 30, 100, timestamp_at(days=1)),
    )
    records.materialize_current_reports(spark, inputs.path)
    stored_df = records.read_usable_reports(spark, inputs.path)
    assert to_tuples(stored_df) == [
        (1, 2020, "01001", 30, 100)
    ] and "Exchange" not in get_physical_plan(stored_df)
    add_records(inputs, (1, 2020, "01001", 40, 100, timestamp_at(days=2)))
    assert to_tuples(records.read_usable_reports(spark, inputs.path)) == [
        (1, 2020, "01001", 40, 100)
    ]
