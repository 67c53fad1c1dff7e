import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest

from countywise.plans import estimates, quality
from tests.support import read_rows, to_tuples


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def read_valid_fips_records(data_dir):
    records = read_rows(data_dir, "county_records")
    return [
        r
        for r in records
        if len(code := r["fips_county"] or "") == 5 and code.isdigit()
    ]


def test_approx_distinct_areas(spark, data_dir):
    areas_by_group = defaultdict(list)
    for r in read_valid_fips_records(data_dir):
        if r["area_id"] is not None and r["report_year"] is not None:
            for group in product(
                [r["fips_county"][:2], "all"], [str(r["report_year"]), "all"]
            ):
                areas_by_group[group].append(r["area_id"])
    assert sorted(to_tuples(estimates.approx_distinct_areas(spark, data_dir))) == [
        (*group, len(ids), approx_count(len(set(ids))))
        for group, ids in sorted(areas_by_group.items())
    ]


def test_approx_rolling_reporting_areas(spark, data_dir):
    areas_by_day = defaultdict(list)
    for record in read_rows(data_dir, "county_records"):
        if record["area_id"] is not None:
            areas_by_day[record["loaded_at"].date()].append(record["area_id"])

    def count_distinct(day, window_days):
        return approx_count(
            len(
                {
                    a
                    for lag in range(window_days)
                    for a in areas_by_day.get(day - timedelta(lag), [])
                }
            )
        )

    assert sorted(
        to_tuples(estimates.approx_rolling_reporting_areas(spark, data_dir))
    ) == [
        (day, len(areas_by_day[day]), count_distinct(day, 1), count_distinct(day, 30))
        for day in sorted(areas_by_day)
    ]


def test_approx_rate_quantiles(spark, data_dir):
    rates_by_state = defaultdict(list)
    for r in read_valid_fips_records(data_dir):
        if r["pop"] and r["cases_asd"] is not None and 0 <= r["cases_asd"] <= r["pop"]:
            for state in (r["fips_county"][:2], "all"):
                rates_by_state[state].append(r["cases_asd"] / r["pop"])
    rows = sorted(to_tuples(estimates.approx_rate_quantiles(spark, data_dir)))
    assert [row[:2] for row in rows] == sorted(
        product(rates_by_state, estimates.PERCENTILES)
    )
    for state, percentile, count, rate in rows:
        sorted_rates = sorted(rates_by_state[state])
        assert count == len(sorted_rates)
        assert bisect_left(sorted_rates, rate) <= (percentile / 100 + 0.005) * count + 1
        assert (
            bisect_right(sorted_rates, rate) >= (percentile / 100 - 0.005) * count - 1
        )


def test_frequent_counties(spark, data_dir):
    counts = Counter(
        record["fips_county"] for record in read_rows(data_dir, "county_records")
    )
    del counts[None]
    ranks, codes, actual_counts = zip(
        *sorted(to_tuples(estimates.frequent_counties(spark, data_dir)))
    )
    assert list(ranks) == list(range(1, 21)) and len(set(codes)) == 20
    assert (
        list(actual_counts)
        == [counts[code] for code in codes]
        == sorted(counts.values())[:-21:-1]
    )


def test_stratified_sample_takes_one_percent_per_stratum(spark, data_dir):
    stratum_by_id = {
        r["store_id"]: (r["fips_county"] and r["fips_county"][:2], r["map_category"])
        for r in read_rows(data_dir, "county_records")
    }
    sizes = Counter(stratum_by_id.values())
    sample = to_tuples(quality.stratified_record_sample(spark, data_dir))
    assert all(
        stratum_by_id[row[0]] == row[1:3] and sizes[row[1:3]] == row[3]
        for row in sample
    )
    assert Counter(row[1:3] for row in sample) == {
        s: math.ceil(n / 100) for s, n in sizes.items()
    }
    assert sum(row[4] for row in sample) == pytest.approx(len(stratum_by_id))
