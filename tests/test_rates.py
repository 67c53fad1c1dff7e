import math
import random
import statistics
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from countywise.functions import rates
from countywise.plans import prevalence
from countywise.sources.synthetic import generate_synthetic_counts
from tests.support import read_rows, to_tuples

DERIVED_FIELDS = [
    (0, 1000, 0.0, "0.0 (-)", "<1%"),
    (9999, 1_000_000, 0.009999, "0.0 (-)", "<1%"),
    (9999, 999_901, 0.01, "0.0 (-)", "1-5%"),
    (10, 1000, 0.01, "0.0 (-)", "1-5%"),
    (50, 1000, 0.05, "0.1 (-)", ">5%"),
    (150, 1000, 0.15, "0.1 (-)", ">5%"),
    (250, 1000, 0.25, "0.2 (-)", ">5%"),
    (950, 1000, 0.95, "0.9 (-)", ">5%"),
    (999, 1000, 0.999, "1.0 (-)", ">5%"),
    (1_234_567, 1, 1_234_567.0, "1234567.0 (-)", ">5%"),
    (2**62, 1, 2.0**62, f"{2**62}.0 (-)", ">5%"),
    (1, 0, None, None, None),
    (-1, 1000, None, None, None),
    (-5, -10, None, None, None),
    (None, 1000, None, None, None),
    (5, None, None, None, None),
]


def test_rate_label_and_category_at_ties_and_bounds(spark):
    counts_df = spark.createDataFrame(
        [row[:2] for row in DERIVED_FIELDS], "cases_asd long, pop long"
    )
    assert to_tuples(prevalence.with_prevalence(counts_df)) == DERIVED_FIELDS


@pytest.mark.parametrize("digits", [0, 1, 6])
def test_rounding_matches_python(spark, digits):
    rng = random.Random(digits)
    ties = [k / (2 * 10**digits) for k in range(-2000, 200_000)]
    near_ties = [
        math.nextafter(tie, toward) for tie in ties[:9000] for toward in (-9e9, 9e9)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.uniform(-9, 19) for _ in range(50_000)
    ]
    values = ties + near_ties + random_values
    rounded_df = spark.createDataFrame(pa.table({"x": values})).select(
        rates.round_exact(F.col("x"), digits)
    )
    assert to_tuples(rounded_df) == [(round(value, digits),) for value in values]


def test_labels_match_python_formatting(spark):
    values = [k / 2000 for k in range(100_000)]
    labels_df = spark.createDataFrame(pa.table({"x": values})).select(
        rates.rate_label(F.col("x"))
    )
    assert to_tuples(labels_df) == [(f"{value:.1f} (-)",) for value in values]


def test_category_bounds_are_configurable(spark):
    df = spark.createDataFrame([(0.1,), (0.5,), (None,)], "rate double")
    category = rates.rate_category(F.col("rate"), [0.5], ["few", "many"])
    assert to_tuples(df.select(category)) == [("few",), ("many",), (None,)]
    with pytest.raises(ValueError):
        rates.rate_category(F.col("rate"), [0.5], ["only"])


def test_wilson_interval_matches_published_values_and_is_exact_at_boundaries(spark):
    df = spark.createDataFrame([(81, 263), (0, 20), (29, 29)], "cases long, pop long")
    typical, at_zero, at_one = to_tuples(
        df.select(*rates.wilson_interval(F.col("cases"), F.col("pop")))
    )
    assert typical == pytest.approx((0.2553, 0.3662), abs=1e-4)
    assert at_zero == (0.0, pytest.approx(0.1611, abs=1e-4))
    assert at_one == (pytest.approx(0.8830, abs=1e-4), 1.0)


def test_margins_are_uniform_and_independent(spark, data_dir):
    rows = to_tuples(prevalence.rate_bounds(spark, data_dir))
    assert len(rows) == len(read_rows(data_dir, "county_counts"))
    for _, rate, lower_margin, upper_margin, lower, upper in rows:
        bounds = (
            (None, None)
            if rate is None
            else (round(rate - lower_margin, 1), round(rate + upper_margin, 1))
        )
        assert (lower, upper) == bounds
    margins = list(zip(*rows))[2:4]
    sampling_error = 1 / math.sqrt(len(rows))
    for sample in margins:
        assert 0.05 <= min(sample) and max(sample) <= 0.15
        assert statistics.mean(sample) == pytest.approx(0.1, abs=0.15 * sampling_error)
        assert statistics.stdev(sample) == pytest.approx(
            0.1 / math.sqrt(12), abs=0.07 * sampling_error
        )
    assert abs(statistics.correlation(*margins)) < 5 * sampling_error


def test_margins_depend_only_on_id_and_seed(spark, sample_dir, inputs):
    inputs.add("county_counts", read_rows(sample_dir, "county_counts")[::-7])
    all_rows = set(to_tuples(prevalence.rate_bounds(spark, sample_dir)))
    assert set(to_tuples(prevalence.rate_bounds(spark, inputs.path))) < all_rows
    assert all_rows.isdisjoint(
        to_tuples(prevalence.rate_bounds(spark, inputs.path, seed=1))
    )


def test_synthetic_counts_are_uniformly_distributed(spark, sample_dir):
    ids, codes, names, cases, pops = zip(
        *to_tuples(prevalence.synthetic_records(spark, sample_dir))
    )
    assert sorted(ids) == list(range(len(read_rows(sample_dir, "county_counts"))))
    assert all(names) and len(set(names)) >= 20
    for fractions in (
        [(code - 1000) / 8999 for code in codes],
        [(pop - 1000) / 999_000 for pop in pops],
        [count / pop for count, pop in zip(cases, pops)],
    ):
        assert 0 <= min(fractions) and max(fractions) <= 1
        histogram = Counter(min(int(fraction * 10), 9) for fraction in fractions)
        shares = [histogram[bucket] / len(ids) for bucket in range(10)]
        assert shares == pytest.approx([0.1] * 10, abs=1.5 / math.sqrt(len(ids)))


def test_synthetic_rows_are_independent_of_table_size(spark):
    assert (
        to_tuples(generate_synthetic_counts(spark, 50))
        == to_tuples(generate_synthetic_counts(spark, 999))[:50]
    )
