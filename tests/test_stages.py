"""Tests for stages that cannot be expressed in SQL."""

import pytest

from countywise.plans import stages
from tests import brute_force
from tests.support import assert_same_rows, run_named_statement


@pytest.fixture
def small_dir(samples):
    return str(samples / "sf0.001")


def test_encoded_counts_round_trip(spark, small_dir):
    decoded = [
        (count_id, *brute_force.parse_message(value.encode()).values())
        for count_id, value in stages.encoded_counts(spark, small_dir).collect()
    ]
    assert_same_rows(decoded, run_named_statement(small_dir, "rated_counts"))


def test_population_stages(spark, small_dir):
    pages = brute_force.parsed_pages(small_dir)
    usa, brasil = (
        [
            (page["page_id"], *row)
            for page in pages
            for row in brute_force.extract_population_rows(page, name)
        ]
        for name in ("usa", "brasil")
    )
    assert_same_rows(
        stages.published_populations(spark, small_dir),
        [(*row, None, None) for row in usa]
        + [(*row[:2], None, None, *row[2:]) for row in brasil],
    )
    assert_same_rows(
        stages.population_lookups(spark, small_dir), [(row[0], *row[2:]) for row in usa]
    )
    assert_same_rows(
        stages.population_join_keys(spark, small_dir),
        [(*row[:3], row[2] and row[2].upper()) for row in usa + brasil],
    )
