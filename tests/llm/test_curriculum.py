from collections import Counter

import numpy as np
import pytest

from countywise.llm import curriculum
from countywise.operators.literals import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, words_of
from tests.support import get_physical_plan, read_rows, to_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {source: 1 + n % 3 for n, source in enumerate(sources)}, {}
    while True:
        remaining = sizes.total() - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_valid_mix(planned: list, input_rows: list[tuple]) -> None:
    assert Counter((row.doc_id, row.size) for row in planned) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text, _ in input_rows
    )
    sizes = Counter()
    for row in planned:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in planned if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.size * len(row.positions) <= 3 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_sample_mix_meets_targets_without_python_udfs(spark, corpus_dir):
    mix = curriculum.source_mix(spark, corpus_dir)
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(corpus_dir, "documents")
    ]
    assert_valid_mix(mix.collect(), rows)
    assert "Python" not in get_physical_plan(
        mix
    ) and "rangepartitioning" in get_physical_plan(mix)


def test_redistributes_excess_over_caps_and_counts_edge_case_rows(spark):
    rows = [(n, "w " * (1 + n % 9), "a") for n in range(300)] + [
        (1, "w w", "a"),
        (None, "w", "a"),
    ]
    rows += [(400 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (500, "w " * 200, "b"),
        (501, "w w", "Z"),
        (502, "", "￿"),
        (503, "w " * 140, "𝒳"),
    ]
    docs = create_documents_df(spark, rows, DOCUMENT_SCHEMA)
    planned = curriculum.plan_curriculum(docs, curriculum.cycling_schedules(docs))
    assert planned.columns == docs.columns
    assert_valid_mix(planned.select("doc_id", "source", "plan.*").collect(), rows)


def test_order_follows_schedules_regardless_of_partitioning(spark):
    weights = {"early": [2.0, 0.0, 0.0], "late": [None, 2.0, 2.0], "steady": [1.0]}
    docs = create_documents_df(
        spark,
        [(n, "w", [*weights, "unlisted"][n % 4]) for n in range(1200)],
        DOCUMENT_SCHEMA,
    )
    schedules = create_literal_df(spark, weights.items(), SCHEDULE_SCHEMA)
    ordered = to_tuples(curriculum.apply_curriculum(docs, schedules))
    assert ordered == to_tuples(
        curriculum.apply_curriculum(docs.repartition(3), schedules)
    )
    assert set(ordered) <= set(to_tuples(docs))
    quarters = [
        Counter(sources)
        for sources in np.split(np.array([row[2] for row in ordered]), 4)
    ]
    for source, expected in [("early", [150, 50, 0, 0]), ("late", [50, 150, 200, 200])]:
        assert [quarter[source] for quarter in quarters] == pytest.approx(
            expected, abs=1
        )


def test_no_documents(spark):
    docs = create_documents_df(spark, [], DOCUMENT_SCHEMA)
    assert (
        curriculum.apply_curriculum(docs, curriculum.cycling_schedules(docs)).count()
        == 0
    )
