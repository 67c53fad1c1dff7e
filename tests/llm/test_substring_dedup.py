from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countywise.llm.fm_index import FmIndex, WaveletTree
from countywise.llm.substring_dedup import remove_repeated_windows, repeated_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    configured,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_matches_statement, assert_same_rows, get_physical_plan

sequences = st.lists(
    st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=30), st.booleans()),
    min_size=1,
    max_size=5,
)


def find_duplicate_positions(texts: list[list], window: int) -> list[set[int]]:
    ngrams_by_text = [
        [tuple(text[i : i + window]) for i in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        for ngrams in ngrams_by_text
    ]


def test_wavelet_tree_has_exact_ranks_and_near_entropy_size():
    symbols = np.minimum(np.random.default_rng(1).zipf(1.5, 5000), 999)
    tree = WaveletTree(symbols)
    indices = np.arange(len(symbols))
    positions = tree.sorted_positions(symbols, np.stack([indices, indices + 1]))
    assert (np.argsort(symbols, kind="stable")[positions[0]] == indices).all()
    assert (positions[1] == positions[0] + 1).all()
    probabilities = np.unique(symbols, return_counts=True)[1] / len(symbols)
    assert 8 * tree.bits.nbytes / 2 < len(symbols) * (
        2 - probabilities @ np.log2(probabilities)
    )


@settings(database=None, deadline=None)
@given(sequences, st.integers(1, 6))
def test_reported_intervals_exactly_cover_repeated_windows(samples, threshold):
    texts, duplicate_flags = zip(*samples)
    symbols = np.concatenate(texts)
    sizes = np.array(list(map(len, texts)))
    actual = [set() for _ in texts]
    for text, start, end in zip(
        *FmIndex(symbols, sizes, np.array(duplicate_flags)).repeats(
            symbols, sizes, threshold
        )
    ):
        actual[text].update(range(start, end))
    indexed_texts = [
        *texts,
        *(text for text, is_duplicated in samples if is_duplicated),
    ]
    assert actual == find_duplicate_positions(indexed_texts, threshold)[: len(texts)]


@pytest.mark.parametrize("window, shard_words", [(35, 20_000), (3, 500_000)])
def test_repeated_window_removal_matches_brute_force(spark, window, shard_words):
    passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    line = generate_text(3, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(4, 30_000)} {passage}",
        passage.replace(" ", "\n\t"),
        passage.upper(),
        f"a {short_passage} b",
        f"c {short_passage} d",
        f"{generate_text(5, 60)} between {generate_text(5, 60)}",
        "echo " * 35,
        "again " * 36,
        "to and fro " * 200,
        # Repeating one line in many contexts turns its anchors into hot keys.
        *[
            f"{generate_text(100 + n % 50, 12)} {line} {generate_text(200 + n % 25, 12)} {n}"
            for n in range(70)
        ],
    ]
    rows = [
        *enumerate(texts),
        *[(-1, generate_text(6, 40))] * 2,
        (None, generate_text(7, 40)),
        (None, passage),
    ]
    words_by_doc = [words_of(text) for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            len(removed_positions),
            sorted(removed_positions),
            " ".join(w for i, w in enumerate(words) if i not in removed_positions),
        )
        for (doc_id, _), words, removed_positions in zip(
            rows, words_by_doc, find_duplicate_positions(words_by_doc, window)
        )
    ]
    cleaned_rows = remove_repeated_windows(
        create_documents_df(spark, rows), window, shard_words
    ).collect()
    actual = [
        (*row[:3], [i for span in row.removed for i in range(*span)], row.kept_text)
        for row in cleaned_rows
    ]
    assert_same_rows(actual, expected)


def test_sample_matches_sql_and_reuses_text_shuffle(spark, corpus_dir):
    result_df = repeated_substrings(spark, corpus_dir)
    assert_matches_statement(result_df, corpus_dir, "repeated_substrings")
    assert "ReusedExchange [doc_id" in get_physical_plan(result_df)


def test_skew_join_splits_heavily_duplicated_row_across_tasks(spark):
    shared_text = generate_text(1, 50)
    rows = [
        (None, shared_text) if n % 2 else (n, generate_text(n + 2, 5))
        for n in range(4000)
    ]
    docs_df = create_documents_df(
        spark, [*rows, (-1, f"before {shared_text} after")]
    ).repartition(16)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    with configured(spark, skew_join_conf):
        cleaned_df = remove_repeated_windows(docs_df)
        removed = Counter(
            (row.doc_id, row.n_removed) for row in cleaned_df.collect() if row.n_removed
        )
    assert removed == {(None, 50): 2000, (-1, 50): 1}
    assert get_physical_plan(cleaned_df).count("ShuffledHashJoin(skew=true)") == 2


def test_empty_input(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).count() == 0
