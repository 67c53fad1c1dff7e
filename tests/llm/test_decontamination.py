import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countywise.llm import decontamination
from countywise.llm.words import mix64
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, read_rows, to_tuples

BENCHMARK_WORDS = generate_text(7, 40).split()
BENCHMARK_ITEMS = [
    (1, " ".join(BENCHMARK_WORDS)),
    (1, " ".join(BENCHMARK_WORDS)),
    (2, generate_text(8, 30)),
    (3, None),
    (4, "one"),
    (5, ""),
]
sequences = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(item: list, doc: list, min_length: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_length - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(doc) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == doc[doc_start : doc_start + length]
                ):
                    (
                        item[item_start : item_start + length],
                        doc[doc_start : doc_start + length],
                    ) = ("x" * length, "y" * length)
                    tiles.append((item_start, doc_start, length))
    return tiles


@settings(database=None, deadline=None)
@given(sequences, sequences, st.integers(1, 4))
def test_tiles_match_brute_force_greedy_search(item, doc, min_length):
    hashed = [mix64(np.array(words, np.uint64)) for words in (item, doc)]
    assert decontamination.greedy_string_tiling(*hashed, min_length) == reference_tiles(
        item, doc, min_length
    )


@pytest.fixture(scope="module")
def leaks():
    """Return (text, coverage, tile count) cases that overlap the first benchmark item."""
    chunks = [" ".join(BENCHMARK_WORDS[start : start + 8]) for start in range(0, 40, 8)]
    return [
        (f"{generate_text(1, 50_000)} {' '.join(BENCHMARK_WORDS)}", 1.0, 1),
        (", ".join(BENCHMARK_WORDS).upper(), 1.0, 1),
        (" ".join(reversed(chunks)), 1.0, 5),
        (" filler ".join(chunks[::2]), 0.6, 3),
    ]


@pytest.fixture(scope="module")
def clean():
    return [
        *EDGE_CASE_TEXTS,
        " ".join(BENCHMARK_WORDS[:16] * 9),
        " ".join(reversed(BENCHMARK_WORDS)),
        generate_text(2, 500),
    ]


def test_detects_reordered_and_partial_items_across_blocks(spark, leaks, clean):
    docs = create_documents_df(spark, enumerate([text for text, _, _ in leaks] + clean))
    items = create_documents_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    matches = decontamination.find_benchmark_matches(docs, items, block_bytes=300)
    assert_same_rows(
        matches.selectExpr("doc_id", "item_id", "coverage", "size(tiles)"),
        [
            (n, 1, coverage, num_tiles)
            for n, (_, coverage, num_tiles) in enumerate(leaks)
        ],
    )
    assert to_tuples(matches.filter("doc_id = 0").selectExpr("inline(tiles)")) == [
        (0, 50_000, 40)
    ]


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark, leaks, clean):
    clean_rows = [*enumerate(clean), (0, None), (None, "no id")]
    docs = create_documents_df(
        spark, [*clean_rows, (0, leaks[1][0]), (None, leaks[2][0])]
    )
    items = create_documents_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    assert_same_rows(
        decontamination.drop_contaminated(docs, items),
        create_documents_df(spark, clean_rows),
    )


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), ([(1, "a text of five words")], [])]
)
def test_empty_tables(spark, rows, items):
    items = create_documents_df(spark, items, "item_id long, text string")
    assert decontamination.drop_contaminated(
        create_documents_df(spark, rows), items
    ).count() == len(rows)


def test_flags_all_sample_documents_quoting_benchmark_items(spark, corpus_dir):
    items = [row["text"] for row in read_rows(corpus_dir, "benchmark")]
    docs = read_rows(corpus_dir, "documents")
    verbatim_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item in (doc["text"] or "") for item in items)
    }
    result = decontamination.benchmark_overlap(spark, corpus_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(docs)
        and verbatim_ids <= flagged_ids
        and 0 < len(flagged_ids) < 1.2 * len(verbatim_ids)
    )
