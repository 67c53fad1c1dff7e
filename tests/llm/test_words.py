import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from countywise.llm.arrays import chunk_slices
from countywise.llm.words import (
    HashIndex,
    RollingHash,
    split_normalized_words,
    split_words,
)
from tests.llm.support import edge_case_text, words_of


def join_all_words(words) -> list[str]:
    return words.joined(np.arange(len(words.starts)), words.counts).to_pylist()


@settings(database=None, deadline=None)
@given(st.lists(st.none() | edge_case_text, min_size=2, max_size=6))
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    assert join_all_words(words) == [" ".join(words_of(text)) for text in texts[1:]]
    assert join_all_words(words.single_spaced()) == join_all_words(words)


def test_hashes_match_only_for_identical_words():
    distinct_words = [
        "a" * size + suffix for size in range(70) for suffix in ("b", "c", "b\0")
    ]
    texts = pa.array([" ".join(distinct_words), "\n".join(distinct_words)])
    hashes = split_words(texts).hashes().reshape(2, -1)
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(distinct_words)


def test_normalized_words_ignore_case_and_punctuation():
    texts = pa.array(["«ÉTÉ»—it’s\xa02.0!", None, "中文。x"])
    assert join_all_words(split_normalized_words(texts)) == [
        "été it s 2 0",
        "",
        "中文 x",
    ]


def test_rolling_hash_is_independent_of_window_position():
    hashes = RollingHash(np.array([5, 6, 7, 6, 5, 6, 7], np.uint64)).of(np.arange(5), 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 4
    hits, _, counts = HashIndex(hashes[[0, 4, 2]]).find(hashes)
    assert (hits.tolist(), counts.tolist()) == ([0, 2, 4], [2, 1, 2])


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_slices(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
