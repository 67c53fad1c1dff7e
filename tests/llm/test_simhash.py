import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from countywise.llm import pigeonhole, simhash
from countywise.operators.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_text,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, to_tuples


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_ids(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        return node if parents[node] == node else find_root(parents[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(num_nodes)))


def find_near_duplicate_pairs(fingerprints: list[int], max_distance: int):
    pairs = product(enumerate(fingerprints), repeat=2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if i < j and (a ^ b).bit_count() <= max_distance
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | edge_case_text | st.just("Same " * 600), min_size=1, max_size=4
    )
)
def test_fingerprints_match_reference_implementation(texts):
    fingerprints = simhash.compute_fingerprints(pa.array(texts, pa.string()))
    assert fingerprints.tolist() == list(map(plain_fingerprint, texts))


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(3).exponential(size=(3, 5, 200)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs, distance=3)
    valid_allocations = [
        units for units in product(range(5), repeat=3) if sum(units) == 4
    ]
    min_cost = np.min(
        [costs[np.arange(3), units].sum(axis=0) for units in valid_allocations], axis=0
    )
    assert (thresholds.sum(axis=0) == 1).all()
    assert np.allclose(
        np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(axis=0), min_cost
    )


def test_partition_with_oversized_buckets_is_not_probed():
    masks = pigeonhole.group_bits(np.eye(64), 3)
    bucket_sizes = np.ones((3, 2**16)) * [[10**6], [1], [1]]
    thresholds = pigeonhole.ProbePlanner(masks, bucket_sizes, 2).thresholds(
        np.array([5], np.uint64)
    )
    assert thresholds.ravel().tolist() == [-1, 1, 0]


def test_partitions_group_correlated_bits_and_widen_with_corpus_size():
    correlations = np.equal.outer(np.arange(64) % 2, np.arange(64) % 2) * 0.5
    assert set(pigeonhole.group_bits(correlations, 2)) == {
        0x5555555555555555,
        0xAAAAAAAAAAAAAAAA,
    }
    assert [pigeonhole.partition_count(count, 2) for count in (10**6, 10**11)] == [3, 2]


@pytest.mark.parametrize("distance, parts, bucket_rows", [(2, 3, 60), (3, 2, 512)])
def test_hamming_edge_components_match_brute_force(
    spark, monkeypatch, distance, parts, bucket_rows
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: parts)
    monkeypatch.setattr(pigeonhole, "_PROBE_COST", 1)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)]
    bit_flips = [
        (centre, rng.sample(range(64), rng.randint(1, 4)))
        for centre in centres[:1] * 400 + centres * 6
    ]
    fingerprints = list(
        {centre ^ sum(1 << bit for bit in bits) for centre, bits in bit_flips}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = create_literal_df(
        spark, enumerate(signed), "node long, fingerprint long"
    ).coalesce(2)
    edges = to_tuples(pigeonhole.find_hamming_edges(nodes_df, distance, bucket_rows))
    expected = reference_component_ids(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, distance)
    )
    assert reference_component_ids(len(fingerprints), edges) == expected and 60 < len(
        set(expected)
    ) < len(fingerprints)


@pytest.fixture(scope="module")
def texts():
    original = generate_text(1, 900)
    edited = [
        original.replace(original.split()[n], "edit", 1) + " more" * n
        for n in range(12)
    ]
    return [
        *EDGE_CASE_TEXTS,
        generate_text(2, 20_000),
        *edited,
        original.upper(),
        *[generate_text(3, 40)] * 10,
    ]


def test_simhash_components_match_brute_force(spark, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = reference_component_ids(
        len(texts), find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", component_ids[n])
        for n in [*range(len(texts)), 3]
    ]
    assert len(set(component_ids)) < len(set(fingerprints))
    docs_df = create_documents_df(spark, [*enumerate(texts), (3, texts[3]), (None, "")])
    assert_same_rows(
        simhash.simhash_components(docs_df), [*expected, (None, "0" * 16, 0)]
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [(1, generate_text(1, 50)), (3, generate_text(2, 50)), (5, None)]
    docs_df = create_documents_df(
        spark, [*rows, rows[1], (2, rows[0][1].upper()), (6, ""), (None, "no id")]
    )
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df), create_documents_df(spark, rows)
    )


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).count() == 0
