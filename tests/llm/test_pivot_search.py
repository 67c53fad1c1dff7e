import math

import numpy as np
import pytest

from countywise.llm import pivot_search
from countywise.llm.pivot_search import TopKCandidates, Vectors, top_inner_products
from tests.llm.support import create_documents_df
from tests.support import assert_matches_statement, assert_same_rows, to_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    ranked = []
    for query_id, query in queries:
        products = [
            (sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        top_k = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for score, vec_id in products
        )[:k]
        ranked += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return ranked


def build_vectors(values: np.ndarray, pivots: np.ndarray) -> Vectors:
    return Vectors(
        np.arange(len(values)), values, pivot_search._distances(values, pivots)
    )


def assert_exact_top_k(top_k: TopKCandidates, values: np.ndarray) -> None:
    rows = list(enumerate(values.tolist()))
    expected = reference_top_k(rows[: len(top_k.queries.ids)], rows, top_k.top)
    assert top_k.entries.T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]


def test_sample_matches_reference_query(spark, corpus_dir):
    result = pivot_search.nearest_embeddings(spark, corpus_dir)
    assert_matches_statement(result, corpus_dir, "nearest_embeddings")


def test_prunes_most_clustered_vectors_without_scoring():
    rng = np.random.default_rng(4)
    centroids = rng.normal(0, 100, (30, 16))[np.arange(3000) % 30]
    values = rng.normal(centroids, 4).astype(int)
    pivots = pivot_search.select_farthest_first(values[:300], 32)
    vectors = build_vectors(values, pivots)
    top_k = TopKCandidates(vectors[:10], 5)
    top_k.challenge(vectors[:2000])
    top_k.challenge(vectors[2000:])
    assert_exact_top_k(top_k, values)
    assert top_k.scored < 0.1 * 10 * 3000


def test_prunes_distant_tiles_entirely(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "_TILE_ROWS", 20)
    rng = np.random.default_rng(6)
    values = rng.normal(rng.normal(0, 100, (20, 16))[np.arange(4000) % 20], 4).astype(
        int
    )
    pivots = pivot_search.select_farthest_first(values[:200], 32)
    distances_df = pivot_search.add_pivot_distances(
        create_documents_df(spark, enumerate(values.tolist()), VECTOR_SCHEMA), pivots
    )
    vectors = build_vectors(values, pivots)
    sample_top_k = TopKCandidates(vectors[:10], 5)
    sample_top_k.challenge(vectors[:200])
    top_k = TopKCandidates(vectors[:10], 5, sample_top_k.bars)
    for tile in pivot_search._iter_tiles(distances_df.toArrow().to_batches()):
        top_k.challenge(tile)
    assert_exact_top_k(top_k, values)
    assert top_k.bounded < 0.25 * 10 * 4000


@pytest.mark.parametrize("size", [1020, 1450, 2**15, 2**30])
def test_close_scores_are_exact_at_any_magnitude(size):
    values = size + np.random.default_rng(7).integers(-3, 4, (400, 8))
    vectors = build_vectors(values, pivot_search.select_farthest_first(values, 8))
    top_k = TopKCandidates(vectors[:10], 5)
    top_k.challenge(vectors)
    assert_exact_top_k(top_k, values)


@pytest.mark.parametrize("block_components", [4, 1000])
def test_distinct_queries_with_same_id_each_get_results(spark, block_components):
    queries = [(0, [1]), (0, [-1])]
    candidates = [(1, [3]), (2, [-4])]
    input_dfs = [
        create_documents_df(spark, rows, VECTOR_SCHEMA)
        for rows in (queries, candidates)
    ]
    result = top_inner_products(*input_dfs, block_components=block_components)
    assert_same_rows(result, reference_top_k(queries, candidates, 5))


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(spark):
    valid_rows = list(
        enumerate(np.random.default_rng(5).integers(-2, 3, (300, 3)).tolist())
    )
    valid_rows += [(n, [2, 2, 2]) for n in range(300, 450)] + [(300, [2, 2, 2])]
    valid_rows += [
        (-1, []),
        (-2, [0, 0, 0]),
        (-3, [9]),
        (-4, [1, 1, 1, 7]),
        (-5, [2**62, 1]),
        (-6, [-(2**40), 3]),
    ]
    queries = valid_rows[:400:50] + valid_rows[-6:]
    invalid_rows = [
        (900, None),
        (901, [5, None]),
        (None, [50, 50]),
    ]
    result = top_inner_products(
        create_documents_df(spark, queries + queries[:1] + invalid_rows, VECTOR_SCHEMA),
        create_documents_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA),
        block_components=60,
    )
    assert_same_rows(result, reference_top_k(queries, valid_rows, 5))


def test_few_or_no_candidates(spark):
    vectors = create_documents_df(spark, [(1, [3]), (2, [-4])], VECTOR_SCHEMA)
    assert_same_rows(
        top_inner_products(vectors, vectors), [(1, 1, 2, -12), (2, 1, 1, -12)]
    )
    assert top_inner_products(vectors, vectors.limit(0)).count() == 0
    assert top_inner_products(vectors.limit(0), vectors).count() == 0


def test_only_finite_vectors_are_quantized(spark):
    rows = enumerate([[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]])
    vectors = create_documents_df(spark, rows, "vec_id long, embedding array<float>")
    assert to_tuples(vectors.select(pivot_search.quantize("embedding"))) == [
        ([128, -1],),
        ([],),
        *[(None,)] * 4,
    ]
