"""Exact top-k inner product search using a pivot distance table (Micó et al., 1994).

By the triangle inequality, the distance between two vectors is at least the difference between
their distances to any pivot. The largest such lower bound gives an upper bound on their inner
product. Candidates are scored in descending order of that bound until none of the remaining ones
can reach the query's k-th best score.

The table clusters nearby vectors and is scanned in tiles. A tile's min/max distances to each pivot
bound all of its rows at once, so distant tiles are pruned without evaluating individual rows.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.llm.arrays import list_sizes, run_starts
from countywise.llm.frames import (
    collect_batch,
    hash_sample,
    get_worker_cached,
    read_corpus,
    search_in_blocks,
)
from countywise.storage.scratch import materialize

SCALE = 256
TOP = 5
QUERY_STRIDE = 50
PIVOTS = 32
PIVOT_SAMPLE = 2048
BLOCK_COMPONENTS = 2**21
_TILE_ROWS = 4096
_QUERIES_PER_TILE = 32
_INITIAL_STEP = 32
# Cap the step size so that each step's vectors fit in the CPU cache.
_MAX_STEP = 256
# Relative tolerance that keeps the bounds valid under floating-point rounding.
_BOUND_TOLERANCE = 1e-6
_SCORE_SCHEMA = "query long, query_id long, vec_id long, score long"
_LONG = np.iinfo(np.int64)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantized inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def quantize(column: str, scale: int = SCALE) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null, infinite or NaN."""
    values = F.col(column).cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(values, lambda x: F.floor(scale * x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    top: int = TOP,
    pivots: int = PIVOTS,
    pivot_sample: int = PIVOT_SAMPLE,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's ``top`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and candidates
    with the query's own id are excluded. A sample of ``pivot_sample`` candidates determines the
    pivots and each query's initial score threshold; it affects only performance. Queries are
    broadcast in blocks of ``block_components`` values.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clamped to the int64 range. Duplicate candidates are ranked separately, duplicate
    queries are deduplicated, and distinct queries that share an id each get their own results.
    Extra columns are ignored, and the result is empty if either input is empty.
    """
    candidates = _filter_valid_vectors(candidates)
    sample = collect_batch(hash_sample(candidates, F.col("vec_id"), pivot_sample))
    pivot_matrix = select_farthest_first(_to_matrix(sample["vector"]), pivots)
    pivot_index = materialize(add_pivot_distances(candidates, pivot_matrix))
    prepare = partial(
        _init_query_thresholds,
        pivot_matrix,
        _to_vectors_with_distances(sample, pivot_matrix),
        top,
    )

    def search_block(block: Broadcast) -> DataFrame:
        local_top_k = pivot_index.mapInArrow(
            partial(_search, block, prepare, top), _SCORE_SCHEMA
        )
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return local_top_k.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= top
        )

    return search_in_blocks(
        _filter_valid_vectors(queries),
        F.size("vector") + top,
        block_components,
        search_block,
    )


def select_farthest_first(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, starting with the origin."""
    pivots = np.zeros((1, sample.shape[1]), np.int64)
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < min(n_pivots, len(sample) + 1):
        min_distances = np.minimum(min_distances, _distances(sample, pivots[-1:])[:, 0])
        pivots = np.vstack([pivots, sample[min_distances.argmax()]])
    return pivots


def add_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``distances`` to the pivots. The first, to the origin, is its L2 norm.

    Partitions are sorted by the nearest non-origin pivot to cluster neighbours without a shuffle.
    """

    @F.arrow_udf("array<float>")
    def compute_distances(lists: pa.Array) -> pa.Array:
        offsets = np.arange(len(lists) + 1, dtype=np.int32) * len(pivots)
        return pa.ListArray.from_arrays(
            offsets, _distances(_to_matrix(lists), pivots).ravel()
        )

    df = vectors.withColumn("distances", compute_distances("vector"))
    min_distance = F.array_min(F.slice("distances", 2, len(pivots)))
    return df.sortWithinPartitions(
        F.array_position("distances", min_distance), min_distance
    )


class Vectors:
    """A batch of integer vectors with their ids and pivot distances, one row per vector."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.values = values
        self.distances = distances
        self.lengths = distances[:, 0].astype(np.float64)

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows], self.distances[rows])

    @cached_property
    def floats(self) -> np.ndarray:
        return self.values.astype(np.float32)

    @cached_property
    def padded_squares(self) -> np.ndarray:
        """Squared norms, padded to allow for rounding error in the distances."""
        return (
            self.lengths**2
            + 8 * _BOUND_TOLERANCE * self.distances.max(axis=1).astype(float) ** 2
        )

    @cached_property
    def extent(self) -> tuple[np.ndarray, np.ndarray]:
        """Minimum and maximum distance to each pivot."""
        return self.distances.min(axis=0), self.distances.max(axis=0)


class TopKCandidates:
    """Tracks the running top-k for a group of queries and counts the pairs bounded and scored.

    ``bars`` holds the per-query pruning thresholds: scores that at least ``top`` candidates are
    known to reach, whether or not this instance has seen them.
    """

    def __init__(
        self, queries: Vectors, top: int, thresholds: np.ndarray | int = _LONG.min
    ):
        self.queries = queries
        self.top = top
        self.bounded = 0
        self.scored = 0
        self.entries = np.zeros((3, 0), np.int64)
        self.bars = np.full(len(queries.ids), thresholds)

    def challenge(self, candidates: Vectors) -> None:
        """Score candidates in growing batches, best bound first, until none can enter the top-k."""
        eligible = np.flatnonzero(
            _tile_upper_bounds(self.queries, candidates) >= self.bars
        )
        if not len(eligible):
            return
        bounds = _pair_upper_bounds(self.queries[eligible], candidates)
        order = np.argsort(-bounds, axis=1)
        self.bounded += bounds.size
        pending, offset = np.arange(len(eligible)), 0
        while offset < order.shape[1]:
            next_bounds = bounds[pending, order[pending, offset]]
            pending = pending[next_bounds >= self.bars[eligible[pending]]]
            if not len(pending):
                return
            step = min(max(offset, _INITIAL_STEP), _MAX_STEP)
            query_idx = eligible[pending]
            candidate_idx = order[pending, offset : offset + step]
            scores = _exact_scores(self.queries, query_idx, candidates, candidate_idx)
            rows, cols = np.nonzero(scores >= self.bars[query_idx, None])
            if len(rows):
                ids = candidates.ids[candidate_idx[rows, cols]]
                self._admit(query_idx[rows], ids, scores[rows, cols])
            offset, self.scored = (
                offset + candidate_idx.shape[1],
                self.scored + candidate_idx.size,
            )

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        new_entries = np.stack([query_idx, ids, scores])[
            :, ids != self.queries.ids[query_idx]
        ]
        query_idx, ids, scores = entries = np.hstack([self.entries, new_entries])
        query_idx, ids, scores = entries = entries[
            :, np.lexsort((ids, ~scores, query_idx))
        ]
        starts = run_starts(query_idx)
        ranks = (
            1
            + np.arange(len(query_idx))
            - np.repeat(starts, np.diff(starts, append=len(query_idx)))
        )
        self.bars[query_idx[ranks == self.top]] = scores[ranks == self.top]
        self.entries = entries[:, ranks <= self.top]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return vectors.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _to_matrix(lists: pa.Array) -> np.ndarray:
    sizes = list_sizes(lists)
    matrix = np.zeros((len(lists), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    pivots = pivots.astype(np.float64)
    n_dims = min(vectors.shape[1], pivots.shape[1])
    sq_distances = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)
    sq_distances -= 2 * vectors[:, :n_dims] @ pivots[:, :n_dims].T
    return np.sqrt(np.maximum(sq_distances, 0)).astype(np.float32)


def _to_vectors_with_distances(batch: pa.RecordBatch, pivots: np.ndarray) -> Vectors:
    values = _to_matrix(batch["vector"])
    return Vectors(batch["vec_id"].to_numpy(), values, _distances(values, pivots))


def _tile_upper_bounds(queries: Vectors, candidates: Vectors) -> np.ndarray:
    """Return an upper bound on each query's score across all candidates in a tile."""
    tile_min, tile_max = candidates.extent
    gaps = np.maximum(tile_min - queries.distances, queries.distances - tile_max)
    sq_norm_sums = queries.padded_squares + candidates.padded_squares.max()
    return _score_upper_bounds(sq_norm_sums, gaps.max(axis=1, initial=0))


def _pair_upper_bounds(queries: Vectors, candidates: Vectors) -> np.ndarray:
    """Return an upper bound on the score of each query-candidate pair."""
    min_distances = np.zeros((len(queries.ids), len(candidates.ids)), np.float32)
    gaps = np.empty_like(min_distances)
    for query_dist, candidate_dist in zip(
        queries.distances.T, np.ascontiguousarray(candidates.distances.T)
    ):
        np.abs(np.subtract(query_dist[:, None], candidate_dist, out=gaps), out=gaps)
        np.maximum(min_distances, gaps, out=min_distances)
    return _score_upper_bounds(
        queries.padded_squares[:, None] + candidates.padded_squares, min_distances
    )


def _score_upper_bounds(
    sq_norm_sums: np.ndarray, min_distances: np.ndarray
) -> np.ndarray:
    """Convert distance lower bounds to score upper bounds.

    Since ``2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``, the minimum distance maximises the score.
    """
    return np.maximum(
        (sq_norm_sums - np.square(min_distances, dtype=np.float64)) / 2, _LONG.min
    )


def _exact_scores(
    queries: Vectors,
    query_idx: np.ndarray,
    candidates: Vectors,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products using the cheapest dtype that keeps them exact.

    The product of the norms bounds every partial sum, so it determines which dtype is safe.
    """
    n_dims = min(queries.values.shape[1], candidates.values.shape[1])
    max_magnitude = queries.lengths.max() * candidates.lengths.max()
    if max_magnitude < 2**23:
        right = candidates.floats.take(candidate_idx, axis=0)[..., :n_dims]
        return (right @ queries.floats[query_idx, :n_dims, None])[..., 0].astype(
            np.int64
        )
    left = queries.values[query_idx, :n_dims]
    right = candidates.values.take(candidate_idx, axis=0)[..., :n_dims]
    if max_magnitude < 2**62:
        return np.einsum("qcd,qd->qc", right, left)
    scores = (right.astype(object) * left[:, None].astype(object)).sum(axis=2)
    return scores.clip(_LONG.min, _LONG.max).astype(np.int64)


def _init_query_thresholds(
    pivots: np.ndarray, sample: Vectors, top: int, block: pa.RecordBatch
) -> list[tuple[Vectors, np.ndarray]]:
    """Split a block of queries into groups and seed their score thresholds from the sample."""
    queries = _to_vectors_with_distances(block, pivots)
    groups = []
    for start in range(0, len(queries.ids), _QUERIES_PER_TILE):
        top_k = TopKCandidates(queries[start : start + _QUERIES_PER_TILE], top)
        if len(sample.ids):
            top_k.challenge(sample)
        groups.append((top_k.queries, top_k.bars))
    return groups


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Vectors]:
    for batch in batches:
        for tile in (
            batch[i : i + _TILE_ROWS] for i in range(0, len(batch), _TILE_ROWS)
        ):
            distances = tile["distances"].flatten().to_numpy().reshape(len(tile), -1)
            ids = tile["vec_id"].to_numpy()
            yield Vectors(ids, _to_matrix(tile["vector"]), np.asfortranarray(distances))


def _search(
    block: Broadcast, prepare: Callable, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    groups = [
        TopKCandidates(queries, top, thresholds)
        for queries, thresholds in get_worker_cached(block, prepare)
    ]
    for candidates in _iter_tiles(batches):
        for top_k in groups:
            top_k.challenge(candidates)
    for group_idx, top_k in enumerate(groups):
        query_idx, ids, scores = map(np.ascontiguousarray, top_k.entries)
        yield pa.record_batch(
            {
                "query": group_idx * _QUERIES_PER_TILE + query_idx,
                "query_id": top_k.queries.ids[query_idx],
                "vec_id": ids,
                "score": scores,
            }
        )
