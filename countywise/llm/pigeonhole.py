"""Connect 64-bit fingerprints within a Hamming distance without an all-pairs comparison.

Uses the generalised pigeonhole principle of Qin et al. (2018). Split the bits into ``m``
partitions and assign thresholds, each at least -1, that sum to ``distance - m + 1``. For any two
fingerprints within the distance, at least one partition then differs by no more than its threshold.
Thresholds are chosen per fingerprint to minimise the estimated number of candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.llm.arrays import (
    segment_ids,
    chunk_slices,
    concat_ranges,
    run_starts,
    to_offsets,
)
from countywise.llm.frames import materialize_with_count
from countywise.llm.words import mix64
from countywise.operators.sizing import broadcast_if_small
from countywise.storage.scratch import materialize

BITS = 64
BUCKET_ROWS = 512
# Hash counters per bit partition for estimating bucket sizes. Caps the data sent to each task.
_COUNTERS = 2**16
# Approximate cost of shuffling one probe, measured in comparisons.
_PROBE_COST = 100
_MAX_PROBES = 1024
_WORKING_ELEMENTS = 2**20
_ENTRY_SCHEMA = "bucket long, node long, fingerprint long, free_bits long, resides boolean, probes boolean"


def find_hamming_edges(
    nodes: DataFrame, distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``(node, other)`` edges spanning the connected components of pairs within ``distance``.

    ``nodes`` must be materialized, with unique ``node`` ids and unique ``fingerprint`` values.
    Buckets with more than ``bucket_rows`` entries are repeatedly split on additional bits, without
    losing any matching pair.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    n_nodes = nodes.count()
    masks = group_bits(
        _bit_correlations(nodes, n_nodes), partition_count(n_nodes, distance)
    )
    planner = ProbePlanner(
        masks, _estimate_bucket_sizes(nodes, masks, n_nodes), distance
    )
    entries = nodes.mapInArrow(
        partial(_generate_bucket_entries, planner), _ENTRY_SCHEMA
    )
    balanced = _split_skewed_buckets(entries, distance, bucket_rows)
    ordered = (
        balanced.drop("free_bits").repartition("bucket").sortWithinPartitions("bucket")
    )
    return ordered.mapInArrow(
        partial(_verify_candidate_edges, distance), "node long, other long"
    )


def partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions for uniformly distributed fingerprints."""

    def estimate_cost(n_parts: int) -> float:
        width, total = BITS // n_parts, 0.0
        for part in range(n_parts):
            threshold = (distance + 1 + part) // n_parts - 1
            n_probes = sum(
                math.comb(width + 1, n_flips) for n_flips in range(threshold + 1)
            )
            if n_probes > _MAX_PROBES:
                return math.inf
            total += n_probes * (_PROBE_COST + n_fingerprints / 2**width)
        return total

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(correlations: np.ndarray, n_parts: int) -> list[int]:
    """Greedily group correlated bits into ``n_parts`` partition masks of near-equal width."""
    abs_corr = np.abs(correlations) * (1 - np.eye(BITS))
    remaining, masks = list(range(BITS)), []
    for part in range(n_parts):
        group = [
            remaining.pop(
                int(abs_corr[np.ix_(remaining, remaining)].max(axis=1).argmax())
            )
        ]
        while len(group) < (BITS + part) // n_parts:
            group.append(
                remaining.pop(
                    int(abs_corr[np.ix_(remaining, group)].sum(axis=1).argmax())
                )
            )
        masks.append(sum(1 << bit for bit in group))
    return masks


def allocate_thresholds(costs: np.ndarray, distance: int) -> np.ndarray:
    """Return each fingerprint's minimum-cost thresholds that sum to ``distance - n_parts + 1``.

    ``costs[part, threshold + 1]`` holds the per-fingerprint cost of that threshold. Dynamic
    programming allocates a budget of ``distance + 1`` units, where threshold ``t`` uses ``t + 1``.
    """
    n_parts, _, n_nodes = costs.shape
    budget = distance + 1
    min_costs = np.full((budget + 1, n_nodes), np.inf)
    min_costs[0] = 0
    choices = []
    for part_costs in costs:
        option_costs = np.full((budget + 1, budget + 1, n_nodes), np.inf)
        for units in range(budget + 1):
            option_costs[units, units:] = (
                min_costs[: budget + 1 - units] + part_costs[units]
            )
        min_costs = option_costs.min(axis=0)
        choices.append(option_costs.argmin(axis=0))
    thresholds = np.empty((n_parts, n_nodes), np.int64)
    remaining = np.full(n_nodes, budget)
    for part in reversed(range(n_parts)):
        units = choices[part][remaining, np.arange(n_nodes)]
        thresholds[part], remaining = units - 1, remaining - units
    return thresholds


@dataclass(frozen=True)
class ProbePlanner:
    """Plans bucket probes from the partition masks and estimated bucket sizes."""

    masks: list[int]
    residents: np.ndarray
    distance: int

    def flips(self, part: int) -> list[np.ndarray]:
        """Return a partition's XOR masks grouped by bits flipped, up to ``_MAX_PROBES`` masks."""
        bits = [1 << bit for bit in range(BITS) if self.masks[part] >> bit & 1]
        flip_masks = []
        for n_flips in range(min(self.distance, len(bits)) + 1):
            if sum(map(len, flip_masks)) + math.comb(len(bits), n_flips) > _MAX_PROBES:
                break
            flip_masks.append(
                np.array(list(map(sum, combinations(bits, n_flips))), np.uint64)
            )
        return flip_masks

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        costs = np.full((len(self.masks), self.distance + 2, len(fingerprints)), np.inf)
        costs[:, 0] = 0
        for part, mask in enumerate(self.masks):
            for threshold, flip_masks in enumerate(self.flips(part)):
                counters = _counter_indices(
                    _bucket_keys(fingerprints[:, None] ^ flip_masks, mask)
                )
                n_candidates = self.residents[part][counters].sum(axis=1)
                marginal_cost = n_candidates + _PROBE_COST * len(flip_masks)
                costs[part, threshold + 1] = costs[part, threshold] + marginal_cost
        return allocate_thresholds(costs, self.distance)


def _to_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _bucket_keys(fingerprints: np.ndarray, mask: int) -> np.ndarray:
    return mix64((fingerprints & np.uint64(mask)) ^ mix64(np.array([mask], np.uint64)))


def _counter_indices(buckets: np.ndarray) -> np.ndarray:
    return buckets.view(np.int64) & (_COUNTERS - 1)


def _sum_batch_counts(nodes: DataFrame, n_cells: int, count_batch) -> np.ndarray:
    """Apply ``count_batch`` to each fingerprint batch and sum the ``n_cells`` counts by cell."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for batch in batches:
            totals += (
                count_batch(_to_uint64(batch["fingerprint"])).astype(np.int64).ravel()
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums = nodes.select("fingerprint").mapInArrow(
        count_partition, "cell long, total long"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(n_cells)
    totals[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return totals


def _bit_correlations(nodes: DataFrame, n_nodes: int) -> np.ndarray:
    def count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
        bits = (fingerprints[:, None] >> np.arange(BITS, dtype=np.uint64) & 1).astype(
            np.float64
        )
        return bits.T @ bits

    joint_probs = _sum_batch_counts(nodes, BITS * BITS, count_bit_pairs).reshape(
        BITS, BITS
    ) / max(n_nodes, 1)
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddevs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return covariances / np.outer(stddevs, stddevs)


def _estimate_bucket_sizes(
    nodes: DataFrame, masks: list[int], n_nodes: int
) -> np.ndarray:
    """Estimate each bit partition's bucket sizes from hash counters, corrected for collisions."""

    def build_histograms(fingerprints: np.ndarray) -> np.ndarray:
        counters = [
            _counter_indices(_bucket_keys(fingerprints, mask)) for mask in masks
        ]
        return np.array(
            [np.bincount(indices, minlength=_COUNTERS) for indices in counters]
        )

    counts = _sum_batch_counts(nodes, len(masks) * _COUNTERS, build_histograms).reshape(
        len(masks), _COUNTERS
    )
    collision_noise = n_nodes / _COUNTERS + 3 * math.sqrt(n_nodes / _COUNTERS)
    uniform_sizes = np.array([[n_nodes / 2 ** mask.bit_count()] for mask in masks])
    return np.maximum(counts - collision_noise, uniform_sizes).astype(np.float32)


def _generate_bucket_entries(
    planner: ProbePlanner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each fingerprint once per bit partition and probe the buckets within its threshold."""
    step = _WORKING_ELEMENTS // _MAX_PROBES
    for chunk in (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    ):
        fingerprints = _to_uint64(chunk["fingerprint"])
        for part, thresholds in enumerate(planner.thresholds(fingerprints)):
            mask = planner.masks[part]
            for n_flips, flip_masks in enumerate(planner.flips(part)):
                rows = np.flatnonzero((thresholds >= n_flips) | (n_flips == 0))
                buckets = _bucket_keys(
                    (fingerprints[rows, None] ^ flip_masks).ravel(), mask
                )
                rows = np.repeat(rows, len(flip_masks))
                yield pa.record_batch(
                    {
                        "bucket": buckets.view(np.int64),
                        "node": chunk["node"].take(rows),
                        "fingerprint": chunk["fingerprint"].take(rows),
                        "free_bits": np.full(len(rows), ~np.uint64(mask)).view(
                            np.int64
                        ),
                        "resides": np.full(len(rows), n_flips == 0),
                        "probes": thresholds[rows] >= 0,
                    }
                )


def _split_skewed_buckets(
    entries: DataFrame, distance: int, bucket_rows: int
) -> DataFrame:
    """Repeatedly split buckets with more than ``bucket_rows`` entries.

    Buckets with at most ``distance`` free bits are not split, as they can hold only a few distinct
    fingerprints.
    """
    balanced = []
    while True:
        entries = materialize(entries)
        sizes = (
            entries.filter(F.bit_count("free_bits") > distance)
            .groupBy("bucket")
            .count()
        )
        skewed_buckets, n_skewed = materialize_with_count(
            sizes.filter(sizes["count"] > bucket_rows).drop("count")
        )
        if not n_skewed:
            return reduce(DataFrame.unionByName, [*balanced, entries])
        balanced.append(
            entries.join(broadcast_if_small(skewed_buckets), "bucket", "left_anti")
        )
        entries = entries.join(
            broadcast_if_small(skewed_buckets), "bucket", "left_semi"
        )
        entries = entries.mapInArrow(
            partial(_subdivide_buckets, distance), _ENTRY_SCHEMA
        )


def _subdivide_buckets(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Re-bucket entries on each of ``distance + 1`` slices of their remaining free bits.

    Any pair within ``distance`` matches exactly on at least one slice.
    """
    for batch in batches:
        for free_mask in np.unique(_to_uint64(batch["free_bits"])).tolist():
            rows = batch.filter(_to_uint64(batch["free_bits"]) == free_mask)
            bits = [1 << bit for bit in range(BITS) if free_mask >> bit & 1]
            for offset in range(distance + 1):
                mask = sum(bits[offset :: distance + 1])
                subkeys = _bucket_keys(_to_uint64(rows["fingerprint"]), mask)
                updates = {
                    "bucket": mix64(mix64(_to_uint64(rows["bucket"])) + subkeys).view(
                        np.int64
                    ),
                    "free_bits": np.full(len(rows), free_mask ^ mask, np.uint64).view(
                        np.int64
                    ),
                }
                yield pa.record_batch(
                    {**dict(zip(rows.column_names, rows.columns)), **updates}
                )


def _verify_candidate_edges(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its bucket's indexed entries and emit only a spanning forest."""
    for batch in _rebatch_by_bucket(batches):
        fingerprints = _to_uint64(batch["fingerprint"])
        nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
        bucket_idx = segment_ids(
            np.diff(run_starts(batch["bucket"].to_numpy()), append=len(batch))
        )
        indexed_rows = np.flatnonzero(batch["resides"])
        probe_rows = np.flatnonzero(batch["probes"])
        sizes = np.bincount(bucket_idx[indexed_rows], minlength=bucket_idx[-1] + 1)
        starts = to_offsets(sizes)[bucket_idx[probe_rows]]
        counts = sizes[bucket_idx[probe_rows]]
        roots = np.arange(len(nodes))
        for chunk in chunk_slices(counts, _WORKING_ELEMENTS):
            left = np.repeat(probe_rows[chunk], counts[chunk])
            right = indexed_rows[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
            )
            roots = _union_components(
                roots, node_idx[left[is_match]], node_idx[right[is_match]]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that no bucket spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = int(run_starts(batch["bucket"].to_numpy())[-1])
        if last_bucket_start:
            yield batch[:last_bucket_start]
        pending = [batch[last_bucket_start:]]
    yield from pending


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges with vectorized union-find, mapping each node to its component's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
