"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

If the bits are split into m partitions with thresholds of at least -1 that sum to
``distance - m + 1``, any two fingerprints within ``distance`` are within the threshold of at
least one partition (Qin et al., ICDE 2018). Any such thresholds are valid, so each fingerprint
uses those with the fewest estimated candidates: it skips partitions where its bucket is large
and probes a wider radius in the others. Correlated bits are grouped together, which confines
skew to a few partitions that can then be skipped.

A dense cluster of near-duplicates has large buckets in every partition. Instead of being compared
pairwise, its members are linked through shared midpoints, at a fixed cost per fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    posexplode,
    size,
    when,
)

from deedworks.sources.scratch import materialize

BITS = 64
ALL_BITS = -1
# Track exact sizes for only this many of the largest buckets, to bound the data sent to tasks.
KNOWN_BUCKETS = 50_000
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 8
FINGERPRINTS_PER_STEP = 1024
PLAN_DDL = "partition tinyint, bucket bigint, fingerprint bigint, is_probe boolean"
DENSE_MARKER = -1


def _to_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def enumerate_flip_masks(mask: int, n_bits: int) -> np.ndarray:
    """Return all submasks of ``mask`` with exactly ``n_bits`` bits set."""
    bits = [bit for bit in range(BITS) if mask >> bit & 1]
    return np.array(
        [_to_bitmask(subset) for subset in combinations(bits, n_bits)], np.int64
    )


@dataclass(frozen=True)
class BitPartition:
    """A subset of bits with a histogram: exact sizes for large buckets, a mean for the rest."""

    mask: int
    rings: list[np.ndarray]
    large_buckets: np.ndarray
    large_sizes: np.ndarray
    usual_size: float

    def buckets(self, fingerprints: np.ndarray, radius: int) -> np.ndarray:
        """Return one row per fingerprint with the buckets exactly ``radius`` bits from its own."""
        return (fingerprints & self.mask)[:, None] ^ self.rings[radius]

    def estimated_members(self, fingerprints: np.ndarray, radius: int) -> np.ndarray:
        buckets = self.buckets(fingerprints, radius)
        sizes = np.full(buckets.shape, self.usual_size)
        if len(self.large_buckets):
            idx = np.searchsorted(self.large_buckets, buckets) % len(self.large_buckets)
            sizes = np.where(
                self.large_buckets[idx] == buckets, self.large_sizes[idx], sizes
            )
        return sizes.sum(axis=1)


def _bit_correlations(fingerprints: DataFrame) -> tuple[np.ndarray, int]:
    """Return the pairwise bit correlation matrix and the number of fingerprints."""
    width = BITS + 1

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((width, width))
        for batch in batches:
            bits = np.ones((len(batch), width))
            bits[:, :BITS] = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            )
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            [np.arange(width * width), cooccurrences.ravel()], ["cell", "n"]
        )

    partial_counts = fingerprints.mapInArrow(count_pairs, "cell bigint, n double")
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cooccurrences = np.zeros((width, width))
    cooccurrences.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    count = int(cooccurrences[BITS, BITS])
    joint_probs = cooccurrences[:BITS, :BITS] / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    return covariance / np.outer(stddev, stddev), count


def group_bits(correlations: np.ndarray, n_partitions: int) -> list[int]:
    """Build masks of near-equal width by greedily adding the bit most correlated with each group."""
    affinity = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, masks = list(range(BITS)), []
    for remaining in range(n_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining):
            group.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        masks.append(_to_bitmask(group))
    return masks


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but give fewer false positives, which suits large
    corpora.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        n_probes = sum(
            math.comb(width, ring // n_partitions) for ring in range(distance + 1)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def _build_bit_partitions(
    fingerprints: DataFrame, distance: int, n_partitions: int | None
) -> list[BitPartition]:
    correlations, count = _bit_correlations(fingerprints)
    masks = group_bits(
        correlations, n_partitions or choose_partition_count(count, distance)
    )
    buckets = array(*(col("fingerprint").bitwiseAND(lit(mask)) for mask in masks))
    mean_size = count / 2 ** (BITS // len(masks))
    largest_buckets = (
        fingerprints.select(posexplode(buckets).alias("partition", "bucket"))
        .groupBy("partition", "bucket")
        .count()
        .filter(col("count") > PROBE_COST + 4 * mean_size)
        .orderBy(desc("count"), "partition", "bucket")
        .limit(KNOWN_BUCKETS)
        .toArrow()
        .sort_by("bucket")
    )
    partition_ids, keys, sizes = (
        column.to_numpy() for column in largest_buckets.columns
    )
    partitions = []
    for partition_id, mask in enumerate(masks):
        in_partition = partition_ids == partition_id
        rings = [enumerate_flip_masks(mask, radius) for radius in range(distance + 1)]
        default_size = float(count - sizes[in_partition].sum()) / 2 ** len(
            enumerate_flip_masks(mask, 1)
        )
        partitions.append(
            BitPartition(
                mask, rings, keys[in_partition], sizes[in_partition], default_size
            )
        )
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's lowest-cost thresholds with full recall, by dynamic programming.

    ``costs[p, t + 1, i]`` is the cost of threshold t (from -1 to the distance) for fingerprint i
    in partition p. The result has one row per partition.
    """
    n_partitions, n_choices, n = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = np.full((n_choices, n_choices, n), np.inf)
        for allocated in range(n_choices):
            options[allocated, allocated:] = (
                partition_costs[allocated] + min_costs[: n_choices - allocated]
            )
        min_costs = options.min(axis=0)
        choices.append(options.argmin(axis=0))
    allocated = np.empty((n_partitions, n), np.int64)
    allocated[0] = n_choices - 1
    for partition in range(n_partitions - 1, 0, -1):
        allocated[partition] = choices[partition - 1][allocated[0], np.arange(n)]
        allocated[0] -= allocated[partition]
    return allocated - 1


def _plan_probes(
    fingerprints: np.ndarray, partitions: list[BitPartition], max_candidates: int
) -> Iterator[pa.RecordBatch]:
    """Yield index entries and probes for the fingerprints, plus a marker row for each dense one."""

    def build_batch(
        partition_id: int, buckets: np.ndarray, values: np.ndarray, is_probe: bool
    ):
        columns = {
            "partition": np.full(buckets.size, partition_id, np.int8),
            "bucket": buckets.ravel(),
            "fingerprint": np.repeat(values, buckets.shape[1]),
            "is_probe": np.full(buckets.size, is_probe),
        }
        return pa.record_batch(columns)

    radii = np.arange(len(partitions[0].rings))
    n_candidates = np.array(
        [[p.estimated_members(fingerprints, r) for r in radii] for p in partitions]
    )
    n_probes = np.array([[len(ring) for ring in p.rings] for p in partitions])[
        :, :, None
    ]
    costs = np.pad(
        (n_candidates + PROBE_COST * n_probes).cumsum(axis=1), ((0, 0), (1, 0), (0, 0))
    )
    should_probe = radii[:, None] <= allocate_thresholds(costs)[:, None, :]
    is_oversized = n_candidates[:, 0] > max_candidates
    is_dense = is_oversized.any(axis=0) | (
        (n_candidates * should_probe).sum(axis=(0, 1)) > max_candidates
    )

    yield build_batch(
        DENSE_MARKER, fingerprints[is_dense, None], fingerprints[is_dense], False
    )
    for partition_id, partition in enumerate(partitions):
        indexed = fingerprints[~is_oversized[partition_id]]
        yield build_batch(partition_id, partition.buckets(indexed, 0), indexed, False)
        for radius in radii:
            queries = fingerprints[should_probe[partition_id, radius] & ~is_dense]
            yield build_batch(
                partition_id, partition.buckets(queries, radius), queries, True
            )


def _probe_and_verify(plan: DataFrame, distance: int, max_candidates: int) -> DataFrame:
    """Return fingerprints that have verified neighbours (``near``) or are flagged as ``crowded``.

    If a bucket exceeds ``max_candidates`` despite the estimate, its members and every fingerprint
    that probes it are flagged.
    """
    bucket_window = Window.partitionBy("partition", "bucket")
    fingerprint = col("fingerprint")
    is_probe = col("is_probe")
    is_oversized = count_if(~is_probe).over(bucket_window) > max_candidates
    members = collect_list(when(~is_probe & ~col("crowded"), fingerprint)).over(
        bucket_window
    )
    neighbours = F.filter(
        when(is_probe, col("members")),
        lambda member: bit_count(member.bitwiseXOR(fingerprint)).between(1, distance),
    )
    return (
        plan.withColumn("crowded", (col("partition") == DENSE_MARKER) | is_oversized)
        .withColumn("members", members)
        .select("fingerprint", "crowded", neighbours.alias("near"))
        .filter(col("crowded") | (size("near") > 0))
    )


def _link_dense_fingerprints(dense_fingerprints: DataFrame, distance: int) -> DataFrame:
    """Connect dense fingerprints within ``distance`` without pairwise comparison.

    Two fingerprints are within the distance if and only if some midpoint is within half of it from
    both, rounded down for one and up for the other. All fingerprints that share a midpoint are
    linked to the smallest one within the rounded-down radius.
    """
    inner_radius = distance // 2
    outer_radius = (distance + 1) // 2
    flip_masks = np.concatenate(
        [enumerate_flip_masks(ALL_BITS, radius) for radius in range(outer_radius + 1)]
    )
    fingerprint = col("fingerprint")
    flip_mask = col("move")
    flip_mask_array = from_json(lit(str(flip_masks.tolist())), "array<bigint>")
    exploded = dense_fingerprints.withColumn("move", explode(flip_mask_array))
    midpoint_window = Window.partitionBy(fingerprint.bitwiseXOR(flip_mask))
    hub = F.min(when(bit_count(flip_mask) <= inner_radius, fingerprint)).over(
        midpoint_window
    )
    return exploded.select(fingerprint.alias("a"), hub.alias("b")).filter(
        col("a") != col("b")
    )


def find_hamming_links(
    fingerprints: DataFrame,
    distance: int,
    n_partitions: int | None = None,
    max_candidates: int = 512,
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct values of a bigint ``fingerprint`` column.

    Every edge spans at most ``distance`` bits, and every pair within that distance is connected by
    a path. ``max_candidates`` only selects which of the two exact strategies handles a
    fingerprint. The input is read three times, so pass a materialized table.
    """
    fingerprints = fingerprints.select("fingerprint")
    partitions = _build_bit_partitions(fingerprints, distance, n_partitions)

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), FINGERPRINTS_PER_STEP):
                chunk = values[start : start + FINGERPRINTS_PER_STEP]
                yield pa.concat_batches(
                    list(_plan_probes(chunk, partitions, max_candidates))
                )

    plan = fingerprints.mapInArrow(plan_probes, PLAN_DDL)
    probe_results = materialize(_probe_and_verify(plan, distance, max_candidates))
    verified_links = probe_results.select(
        col("fingerprint").alias("a"), explode("near").alias("b")
    )
    dense_fingerprints = (
        probe_results.filter("crowded").select("fingerprint").distinct()
    )
    return verified_links.union(_link_dense_fingerprints(dense_fingerprints, distance))
