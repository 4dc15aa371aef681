"""Exact Hamming-distance similarity search over 64-bit fingerprints, using vantage-point trees.

Each tree node has a vantage point and a threshold. Fingerprints beyond the threshold go to the far branch, and
the rest go to the near branch. By the triangle inequality, the distances of two matching fingerprints to the vantage
point differ by at most the radius. Fingerprints at most the radius beyond the threshold are therefore also copied to
the near branch, and more distant ones are pruned from it. Every matching pair then shares at least one leaf.

The top levels of the tree partition the table into overlapping shards, and each task builds the subtree for its shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.llm.batches import splitmix64
from geodispatch.operators.components import weak_labels
from geodispatch.operators.lookup import lookup_join
from geodispatch.session import get_parallelism
from geodispatch.workspace import materialize, materialize_with_aggregates

SHARD_ROWS = 250_000

_MIN_SHARD_ROWS = 500
# Approximate sample size for fitting the tree that splits a shard, and the sample size at which a node becomes a leaf.
_TREE_SAMPLE_SIZE = 8192
_LEAF_SAMPLE_SIZE = 32
_LEAF_ROWS = 256
_SPLIT_SAMPLE_SIZE = 512
_COMPARISON_BATCH_SIZE = 1 << 20
_SHARD_SCHEMA = "shard bigint, fingerprint bigint, node bigint, divisible boolean"


def find_spanning_edges(
    points: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return ``low, high`` edges with the same connected components as the graph of all pairs within ``radius`` bits.

    ``points`` must be a materialized table of distinct ``fingerprint, node`` rows. Each shard reduces its pairs to a
    spanning forest, so a cluster of near-duplicates produces roughly one edge per member.
    """
    n_rows = points.count()
    target_rows = min(
        shard_rows, max(n_rows // get_parallelism(points.sparkSession), _MIN_SHARD_ROWS)
    )
    shards = _split_oversized_shards(
        points.selectExpr("0L AS shard", "fingerprint", "node", f"{n_rows}L AS n_rows"),
        radius,
        target_rows,
    )
    return shards.groupBy("shard").applyInArrow(
        lambda table: _find_shard_edges(table, radius), "low bigint, high bigint"
    )


def iter_leaves(
    fingerprints: np.ndarray, radius: int, n_samples: int, leaf_samples: float
) -> Iterator[np.ndarray]:
    """Fit a tree to the first ``n_samples`` fingerprints and yield the indices of all fingerprints in each leaf."""
    stack = [np.arange(len(fingerprints))]
    while stack:
        members = stack.pop()
        sample_indices = members[: np.searchsorted(members, n_samples)]
        split_sample = fingerprints[
            sample_indices[:: len(sample_indices) // _SPLIT_SAMPLE_SIZE + 1]
        ]
        split = (
            _find_best_split(split_sample, radius)
            if len(sample_indices) > leaf_samples
            else None
        )
        if split is None:
            yield members
            continue
        vantage_point, threshold = split
        distances = np.bitwise_count(fingerprints[members] ^ vantage_point)
        stack += [
            members[distances <= threshold + radius],
            members[distances > threshold],
        ]


def _find_best_split(sample: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """Return the vantage point and threshold that minimize pairwise comparisons, or None if no split saves enough."""
    sampled_candidates = sample[:: len(sample) // 3 + 1]
    candidates = np.concatenate(
        [sampled_candidates, splitmix64(sampled_candidates + np.uint64(len(sample)))]
    )
    n_bins = 65 + radius
    bins = (
        np.bitwise_count(candidates[:, None] ^ sample)
        + n_bins * np.arange(len(candidates))[:, None]
    )
    cumulative_counts = (
        np.bincount(bins.ravel(), minlength=n_bins * len(candidates))
        .reshape(-1, n_bins)
        .cumsum(axis=1)
    )
    pair_counts = (
        cumulative_counts[:, radius:] ** 2
        + (len(sample) - cumulative_counts[:, :65]) ** 2
    )
    best, threshold = divmod(int(pair_counts.argmin()), 65)
    return (
        (candidates[best], threshold)
        if pair_counts[best, threshold] < 0.97 * len(sample) ** 2
        else None
    )


def _split_oversized_shards(
    shards: DataFrame, radius: int, target_rows: int
) -> DataFrame:
    """Recursively split shards, sized by their ``n_rows`` column, until no splittable shard exceeds twice ``target_rows``.

    A large shard is hash-partitioned into slices. Each slice gets the same sample, fits the same tree and routes its own rows.
    """
    with_slice_counts = shards.withColumn(
        "n_slices", F.expr(f"n_rows DIV {max(target_rows, _TREE_SAMPLE_SIZE // 4)} + 1")
    )
    sliced_rows = with_slice_counts.selectExpr(
        "*", "pmod(xxhash64(fingerprint), n_slices) AS slice", "false AS guide"
    )
    sample = with_slice_counts.where(
        f"pmod(xxhash64(shard, fingerprint), n_rows + 1) < {_TREE_SAMPLE_SIZE}"
    )
    replicated_sample = sample.selectExpr(
        "*", "explode(sequence(0, n_slices - 1)) AS slice", "true AS guide"
    )
    slices = sliced_rows.union(replicated_sample).groupBy("shard", "slice")
    subshards = materialize(
        slices.applyInArrow(
            lambda table: _assign_slice_to_shards(table, radius, target_rows),
            _SHARD_SCHEMA,
        )
    )

    sizes = (
        subshards.where("divisible").groupBy("shard").agg(F.count("*").alias("n_rows"))
    )
    oversized, n_oversized = materialize_with_aggregates(
        sizes.where(f"n_rows > {2 * target_rows}"), "count(*)"
    )
    if not n_oversized:
        return subshards
    final_rows, oversized_rows = (
        lookup_join(subshards, oversized, ["shard"], how)
        for how in ("left_anti", "inner")
    )
    return final_rows.union(
        _split_oversized_shards(oversized_rows, radius, target_rows)
    )


def _assign_slice_to_shards(table: pa.Table, radius: int, target_rows: int) -> pa.Table:
    table = table.sort_by([("guide", "descending"), ("fingerprint", "ascending")])
    fingerprints = table["fingerprint"].to_numpy()
    n_samples = int(table["guide"].to_numpy().sum())
    leaf_samples = max(
        _LEAF_SAMPLE_SIZE, n_samples * target_rows / table["n_rows"][0].as_py()
    )
    leaves = [
        leaf[leaf >= n_samples]
        for leaf in iter_leaves(
            fingerprints.view(np.uint64), radius, n_samples, leaf_samples
        )
    ]
    shard_ids = splitmix64(
        table["shard"].to_numpy()[:1].view(np.uint64)
        + np.arange(1, len(leaves) + 1, dtype=np.uint64)
    )
    members = np.concatenate(leaves)
    return pa.table(
        {
            "shard": np.repeat(shard_ids.view(np.int64), list(map(len, leaves))),
            "fingerprint": fingerprints[members],
            "node": table["node"].take(members),
            "divisible": np.full(len(members), len(leaves) > 1),
        }
    )


def _find_shard_edges(table: pa.Table, radius: int) -> pa.Table:
    table = table.sort_by("node")
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    nodes = table["node"].to_numpy()
    forests = [np.empty((2, 0), np.int64)]
    for leaf in iter_leaves(fingerprints, radius, len(nodes), _LEAF_ROWS):
        roots = leaf[_label_leaf_components(fingerprints[leaf], radius)]
        forests.append(np.stack([roots, leaf])[:, roots != leaf])
    roots = nodes[weak_labels(len(nodes), *np.concatenate(forests, axis=1))]
    return pa.table({"low": roots[roots != nodes], "high": nodes[roots != nodes]})


def _label_leaf_components(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Label each fingerprint in a leaf with the lowest index in its connected component."""
    labels = np.arange(len(fingerprints))
    block_size = _COMPARISON_BATCH_SIZE // len(labels) + 1
    for start in range(0, len(labels), block_size):
        block = fingerprints[start : start + block_size]
        matches = np.flatnonzero(
            np.bitwise_count(block[:, None] ^ fingerprints[start:]) <= radius
        )
        if len(matches) > len(block):
            left, right = np.divmod(matches, len(labels) - start)
            labels = weak_labels(
                len(labels), labels[start + left], labels[start + right]
            )[labels]
    return labels
