"""Cluster fingerprints by Hamming distance without comparing or enumerating all pairs.

1. Split the 64 bits into ``radius + agreeing_blocks`` blocks. Fingerprints within the radius match
   on at least ``agreeing_blocks`` of them, so they share a bucket for some such block combination.
2. Split oversized buckets into shards, labelled by XOR-folding the fingerprint down to a few bits.
   Flipping a bit flips one label bit, so edges only connect shards with nearby labels.
3. Build a BK-tree per shard and probe it with the fingerprints of shards with nearby labels.
4. In each task, keep only a spanning forest of the edges found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlake.llm.arrays import (
    from_list_array,
    sizes_to_segment_ids,
    iter_chunk_slices,
    to_list_array,
)
from factlake.llm.batches import prepare_workers
from factlake.llm.bk_tree import build_trees, search_trees
from factlake.operators.graph import connected_components
from factlake.operators.joins import lookup_join
from factlake.runtime.scratch import materialize, materialize_with_metrics
from factlake.runtime.sizing import broadcast_if_small

# Number of fingerprints or edges a task holds in memory at a time.
_MAX_CHUNK_SIZE = 1 << 19

_BUCKET_COLUMNS = ["mask", "bits"]
_EDGE_SCHEMA = "a bigint, b bigint"


def hamming_components(
    fingerprints: DataFrame, radius: int, agreeing_blocks: int, shard_size: int
) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given distinct ``fingerprint`` values.

    A component's id is its minimum fingerprint, which has no row of its own.
    """
    prepare_workers(fingerprints.sparkSession)
    shards = _build_shards(
        fingerprints, _block_masks(radius, agreeing_blocks), shard_size
    )
    trees = shards.mapInArrow(
        partial(_build_shard_trees, radius),
        f"{shards.schema.toDDL()}, parents array<int>, neighbours array<bigint>",
    )
    shard_pairs = _join_trees_to_probes(materialize(trees))
    matches = shard_pairs.mapInArrow(partial(_search_shard_trees, radius), _EDGE_SCHEMA)
    edges, metrics = materialize_with_metrics(matches, links=F.count("*"))
    # Block combinations find mostly the same edges; one local pass removes most duplicates.
    repartitioned = edges.repartition(metrics["links"] // _MAX_CHUNK_SIZE + 1)
    return connected_components(repartitioned.mapInArrow(_contract_edges, _EDGE_SCHEMA))


def _block_masks(radius: int, agreeing_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of blocks."""
    num_blocks = radius + agreeing_blocks
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, agreeing_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shards(
    fingerprints: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Group fingerprints into shards of sorted ``members``, dropping singleton buckets."""
    masked = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")
    ).withColumn("bits", F.expr("fingerprint & mask"))
    oversized_buckets = materialize(
        masked.groupBy(*_BUCKET_COLUMNS)
        .agg(F.ceil(F.log2(F.count("*") / shard_size)).cast("int").alias("label_bits"))
        .filter("label_bits > 0")
    )
    shard_label = F.expr("""aggregate(sequence(0, 63, label_bits), 0L,
                     (label, shift) -> label ^ shiftrightunsigned(fingerprint, shift))
           & (shiftleft(1L, label_bits) - 1)""")
    return (
        lookup_join(
            masked, broadcast_if_small(oversized_buckets), _BUCKET_COLUMNS, "left"
        )
        .withColumn("shard", shard_label)
        .fillna(0, ["label_bits", "shard"])
        .groupBy(*_BUCKET_COLUMNS, "label_bits", "shard")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter("size(members) > 1 OR label_bits > 0")
    )


def _build_shard_trees(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each shard's BK-tree and the labels within Hamming distance ``radius`` of its own."""
    for batch in batches:
        members, sizes = from_list_array(batch["members"])
        labels = zip(
            batch["shard"].to_pylist(), batch["label_bits"].to_pylist(), strict=True
        )
        neighbours = [
            [
                shard ^ sum(1 << bit for bit in flipped)
                for distance in range(min(radius, label_bits) + 1)
                for flipped in combinations(range(label_bits), distance)
            ]
            for shard, label_bits in labels
        ]
        trees = batch.append_column(
            "parents", to_list_array(build_trees(members, sizes), sizes)
        )
        yield trees.append_column(
            "neighbours", pa.array(neighbours, pa.list_(pa.int64()))
        )


def _join_trees_to_probes(shards: DataFrame) -> DataFrame:
    """Join each tree to the ``probes`` of its own shard and of each neighbour with a higher label.

    The trees are broadcast if small and shuffled otherwise. Each pair of shards has its own join
    key, so an oversized bucket is distributed across many tasks in both cases.
    """

    def explode_pairs(
        shard_alias: str, neighbour_alias: str, *columns: str | Column
    ) -> DataFrame:
        labels = (
            F.col("shard").alias(shard_alias),
            F.explode("neighbours").alias(neighbour_alias),
        )
        return shards.select(*_BUCKET_COLUMNS, *labels, *columns).filter(
            "tree <= seeker"
        )

    join_keys = [*_BUCKET_COLUMNS, "tree", "seeker"]
    num_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trees = materialize(explode_pairs("tree", "seeker", "members", "parents"))
    probes = explode_pairs(
        "seeker", "tree", F.col("members").alias("probes")
    ).repartition(num_partitions, *join_keys)
    return probes.join(broadcast_if_small(trees), join_keys).select(
        "members", "parents", "probes"
    )


def _search_shard_trees(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_sizes = (
            from_list_array(batch["members"])[1] + from_list_array(batch["probes"])[1]
        )
        for chunk in iter_chunk_slices(row_sizes, _MAX_CHUNK_SIZE):
            members, sizes = from_list_array(batch["members"][chunk])
            parents, _ = from_list_array(batch["parents"][chunk])
            probes, probe_counts = from_list_array(batch["probes"][chunk])
            union_find = _UnionFind(np.concatenate((members, probes)))
            matches = search_trees(
                members,
                parents,
                sizes,
                probes,
                sizes_to_segment_ids(probe_counts),
                radius,
            )
            for probe_indices, node_indices in matches:
                union_find.unite(probe_indices + len(members), node_indices)
            yield union_find.links()


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to a minimal set with the same connected components."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns], axis=1)
        for batch in batches
    ]
    if edges:
        endpoints = np.concatenate(edges).ravel()
        union_find = _UnionFind(endpoints)
        union_find.unite(
            np.arange(0, len(endpoints), 2), np.arange(1, len(endpoints), 2)
        )
        yield union_find.links()


class _UnionFind:
    """Disjoint sets over the values of an array, each rooted at its minimum value."""

    def __init__(self, values: np.ndarray) -> None:
        self._values, self._entry_of = np.unique(values, return_inverse=True)
        self._leaders = np.arange(len(self._values))

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets containing the values at each pair of indices in ``a`` and ``b``."""
        a, b = self._entry_of[a], self._entry_of[b]
        while True:
            a, b = self._leaders[a], self._leaders[b]
            a, b = a[a != b], b[a != b]
            if not len(a):
                return
            np.minimum.at(self._leaders, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self._leaders[self._leaders], self._leaders
            ):
                self._leaders = grandparents

    def links(self) -> pa.RecordBatch:
        roots = self._values[self._leaders]
        is_non_root = roots != self._values
        return pa.record_batch(
            {"a": roots[is_non_root], "b": self._values[is_non_root]}
        )
