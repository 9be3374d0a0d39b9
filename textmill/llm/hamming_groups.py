"""Exact single-linkage clustering of 64-bit fingerprints by Hamming distance.

If the bits are split into ``radius + k`` blocks, two fingerprints within the radius match on at least
``k`` of them, so they share a bucket for some combination of ``k`` blocks. Each bucket is a BK-tree
built and searched within its partition. Oversized buckets are split into shards of bounded size, whose
trees are broadcast to the fingerprints that may still have undiscovered edges.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import find_run_starts, rebatch_by_key
from textmill.llm.bk_tree import Forest, build_spanning_forest
from textmill.llm.components import connected_components
from textmill.llm.rows import broadcast_if_small
from textmill.session import get_shuffle_partitions
from textmill.sources.scratch import stage

TARGET_BUCKET_SIZE = 64
SHARD_SIZE = 1024
EDGE_SCHEMA = "ours long, theirs long"


def hamming_groups(
    fingerprints: DataFrame, radius: int, staging_dir: str, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Map each ``fingerprint`` to ``group``, its group's smallest member, omitting that member's own row."""
    distinct = stage(fingerprints.select("fingerprint").distinct(), staging_dir)
    masks = compute_block_masks(radius, distinct.count())
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = distinct.withColumn("bucket", F.explode(F.array(*buckets)))
    shard_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    oversized_buckets = stage(shard_counts.filter("shards > 1"), staging_dir)
    entries = entries.join(broadcast_if_small(oversized_buckets, 24), "bucket", "left")
    entries = entries.withColumn("shard", F.pmod(F.xxhash64("fingerprint"), "shards"))

    groups = connected_components(
        _find_edges_within_shards(entries, radius), staging_dir
    )
    groups = groups.toDF("fingerprint", "group")
    if oversized_buckets.isEmpty():
        return groups
    members = entries.filter("shards > 1").join(groups, "fingerprint", "left")
    members = stage(
        members.withColumn("group", F.coalesce("group", "fingerprint")), staging_dir
    )
    group_roots = connected_components(
        _find_edges_across_shards(members, radius, staging_dir), staging_dir
    )
    merged = groups.join(group_roots.toDF("group", "root"), "group", "left")
    return merged.select(
        "fingerprint", F.coalesce("root", "group").alias("group")
    ).union(group_roots)


def compute_block_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return the fewest bit masks that keep the expected bucket size small without missing a match."""
    n_key_blocks = next(
        k
        for k in count(1)
        if n_fingerprints <= TARGET_BUCKET_SIZE * 2 ** (64 * k / (radius + k))
    )
    n_blocks = radius + n_key_blocks
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    return (
        np.array(list(map(sum, combinations(blocks, n_key_blocks))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _find_edges_within_shards(entries: DataFrame, radius: int) -> DataFrame:
    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tree"):
            values = table["fingerprint"].to_numpy()
            tree_starts = find_run_starts(table["tree"].to_numpy())
            roots = np.repeat(tree_starts, np.diff(tree_starts, append=len(values)))
            matches = Forest.grow(values, roots).search(values, roots, radius)
            yield pa.record_batch(
                build_spanning_forest(values, matches), ["ours", "theirs"]
            )

    trees = entries.select(F.xxhash64("bucket", "shard").alias("tree"), "fingerprint")
    partitioned = trees.repartition(
        get_shuffle_partitions(entries.sparkSession), "tree"
    )
    return partitioned.sortWithinPartitions("tree", "fingerprint").mapInArrow(
        search_trees, EDGE_SCHEMA
    )


def _find_edges_across_shards(
    members: DataFrame, radius: int, staging_dir: str
) -> DataFrame:
    """Find edges between groups. Each has an endpoint outside its bucket's largest group, so query only those."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = (_unpack(nodes)[0] for nodes in batch["nodes"])
            edges = [
                Forest.grow(values, np.zeros_like(values)).edges for values in shards
            ]
            yield batch.append_column("edges", pa.array(edges, pa.list_(pa.int64())))

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, edges, query_batch in zip(*batch.columns):
                (values, node_groups), (queries, query_groups) = _unpack(
                    nodes
                ), _unpack(query_batch)
                groups, group_idx = np.unique(
                    np.concatenate([query_groups, node_groups]), return_inverse=True
                )
                tree = Forest(values, edges.values.to_numpy())
                hits = tree.search(queries, np.zeros_like(queries), radius)
                matches = (
                    (group_idx[query], group_idx[len(query_groups) + node])
                    for query, node in hits
                )
                yield pa.record_batch(
                    build_spanning_forest(groups, matches), ["ours", "theirs"]
                )

    sorted_members = F.sort_array(F.collect_list(F.struct("fingerprint", "group")))
    shards = members.groupBy("bucket", "shard").agg(sorted_members.alias("nodes"))
    tree_schema = shards.withColumn("edges", F.lit(None).cast("array<long>")).schema
    trees = stage(shards.mapInArrow(build_trees, tree_schema), staging_dir)

    group_sizes = members.groupBy("bucket", "group").count().groupBy("bucket")
    largest_groups = stage(
        group_sizes.agg(F.max_by("group", F.struct("count", "group")).alias("group")),
        staging_dir,
    )
    query_members = members.join(
        broadcast_if_small(largest_groups, 24), ["bucket", "group"], "left_anti"
    )
    query_batches = (
        query_members.repartition(
            get_shuffle_partitions(members.sparkSession), "bucket", "shard"
        )
        .groupBy("bucket", "shard", "shards")
        .agg(sorted_members.alias("outsiders"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )
    joined = query_batches.join(
        broadcast_if_small(trees, F.size("nodes") * 48), ["bucket", "shard"]
    )
    return joined.select("nodes", "edges", "outsiders").mapInArrow(
        search_trees, EDGE_SCHEMA
    )


def _unpack(members: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy() for field in members.values.flatten()]
