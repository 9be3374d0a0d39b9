"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import to_row_multiset, create_documents_df, make_edge_case_rows
from textmill.llm import rows as row_helpers
from textmill.llm.bk_tree import Forest, hamming_distance
from textmill.llm.components import connected_components
from textmill.llm.hamming_groups import compute_block_masks, hamming_groups
from textmill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 4]), seed=42).intdigest()
        for i in shingle_starts
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return int.from_bytes(bits.to_bytes(8), signed=True)


def compute_expected_components(values, radius=4):
    values = np.array(values, np.int64)
    adjacency = hamming_distance(values[:, None], values[None, :]) <= radius
    labels, int64_max = values, np.iinfo(np.int64).max
    while (
        (
            min_labels := np.where(adjacency, labels, int64_max).min(
                axis=1, initial=int64_max
            )
        )
        < labels
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_clustered_fingerprints(seed, size):
    """Generate chains of similar fingerprints by flipping a few bits of earlier values."""
    rng, values = random.Random(seed), [0, -1]
    while len(values) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        values.append(rng.choice(values) ^ flip_mask)
    return values


def test_groups_match_brute_force(rows, docs):
    fingerprints = [fingerprint(text) for _, text in rows]
    members = list(
        zip(
            (doc_id for doc_id, _ in rows),
            fingerprints,
            compute_expected_components(fingerprints),
        )
    )
    assert to_row_multiset(
        find_near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id"
    ) == Counter(
        (
            doc_id,
            bits,
            min(
                (n for n, _, g in members if g == group and n is not None), default=None
            ),
        )
        for doc_id, bits, group in members
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [1, 4, 5, 7, 9, 9, -(2**62), 2**62, None, 10, 11, 12, 13]
    assert to_row_multiset(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


@pytest.mark.parametrize("max_broadcast", [0, 1 << 20])
def test_skewed_buckets_preserve_connectivity(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(row_helpers, "MAX_BROADCAST_BYTES", max_broadcast)
    values = generate_clustered_fingerprints(max_broadcast, 400)
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    groups = hamming_groups(fingerprints, 4, str(tmp_path), shard_size=4)
    expected = {
        (value, group)
        for value, group in zip(values, compute_expected_components(values))
    }
    assert to_row_multiset(groups, "fingerprint", "group") == Counter(
        (v, g) for v, g in expected if v != g
    )


def test_long_chain_forms_single_component(spark, tmp_path):
    nodes = random.Random(0).sample(range(60), 60)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 71), (80, 80)], "a long, b long"
    )
    components = connected_components(edges, str(tmp_path))
    assert dict(components.collect()) == dict.fromkeys(range(1, 60), 0) | {71: 70}


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.unique(generate_clustered_fingerprints(1, 500))
    roots = np.zeros_like(values)
    matches = Forest.grow(values, roots).search(values, roots, radius)
    expected = np.argwhere(
        hamming_distance(values[:, None], values[None, :]) <= radius
    ).tolist()
    assert (
        sorted(pair for pairs in matches for pair in np.column_stack(pairs).tolist())
        == expected
    )


@pytest.mark.parametrize("n_fingerprints", [10, 10**7, 10**11])
def test_block_masks_tolerate_four_bit_flips(n_fingerprints):
    masks = compute_block_masks(4, n_fingerprints)
    rng = random.Random(0)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)
