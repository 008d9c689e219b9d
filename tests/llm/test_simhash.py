"""Tests for SimHash fingerprints, near-duplicate pairs and connected components against brute-force references."""

import random

import numpy as np
import pytest
import xxhash

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.simhash import (
    SimHashOptions,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from shelfcast.llm.vantage_tree import NeighbourIndex, Queries, VantageTree
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(rows):
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left in range(len(rows)):
        for right in range(left):
            if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
                merged = components[left] | components[right]
                for member in merged:
                    components[member] = merged
    for (doc_id, _), fingerprint, component in zip(rows, fingerprints, components):
        yield doc_id, fingerprint, min(
            {rows[member][0] for member in component} - {None}, default=None
        )


def test_groups_match_reference_on_sample_corpus(spark, medium_data):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in find_connected_components(
            read_sample_rows(medium_data, "documents", "doc_id", "text")
        )
    ]
    assert len({row[2] for row in expected}) < len(expected)
    assert sort_rows(queries.simhash_groups(spark, medium_data)) == sort_rows(expected)


def test_groups_match_reference_on_edge_cases(spark, as_on_a_cluster):
    near_duplicates = [
        (20 + n, f"{generate_text(20, 300)} ending {n} of {n} texts") for n in range(20)
    ]
    _, fingerprints, group_ids = map(
        set, zip(*find_connected_components(near_duplicates))
    )
    assert len(group_ids) < len(fingerprints) - 2
    rows = [*make_edge_case_documents(), *near_duplicates]
    groups = group_near_duplicates(
        documents(spark, rows), SimHashOptions(shard_fingerprints=3)
    ).collect()
    assert sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ) == sort_rows(find_connected_components(rows))


@pytest.mark.parametrize("distance", [2, 5])
def test_finds_each_pair_exactly_once_across_shard_boundaries(spark, distance):
    rng, points = random.Random(distance), set()
    for _ in range(150):
        point = rng.getrandbits(64)
        for _ in range(12):
            points.add(point := point ^ 1 << rng.randrange(64))
    signed = np.array(list(points), np.uint64).view(np.int64)
    pair_indices = np.argwhere(
        np.triu(
            np.bitwise_count((signed[:, None] ^ signed).view(np.uint64)) <= distance, 1
        )
    )
    fingerprints_df = spark.createDataFrame(
        [[point] for point in signed.tolist()], "fingerprint long"
    )
    actual = find_near_duplicate_pairs(
        fingerprints_df, SimHashOptions(max_distance=distance, shard_fingerprints=120)
    ).collect()
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, signed[pair_indices].tolist())
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(6).integers(0, 2**64, 20_000, np.uint64)
    tree = VantageTree(points, depth=10, reach=2)
    visits = sum(len(leaves) for _, leaves in tree.reachable_leaves(Queries.of(points)))
    assert visits < 0.04 * len(points) * 2**10


@pytest.mark.parametrize("reach", [0, 1, 2, 3, 4])
def test_finds_all_neighbours_in_dense_cluster(reach):
    rng = np.random.default_rng(reach)
    flip_masks = np.uint64(1) << rng.integers(0, 64, (3000, 3), np.uint64)
    points = np.unique(
        np.bitwise_xor.reduce(flip_masks, axis=1)
        ^ rng.integers(0, 2**64, dtype=np.uint64)
    )
    actual = np.hstack(
        [
            np.stack(pair)
            for pair in NeighbourIndex(points, reach).pairs(Queries.of(points))
        ]
    )
    expected = points[np.argwhere(np.bitwise_count(points[:, None] ^ points) <= reach)]
    assert np.array_equal(actual.T[np.lexsort(actual[::-1])], expected)


def test_search_reaches_every_possible_neighbour_with_flipped_bits_unconstrained():
    points = np.random.default_rng(7).integers(0, 2**64, 2**15, np.uint64)
    tree = VantageTree(points, depth=13, reach=2)
    bit_masks = np.uint64(1) << np.arange(64, dtype=np.uint64)
    flip_masks = np.unique(bit_masks[:, None] | bit_masks)
    for point in points[:50, None]:
        [(leaf_queries, leaves)] = tree.reachable_leaves(Queries.of(point))
        free_masks = np.zeros(2**tree.depth, np.uint64)
        free_masks[leaves] = leaf_queries.free
        assert np.array_equal(
            free_masks[tree.home_leaves(point ^ flip_masks)] & flip_masks, flip_masks
        )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (5000, 5000),
        (100, 999),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        *((node, -20) for node in range(-19, 20)),
        *((node, 100) for node in [*range(101, 300), 999]),
    ]
    assert sort_rows(components_df) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (7, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = documents(spark, [*rows, (1, None), (2, ""), (9, text_d)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, text_a), (7, text_b), (None, text_c), (1, None), (9, text_d)]
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
