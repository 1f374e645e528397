"""Tests that Golay blocking misses no near-duplicate fingerprints and that groups match an all-pairs comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.golay import (
    compute_bucket_keys,
    refine_bucket_keys,
    find_nearby_codewords,
)
from tallyhouse.llm.simhash import find_near_duplicates, find_near_duplicate_links
from tests.llm.corpora import (
    split_on_ascii_whitespace,
    documents,
    make_edge_case_documents,
    prose,
    read_parquet_rows,
    create_df_with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_on_ascii_whitespace(text, lower_case=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def group_near_duplicates(fingerprints: dict, max_distance: int = 4) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = (
        pair
        for pair in pairs
        if ((fingerprints[pair[0]] ^ fingerprints[pair[1]]) % 2**64).bit_count()
        <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_golay_code_is_perfect():
    codewords = find_nearby_codewords(np.arange(1 << 11, dtype=np.int32))
    assert np.bincount((codewords >= 0).sum(axis=1)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]


def get_blocking_keys(
    fingerprints: np.ndarray, max_distance: int, is_split: bool
) -> set[tuple[int, int]]:
    keys, fingerprint_indices = compute_bucket_keys(fingerprints, max_distance)
    keys, key_indices = (
        refine_bucket_keys(fingerprints[fingerprint_indices], keys)
        if is_split
        else (keys, np.arange(len(keys)))
    )
    return set(zip(keys.tolist(), fingerprint_indices[key_indices].tolist()))


@pytest.mark.parametrize(("distance", "is_split"), [(4, False), (4, True), (6, False)])
def test_near_duplicates_share_blocking_key_for_any_bit_flip_distribution(
    distance, is_split
):
    rng = random.Random(distance)
    segments = [range(22), range(22, 43), range(43, 64)]
    flip_counts = [
        counts
        for counts in product(range(distance + 1), repeat=3)
        if sum(counts) <= distance
    ] * 200
    originals = np.array([signed(rng.getrandbits(64)) for _ in flip_counts])
    flip_masks = [
        sum(
            1 << bit for bits, n in zip(segments, counts) for bit in rng.sample(bits, n)
        )
        for counts in flip_counts
    ]
    perturbed = originals ^ list(map(signed, flip_masks))
    key_sets = (
        get_blocking_keys(fingerprints, distance, is_split)
        for fingerprints in (originals, perturbed)
    )
    assert {index for _, index in set.intersection(*key_sets)} == set(
        range(len(flip_counts))
    )


def test_skewed_buckets_are_tiled_without_losing_connectivity_or_emitting_all_pairs(
    spark, as_if_large
):
    rng, center = random.Random(1), 0x9E3779B97F4A7C15
    cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(30), rng.randrange(8)))
        for _ in range(900)
    }
    fingerprints = {
        signed(value)
        for value in [*cluster, *(rng.getrandbits(64) for _ in range(100))]
    }
    edges = collect_sorted_rows(
        find_near_duplicate_links(
            create_df_with_conflicting_columns(
                spark, "fingerprint long", [(value,) for value in fingerprints]
            ),
            4,
            block_size=32,
        )
    )
    assert reference_connected_components(fingerprints, edges) == group_near_duplicates(
        {value: value for value in fingerprints}
    )
    assert len(edges) < 16 * len(fingerprints)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 501),
        (501, 502),
        (502, 500),
        (7, 7),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        create_df_with_conflicting_columns(spark, "a long, b long", edges).select(
            "a", "b"
        )
    )
    assert_same_rows(
        actual_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_groups_near_duplicates_and_handles_edge_case_rows(spark):
    words = prose(5, 900).split(" ")
    edited_rows = [
        (100 + i, " ".join(words[6 * i :]).upper(), "en", "web") for i in range(15)
    ]
    rows = (
        [(doc_id, prose(doc_id % 30, 50), "en", "web") for doc_id in range(45)]
        + edited_rows
        + make_edge_case_documents()
    )
    fingerprints = {
        doc_id: signed(reference_fingerprint(text)) for doc_id, text, *_ in rows
    }
    groups = group_near_duplicates(
        {doc_id: value for doc_id, value in fingerprints.items() if doc_id is not None}
    )
    assert len({groups[row[0]] for row in edited_rows}) < len(
        {fingerprints[row[0]] for row in edited_rows}
    )
    expected = [
        (doc_id, fingerprints[doc_id], groups.get(doc_id)) for doc_id, *_ in rows
    ]
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_groups_query_matches_all_pairs_comparison(spark, small_data):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_parquet_rows(small_data, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in group_near_duplicates(fingerprints).items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, small_data), expected)
