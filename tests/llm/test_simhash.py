import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from masterlake.llm import queries
from masterlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
    position_sets,
    spanning_forest,
)
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    read_table_rows,
    create_texts_df,
    words_of,
)


def plain_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def brute_force_similar_pairs(fingerprints, max_distance=3):
    ids = list(fingerprints)
    bits = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    return [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


def generate_fingerprint_cluster(seed, size, flip_counts):
    """Generate signed fingerprints by flipping bits of one base value, so that many share most of their bytes."""
    rng = random.Random(seed)
    base = rng.getrandbits(64)
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.choice(flip_counts)))
        for _ in range(size)
    )
    return sorted({(base ^ mask) - 2**63 for mask in masks})


@pytest.mark.parametrize("minimum", range(1, 9))
def test_pairs_with_enough_matching_bytes_share_an_index_key(minimum):
    for size in range(1, minimum + 1):
        index_keys = position_sets(minimum, size)
        assert all(
            any(set(key) <= set(shared) for key in index_keys)
            for shared in combinations(range(8), minimum)
        )


@pytest.mark.parametrize(("distance", "key_bytes"), [(3, 3), (3, 1), (1, 3), (6, 3)])
def test_connected_components_match_brute_force(either_session, distance, key_bytes):
    values = (
        generate_fingerprint_cluster(1, 500, range(2, 9))
        + generate_fingerprint_cluster(2, 100, [1, 5])
        + generate_fingerprint_cluster(3, 100, [30])
    )
    fingerprints_df = create_df(
        either_session, "fingerprint long", [(value,) for value in values]
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, key_bytes).collect()
    expected = find_connected_components(
        values, brute_force_similar_pairs({value: value for value in values}, distance)
    )
    assert find_connected_components(values, edges) == expected
    assert 100 < len(set(expected.values())) < len(values)


def test_long_posting_list_yields_spanning_forest_instead_of_all_pairs():
    values = generate_fingerprint_cluster(4, 4_000, [2, 3, 4, 5])
    forest = spanning_forest(pa.array([values]), 3).to_pydict()
    expected = find_connected_components(
        values, brute_force_similar_pairs({value: value for value in values})
    )
    assert dict(zip(*forest.values(), strict=True)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_edge_case_fingerprints_and_groups_match_reference(either_session):
    texts = [
        *EDGE_CASE_TEXTS,
        "a B",
        "one two THREE",
        "É é é",
        *[generate_text(1, 40_000)] * 2,
    ]
    texts += [f"{generate_text(2, 900)} {n}" for n in range(40)]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    roots = find_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints)
    )
    rows = near_duplicate_groups(create_texts_df(either_session, texts)).collect()
    unsigned_rows = [(doc_id, value % 2**64, root) for doc_id, value, root in rows]
    assert_same_rows(
        unsigned_rows,
        [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in fingerprints],
    )


def test_deduplication_keeps_one_row_per_group(either_session):
    a, b, c, d = (generate_text(seed, 600) for seed in "abcd")
    rows = [
        (7, a),
        (3, f"{a} more"),
        (None, a),
        (5, b),
        (5, b),
        (5, c),
        (None, d),
        (None, d),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(either_session, "doc_id long, text string", rows)
    )
    assert_same_rows(deduplicated_df, [(3, f"{a} more"), (5, b), (5, c), (None, d)])


def test_deduplication_shuffles_texts_once(strained):
    plan = get_physical_plan(
        drop_near_duplicates(create_texts_df(strained, ["a", "b"]))
    )
    assert "Window" in plan and "Exchange" not in plan.partition("Window")[0]


def test_query_matches_brute_force(spark, usual_dir):
    fingerprints = {
        doc["doc_id"]: plain_fingerprint(doc["text"])
        for doc in read_table_rows(usual_dir, "documents")
    }
    roots = find_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints)
    )
    assert_same_rows(
        queries.simhash_groups(spark, usual_dir),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
            for doc_id in fingerprints
        ],
    )
