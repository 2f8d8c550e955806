import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rillwork.llm.components import connected_components
from rillwork.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return components


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    original = generate_text(500, 3000, vocabulary=10**6)
    rows = make_edge_case_rows() + [(300 + n, original + " more" * n) for n in range(8)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if distance(fingerprints[i], fingerprints[j]) <= 2
    ]
    assert any(fingerprints[i] != fingerprints[j] for i, j in edges)
    groups = reference_connected_components(range(len(rows)), edges)
    min_doc_ids = [
        min({rows[member][0] for member in groups[i]} - {None}, default=None)
        for i in range(len(rows))
    ]

    docs = documents(spark, rows)
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(docs)),
        [(row[0], *rest) for row, *rest in zip(rows, fingerprints, min_doc_ids)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id"),
        [(min_doc_ids[i],) for i in range(len(rows)) if i == min(groups[i])],
    )


@pytest.mark.parametrize("max_distance, max_bucket", [(1, 2), (2, 30), (3, 100)])
def test_finds_all_hamming_pairs_in_oversized_buckets(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    centres = [0, rng.getrandbits(64) | 1 << 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(700)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    pairs_df = find_hamming_pairs(
        create_df(
            spark,
            "fingerprint bigint",
            [(fingerprint,) for fingerprint in fingerprints],
        ),
        max_distance,
        max_bucket,
    )
    assert set(collect_sorted_rows(pairs_df)) == {
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    }


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], leaf) for leaf in nodes[50:150]),
    ]
    edges += [tuple(rng.sample(nodes[150:], 2)) for _ in range(80)]
    expected = [
        (node, min(component))
        for node, component in reference_connected_components(nodes, edges).items()
        if node != min(component)
    ]
    assert_same_rows(
        collect_sorted_rows(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        ),
        expected,
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
