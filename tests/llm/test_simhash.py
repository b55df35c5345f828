import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tastemill.llm.components import connected_components
from tastemill.llm.kernels.bit_slices import find_hamming_pairs
from tastemill.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    prose,
    words_of,
)


def fingerprint(text):
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_hamming_pairs(hashes, radius):
    pairs = combinations(enumerate(hashes), 2)
    return [
        (j, i) for (i, a), (j, b) in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


def make_clustered_hashes(seed, count, max_bit_flips):
    rng = random.Random(seed)
    hashes = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(hashes) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
        )
        hashes.append(rng.choice(hashes) ^ flip_mask)
    return np.array(list(dict.fromkeys(hashes)), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    hashes = np.tile(make_clustered_hashes(radius, 150, radius + 2), 2)
    bucket_offsets = np.array([0, 1, 40, 230, len(hashes)])

    actual = zip(*find_hamming_pairs(hashes, bucket_offsets, radius))

    bucket_ids = np.searchsorted(bucket_offsets, np.arange(len(hashes)), "right")
    expected = [
        (i, j)
        for i, j in brute_force_hamming_pairs(hashes.tolist(), radius)
        if bucket_ids[i] == bucket_ids[j]
    ]
    assert expected and sorted(actual) == sorted(expected)


@pytest.mark.parametrize("crowd", [2048, 8])
def test_bucket_splitting_preserves_connected_components(spark, crowd):
    hashes = make_clustered_hashes(0, 400, 3).view(np.int64).tolist()
    fingerprints = spark.createDataFrame(
        [(value,) for value in hashes], "fingerprint bigint"
    )

    edges = find_fingerprint_edges(fingerprints, 2, crowd).collect()

    expected = [(hashes[i], hashes[j]) for i, j in brute_force_hamming_pairs(hashes, 2)]
    assert label_connected_components(hashes, edges) == label_connected_components(
        hashes, expected
    )
    assert len(edges) < len(hashes)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]

    roots = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()

    expected_star_roots = [(node, 100) for node in [*range(101, 140), 200]]
    assert (
        sorted(roots) == [(node, -20) for node in range(-19, 20)] + expected_star_roots
    )


def test_near_duplicate_groups_match_brute_force(spark, either_strategy):
    base_words = prose(1, 900).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords",
        "É",
        "é",
        prose(2, 20_000),
        *[prose(3, 50)] * 30,
    ]
    texts += [" ".join(base_words[offset:]) for offset in range(0, 120, 3)]

    rows = (
        near_duplicate_groups(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )

    fingerprints = list(map(fingerprint, texts))
    expected = label_connected_components(
        range(len(texts)), brute_force_hamming_pairs(fingerprints, 2)
    )
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == expected
    assert len(set(expected)) < len(set(fingerprints))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = prose(1, 50)
    text_b = prose(2, 50)
    text_c = prose(3, 50)
    rows = [
        (5, text_a),
        (4, text_a.upper()),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (7, None),
        (8, ""),
    ]
    docs = spark.createDataFrame(rows * 2, "doc_id bigint, text string").selectExpr(
        "*", "1 AS fingerprint", "2 AS dropped", "3 AS row"
    )

    row_counts = Counter(drop_near_duplicates(docs).collect())

    assert row_counts == {(*rows[index], 1, 2, 3): 1 for index in (1, 3, 4, 5)}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
