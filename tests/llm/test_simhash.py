import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from txnrisk.llm import hamming_trie, queries, simhash
from txnrisk.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)

from ..helpers import row_multiset
from .corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_zipf_text,
    add_extra_columns,
    tokenize,
)


def fingerprint(text, width=4):
    words = tokenize(text)
    shingles = [
        " ".join(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_close_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def brute_force_simhash_groups(rows, width=4, max_distance=4):
    doc_fingerprints = [(doc_id, fingerprint(text, width)) for doc_id, text in rows]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )
    min_doc_ids = {
        components[fp]: doc_id
        for doc_id, fp in sorted(
            (r for r in doc_fingerprints if r[0] is not None), reverse=True
        )
    }
    return Counter(
        (doc_id, f"{fp:016x}", min_doc_ids.get(components[fp]))
        for doc_id, fp in doc_fingerprints
    )


def generate_clustered_fingerprints(seed, clusters, size):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(clusters))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in iter(int, 1)
    )
    return sorted(
        {centre ^ next(flip_masks) for centre in centres for _ in range(size)}
    )


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_join_finds_each_close_pair_once(budget, monkeypatch):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 500)
    fingerprints = generate_clustered_fingerprints(budget, clusters=6, size=40)
    tries = hamming_trie.PatriciaTries(np.array(fingerprints, np.uint64), np.array([0]))
    leaf_pairs = np.concatenate(
        list(tries.close_leaves(np.stack([tries.roots] * 2), budget)), axis=1
    )
    assert sorted(
        (fingerprints[min(pair)], fingerprints[max(pair)]) for pair in leaf_pairs.T
    ) == sorted(find_close_pairs(fingerprints, budget))


@pytest.mark.parametrize("max_leaves", [4096, 7])
def test_components_match_brute_force_even_when_large_subtries_are_split(
    spark, max_leaves
):
    fingerprints = generate_clustered_fingerprints(1, clusters=5, size=80)
    signed_df = documents(
        spark, [(fp - (fp >> 63 << 64),) for fp in fingerprints], "print bigint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in row_multiset(link_fingerprints(signed_df, 4, max_leaves))
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )


@pytest.mark.parametrize("corpus_size", [10, 10**9, 10**12])
def test_close_pairs_match_on_at_least_one_mask_at_any_corpus_size(corpus_size):
    masks = simhash._exact_match_masks(corpus_size, 4)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize(("width", "distance"), [(4, 4), (2, 0), (1, 9)])
def test_groups_match_brute_force(spark, width, distance):
    rng = random.Random(2)
    originals = [
        generate_zipf_text(rng, size) for size in (1, 3, 4, 5, 200, 300, 150_000)
    ]
    edited = [
        f"{text} {generate_zipf_text(rng, n)}".upper()
        for text in originals[:-1]
        for n in range(0, 24, 3)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(originals + edited, start=10)]
    assert row_multiset(
        near_duplicate_groups(documents(spark, rows), width, distance)
    ) == brute_force_simhash_groups(rows, width, distance)


def test_sample_corpus_matches_brute_force(spark, data_root):
    rows = row_multiset(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    actual = row_multiset(queries.simhash_groups(spark, f"{data_root}/sf0.01"))
    assert actual == brute_force_simhash_groups(rows) and any(
        doc_id != component for doc_id, _, component in actual
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs = add_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "key", "row", "print", "component"
    )
    expected_rows = set(EDGE_CASE_ROWS) - {(None, None), (3, ""), (4, " \t\r\n")}
    assert row_multiset(drop_near_duplicates(docs)) == Counter(
        (*row, *["mine"] * 5) for row in expected_rows
    )


def test_handles_empty_corpus(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
