"""Test SimHash fingerprints, near-duplicate groups and connected components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarterdeck.llm import queries, simhash
from quarterdeck.llm.components import connected_components
from quarterdeck.llm.corpus import ROW_KEY_TYPE
from quarterdeck.sources.tables import read_table
from tests.llm.texts import (
    to_multiset,
    replace_random_words,
    brute_force_connected_components,
    make_edge_case_rows,
    make_random_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = (str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes))
    return int("0" + "".join(bits), 2)


def are_close(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 4


def reference_groups(documents):
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    for (doc_id, _), fingerprint, group in zip(
        documents,
        fingerprints,
        brute_force_connected_components(fingerprints, are_close),
    ):
        ids = {documents[index][0] for index in group} - {None}
        yield doc_id, f"{fingerprint:016x}", min(ids, default=None)


def make_near_duplicates():
    originals = [(n, make_random_text(n, 400)) for n in range(10)]
    near_duplicates = [
        (100 + n, replace_random_words(make_random_text(n % 3, 400), n).upper())
        for n in range(30)
    ]
    return (
        originals
        + near_duplicates
        + [(200, "one"), (201, "one two three")]
        + make_edge_case_rows()
    )


def test_groups_match_reference_on_near_duplicates_and_edge_case_rows(corpus):
    groups = simhash.find_near_duplicate_groups(corpus(make_near_duplicates()))
    expected = list(reference_groups(make_near_duplicates()))
    hex_groups = groups.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )
    assert to_multiset(hex_groups) == to_multiset(expected)
    assert sum(component in (0, 1, 2) for *_, component in expected) > 20


def test_keeps_one_document_per_group(corpus):
    documents = corpus(make_near_duplicates())
    deduplicated = simhash.drop_near_duplicates(documents)
    fingerprints = [reference_fingerprint(text) for _, text in make_near_duplicates()]
    component_ids = [
        component for *_, component in reference_groups(make_near_duplicates())
    ]
    first_indices = {
        min(group)
        for group in brute_force_connected_components(fingerprints, are_close)
    }
    assert deduplicated.columns == documents.columns
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        (component_ids[index],) for index in first_indices
    )


def test_grouping_matches_brute_force_with_skewed_buckets(table):
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), n % 8)) for n in range(450)
    )
    fingerprints = [
        (centers[n % 3] ^ flip_mask) - 2**63 for n, flip_mask in enumerate(flip_masks)
    ]
    schema = f"row_key {ROW_KEY_TYPE}, fingerprint long"
    df = table(
        [((n, 0), fingerprint) for n, fingerprint in enumerate(fingerprints)], schema
    )
    groups = simhash.group_fingerprints(df, tile_size=12)
    actual = groups.select("row_key.doc_id", "first_row.doc_id")
    expected = [
        min(group)
        for group in brute_force_connected_components(fingerprints, are_close)
    ]
    assert 3 < len(set(expected)) < 200
    assert to_multiset(actual) == to_multiset(enumerate(expected))


def test_connected_components_of_chain_and_star_across_edge_groups(table):
    chain = random.Random(2).sample(range(1_000), 40)
    leaves = range(2_000, 2_040)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in leaves),
        (7_000, 7_000),
    ]
    actual = connected_components(table(edges, "a long, b long"), links_per_group=10)
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys([5_000, *leaves], 2_000)
    assert to_multiset(actual) == to_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("n_fingerprints", [10, 10**9, 10**11])
def test_close_fingerprints_share_a_block_and_pass_the_pivot_filter(n_fingerprints):
    rng = random.Random(3)
    masks = simhash.build_block_masks(4, n_fingerprints)
    for _ in range(300):
        fingerprint, flip_mask = rng.getrandbits(64), sum(
            1 << bit for bit in rng.sample(range(64), 4)
        )
        assert any(mask & flip_mask == 0 for mask in masks)
        near = fingerprint ^ flip_mask
        far = fingerprint ^ (2**64 - 1)
        distances = simhash.compute_pivot_distances(
            np.array([fingerprint, near, far], np.uint64), 32
        )
        assert (
            np.abs(distances[0] - distances[1]).max()
            <= 4
            < np.abs(distances[0] - distances[2]).max()
        )


def test_empty_table(corpus):
    assert simhash.drop_near_duplicates(corpus([])).isEmpty()


def test_simhash_groups_query_matches_reference(spark, tiny_data):
    documents = (
        read_table(spark, tiny_data, "documents").select("doc_id", "text").collect()
    )
    assert to_multiset(queries.simhash_groups(spark, tiny_data)) == to_multiset(
        reference_groups(documents)
    )
