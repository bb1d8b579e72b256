"""Test SimHash near-duplicate detection against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from milepost.llm import golay, queries, simhash
from tests.llm.support import make_documents, make_text, read_table_rows
from tests.support import rows_of
from tests.test_operators import find_connected_components


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_groups(fingerprints, max_distance=2):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_golay_word_decodes_to_one_or_six_codewords():
    indices = golay.nearby_indices(np.arange(2**11) + (1234 << 11))
    assert np.bincount([len(set(row)) for row in indices]).tolist() == [
        0,
        277,
        0,
        0,
        0,
        0,
        1771,
    ]


@settings(deadline=None, max_examples=500)
@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=5))
def test_similar_fingerprints_share_a_bucket_key(fingerprint, flipped_bits):
    pair = np.array(
        [fingerprint, fingerprint ^ sum(1 << bit for bit in flipped_bits)], np.uint64
    )
    left_keys, right_keys = simhash.fuzzy_keys(pair.view(np.int64), len(flipped_bits))
    assert set(left_keys) & set(right_keys)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 1000), (2, 4), (1, 1), (3, 4)]
)
def test_edges_are_within_max_distance_and_preserve_components(
    spark, max_distance, max_bucket
):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(120):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )
    edges = rows_of(
        simhash.fingerprint_links(fingerprints_df, max_distance, max_bucket)
    )
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(signed, edges) == reference_groups(
        {v: v for v in signed}, max_distance
    )


def test_recorded_documents(spark, recorded_dir):
    rows = read_table_rows(recorded_dir, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    assert rows_of(queries.near_duplicate_documents(spark, recorded_dir)) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_groups(fingerprints).items()
    )


@pytest.fixture
def odd_rows():
    long_text = make_text(1, 70_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É b",
        "é b",
        long_text,
        f"{long_text} more",
        "twice",
        "twice",
    ]
    return [*zip([*range(1, 11), 10], texts, strict=True), (None, "ONE"), (None, "x")]


def test_groups_edge_case_rows(spark, odd_rows):
    conflicting_df = make_documents(spark, odd_rows).withColumn(
        "fingerprint", lit("old")
    )
    groups = rows_of(
        simhash.near_duplicate_groups(conflicting_df).select(
            "doc_id", "component_id", "*"
        )
    )
    assert [row[1] for row in groups] == [1, 1, 1, 4, 4, 6, 7, 8, 8, 10, 10, 4, None]
    assert [row[3] % 2**64 for row in groups] == [
        reference_fingerprint(text) for _, text in odd_rows
    ]


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    conflicting_df = make_documents(spark, odd_rows).withColumns(
        {"row": lit(1), "content": lit(2)}
    )
    deduplicated_df = simhash.drop_near_duplicates(conflicting_df)
    assert deduplicated_df.columns == conflicting_df.columns
    assert rows_of(deduplicated_df.select("doc_id", "content")) == [
        (n, 2) for n in (1, 4, 6, 7, 8, 10, None)
    ]
