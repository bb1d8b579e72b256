"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from milepost.llm import golay
from milepost.llm.frames import as_struct, with_text_fields
from milepost.operators.components import with_components
from milepost.operators.joins import broadcast_if_small, join_summary
from milepost.sources.folders import discard, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET = 32

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
# Bit offset and width of each of the three fingerprint segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of the full text as a signed 64-bit integer.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than a shingle
    is treated as one shingle. Null texts and texts with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, pa.Array]:
        hashes = [
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"fingerprint": pa.array(np.frombuffer(b"".join(hashes), np.int64))}

    return with_text_fields(documents, compute_fingerprints, "fingerprint bigint")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of blocking keys per fingerprint; any two within ``max_distance`` share a key.

    By the pigeonhole principle, two differing bits leave one of the three segments identical and
    the next within distance 2, so a key combines one exact segment with a Golay index of the next.
    Up to five differing bits leave two segments within distance 2, so a key uses an index of each.
    """
    segments = [
        (fingerprints >> offset) & (2**width - 1) for offset, width in _SEGMENTS
    ]
    indices = [golay.nearby_indices(segment) for segment in segments]
    keys = []
    for segment_id, segment in enumerate(segments):
        leading = segment[:, None] if max_distance <= 2 else indices[segment_id]
        prefixes = (segment_id << golay.WORD_BITS | leading) << golay.INDEX_BITS
        suffixes = indices[(segment_id + 1) % len(segments)]
        keys += [prefix[:, None] | suffixes for prefix in prefixes.T]
    return np.hstack(keys)


def _key_rows(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys = np.sort(fuzzy_keys(fingerprints, max_distance))
        is_distinct = np.diff(keys, prepend=-1) != 0
        yield pa.record_batch(
            {
                "key": keys[is_distinct],
                "fingerprint": np.repeat(fingerprints, is_distinct.sum(1)),
            }
        )


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``src, dst`` edges connecting all distinct fingerprints within ``max_distance`` bits.

    Candidate pairs come from a self-join on the blocking key and are verified by Hamming distance.
    Buckets larger than ``max_bucket`` use an exact linear-cost method instead, so neither large
    near-duplicate clusters nor a large corpus can make the cost quadratic.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    keyed = fingerprints.select("fingerprint").mapInArrow(
        partial(_key_rows, max_distance=max_distance), "key bigint, fingerprint bigint"
    )
    bucket_sizes = (
        keyed.groupBy("key").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    candidates = materialize(keyed.join(bucket_sizes, "key"), "shared-keys")

    small_buckets = candidates.filter(col("size") <= max_bucket)
    verified_edges = (
        small_buckets.select("key", col("fingerprint").alias("src"))
        .join(small_buckets.select("key", col("fingerprint").alias("dst")), "key")
        .filter(
            (col("src") > col("dst"))
            & (_hamming_distance("src", "dst") <= max_distance)
        )
        .select("src", "dst")
    )
    large_buckets = (
        candidates.filter(col("size") > max_bucket).select("fingerprint").distinct()
    )
    all_edges = verified_edges.union(_links_at_midpoints(large_buckets, max_distance))
    edges = materialize(all_edges.distinct(), "links")
    discard(candidates)
    return edges


def _links_at_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges by expanding each fingerprint to all values within half the distance, rounded up.

    Fingerprints within ``max_distance`` share a midpoint. Each midpoint has a bounded number of
    fingerprints, and all of them match any that is at most ``max_distance // 2`` bits from the
    midpoint, so an edge to one such fingerprint is sufficient.
    """
    masks = np.array(golay.bit_patterns(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    exploded = fingerprints.select(col("fingerprint").alias("src"), explode(lit(masks)))
    candidate_dst = when(bit_count("col") <= max_distance // 2, col("src"))
    midpoint_window = Window.partitionBy(col("src").bitwiseXOR(col("col")))
    edges = exploded.select(
        "src", F.min(candidate_dst).over(midpoint_window).alias("dst")
    )
    return edges.filter(col("src") != col("dst"))


def _hamming_distance(left: str, right: str) -> Column:
    return bit_count(col(left).bitwiseXOR(col(right)))


def _with_group_minimum(hashed: DataFrame, id_col: str, max_distance: int) -> DataFrame:
    """Add ``first`` (the component's minimum ``id_col``) and ``group_size`` to materialized rows."""
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(id_col).alias("first"), count("*").alias("n")
        ),
        "distinct-fingerprints",
    )
    edges = fingerprint_links(distinct, max_distance)
    nodes = with_components(distinct.withColumnRenamed("fingerprint", "node"), edges)
    nodes = materialize(nodes, "components")
    groups = nodes.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("n").alias("group_size"),
        count("*").alias("n_nodes"),
    )
    grouped = join_summary(nodes.drop("first"), groups, ["component"], "n_nodes")
    summary = grouped.select(
        col("node").alias("fingerprint"), "n", "first", "group_size"
    )
    summary = materialize(summary, "groups")
    discard(distinct, edges, nodes)
    return join_summary(hashed, summary, ["fingerprint"], "n")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the minimum id in the connected component. Null and empty texts have fingerprint 0 and are
    matched as usual. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    group is null. Other columns are ignored. Texts are read once and never shuffled.
    """
    hashed = with_fingerprints(documents.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    grouped = _with_group_minimum(
        materialize(hashed, "fingerprints"), "doc_id", max_distance
    )
    component_id = col("first").alias("component_id")
    return grouped.select("doc_id", "fingerprint", component_id, "group_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each near-duplicate group.

    Exactly one row per group is kept, with all its columns, even if ids are null or duplicated.
    """
    row_key = struct(
        col("doc_id").isNull().alias("is_unnamed"),
        coalesce("doc_id", lit(0)).alias("doc_id"),
        xxhash64("text").alias("content"),
    ).alias("member")
    hashed = with_fingerprints(documents.select(row_key, "text"), shingle_words).drop(
        "text"
    )
    grouped = _with_group_minimum(
        materialize(hashed, "fingerprints"), "member", max_distance
    )
    is_first = (col("member") == col("first")).alias("is_first")
    duplicates = grouped.filter(col("group_size") > 1).select("member.*", is_first)
    key_counts = duplicates.groupBy(*duplicates.columns).count()
    dup_keys = materialize(
        key_counts.filter(~col("is_first") | (col("count") > 1)), "surplus"
    )

    join_keys = ["is_unnamed", "doc_id", "content"]
    rows = documents.select(as_struct(documents.columns).alias("row"), row_key)
    rows = rows.select("row", "member.*")
    unique_rows = rows.join(broadcast_if_small(dup_keys), join_keys, "left_anti")
    tied_rows = rows.join(
        broadcast_if_small(dup_keys.filter("is_first")), join_keys, "left_semi"
    )
    return unique_rows.unionByName(tied_rows.dropDuplicates(join_keys)).select("row.*")
