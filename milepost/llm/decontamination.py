"""Detect benchmark contamination in training documents, including split or reordered items.

A seed is an n-gram of ``min_match`` words. Documents and items are joined on seeds, and each
candidate pair that could meet the coverage threshold is verified with greedy string tiling.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from milepost.llm.arrays import list_array, offsets_to_group_ids
from milepost.llm.frames import as_struct, materialize_with_row_ids, with_text_fields
from milepost.llm.tiling import greedy_string_tiling
from milepost.llm.words import HashedWords, RollingHash, mix64
from milepost.operators.joins import broadcast_if_small
from milepost.sources.folders import materialize

MIN_MATCH = 5
MIN_COVERAGE = 0.5

_MAX_FILTER_CELLS = 2**23
_BOILERPLATE_ITEMS = 8
_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return a ``contaminated`` flag and benchmark match details for each row of ``documents``.

    Words are lowercased alphanumeric sequences. Tiles are sequences of at least ``min_match`` words
    found in both texts; they may appear in any order but cannot overlap in either text. An item
    contaminates a document if tiles cover at least ``min_coverage`` of the item's words.
    ``n_items`` counts these items. ``item_id``, ``coverage`` and ``tiles`` (in word positions)
    describe the item with the highest coverage, with ties broken by smallest id. For a clean
    document they are null, 0 and null.

    Null text is treated as empty. Items shorter than ``min_match`` words never match, and duplicate
    items count once. Duplicate documents and null ids each produce their own row. Other columns are
    ignored. Document text is scanned once and never shuffled.
    """
    texts = documents.select("doc_id", "text")
    excerpts, overlaps = _find_overlaps(texts, benchmark, min_match, min_coverage)
    sort_key = struct(-col("coverage"), col("item_id").isNull(), "item_id")
    best_matches = overlaps.groupBy("row_no").agg(
        min_by(struct("item_id", "coverage", "tiles"), sort_key).alias("best"),
        count("*").alias("n_items"),
    )
    contaminated = col("best").isNotNull().alias("contaminated")
    return (
        excerpts.join(best_matches, "row_no", "left")
        .select("doc_id", contaminated, "n_items", "best.*")
        .fillna(0, ["n_items", "coverage"])
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop rows that ``benchmark_overlaps`` would flag as contaminated, preserving all columns."""
    content_hash = xxhash64("text").alias("content")
    non_null_id = coalesce("doc_id", lit(0)).alias("doc_id")
    texts = documents.select(non_null_id, content_hash, "text")
    excerpts, overlaps = _find_overlaps(texts, benchmark, min_match, min_coverage)
    contaminated_keys = (
        excerpts.join(overlaps, "row_no", "left_semi")
        .select("doc_id", "content")
        .distinct()
    )
    return (
        documents.select(
            as_struct(documents.columns).alias("row"), non_null_id, content_hash
        )
        .join(
            broadcast_if_small(materialize(contaminated_keys, "leaks")),
            ["doc_id", "content"],
            "left_anti",
        )
        .select("row.*")
    )


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return materialized excerpts of ``texts``, keyed by ``row_no``, and their item overlaps."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = with_text_fields(
        benchmark.select("item_id", "text").distinct(),
        partial(_item_fields, min_match=min_match),
        "item_words array<bigint>, seeds array<bigint>",
    )
    items = materialize_with_row_ids(items.drop("text"), "item_no")
    seed_filter = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    excerpts = with_text_fields(
        texts,
        lambda batch: _excerpt_fields(batch, seed_filter.value, min_match),
        "seeds array<bigint>, words array<bigint>, positions array<int>",
    )
    excerpts = materialize_with_row_ids(excerpts.drop("text"), "row_no")

    match_tiles_udf = arrow_udf(
        lambda item_words, words, positions: _match_tiles(
            item_words, words, positions, min_match
        ),
        _TILES_TYPE,
    ).asNondeterministic()
    n_covered = aggregate("tiles.length", lit(0), lambda total, length: total + length)
    overlaps = (
        _candidate_pairs(excerpts, items, min_match, min_coverage)
        .join(items.select("item_no", "item_id", "item_words"), "item_no")
        .join(
            excerpts.select("row_no", "words", "positions").filter(size("words") > 0),
            "row_no",
        )
        .withColumn("tiles", match_tiles_udf("item_words", "words", "positions"))
        .withColumn("coverage", n_covered / size("item_words"))
        .filter(col("coverage") >= min_coverage)
    )
    return excerpts, overlaps


def _candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the ``(row_no, item_no)`` pairs whose shared seeds could reach ``min_coverage``.

    Phrases shared by many items, such as a common instruction, would pair each of those items with
    every document containing the phrase. To avoid this join explosion, an item's boilerplate seeds
    are excluded from the join and assumed to match, provided they cannot reach the threshold on
    their own. This introduces no false negatives.
    """
    seeds = items.select(
        "item_no",
        size("item_words").alias("n_words"),
        posexplode("seeds").alias("at", "seed"),
    )
    common_seeds = (
        seeds.groupBy("seed").count().filter(col("count") >= _BOILERPLATE_ITEMS)
    )
    is_common = col("count").isNotNull()
    common_starts = collect_set(when(is_common, col("at")))
    seeds_by_item = (
        seeds.join(common_seeds, "seed", "left")
        .groupBy("item_no", "n_words")
        .agg(
            collect_list(struct("seed", "at", is_common.alias("is_common"))).alias(
                "seeds"
            ),
            _count_covered_words(common_starts, min_match).alias("n_common"),
        )
    )
    n_presumed = when(col("n_common") / col("n_words") < min_coverage, col("n_common"))
    seeds_to_join = (
        seeds_by_item.select(
            "item_no", "n_words", n_presumed.alias("n_presumed"), inline("seeds")
        )
        .filter(~col("is_common") | col("n_presumed").isNull())
        .fillna(0, "n_presumed")
    )
    return (
        excerpts.select("row_no", explode(array_distinct("seeds")).alias("seed"))
        .join(broadcast_if_small(materialize(seeds_to_join, "seeds")), "seed")
        .groupBy("row_no", "item_no", "n_words", "n_presumed")
        .agg(_count_covered_words(collect_set("at"), min_match).alias("n_seeded"))
        .filter((col("n_seeded") + col("n_presumed")) / col("n_words") >= min_coverage)
        .select("row_no", "item_no")
    )


def _count_covered_words(seed_starts: Column, min_match: int) -> Column:
    """Count the distinct word positions covered by seeds starting at ``seed_starts``."""
    spans = transform(seed_starts, lambda start: sequence(start, start + min_match - 1))
    return size(array_distinct(flatten(spans)))


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the items' seeds, capped at 64 MB.

    The filter only prunes non-matching seeds before the join, so saturation affects performance
    but not correctness.
    """
    n_seeds = items.agg(F.sum(size("seeds"))).first()[0] or 0
    cells = np.zeros(min(2 << n_seeds.bit_length(), _MAX_FILTER_CELLS), np.uint64)

    def compute_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_indices, bitmasks = _bloom_filter_entries(
                batch["seeds"].flatten().to_numpy(), n_cells
            )
            yield pa.record_batch(
                {"cell": cell_indices, "bits": bitmasks.view(np.int64)}
            )

    n_cells = len(cells)
    entries = items.select("seeds").mapInArrow(
        compute_entries, "cell bigint, bits bigint"
    )
    populated_cells = (
        entries.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    )
    cells[populated_cells["cell"].to_numpy()] = (
        populated_cells["bits"].to_numpy().view(np.uint64)
    )
    return cells


def _bloom_filter_entries(
    seeds: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    bitmasks = np.zeros(len(seeds), np.uint64)
    for shift in (40, 46, 52, 58):
        bitmasks |= np.uint64(1) << ((seeds.view(np.uint64) >> shift) & 63)
    return seeds & (n_cells - 1), bitmasks


def _hash_seeds(
    words: HashedWords, min_match: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start offset and text index of each ``min_match``-gram within a text."""
    text_ids = offsets_to_group_ids(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + min_match <= words.offsets[text_ids + 1]
    )
    seeds = mix64(RollingHash(words.hashes).of(starts, starts + min_match))
    return seeds.view(np.int64), starts, text_ids[starts]


def _item_fields(texts: pa.Array, min_match: int) -> dict[str, pa.Array]:
    words = HashedWords(texts)
    seeds, _, text_ids = _hash_seeds(words, min_match)
    return {
        "item_words": list_array(
            words.hashes.view(np.int64), offsets_to_group_ids(words.offsets), len(texts)
        ),
        "seeds": list_array(seeds, text_ids, len(texts)),
    }


def _excerpt_fields(
    texts: pa.Array, bloom_filter: np.ndarray, min_match: int
) -> dict[str, pa.Array]:
    """Return each text's seeds that pass the Bloom filter, plus their words and word positions.

    Only these words can be part of a tile. Contiguous runs of words are separated by a 0 sentinel.
    """
    words = HashedWords(texts)
    seeds, starts, seed_text_ids = _hash_seeds(words, min_match)
    cell_indices, bitmasks = _bloom_filter_entries(seeds, len(bloom_filter))
    passes_filter = bloom_filter[cell_indices] & bitmasks == bitmasks

    covered_indices = np.unique(starts[passes_filter, None] + np.arange(min_match))
    run_ends = np.flatnonzero(np.diff(covered_indices) > 1)
    excerpt = np.insert(words.hashes[covered_indices].view(np.int64), run_ends + 1, 0)
    covered_indices = np.insert(
        covered_indices, run_ends + 1, covered_indices[run_ends]
    )
    word_text_ids = np.searchsorted(words.offsets, covered_indices, side="right") - 1
    positions = (covered_indices - words.offsets[word_text_ids]).astype(np.int32)
    return {
        "seeds": list_array(
            seeds[passes_filter], seed_text_ids[passes_filter], len(texts)
        ),
        "words": list_array(excerpt, word_text_ids, len(texts)),
        "positions": list_array(positions, word_text_ids, len(texts)),
    }


def _match_tiles(
    items: pa.Array, excerpts: pa.Array, positions: pa.Array, min_match: int
) -> pa.Array:
    tiles_per_pair = []
    for item, excerpt, doc_positions in zip(items, excerpts, positions, strict=True):
        tiles = greedy_string_tiling(
            item.values.to_numpy(), excerpt.values.to_numpy(), min_match
        )
        tiles_per_pair.append(
            [
                (start, doc_positions[offset].as_py(), length)
                for start, offset, length in sorted(tiles)
            ]
        )
    fields = dict.fromkeys(("item_start", "doc_start", "length"), pa.int32())
    return pa.array(tiles_per_pair, pa.list_(pa.struct(fields)))
