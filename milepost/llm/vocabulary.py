"""Exact corpus word counts and the mapping from words to language model symbols."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length, percentile_approx

from milepost.llm.arrays import flat_bytes, split_batches
from milepost.llm.frames import text_or_empty
from milepost.llm.words import EncodedWords, mix64, split_on_whitespace
from milepost.sources.folders import materialize

SMOOTHING = 0.1
SLICE_BYTES = 4 * 2**20

# Words never contain whitespace, so a newline is safe to use as the end-of-text token.
_END_TOKEN = "\n"
_MAX_HEAD_WORD_BYTES = 64


class Tokens(NamedTuple):
    """Tokenized texts with each token's corpus count (0 if not in the head) and symbol ID."""

    words: EncodedWords
    counts: np.ndarray
    symbols: np.ndarray


@dataclass(frozen=True)
class VocabularyHead:
    """The most frequent words by descending count, bounded in size to fit in task memory.

    The first ``n_own`` words each have a dedicated symbol. All other words, including unseen ones,
    are hashed by their last two bytes into ``n_classes`` additional symbols (suffix classes).
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_classes: int

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize texts and look up the count and symbol ID of each token."""
        words = tokenize(texts)
        ranks = (
            pc.index_in(words.distinct, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        classes = self.n_own + assign_suffix_classes(words.distinct, self.n_classes)
        symbols = np.where(ranks < self.n_own, ranks, classes)
        return Tokens(
            words, np.append(self.counts, 0)[ranks][words.codes], symbols[words.codes]
        )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized ``word, count`` table of all words, plus size-bounded summaries.

    A symbol's mass is the sum of its words' smoothed counts. Each suffix class also includes the
    mass of one zero-count word, which represents all unseen words in that class.
    """

    table: DataFrame
    head: VocabularyHead
    masses: np.ndarray
    n_tokens: int
    n_words: int


def tokenize(texts: pa.Array) -> EncodedWords:
    """Lowercase A-Z, split on ASCII whitespace, and append an end token to each text."""
    distinct, codes, offsets = split_on_whitespace(pc.ascii_lower(texts))
    return EncodedWords(
        pa.concat_arrays([distinct, pa.array([_END_TOKEN], distinct.type)]),
        np.insert(codes, offsets[1:], len(distinct)),
        offsets + np.arange(len(offsets)),
    )


def assign_suffix_classes(words: pa.Array, n_classes: int) -> np.ndarray:
    """Assign each non-empty word to a class by hashing its last two bytes."""
    data, offsets = flat_bytes(words)
    second_last = data[np.maximum(offsets[:-1], offsets[1:] - 2)]
    last = data[offsets[1:] - 1]
    return (mix64(second_last.astype(np.uint64) << 8 | last) % n_classes).astype(
        np.int32
    )


def count_words(
    documents: DataFrame, n_own: int, n_classes: int, head_size: int
) -> Vocabulary:
    """Build a vocabulary from exact token counts across all documents.

    The vocabulary head holds up to ``head_size`` words, each at most 64 bytes long.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, slice_bytes=SLICE_BYTES):
            words, codes, _ = tokenize(batch["text"])
            classes = assign_suffix_classes(words, n_classes)
            yield pa.record_batch(
                {"word": words, "class": classes, "count": np.bincount(codes)}
            )

    partial_counts = documents.select(text_or_empty()).mapInArrow(
        count_partition, "word string, class int, count bigint"
    )
    word_counts = partial_counts.groupBy("word", "class").agg(
        F.sum("count").alias("count")
    )
    table = materialize(word_counts, "words")
    class_stats = table.groupBy("class").agg(F.sum("count"), count("*")).collect()
    top = _get_top_words(
        table.filter(octet_length("word") <= _MAX_HEAD_WORD_BYTES), head_size
    )
    n_own = min(n_own, top.num_rows)
    head = VocabularyHead(
        top["word"].combine_chunks(), top["count"].to_numpy(), n_own, n_classes
    )

    class_tokens, class_words = np.zeros((2, n_classes), np.int64)
    for class_id, n_tokens, n_words in class_stats:
        class_tokens[class_id], class_words[class_id] = n_tokens, n_words
    totals = int(class_tokens.sum()), int(class_words.sum())
    dedicated_word_classes = top["class"].to_numpy()[:n_own]
    np.subtract.at(class_tokens, dedicated_word_classes, head.counts[:n_own])
    np.subtract.at(class_words, dedicated_word_classes, 1)
    masses = [
        head.counts[:n_own] + SMOOTHING,
        class_tokens + SMOOTHING * (class_words + 1),
    ]
    return Vocabulary(table.drop("class"), head, np.concatenate(masses), *totals)


def _get_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent words, pre-filtered by quantile so tasks don't send a full top-k."""
    fraction = min(1.0, 1.5 * limit / max(word_counts.count(), 1))
    accuracy = min(int(10 / fraction), 10**6)
    cutoff = (
        word_counts.agg(percentile_approx("count", 1 - fraction, accuracy)).first()[0]
        or 0
    )
    candidates = word_counts.filter(col("count") >= cutoff)
    return candidates.orderBy(desc("count"), "word").limit(limit).toArrow()
