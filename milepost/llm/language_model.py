"""Score texts with a log-bilinear language model and a unigram baseline.

The network predicts each token's symbol: the word itself if it is frequent, otherwise its spelling
class. A class's probability is split among its words in proportion to their smoothed corpus
counts. This keeps the network small while normalising the model over the full vocabulary.
"""

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, posexplode, size, substring

from milepost.llm.arrays import list_array, offsets_to_group_ids, split_batches
from milepost.llm.frames import (
    as_struct,
    bounded_sample,
    materialize_with_row_ids,
    text_or_empty,
    with_text_fields,
)
from milepost.llm.log_bilinear import LogBilinear
from milepost.llm.neural import Adam
from milepost.llm.vocabulary import (
    SLICE_BYTES,
    SMOOTHING,
    VocabularyHead,
    Vocabulary,
    count_words,
)

_WARM_UP_CHARS = 2_000
_WARM_UP_RATES = (0.02, 0.02, 0.01, 0.005)
_CORPUS_RATE = 0.002


@dataclass(frozen=True)
class LanguageModel:
    """A corpus vocabulary and the network trained on that corpus."""

    vocabulary: Vocabulary
    network: LogBilinear


def train_language_model(
    documents: DataFrame,
    context_size: int = 4,
    dimensions: int = 8,
    n_own_symbols: int = 96,
    n_classes: int = 192,
    head_size: int = 250_000,
    warm_up_documents: int = 1_500,
) -> LanguageModel:
    """Build the vocabulary and train the network on every token in the corpus.

    The network is first warmed up on prefixes of at most ``warm_up_documents`` documents, so all
    tasks start in the same loss basin. Each task then trains a copy on its partition, and the
    copies are averaged, weighted by token count. Null texts are treated as empty, and rows are not
    deduplicated.
    """
    texts = documents.select("doc_id", text_or_empty())
    vocabulary = count_words(texts, n_own_symbols, n_classes, head_size)
    unigram_probs = vocabulary.masses / vocabulary.masses.sum()
    network = LogBilinear.untrained(unigram_probs, context_size, dimensions)
    if vocabulary.n_tokens:
        prefixes = texts.withColumn("text", substring("text", 1, _WARM_UP_CHARS))
        sample = bounded_sample(prefixes, "doc_id", warm_up_documents).toArrow()
        _warm_up(network, vocabulary.head, sample["text"].combine_chunks())
        _train_on_corpus(network, vocabulary.head, texts.select("text"))
    return LanguageModel(vocabulary, network)


def _warm_up(network: LogBilinear, head: VocabularyHead, texts: pa.Array) -> None:
    words, _, symbols = head.encode(texts)
    contexts = network.contexts(symbols, words.offsets)
    optimiser = Adam(network.weights)
    rng = np.random.default_rng(0)
    for learning_rate in _WARM_UP_RATES:
        network.train(contexts, symbols, optimiser, learning_rate, rng)


def _train_on_corpus(
    network: LogBilinear, head: VocabularyHead, texts: DataFrame
) -> None:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network, n_tokens = deepcopy(network), 0
        optimiser = Adam(local_network.weights)
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in split_batches(batches, slice_bytes=SLICE_BYTES):
            words, _, symbols = head.encode(batch["text"])
            contexts = local_network.contexts(symbols, words.offsets)
            local_network.train(contexts, symbols, optimiser, _CORPUS_RATE, rng)
            n_tokens += len(symbols)
        yield pa.RecordBatch.from_pylist(
            [
                {"name": name, "n_tokens": n_tokens, "values": values.ravel()}
                for name, values in local_network.weights.items()
            ]
        )

    averaged_weights = (
        texts.mapInArrow(
            train_partition, "name string, n_tokens bigint, values array<float>"
        )
        .where(col("n_tokens") > 0)
        .select("name", "n_tokens", posexplode("values").alias("at", "value"))
        .groupBy("name", "at")
        .agg((F.sum(col("value") * col("n_tokens")) / F.sum("n_tokens")).alias("value"))
        .toArrow()
        .to_pandas()
    )
    for name, entries in averaged_weights.groupby("name"):
        network.weights[name].flat[entries["at"].to_numpy()] = entries[
            "value"
        ].to_numpy()


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with its log10 probabilities and the supporting token counts.

    ``score`` is the model's log probability. ``base_score`` is the unigram baseline: the sum of
    log10((c + 0.1) / (N + 0.1 (V + 1))) over the ``n_tokens`` tokens, where c is a token's training
    count, N is ``train_tokens`` and V is the vocabulary size. ``n_known`` counts tokens with c > 0.

    A null or empty text is scored as a single end token. All rows are preserved, including
    duplicates. Other columns pass through unless they share a name with one of the five output
    columns. Frequent words are looked up within each task to avoid join skew; only rare words are
    joined to the word count table.
    """
    vocabulary = model.vocabulary
    network = model.network
    head, masses = vocabulary.head, vocabulary.masses
    new_cols = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    df = documents.select(
        as_struct(documents.drop("text", *new_cols).columns).alias("row"), "text"
    )
    partial_sums = with_text_fields(
        df,
        lambda texts: _partial_sums(texts, head, network, masses),
        "n_tokens bigint, head_logs double, context_logs double, rare_words array<string>",
        SLICE_BYTES,
    )
    partial_sums = materialize_with_row_ids(partial_sums.drop("text"), "row_no")

    rare_word_stats = (
        partial_sums.select("row_no", explode("rare_words").alias("word"))
        .join(vocabulary.table, "word")
        .groupBy("row_no")
        .agg(
            count("*").alias("n_rare_known"),
            F.sum(F.log10(col("count") + SMOOTHING)).alias("rare_logs"),
        )
    )
    n_unseen = col("n_rare") - col("n_rare_known")
    log_count_sum = col("head_logs") + col("rare_logs") + n_unseen * log10(SMOOTHING)
    log_normaliser = log10(vocabulary.n_tokens + SMOOTHING * (vocabulary.n_words + 1))
    return (
        partial_sums.withColumn("n_rare", size("rare_words"))
        .join(rare_word_stats, "row_no", "left")
        .fillna(0, ["n_rare_known", "rare_logs"])
        .select(
            "row.*",
            "n_tokens",
            (col("n_tokens") - n_unseen).alias("n_known"),
            lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
            (log_count_sum - col("n_tokens") * log_normaliser).alias("base_score"),
            (log_count_sum + col("context_logs")).alias("score"),
        )
    )


def _partial_sums(
    texts: pa.Array, head: VocabularyHead, network: LogBilinear, masses: np.ndarray
) -> dict[str, object]:
    """Compute the score components that need only the counts in the vocabulary head.

    A token's probability is its smoothed count * symbol probability / symbol mass.
    """
    words, counts, symbols = head.encode(texts)
    text_ids = offsets_to_group_ids(words.offsets)
    is_rare = counts == 0
    log_scores = network.log_probabilities(
        network.contexts(symbols, words.offsets), symbols
    )
    log_scores = (log_scores - np.log(masses)[symbols]) / np.log(10)
    rare_words = words.distinct.take(words.codes[is_rare])
    return {
        "n_tokens": np.diff(words.offsets),
        "head_logs": np.bincount(
            text_ids, np.log10(counts + SMOOTHING) * ~is_rare, len(texts)
        ),
        "context_logs": np.bincount(text_ids, log_scores, len(texts)),
        "rare_words": list_array(rare_words, text_ids[is_rare], len(texts)),
    }
