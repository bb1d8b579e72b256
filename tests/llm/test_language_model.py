"""Test language model scoring: exact counts, gradients, normalisation and held-out gain."""

from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from milepost.llm import queries
from milepost.llm.language_model import score_texts, train_language_model
from milepost.llm.log_bilinear import LogBilinear
from milepost.llm.neural import Adam
from tests.llm.support import (
    assert_gradients,
    make_corpus,
    make_documents,
    make_text,
    read_table_rows,
)
from tests.support import assert_same_rows, rows_of

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def reference_base_scores(rows, train_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    n_tokens = counts.total()
    smoothed_total = n_tokens + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        train_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            log10((count + 0.1) / smoothed_total) for count in train_counts
        )
        yield doc_id, len(train_counts), sum(
            map(bool, train_counts)
        ), n_tokens, base_score


def test_gradients_match_noise_contrastive_loss():
    rng = np.random.default_rng(1)
    network = LogBilinear.untrained(np.full(5, 0.2), context=2, dimensions=3)
    weights = network.weights = {
        n: rng.normal(size=w.shape) for n, w in network.weights.items()
    }
    symbols = np.array([0, 1, 2, 1, 4, 3])
    noise_samples = np.array([[1, 1, 3], [0, 2, 3]])
    contexts = network.contexts(symbols, np.array([0, 4, 6]))
    assert contexts.tolist() == [[5, 5], [0, 5], [1, 0], [2, 1], [5, 5], [4, 5]]

    def compute_loss():
        predicted = weights["inputs"][contexts].reshape(6, -1) @ weights["positions"]
        odds = np.exp(predicted @ weights["outputs"].T + weights["bias"]) / 3
        noise_odds = np.take_along_axis(odds, noise_samples.repeat(3, axis=0), axis=1)
        return np.log1p(1 / odds[range(6), symbols]).sum() + np.log1p(noise_odds).sum()

    assert_gradients(
        weights, network.gradients(contexts, symbols, noise_samples), compute_loss
    )


def test_learns_cyclic_sequence_and_probabilities_sum_to_one():
    network = LogBilinear.untrained(np.full(7, 1 / 7), context=2, dimensions=4)
    symbols = np.arange(300_000) % 7
    contexts = network.contexts(symbols, np.array([0, len(symbols)]))
    network.train(
        contexts, symbols, Adam(network.weights), 0.05, np.random.default_rng(0)
    )
    probs = np.exp(network.log_probabilities(np.tile([3, 2], (7, 1)), np.arange(7)))
    assert probs.sum() == pytest.approx(1, abs=1e-5) and probs[4] > 0.9


def test_recorded_documents(spark, recorded_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(recorded_dir, "documents")
    ]
    train_texts = [text for doc_id, text in rows if crc32(b"%d" % doc_id) % 10]
    scored_df = queries.document_likelihoods(spark, recorded_dir)
    assert_same_rows(
        scored_df.select(BASE_COLUMNS), reference_base_scores(rows, train_texts)
    )
    held_out = scored_df.where("held_out").toPandas()
    assert len(held_out) == len(rows) - len(train_texts)
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2
    assert (held_out.score < 0).all()


def test_scores_edge_case_rows_with_mostly_long_tail_words(spark):
    train_rows = [
        *make_corpus(30),
        (None, None),
        (1, "É é A\N{NO-BREAK SPACE}b " + "x" * 500),
    ]
    model = train_language_model(
        make_documents(spark, train_rows), n_own_symbols=4, head_size=10
    )
    rows = [
        (1, None),
        (2, " \t"),
        (3, make_text(9, 100_000)),
        *[(None, train_rows[-1][1] + " New")] * 2,
    ]
    conflicting_df = make_documents(spark, rows).withColumns(
        {"score": lit("old"), "word": lit("kept")}
    )
    scored_df = score_texts(conflicting_df, model).where("word = 'kept' AND score < 0")
    expected = reference_base_scores(rows, [row[1] for row in train_rows])
    assert_same_rows(scored_df.select(BASE_COLUMNS), expected)


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    scored_df = score_texts(
        make_documents(spark, [(1, "a b")]),
        train_language_model(make_documents(spark, [])),
    )
    assert rows_of(scored_df.select(BASE_COLUMNS)) == [(1, 3, 0, 0, 0.0)]
