"""Test toxicity classification: gradients, held-out accuracy, per-language thresholds and edge cases."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from milepost.llm import queries, toxicity
from milepost.llm.text_cnn import LEAK_PROBABILITY, TextCnn, extract_word_features
from milepost.operators import joins
from tests.llm.support import (
    assert_gradients,
    make_corpus,
    make_documents,
    make_text,
    read_table_rows,
)
from tests.support import rows_of

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def classifier(spark):
    # Synthetic data: every fifth text contains a variant of the placeholder toxic term "zorgl".
    rows = [
        (n, f"{text} zorgl{n} ka" if n % 5 == 0 else text)
        for n, text, _ in make_corpus(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    return toxicity.train_classifier(
        make_documents(spark, [*rows, (3, None)]), labels, n_steps=200
    )


def test_backpropagation_through_pooling_matches_numerical_gradient():
    texts = pa.array(["ka mo zorgl tu", "tu ka ni mo", "zorgl ni", ""])
    labels = np.array([1, 0, 1, 0])
    fitted = TextCnn.fit(texts, labels, n_steps=5)
    weights = {name: value.astype(float) for name, value in fitted.weights.items()}
    network = TextCnn(fitted.tags, fitted.embeddings.astype(float), weights)
    features, codes, offsets = extract_word_features(texts)
    dense_grads, row_indices, row_grads = network.gradients(
        network.rows_of(features)[:, codes], offsets, labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    assert_gradients(
        {**weights, "embeddings": network.embeddings},
        {**dense_grads, "embeddings": embedding_grads},
        lambda: -np.log(
            abs(labels - (1 - LEAK_PROBABILITY) * (1 - network.scores(texts)))
        ).mean(),
    )


def test_classifies_held_out_documents(spark, recorded_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(recorded_dir, "labels")
    }
    rows = queries.document_toxicity(spark, recorded_dir).collect()
    assert len(rows) == len(read_table_rows(recorded_dir, "documents"))
    for row in rows:
        assert row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    false_positive_rate, true_positive_rate = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.05 and true_positive_rate > 0.7


def test_handles_edge_case_rows_and_per_language_thresholds(spark, classifier):
    long_text = make_text(1, 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} ZORGLish!"),
        *[(None, "zorglka")] * 2,
    ]
    docs = make_documents(spark, [*docs, (5, "zorglka", "lax")])
    conflicting_df = docs.withColumns({"score": lit("old"), "threshold": lit("old")})
    thresholds_df = spark.createDataFrame(
        [("lax", 1.0)], "lang string, threshold double"
    )
    result_df = toxicity.flag_toxic(conflicting_df, classifier, thresholds_df)
    assert rows_of(result_df.select("doc_id", "threshold", "flagged")) == [
        *((doc_id, 0.7, False) for doc_id in (1, 2, 3)),
        (4, 0.7, True),
        (5, 1.0, False),
        *[(None, 0.7, True)] * 2,
    ]


def test_multiple_borderline_terms_score_higher_than_one():
    # Synthetic data: one occurrence of the nonsense word "grumb" is non-toxic; three are toxic.
    def make_sample(seed, n_terms):
        parts = [make_text(10 * seed + part, 10) for part in range(4)]
        return " ".join(
            f"{part} grumb" if n < n_terms else part for n, part in enumerate(parts)
        )

    term_counts = np.resize([0, 0, 1, 3], 400)
    texts = pa.array(
        [make_sample(seed, n_terms) for seed, n_terms in enumerate(term_counts)]
    )
    network = TextCnn.fit(
        texts[:300], (term_counts[:300] == 3).astype(int), n_steps=500
    )
    assert list(network.scores(texts[300:]) >= 0.7) == list(term_counts[300:] == 3)


def test_repeated_toxic_term_is_still_detected(classifier):
    texts = pa.array(
        [make_text(1, 40) + " zorglka tu mo" * n_repeats for n_repeats in range(5)]
    )
    assert list(classifier.scores(texts) >= 0.7) == [False, True, True, True, True]


def test_score_is_independent_of_other_texts_in_batch(classifier):
    texts = ["kato mo", "zorglka", "", "tu"]
    unbatched_scores = [classifier.scores(pa.array([text]))[0] for text in texts]
    assert classifier.scores(pa.array(texts)) == pytest.approx(
        unbatched_scores, rel=1e-4
    )


def test_selects_best_f1_threshold_per_language(spark):
    scores = {"shy": (0.105, 0.305), "loud": (0.905, 0.955), "clear": (0.0, 1.0)}
    rows = [
        (lang, pair[label], label)
        for lang, pair in scores.items()
        for label in (0, 1, 1)
    ]
    rows.append(("rare", 0.1, 1))
    scored_df = spark.createDataFrame(rows, "lang string, score double, label int")
    assert rows_of(toxicity.best_thresholds(scored_df, min_toxic=2)) == [
        ("clear", 0.7),
        ("loud", 0.91),
        ("shy", 0.3),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_calibrates_thresholds_from_labels(
    spark, classifier, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs_df = make_documents(
        spark, [(1, "ka", "aa"), (2, "zorglka", "aa"), (3, "ka", "strict")]
    )
    labels_df = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], LABEL_SCHEMA)
    thresholds = dict(
        toxicity.calibrate_thresholds(docs_df, labels_df, classifier, 1).collect()
    )
    assert thresholds["aa"] == 0.7 and thresholds["strict"] < 0.1


def test_flags_nothing_without_labels(spark):
    docs_df = make_documents(spark, [(1, "kato")])
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    untrained_model = toxicity.train_classifier(docs_df, labels_df)
    thresholds_df = toxicity.calibrate_thresholds(docs_df, labels_df, untrained_model)
    result_df = toxicity.flag_toxic(docs_df, untrained_model, thresholds_df)
    assert rows_of(result_df.select("score", "flagged")) == [(0.5, False)]
