"""Test language identification: gradients, held-out accuracy and edge cases."""

import random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from milepost.llm import language, queries
from milepost.llm.byte_gru import PADDING, ByteGru
from tests.llm.support import (
    assert_gradients,
    make_corpus,
    make_documents,
    make_text,
    read_table_rows,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases = [
        (None, make_text(1, 9), "aa"),
        (900, None, "aa"),
        (901, "123", "zz"),
        (902, "text", None),
    ]
    return language.train_identifier(
        make_documents(spark, make_corpus(60) + edge_cases), n_steps=80
    )


def make_small_network():
    network = ByteGru.untrained(3, 4, np.random.default_rng(1))
    return ByteGru(
        {name: value.astype(float) for name, value in network.weights.items()}
    )


def test_backpropagation_through_time_matches_numerical_gradient():
    network = make_small_network()
    labels = np.array([0, 2])
    symbols = np.array([[97, 98, 99, 97, 32], [200, 97, 98, PADDING, PADDING]]).T

    def compute_loss():
        probs = network.probabilities(symbols)[labels, :, [0, 1]].T
        return -np.log(probs[symbols != PADDING]).mean()

    assert_gradients(network.weights, network.gradients(symbols, labels), compute_loss)


def test_prediction_uses_bidirectional_context_and_ignores_padding():
    def predict_second_position(*symbols):
        return make_small_network().probabilities(np.array([symbols]).T)[:, 1, 0]

    assert np.allclose(
        predict_second_position(1, 2, 3),
        predict_second_position(1, 2, 3, PADDING, PADDING),
    )
    assert not np.allclose(
        predict_second_position(1, 2, 3), predict_second_position(9, 2, 3)
    )
    assert not np.allclose(
        predict_second_position(1, 2, 3), predict_second_position(1, 2, 9)
    )


def test_identifies_language_of_held_out_documents(spark, recorded_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(recorded_dir, "documents")
    }
    rows = queries.document_languages(spark, recorded_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_many_languages_are_identified_with_confidence(spark):
    # Synthetic data: 32 languages with 40 random syllables each.
    rng = random.Random(0)
    syllables = {
        f"l{lang_index}": [
            "".join(rng.choices(ascii_lowercase, k=2 + n % 2)) for n in range(40)
        ]
        for lang_index in range(32)
    }
    rows = [
        (
            doc_id,
            " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(60)),
            lang,
        )
        for doc_id, lang in enumerate([*syllables] * 40)
    ]
    model = language.train_identifier(make_documents(spark, rows[:-160]))
    predictions = language.identify_languages(
        make_documents(spark, rows[-160:]), model
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.5 for row in predictions)


def test_handles_edge_case_rows(spark, identifier):
    long_text = make_text(1, 3_000, "aa") + " " + make_text(2, 60_000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 €"),
        (4, long_text),
        *[(None, make_text(3, 9, "cc"))] * 2,
    ]
    conflicting_df = make_documents(spark, rows).withColumns(
        {"score": lit("old"), "kept": lit(7)}
    )
    result_df = language.identify_languages(conflicting_df, identifier)
    assert result_df.columns == ["doc_id", "text", "lang", "kept", "lang_pred", "score"]
    assert rows_of(
        result_df.select("doc_id", "lang_pred", F.round("score"), "kept")
    ) == [
        *((doc_id, "und", 0, 7) for doc_id in (1, 2, 3)),
        (4, "bb", 1, 7),
        *[(None, "cc", 1, 7)] * 2,
    ]


def test_spans_detect_language_boundary(spark, identifier):
    first = make_text(1, 60, "aa")
    second = " " + make_text(2, 60, "cc")
    docs_df = make_documents(spark, [(1, None), (2, first + second)]).coalesce(1)
    (_, null_text_spans), (_, spans) = rows_of(
        language.language_spans(docs_df, identifier).drop("text", "lang")
    )
    labels = [span.lang for span in spans for _ in range(span.length)]
    expected = ["aa"] * len(first) + ["cc"] * len(second.encode())
    assert null_text_spans == []
    assert np.mean([a == b for a, b in zip(labels, expected, strict=True)]) > 0.97


def test_empty_training_set_predicts_undetermined(spark):
    untrained_model = language.train_identifier(make_documents(spark, []))
    assert language.identify_languages(
        make_documents(spark, []), untrained_model
    ).isEmpty()
    result_df = language.identify_languages(
        make_documents(spark, [(1, "kato")]), untrained_model
    )
    assert rows_of(result_df.select("lang_pred", "score")) == [("und", 0.0)]
