"""Language identification using a byte-level bidirectional recurrent network."""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
)

from milepost.llm.arrays import flat_bytes, list_array
from milepost.llm.byte_gru import PADDING, ByteGru, iter_window_batches
from milepost.llm.frames import hash_to_unit_interval, with_text_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_EXCERPT_CHARS = 400
# Baseline for the smallest network: number of languages, hidden size and training steps.
_BASE_LANGUAGES = 6
_BASE_HIDDEN = 8
_BASE_STEPS = 300
_IS_LETTER_BYTE = np.array(
    [
        127 < symbol < PADDING or bytes([symbol % 256]).isalpha()
        for symbol in range(PADDING + 1)
    ],
    np.float32,
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the languages corresponding to its class labels."""

    languages: list[str]
    network: ByteGru | None

    def identify(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Predict each text's language by summing the probabilities over its letter bytes."""
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            for symbols, text_ids in iter_window_batches(texts, len(self.languages)):
                letter_probs = self.network.probabilities(
                    symbols
                ) * _IS_LETTER_BYTE.take(symbols)
                np.add.at(scores[:, 1:], text_ids, letter_probs.sum(1).T)
        scores *= pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )[:, None]
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(1)
            ),
            "score": pa.array(scores.max(1) / np.maximum(scores.sum(1), 1e-9)),
        }

    def spans(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Split each text into contiguous byte spans with the same predicted language."""
        text_bytes, offsets = flat_bytes(texts)
        labels = np.zeros(len(text_bytes), np.int16)
        if self.network and len(text_bytes):
            labels[:] = np.concatenate(
                [
                    1
                    + self.network.probabilities(symbols)
                    .argmax(0)
                    .T[symbols.T != PADDING]
                    for symbols, _ in iter_window_batches(texts, len(self.languages))
                ]
            )
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        starts = boundaries[:-1]
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        span_languages = pa.array([UNDETERMINED, *self.languages]).take(labels[starts])
        spans = pa.StructArray.from_arrays(
            [starts - offsets[text_ids], np.diff(boundaries), span_languages],
            ["start", "length", "lang"],
        )
        return {"spans": list_array(spans, text_ids, len(texts))}


def train_identifier(
    documents: DataFrame,
    max_examples: int = 8_000,
    hidden_size: int | None = None,
    n_steps: int | None = None,
) -> LanguageIdentifier:
    """Train a language identifier to predict ``lang`` from ``text``.

    The network is trained on at most ``max_examples`` documents, using one 400-character excerpt
    from a pseudorandom offset in each. Sampling is stratified with an equal quota per language so
    that rare languages are learned too. Rows with a null language or no letters are skipped; if no
    rows remain, the identifier predicts ``und`` for every text. ``hidden_size`` is the hidden state
    size per direction. By default, it and ``n_steps`` scale with the square root of the number of
    languages.
    """
    labelled = documents.filter(col("lang").isNotNull())
    language_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not language_counts:
        return LanguageIdentifier([], None)

    sample_fractions = map_from_arrays(
        lit([language for language, _ in language_counts]),
        lit(
            [
                max_examples / len(language_counts) / count
                for _, count in language_counts
            ]
        ),
    )
    sample_key = hash_to_unit_interval("doc_id", "text")
    start = (
        pmod(F.hash("text"), greatest(length("text") - _EXCERPT_CHARS, lit(0)) + 1) + 1
    )
    examples = (
        labelled.filter(sample_key < sample_fractions[col("lang")])
        .select(
            sample_key.alias("ticket"), "lang", substring("text", start, _EXCERPT_CHARS)
        )
        .toDF("ticket", "lang", "excerpt")
        .filter(col("excerpt").rlike(r"\p{L}"))
        .orderBy("ticket", "lang")
        .limit(max_examples)
        .toArrow()
    )
    if not examples.num_rows:
        return LanguageIdentifier([], None)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    scale = ceil(sqrt(len(languages) / _BASE_LANGUAGES))
    hidden_size = hidden_size or scale * _BASE_HIDDEN
    n_steps = n_steps or scale * _BASE_STEPS
    network = ByteGru.fit(
        examples["excerpt"].combine_chunks(), labels, hidden_size, n_steps
    )
    return LanguageIdentifier(languages.tolist(), network)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add each document's predicted language as ``lang_pred`` and its probability as ``score``.

    The network uses only the ``text`` column, which it reads in full in consecutive 128-byte
    windows. Text that is null or has no letters gets ``und`` with score 0, and ties go to the
    language that sorts first. All rows, including duplicates, and all columns are preserved, except
    that existing ``lang_pred`` and ``score`` columns are replaced. No shuffle is required.
    """
    return with_text_fields(
        documents, identifier.identify, "lang_pred string, score double"
    )


def language_spans(documents: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add a ``spans`` column with the language of each byte range, for multilingual documents.

    Starts are zero-based, and starts and lengths are in UTF-8 bytes. Null or empty text has no
    spans.
    """
    schema = "spans array<struct<start: bigint, length: bigint, lang: string>>"
    return with_text_fields(documents, identifier.spans, schema)
