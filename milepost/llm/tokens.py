"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from milepost.llm.arrays import sizes_to_offsets, offsets_to_group_ids, split_batches
from milepost.llm.frames import set_default_arrow_batch_size, text_or_empty
from milepost.llm.words import split_on_whitespace

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_SLICE_BYTES = 4 * 2**20
_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 400
_SEPARATOR = "\x01"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text produces only ``end_id``. Duplicate
    rows and null ids are preserved, and other columns are ignored.

    With ``by_word``, each distinct word is tokenized once and cached, which is several times faster.
    This is exact for tokenizers that split on and discard whitespace; others raise ``ValueError``.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ignores_whitespace, ignores_case = _check_invariances(
        _load_tokenizer(tokenizer_json)
    )
    if by_word and not ignores_whitespace:
        raise ValueError(
            "this tokenizer's ids depend on white space, so by_word cannot be used"
        )
    # A broadcast value lives as long as its Python worker, so the worker's tasks share this cache.
    cache = documents.sparkSession.sparkContext.broadcast({})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in cache.value:
            cache.value["tokenizer"] = _load_tokenizer(tokenizer_json)
        tokenizer = cache.value["tokenizer"]
        for batch in split_batches(batches, slice_bytes=_SLICE_BYTES):
            if by_word:
                texts = pc.ascii_lower(batch["text"]) if ignores_case else batch["text"]
                # Special tokens are matched before case folding, so keep their texts' original case.
                texts = pc.if_else(
                    _may_contain_special_tokens(tokenizer, texts), batch["text"], texts
                )
                ids, offsets = _encode_by_word(tokenizer, texts, cache.value)
            else:
                ids, offsets = _encode(tokenizer, batch["text"].to_pylist())
            ids = np.insert(ids, offsets[1:], end_id)
            yield _pieces(
                batch["doc_id"], ids, offsets + np.arange(len(offsets)), capacity
            )
            # Each batch reallocates the cache arrays; release the old buffers the pool would retain.
            pa.default_memory_pool().release_unused()

    set_default_arrow_batch_size(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("bigint"), text_or_empty())
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _check_invariances(tokenizer: Tokenizer) -> list[bool]:
    """Check whether a probe text's token ids are unchanged by word splitting and by lowercasing."""
    probe = " Two  WORDS,\n\tthen 12 more.\r\n"
    ids, *variants = (
        _encode(tokenizer, t)[0] for t in ([probe], probe.split(), [probe.lower()])
    )
    return [np.array_equal(ids, variant) for variant in variants]


def _may_contain_special_tokens(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    patterns = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return pc.match_substring_regex(texts, "|".join(patterns) or "^$", ignore_case=True)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the text offsets."""
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids), "<u4"), sizes_to_offsets(
        list(map(len, ids))
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Return token ids per word. One separator-joined call is twice as fast as a call per word."""
    separator_ids, _ = _encode(tokenizer, [_SEPARATOR])
    ids, _ = _encode(tokenizer, [f" {_SEPARATOR} ".join([*words, ""])])
    ends = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) == 1 and len(ends) == len(words):
        ids = np.delete(ids, ends)
        offsets = np.append(0, ends - np.arange(len(ends)))
    else:
        ids, offsets = _encode(tokenizer, words)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts)
    vocab, vocab_ids = cache.get("words") or (
        words.distinct[:0],
        _encode_words(tokenizer, []),
    )
    # Build the hash table on the batch's words, which is cheaper than hashing the larger cache.
    matches = pc.index_in(vocab, words.distinct).fill_null(-1).to_numpy()
    cache_indices = np.full(len(words.distinct), -1)
    cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

    misses = words.distinct.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(vocab) + np.arange(len(misses))
    new_ids = [
        _encode_words(tokenizer, misses[start : start + _WORDS_PER_CALL].to_pylist())
        for start in range(0, len(misses), _WORDS_PER_CALL)
    ]
    vocab = pa.concat_arrays([vocab, misses])
    vocab_ids = pa.concat_arrays([vocab_ids, *new_ids])
    if vocab.nbytes + vocab_ids.nbytes <= _CACHE_BYTES:
        cache["words"] = vocab, vocab_ids
    ids = vocab_ids.take(cache_indices[words.codes])
    return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
    doc_indices = offsets_to_group_ids(piece_offsets)
    piece = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    bounds = np.append(offsets[doc_indices] + piece * capacity, len(ids))
    buffers = [None, pa.py_buffer(bounds * ids.itemsize), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece.astype(np.int32),
            "start": piece * capacity,
            "length": np.diff(bounds),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(piece), buffers).cast(
                pa.binary()
            ),
        }
    )
