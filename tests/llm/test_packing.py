"""Test tokenization, chunking and best-two-fit packing with reference and round-trip checks."""

import os
from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from milepost.llm import queries
from milepost.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from milepost.llm.tokens import tokenize_into_pieces
from tests.llm.support import make_documents, make_text, read_table_rows
from tests.support import rows_of

needs_tokenizers = pytest.mark.usefixtures("tokenizer_dir")


def tokenizer_file(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, capacity, tokenizer_name=queries.TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def sequence_sizes(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    # Greedy packing alone needs three sequences: 4 + 4, 3 + 3 + 3 and 3.
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_plan_packs_each_piece_once_and_leaves_no_improving_swap(lengths):
    unpacked = Counter(lengths)
    for pattern, n_repeats in best_two_fit(Counter(lengths), 30):
        slack = 30 - sum(pattern.elements())
        assert slack >= 0
        for _ in range(n_repeats):
            assert pattern <= unpacked
            unpacked -= pattern
        remaining, shortest = list(unpacked.elements()), min(pattern)
        pair_sums = {a + b for i, a in enumerate(remaining) for b in remaining[:i]}
        assert pattern.total() == 1 or not pair_sums & set(
            range(shortest + 1, shortest + slack + 1)
        )
    assert not unpacked


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    assert len(list(best_two_fit(histogram, 512))) < 3 * 512


@needs_tokenizers
def test_recorded_documents(spark, recorded_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(recorded_dir, "documents")
    ]
    packed_df = queries.packed_documents(spark, recorded_dir)
    assert rows_of(packed_df.drop("sequence_id", "offset")) == sorted(
        (*piece, crc32(token_ids)) for *piece, token_ids in reference_pieces(rows, 4096)
    )
    sizes = sequence_sizes(packed_df)
    assert max(sizes) <= 4096 and len(sizes) == ceil(sum(sizes) / 4096)


# Synthetic data: control characters, special tokens and combining accents to expose word cache bugs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a " * 15),
    (4, "a " * 16),
    (5, "It's \x01 x\x01y é ́e İ\N{NO-BREAK SPACE}ΟΣ\x0b数据 \N{EM SPACE} 12.5"),
    (6, "A<|endoftext|>B <|ENDOFTEXT|>"),
    (7, make_text(1, 3_000, "bb").title()),
    *[(None, "Twice over")] * 2,
]


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
@needs_tokenizers
def test_edge_case_rows_round_trip_through_packing(spark, name, by_word):
    docs_df = make_documents(spark, EDGE_CASE_ROWS).withColumn("length", lit("old"))
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_file(name), 1, 16, by_word)
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": lit("old"), "lot": lit("kept")}), 16
    )
    assert max(sequence_sizes(packed_df)) == 16
    sequences = dict(
        rows_of(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    restored = Counter(
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.filter("lot = 'kept'").collect()
    )
    assert restored == Counter(reference_pieces(EDGE_CASE_ROWS, 16, name))


@needs_tokenizers
def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            make_documents(spark, []),
            tokenizer_file("byte_bpe_50k.json"),
            1,
            16,
            by_word=True,
        )


def test_rejects_piece_exceeding_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 17)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_pieces(pieces_df, 16)
