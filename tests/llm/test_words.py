"""Tests that compare the vectorised tokenisers with reference regular expressions."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.arrays import text_slices
from milepost.llm.words import HashedWords, split_on_whitespace

texts = st.lists(
    st.text("abAB1éÉ.’— \t\n\x0b\x1c\N{NO-BREAK SPACE}", max_size=12), max_size=6
)


@settings(deadline=None)
@given(texts)
def test_splits_on_ascii_whitespace_only(texts):
    vocabulary, codes, offsets = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    actual = [
        vocabulary.take(codes[start:end]).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@settings(deadline=None)
@given(texts)
def test_words_and_hashes_map_one_to_one(texts):
    hashed = HashedWords(pa.array(texts, pa.string()))
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    assert [end - start for start, end in pairwise(hashed.offsets)] == list(
        map(len, expected)
    )
    words = sum(expected, [])
    pairs = set(zip(words, hashed.hashes, strict=True))
    assert len(pairs) == len(set(words)) == len(set(hashed.hashes))


def test_scripts_without_spaces_are_split_into_characters():
    assert len(HashedWords(pa.array(["数据集。data"])).hashes) == 4


def test_slices_are_bounded_and_cover_all_texts():
    texts = pa.array(["x" * size for size in (4, 4, 4, 30, 0, 1)])
    assert text_slices(texts, 10) == [slice(0, 3), slice(3, 4), slice(4, 6)]
