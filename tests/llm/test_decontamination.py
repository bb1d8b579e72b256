"""Test benchmark decontamination against a naive greedy string tiling implementation."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from milepost.llm import queries
from milepost.llm.decontamination import benchmark_overlaps, drop_contaminated
from milepost.llm.tiling import greedy_string_tiling
from tests.llm.support import make_documents, make_text, read_table_rows
from tests.support import rows_of

tokens = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, -1], [*text, -2], []

    def match_length(i, j):
        return 1 + match_length(i + 1, j + 1) if pattern[i] == text[j] else 0

    while True:
        matches = [
            (i, j, match_length(i, j))
            for i in range(len(pattern))
            for j in range(len(text))
        ]
        pattern_pos, text_pos, length = max(matches, key=lambda tile: tile[2])
        if length < min_match:
            return tiles
        (
            pattern[pattern_pos : pattern_pos + length],
            text[text_pos : text_pos + length],
        ) = [-1] * length, [-2] * length
        tiles.append((pattern_pos, text_pos, length))


@settings(deadline=None, max_examples=300)
@given(tokens, tokens, st.integers(1, 4))
def test_karp_rabin_tiling_matches_reference(pattern, text, min_match):
    tiles = greedy_string_tiling(
        np.array(pattern, np.int64), np.array(text, np.int64), min_match
    )
    assert tiles == reference_tiles(pattern, text, min_match)


def make_token_run(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.fixture(scope="module")
def benchmark(spark):
    # Synthetic data. Items 10 to 19 share the same eight-word instruction prefix.
    items = [(1, make_token_run("q", 0, 20))] * 2 + [
        (2, None),
        (3, "too short"),
        (None, make_token_run("n", 0, 6)),
    ]
    items += [(4, make_token_run("t", 0, 8)), (5, make_token_run("t", 0, 8))]
    items += [
        (n, f"{make_token_run('i', 0, 8)} {make_token_run(f'b{n}x', 0, 12)}")
        for n in range(10, 20)
    ]
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.fixture(scope="module")
def suspects(spark):
    texts = [
        None,
        "",
        f"{make_token_run('q', 12, 20)} filler {make_token_run('q', 0, 7).upper()}, {make_token_run('q', 7, 12)}!",
        f"{make_token_run('q', 0, 9)} and again {make_token_run('q', 0, 9)} too short",
        f"{make_text(1, 200_000)} {make_token_run('q', 5, 15)}",
        " x ".join(make_token_run("q", start, start + 4) for start in range(0, 20, 4)),
        make_token_run("t", 0, 8),
        make_token_run("i", 0, 8),
        f"{make_token_run('b12x', 3, 8)} {make_token_run('i', 0, 8)}",
    ]
    docs_df = make_documents(
        spark, [*enumerate(texts), *[(None, make_token_run("n", 0, 6))] * 2]
    )
    return docs_df.withColumns({"coverage": lit("old"), "content": lit("kept")})


def test_overlaps_handle_reordering_partial_matches_and_edge_cases(suspects, benchmark):
    no_overlap = (False, 0, None, 0.0, None)
    assert rows_of(benchmark_overlaps(suspects, benchmark)) == [
        (0, *no_overlap),
        (1, *no_overlap),
        (2, True, 1, 1, 1.0, [(0, 9, 12), (12, 0, 8)]),
        (3, *no_overlap),
        (4, True, 1, 1, 0.5, [(5, 200_000, 10)]),
        (5, *no_overlap),
        (6, True, 2, 4, 1.0, [(0, 0, 8)]),
        (7, *no_overlap),
        (8, True, 1, 12, 0.65, [(0, 5, 8), (11, 0, 5)]),
        *[(None, True, 1, None, 1.0, [(0, 0, 6)])] * 2,
    ]


def test_only_contaminated_rows_are_dropped(suspects, benchmark):
    clean_df = drop_contaminated(suspects, benchmark)
    assert clean_df.columns == suspects.columns
    assert rows_of(clean_df.select("doc_id", "content")) == [
        (n, "kept") for n in (0, 1, 3, 5, 7)
    ]


def test_recorded_documents(spark, recorded_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row["text"]) for row in read_table_rows(recorded_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table_rows(recorded_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_contamination(spark, recorded_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(result_df.collect()) == expected
