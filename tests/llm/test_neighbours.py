"""Test approximate nearest neighbour search over learned partitions against brute-force search."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from milepost.llm import neighbours, queries, router
from tests.llm.support import read_table_rows
from tests.support import assert_same_rows, rows_of

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_neighbours(vectors, query_ids, k):
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in vectors
    }
    for query_id in query_ids:
        ranked = sorted(
            (-sum(unit_vectors[query_id] * unit_vectors[n]), n)
            for n in unit_vectors
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


def make_clustered_vectors(n_points):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(24, 12))[rng.integers(24, size=n_points)]
    points += 0.3 * rng.normal(size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected_pairs)


def test_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(1200)
    graph = router.neighbour_graph(points, 10)
    partition_ids = router.partition_graph(points, graph, 6, np.random.default_rng(0))
    assert abs(np.bincount(partition_ids) - 200).max() <= 200 * router.IMBALANCE
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.1


def test_few_probes_achieve_high_recall_on_clustered_vectors(spark):
    vectors = list(enumerate(make_clustered_vectors(1200).tolist()))
    vectors_df = spark.createDataFrame(vectors, SCHEMA)
    index = neighbours.build_index(vectors_df, 12, sample_size=600)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assert sum(index.part_sizes.values()) == 1200
    actual = rows_of(neighbours.search(index, query_df, 5, n_probes=2, block_rows=8))
    measured_recall = recall(
        actual, reference_neighbours(vectors, range(0, 1200, 20), 5)
    )
    assert measured_recall > 0.95
    assert neighbours.recall_curve(index, query_df, 5)[1] == pytest.approx(
        measured_recall
    )


def test_search_probes_more_partitions_until_it_has_k_candidates(spark):
    vectors_df = spark.createDataFrame(
        list(enumerate(make_clustered_vectors(400).tolist())) * 2, SCHEMA
    )
    index = neighbours.build_index(vectors_df, 12)
    assert max(index.part_sizes.values()) < 100
    result_df = neighbours.search(
        index, vectors_df.filter("vec_id % 20 = 0"), 100, n_probes=1
    )
    assert rows_of(result_df.groupBy("query_id").count()) == [
        (n, 100) for n in range(0, 400, 20)
    ]


def test_recorded_embeddings(spark, recorded_dir):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(recorded_dir, "embeddings")
    ]
    ranked = list(
        reference_neighbours(
            vectors, [n for n, _ in vectors if n % 50 == 0], len(vectors)
        )
    )
    similarities = {(query_id, vec_id): score for query_id, _, vec_id, score in ranked}
    expected = [row for row in ranked if row[1] <= 5]
    actual = rows_of(queries.similar_embeddings(spark, recorded_dir))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.9
    assert all(
        abs(score - similarities[query_id, vec_id]) < 1e-12
        for query_id, _, vec_id, score in actual
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [(n, [1.0, 2.0]) for n in range(40, 0, -1)] + [
        (50, [-3.0, 0.5]),
        (51, [0.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 0.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[-3],
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors, start=-10),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumn("part", lit("old"))
    index = neighbours.build_index(vectors_df)
    for k in (3, 60):
        expected = reference_neighbours(valid_rows, dict(valid_rows), k)
        assert_same_rows(
            neighbours.search(index, vectors_df, k, n_probes=1, block_rows=16), expected
        )
