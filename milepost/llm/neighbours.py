"""Approximate nearest neighbour search by cosine similarity over learned index partitions."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from milepost.llm.arrays import list_array, ranks_in_runs
from milepost.llm.frames import bounded_sample
from milepost.llm.router import Router
from milepost.sources.folders import materialize

BLOCK_ROWS = 4_096

_SAMPLE_ROWS_PER_PART = 32
_QUERIES_PER_BATCH = 256
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """A router, the valid ``vec_id, embedding, part`` rows, and distinct id counts by partition."""

    router: Router
    dimensions: int
    rows: DataFrame
    part_sizes: dict[int, int]


def build_index(
    vectors: DataFrame, n_parts: int | None = None, sample_size: int = 12_000
) -> VectorIndex:
    """Fit a router on up to ``sample_size`` vectors and assign each row to its top partition.

    The partition count defaults to half the square root of the row count and is capped at one per
    32 sampled vectors. Rows are excluded if the id is null, or if the vector is null, is zero, has
    a null or non-finite component, or differs from the most common length. Other columns are
    ignored.
    """
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("dimensions"))
        .count()
    )
    dimensions, n_rows = dim_counts.orderBy(desc("count"), "dimensions").first() or (
        1,
        0,
    )
    valid_df = _filter_valid_vectors(vectors, dimensions)
    sample = bounded_sample(valid_df, "vec_id", sample_size).toArrow()
    n_parts = max(
        1, min(n_parts or isqrt(n_rows) // 2, sample.num_rows // _SAMPLE_ROWS_PER_PART)
    )
    router = Router.fit(
        _unit_vectors(sample["embedding"].combine_chunks(), dimensions), n_parts
    )

    @arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_unit_vectors(embeddings, dimensions)).argmax(1), pa.int32()
        )

    rows = materialize(
        valid_df.withColumn("part", assign_partition("embedding")), "vector-index"
    )
    part_sizes = rows.groupBy("part").agg(count_distinct("vec_id"))
    return VectorIndex(router, dimensions, rows, dict(part_sizes.collect()))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query in its top ``n_probes`` partitions.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties are broken by smallest id, and a query never matches
    its own id. Invalid queries return no rows. Queries and neighbours are deduplicated by id. If
    the probed partitions have too few rows, more are probed, so each query returns ``k`` neighbours
    when that many exist. Probing all partitions is equivalent to brute-force search.

    To mitigate skew, each partition's rows and queries are split into blocks of about
    ``block_rows``. A task holds one block of each, so large or hot partitions span many tasks.
    """
    routed_queries = materialize(
        _route_queries(index, queries, k, n_probes), "routed-queries"
    )
    probes = routed_queries.select(
        "vec_id", "embedding", explode("parts").alias("part")
    )
    probe_counts = dict(probes.groupBy("part").count().collect())

    def count_blocks(sizes: dict[int, int]) -> Column:
        counts = [
            ceil(sizes.get(part, 0) / block_rows)
            for part in range(index.router.n_parts)
        ]
        return lit(np.array(counts, np.int32))[col("part")]

    def salt_and_group(
        df: DataFrame,
        salt_col: str,
        n_salts: Column,
        replica_col: str,
        n_replicas: Column,
    ):
        return (
            df.filter(n_replicas > 0)
            .withColumn(salt_col, pmod(F.hash("vec_id"), n_salts))
            .withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
            .groupBy("part", "row_block", "query_block")
        )

    row_blocks = "row_block", count_blocks(index.part_sizes)
    query_blocks = "query_block", count_blocks(probe_counts)
    dimensions = index.dimensions
    block_results = (
        salt_and_group(probes, *query_blocks, *row_blocks)
        .cogroup(salt_and_group(index.rows, *row_blocks, *query_blocks))
        .applyInArrow(
            lambda query_block, row_block: _rerank(
                query_block, row_block, dimensions, k
            ),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        block_results.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def recall_curve(
    index: VectorIndex, queries: DataFrame, k: int, max_queries: int = 400
) -> np.ndarray:
    """Estimate recall at ``k`` for 1, 2, ... probes on a sample of up to ``max_queries`` queries.

    Ground truth comes from a brute-force search over all rows. A true neighbour counts as
    retrieved once its partition has been probed.
    """
    sample = bounded_sample(
        _filter_valid_vectors(queries, index.dimensions), "vec_id", max_queries
    )
    sample = materialize(sample, "trial-queries")
    n_parts = index.router.n_parts
    probe_orders = _route_queries(index, sample, k, n_parts).select(
        col("vec_id").alias("query_id"), "parts"
    )
    ground_truth = search(index, sample, k, n_parts).join(
        broadcast(probe_orders), "query_id"
    )
    hits_by_probe = (
        index.rows.join(broadcast(ground_truth), "vec_id")
        .groupBy(array_position("parts", col("part")))
        .count()
    )
    hits = np.zeros(n_parts)
    for n_probes, n_neighbours in hits_by_probe.collect():
        hits[n_probes - 1] = n_neighbours
    return hits.cumsum() / hits.sum() if hits.any() else np.ones(n_parts)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.96
) -> DataFrame:
    """Build an index and search it with the fewest probes estimated to meet ``target_recall``."""
    index = build_index(vectors)
    n_probes = 1 + int(np.searchsorted(recall_curve(index, queries, k), target_recall))
    return search(index, queries, k, n_probes)


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_df = vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite & is_nonzero
    )
    return valid_df.filter(size("embedding") == dimensions) if dimensions else valid_df


def _route_queries(
    index: VectorIndex, queries: DataFrame, k: int, n_probes: int
) -> DataFrame:
    """Deduplicate valid queries and add the ``parts`` to probe, by descending router score."""
    router = index.router
    dimensions = index.dimensions
    sizes = np.array([index.part_sizes.get(part, 0) for part in range(router.n_parts)])

    @arrow_udf("array<int>")
    def select_partitions(embeddings: pa.Array) -> pa.Array:
        parts = np.argsort(
            -router.logits(_unit_vectors(embeddings, dimensions)), kind="stable"
        )
        n_prior_rows = sizes[parts].cumsum(1) - sizes[parts]
        query_idx, probe_idx = np.nonzero(
            (np.arange(len(sizes)) < n_probes) | (n_prior_rows <= k)
        )
        return list_array(
            parts[query_idx, probe_idx].astype(np.int32), query_idx, len(parts)
        )

    valid_df = _filter_valid_vectors(queries, dimensions)
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated_df.withColumn("parts", select_partitions("embedding"))


def _unit_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    vectors = embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rerank(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the ``k`` nearest rows of a candidate block for each query in a query block."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not candidates.num_rows:
        return schema.empty_table()
    vectors = _unit_vectors(candidates["embedding"].combine_chunks(), dimensions)
    ids, vectors = _deduplicate_candidates(
        candidates["vec_id"].to_numpy(), vectors, k + 1
    )
    batches = _top_k_neighbours(
        queries.to_batches(_QUERIES_PER_BATCH), ids, vectors, min(k, len(ids))
    )
    return pa.Table.from_batches(
        [pa.record_batch(batch, schema) for batch in batches], schema
    )


def _deduplicate_candidates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by id, then keep the ``max_copies`` smallest ids for each distinct vector.

    The remaining copies can be dropped because ties are always broken by smallest id.
    """
    ids, first_idx = np.unique(ids, return_index=True)
    vectors = vectors[first_idx]
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    keep_idx = order[ranks_in_runs(group_ids[order]) < max_copies]
    return ids[keep_idx], vectors[keep_idx]


def _top_k_neighbours(
    batches: list[pa.RecordBatch], ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        query_ids = batch["vec_id"].to_numpy()
        queries = _unit_vectors(batch["embedding"], vectors.shape[1])
        is_not_self = query_ids[:, None] != ids
        similarities = np.where(is_not_self, queries @ vectors.T, -np.inf)
        threshold = np.partition(similarities, -k)[:, [-k]] - _ROUNDING_TOLERANCE
        query_idx, row_idx = np.nonzero((similarities >= threshold) & is_not_self)
        # Matrix multiplication rounding depends on position. Recompute each pair's score so that
        # identical vectors get identical scores.
        scores = (queries[query_idx] * vectors[row_idx]).sum(1)
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[ranks_in_runs(query_idx[order]) < k]
        yield [query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k]]
