"""Connected components for graphs with high locality, where most edges connect nearby node ids."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from milepost.operators import chunk_labels
from milepost.sources.folders import materialize

CHUNK_EDGES = 1_000_000

# Pickle the executor-side code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(chunk_labels)


def assign_node_ids(
    df: DataFrame, neighbourhood: Sequence[str | Column], order: Sequence[str]
) -> DataFrame:
    """Materialize rows with a unique ``node`` id, increasing by ``order`` in each neighbourhood."""
    partitioned = df.repartition(*neighbourhood).sortWithinPartitions(
        *neighbourhood, *order
    )
    return materialize(
        partitioned.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def with_components(
    nodes: DataFrame, edges: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Add a ``component`` id shared by all nodes connected by a path of ``src, dst`` edges.

    Bounded chunks of neighbouring edges are each contracted to their roots. A node that appears in
    several chunks links their roots, and the resulting, much smaller graph is contracted again
    until no edges remain. No task has to hold a whole component in memory, and long paths need few
    iterations. The result has no lineage back to ``edges``.
    """
    label_fn = partial(chunk_labels.label_chunks, chunk_edges=chunk_edges)
    levels = []
    while True:
        chunks = (
            edges.select("src", "dst")
            .repartitionByRange("src")
            .sortWithinPartitions("src")
        )
        labels = materialize(
            chunks.mapInArrow(label_fn, "node bigint, root bigint"), "labels"
        )
        roots = labels.groupBy("node").agg(
            F.min("root").alias("component"), F.max("root").alias("last_root")
        )
        levels.append(roots.drop("last_root"))
        boundary_nodes = roots.filter(col("component") != col("last_root"))
        if boundary_nodes.isEmpty():
            break
        edges = (
            labels.join(boundary_nodes, "node")
            .filter(col("root") != col("component"))
            .select(col("root").alias("src"), col("component").alias("dst"))
            .distinct()
        )

    labelled = levels.pop()
    for level in [*reversed(levels), nodes.withColumn("component", col("node"))]:
        component_mapping = labelled.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        labelled = (
            level.join(component_mapping, "component", "left")
            .withColumn("component", coalesce("merged_into", "component"))
            .drop("merged_into")
        )
    return labelled
