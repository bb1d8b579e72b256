"""Executor-side step of the connected-components operator."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def label_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges and, for each, the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while not np.array_equal(left, right):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def label_chunks(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    """Convert edges to ``node, root`` pairs, buffering about ``chunk_edges`` edges at a time."""

    def label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(chunk)
        nodes, roots = label_connected_components(
            edges["src"].to_numpy(), edges["dst"].to_numpy()
        )
        return pa.record_batch({"node": nodes, "root": roots})

    chunk, n_buffered = [], 0
    for batch in batches:
        chunk.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= chunk_edges:
            yield label_chunk(chunk)
            chunk, n_buffered = [], 0
    if n_buffered:
        yield label_chunk(chunk)
