"""Pack document pieces into training sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the algorithm (Friesen and Langston, 1991) only needs
a length histogram, whose size is bounded by the sequence capacity. Spark computes the histogram,
ranks the pieces within each length, and joins the ranks to the placement plan. The result is as
tight as packing the whole corpus in a single pass.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from milepost.llm.frames import as_struct
from milepost.sources.folders import materialize

_PLACEMENT_FIELDS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of piece lengths) and its repeat count.

    A sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
    replaced with the best-fitting pair of unpacked pieces until the fit stops improving.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        available, pattern, gap = unpacked.copy(), Counter(), capacity
        while len(candidates := np.flatnonzero(available[: gap + 1])):
            length = int(candidates[-1])
            pattern[length] = min(int(available[length]), gap // length)
            available[length] -= pattern[length]
            gap -= pattern[length] * length
        while gap and pattern.total() > 1:
            shortest = min(pattern)
            pair = _best_pair(available, gap + shortest)
            if sum(pair) <= shortest:
                break
            pattern = pattern - Counter([shortest]) + Counter(pair)
            np.add.at(available, [shortest, *pair], [1, -1, -1])
            gap -= sum(pair) - shortest
        n_repeats = min(
            int(unpacked[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            unpacked[length] -= n_repeats * count
        yield pattern, n_repeats


def _best_pair(available: np.ndarray, gap: int) -> tuple[int, ...]:
    """Return the lengths of the available pair that best fills ``gap``, or ``()`` if none fits."""
    lengths = np.flatnonzero(available[:gap])
    pieces = np.repeat(lengths, np.minimum(available[lengths], 2))
    pair_indices = np.searchsorted(pieces, gap - pieces, side="right") - 1
    totals = (pieces + pieces[pair_indices]) * (pair_indices > np.arange(len(pieces)))
    if not totals.any():
        return ()
    # Break ties in favour of the most balanced pair, saving short pieces for small gaps.
    best = np.flatnonzero(totals == totals.max())[-1]
    return int(pieces[best]), int(pieces[pair_indices[best]])


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table mapping rank ranges within each piece length to sequences and offsets.

    Each pattern exhausts at least one length or leaves fewer than half of its pieces, so the table
    size is bounded by the capacity regardless of corpus size.
    """
    placements = []
    n_placed = Counter()
    n_sequences = 0
    for pattern, n_repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = n_placed[length]
            n_placed[length] += n_repeats * count
            placements.append(
                (length, first_rank, n_placed[length], count, n_sequences, offset)
            )
            offset += count * length
        n_sequences += n_repeats
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_FIELDS)).T
    return pa.table(dict(zip(_PLACEMENT_FIELDS, columns, strict=True)))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each ``doc_id, piece, length`` row.

    Every row is placed exactly once, including duplicates and rows with null ids. Input columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Placement
    of equal-length pieces depends on input partitioning; the number of sequences does not. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    cols = pieces.drop("sequence_id", "offset").columns
    staged = materialize(
        pieces.select(
            as_struct(cols).alias("row"), "length", spark_partition_id().alias("lot")
        ),
        "pieces",
    )
    counts = staged.groupBy("length", "lot").agg(F.count("*").alias("n_pieces"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"the length of every piece must be from 1 to {capacity}")

    # Rank per input partition ("lot") to avoid skew: no task sorts every piece of a common length.
    running_total = F.sum("n_pieces").over(Window.partitionBy("length").orderBy("lot"))
    counts = counts.select(
        "length", "lot", (running_total - col("n_pieces")).alias("n_earlier")
    )
    window = Window.partitionBy("length", "lot").orderBy("row.doc_id", "row.piece")
    ranked = staged.withColumn("in_lot", row_number().over(window)).join(
        counts, ["length", "lot"]
    )

    placements = pieces.sparkSession.createDataFrame(
        _plan_placements(histogram, capacity)
    )
    rank = col("n_earlier") + col("in_lot") - 1
    relative_rank = rank - col("first_rank")
    per_sequence = col("per_sequence")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, per_sequence
    )
    offset = col("first_offset") + relative_rank % per_sequence * col("length")
    return (
        ranked.join(broadcast(placements), "length")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
