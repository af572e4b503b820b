"""Best-fit bin packing of pieces into sequences, in bulk-synchronous steps.

A gap is the free capacity of a sequence. Each step opens only as many sequences as the pending
pieces provably need, and then:

1. Range-sorts the pending pieces and all gaps together by descending size.
2. Sweeps the sorted rows. Each gap is pushed onto a stack, and each piece pops its successor: the
   smallest free gap that fits it. The stack height is a prefix sum, so each range partition
   computes the stack levels of its own rows, and pieces are matched to gaps by level.
3. Resolves conflicts by rank: when pieces share a successor, the first in sort order gets it and
   the next gets the gap below.
4. Shrinks each gap by its assigned pieces. Pieces that hit an empty stack remain pending.

A gap that fits several of the longest pending pieces is expanded into that many slots. The number
of steps, typically six, therefore depends on the spread of lengths rather than the piece count.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillworks.operators.frames import union_all
from tillworks.plans.execution import materialize

# Row kinds, encoded as the change in stack height: a gap pushes and a piece pops.
_GAP, _PIECE = 1, -1
_SWEEP_ORDER = ("size", "kind")
# Maximum number of piece lengths sampled for the lower bound on new sequences.
_MAX_PROBES = 2048


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any existing values.

    Each sequence is filled contiguously from offset 0, to a total ``length`` of at most
    ``capacity``. Duplicate rows are separate pieces, and other columns are passed through. Pieces
    of equal length are assigned in input order. Raises ``ValueError`` if a length is null or
    outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("given"),
            col("length").cast("long").alias("size"),
            monotonically_increasing_id().alias("id"),
        )
    )
    empty_ids = array().cast("array<long>").alias("taken")
    states = [indexed.select(lit(_PIECE).alias("kind"), "size", "id", empty_ids)]
    n_sequences = 0
    while (histogram := _SizeHistogram.of(states[-1], capacity)).pieces.any():
        n_new = histogram.sequences_needed()
        new_gaps = spark.range(n_sequences, n_sequences + n_new).select(
            lit(_GAP).alias("kind"), lit(capacity).alias("size"), "id"
        )
        sweep_rows = _sort_for_sweep(
            states[-1].drop("taken").unionByName(new_gaps),
            histogram.after_opening(n_new),
        )
        states.append(
            materialize(_match_pieces_to_gaps(_with_stack_levels(sweep_rows)))
        )
        n_sequences += n_new

    assignments = union_all(states).select(
        col("id").alias("sequence_id"), explode("taken").alias("id")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
    offset = F.sum("size").over(sequence_window) - col("size")
    return indexed.join(assignments, "id").select(
        "given.*", "sequence_id", offset.alias("offset")
    )


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of pending pieces and gaps by size. This is the only data collected to the driver."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> Self:
        counts = {kind: np.zeros(capacity + 1, np.int64) for kind in (_PIECE, _GAP)}
        valid_size = when(col("size").between(1, capacity), col("size")).otherwise(0)
        for kind, size, count in state.groupBy("kind", valid_size).count().collect():
            counts[kind][size] = count
        if counts[_PIECE][0]:
            raise ValueError(
                f"{counts[_PIECE][0]} pieces have no length from 1 to {capacity}"
            )
        return cls(counts[_PIECE], counts[_GAP])

    @property
    def lengths(self) -> list[int]:
        """The distinct lengths of pending pieces, in descending order."""
        return np.flatnonzero(self.pieces)[::-1].tolist()

    def sequences_needed(self) -> int:
        """Return a lower bound on new sequences, from capacity and slot deficits at each length."""
        sizes = np.arange(len(self.gaps))
        capacity = len(self.gaps) - 1
        capacity_deficit = np.cumsum(((self.pieces - self.gaps) * sizes)[::-1]).max()
        bounds = [0, -(-capacity_deficit // capacity)]
        for length in self.lengths[:: -(-len(self.lengths) // _MAX_PROBES)]:
            slot_deficit = self.pieces[length:].sum() - self.gaps @ (sizes // length)
            bounds.append(-(-slot_deficit // (capacity // length)))
        return int(max(bounds))

    def after_opening(self, n_sequences: int) -> Self:
        return type(self)(
            self.pieces, np.append(self.gaps[:-1], self.gaps[-1] + n_sequences)
        )

    def turns_per_gap(self) -> int:
        """Return the slot limit per gap. A higher limit would only add unneeded slots."""
        slots = np.arange(len(self.gaps)) // self.lengths[0]
        limit = 1
        while (
            limit < slots[-1]
            and self.gaps @ np.minimum(slots, limit) < self.pieces.sum()
        ):
            limit *= 2
        return limit


def _sort_for_sweep(state: DataFrame, histogram: _SizeHistogram) -> DataFrame:
    """Materialize pieces and gaps in sweep order, with their partition (``range``) and ``rank``.

    Each additional slot of a gap is sized to the capacity guaranteed to remain. Gaps too small for
    any pending piece are dropped permanently.
    """
    longest = histogram.lengths[0]
    shortest = histogram.lengths[-1]
    n_slots = expr(
        f"least(greatest(size div {longest}, 1), {histogram.turns_per_gap()})"
    )
    slot_sizes = sequence("size", col("size") - (n_slots - 1) * longest, lit(-longest))
    ordered = (
        state.filter(col("size") >= shortest)
        .select(
            "kind", "id", col("size").alias("whole"), explode(slot_sizes).alias("size")
        )
        .orderBy(*map(desc, _SWEEP_ORDER), "id")
    )
    position_columns = {
        "range": spark_partition_id(),
        "rank": monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(position_columns))


def _with_stack_levels(sweep_rows: DataFrame) -> DataFrame:
    """Add the 1-based stack ``level`` that each gap is pushed to or each piece pops from.

    Rows are aggregated into runs of equal size and kind within each partition. There are at most
    two runs per size plus one per partition, so their prefix sums are computed in a single
    partition and broadcast.
    """
    run_keys = ["range", *_SWEEP_ORDER]
    cumulative_window = Window.orderBy("first_rank")
    height = F.sum("change").over(cumulative_window) - col("change")
    # Correct for underflow: the sum drops below 0 by the number of pieces that hit an empty stack.
    stack_depth = col("height") - F.min("height").over(cumulative_window)
    runs = (
        sweep_rows.groupBy(run_keys)
        .agg(F.min("rank").alias("first_rank"), F.sum("kind").alias("change"))
        .withColumn("height", height)
        .select(*run_keys, "first_rank", stack_depth.alias("stacked"))
    )
    level = expr("stacked + kind * (rank - first_rank) + greatest(kind, 0) AS level")
    return sweep_rows.join(broadcast(runs), run_keys).select(
        *_SWEEP_ORDER, "id", "whole", level
    )


def _match_pieces_to_gaps(sweep_rows: DataFrame) -> DataFrame:
    """Return the next state: gaps with their assigned pieces (``taken``), and pending pieces."""
    is_piece = col("kind") == _PIECE
    level_window = Window.partitionBy("level").orderBy(*map(desc, _SWEEP_ORDER))
    sequence_id = when(is_piece, lag("id").over(level_window)).otherwise(col("id"))
    free_space = F.max("whole") - F.sum(when(is_piece, col("size")).otherwise(0))
    gaps = (
        sweep_rows.filter("level > 0")
        .withColumn("sequence", sequence_id)
        .groupBy("sequence")
        .agg(
            free_space.alias("size"),
            collect_list(when(is_piece, col("id"))).alias("taken"),
        )
        .select(lit(_GAP).alias("kind"), "size", col("sequence").alias("id"), "taken")
    )
    pending_pieces = sweep_rows.filter("level <= 0").select("kind", "size", "id")
    return gaps.unionByName(pending_pieces, allowMissingColumns=True)
