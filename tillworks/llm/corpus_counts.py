"""Corpus-wide counts for each word block's keys, computed as a group-by and join on packed arrays.

Each block pre-aggregates its keys and sends them, sorted, to range-partitioned shards. A shard sums
these requests (``questions``) and sends responses (``answers``) with only the totals, in request
order. A key is thus shuffled once per block, however frequent, at about ten bytes per round trip.

When there are too many shards for every block to reach directly, requests take multiple hops. An
intermediate shard aggregates requests from a bounded number of senders, forwards them as a block
would, and relays the totals back. This keeps group sizes independent of corpus size and avoids
arrays with only a few keys.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillworks.llm import batches, ragged
from tillworks.llm.word_blocks import WordBlock
from tillworks.operators.frames import union_all
from tillworks.plans.execution import materialize, short_lived_shuffles

# Upper bound on the average number of keys sent to a shard. Each takes about 60 bytes to process.
KEYS_PER_SHARD = 2**20
# Maximum number of shards per sender. Two hops then reach enough shards for 17 trillion words.
MAX_FAN_OUT = 2**12

_OVERFLOW_MARKER = 255
_REQUEST_SCHEMA = "block long, shard long, small binary, large binary, keys binary"
_RESPONSE_SCHEMA = (
    "block long, shard long, small binary, large binary, n_keys long, n_counted long"
)

# Returns a block's distinct 64-bit keys in ascending order, and the partial count for each.
KeyCounter = Callable[[WordBlock], tuple[np.ndarray, np.ndarray]]


def count_keys(blocks: DataFrame, key_counter: KeyCounter) -> DataFrame:
    """Materialize the corpus-wide totals of each block's keys for ``map_with_totals``.

    The ``n_keys`` column sums to the number of keys with a positive total, and ``n_counted`` sums
    to the grand total over all keys.
    """
    spark = blocks.sparkSession
    min_shards = (blocks.agg(F.sum("n_items")).first()[0] or 0) // KEYS_PER_SHARD
    router = _ShardRouter.to(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_shards)
    )

    def build_requests(
        block_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in WordBlock.read_all(block_batches):
            yield from router.questions(
                block.number, *key_counter(block), hop=1
            ).to_batches()

    with short_lived_shuffles(spark):
        return _resolve_requests(
            blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), router, hop=1
        )


def map_with_totals(
    blocks: DataFrame,
    counted: Sequence[DataFrame],
    func: Callable[[WordBlock, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its totals, given as one array per ``count_keys`` result."""
    n_sources = len(counted)

    def process_block(block_table: pa.Table, answers: pa.Table) -> pa.Table:
        (block,) = WordBlock.read_all(block_table.to_batches())
        answers = answers.sort_by([("source", "ascending"), ("shard", "ascending")])
        totals, offsets = _unpack_counts(answers)
        source_starts = np.searchsorted(
            answers["source"].to_numpy(), range(1, n_sources)
        )
        return func(block, np.split(totals, offsets[source_starts]))

    responses_df = union_all(
        totals.select("block", lit(source).alias("source"), "shard", "small", "large")
        for source, totals in enumerate(counted)
    )
    by_block = blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
    return by_block.applyInArrow(process_block, schema)


@dataclass(frozen=True)
class _ShardRouter:
    """Routes keys to shards. Each hop derives one more digit of the shard id from the key."""

    fan_out: int
    hops: int

    @classmethod
    def to(cls, n_shards: int) -> Self:
        hops = max(math.ceil(math.log(n_shards, MAX_FAN_OUT)), 1)
        return cls(math.ceil(n_shards ** (1 / hops)), hops)

    def questions(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray, hop: int
    ) -> pa.Table:
        n_ranges = self.fan_out**hop
        shards_per_range = self.fan_out ** (self.hops - hop)
        range_ids = (
            (keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
        ).view(np.int64)
        offsets = ragged.run_offsets(range_ids)
        # Shard ids are dense, but block ids have regular gaps, so hash them to avoid skew.
        salt = (
            sender_id
            if hop > 1
            else ragged.mix64(np.array([sender_id], np.uint64)).item()
        )
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, sender_id),
                "shard": range_ids[offsets[:-1]] * shards_per_range
                + salt % shards_per_range,
                **_pack_counts(counts, offsets),
                "keys": batches.pack(keys, offsets),
            }
        )


def _resolve_requests(
    questions: DataFrame, router: _ShardRouter, hop: int
) -> DataFrame:
    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, sums, _ = _sum_by_key(requests)
        return router.questions(requests["shard"][0].as_py(), keys, sums, hop + 1)

    if hop == router.hops:
        return materialize(
            questions.groupBy("shard").applyInArrow(
                _compute_local_responses, _RESPONSE_SCHEMA
            )
        )
    by_shard = materialize(questions).groupBy("shard")
    responses = _resolve_requests(
        by_shard.applyInArrow(forward_requests, _REQUEST_SCHEMA), router, hop + 1
    ).groupBy("block")
    return materialize(
        by_shard.cogroup(responses).applyInArrow(_forward_responses, _RESPONSE_SCHEMA)
    )


def _sum_by_key(questions: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each requested key's index into them."""
    keys, inverse = np.unique(
        batches.unpack(questions["keys"], np.uint64)[0], return_inverse=True
    )
    return (
        keys,
        np.bincount(inverse, _unpack_counts(questions)[0]).astype(np.int64),
        inverse,
    )


def _compute_local_responses(questions: pa.Table) -> pa.Table:
    _, totals, inverse = _sum_by_key(questions)
    return _build_responses(
        questions, totals[inverse], np.count_nonzero(totals), totals.sum()
    )


def _forward_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    totals, _ = _unpack_counts(answers.sort_by("shard"))
    summary = (answers[name].to_numpy().sum() for name in ("n_keys", "n_counted"))
    return _build_responses(questions, totals[_sum_by_key(questions)[2]], *summary)


def _build_responses(
    questions: pa.Table, totals: np.ndarray, n_keys: int, n_counted: int
) -> pa.Table:
    is_first = np.arange(len(questions)) == 0
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            **_pack_counts(totals, batches.unpack(questions["small"])[1]),
            "n_keys": is_first * n_keys,
            "n_counted": is_first * n_counted,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack each count into one byte, plus eight more for the few counts that overflow."""
    overflows = np.flatnonzero(counts >= _OVERFLOW_MARKER)
    return {
        "small": batches.pack(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": batches.pack(
            counts[overflows].astype(np.int64), np.searchsorted(overflows, offsets)
        ),
    }


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    small_counts, offsets = batches.unpack(rows["small"])
    counts = small_counts.astype(np.int64)
    counts[small_counts == _OVERFLOW_MARKER] = batches.unpack(rows["large"], np.int64)[
        0
    ]
    return counts, offsets
