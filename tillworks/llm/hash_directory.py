"""The directory of an extendible hash index, which maps 64-bit keys to buckets of bounded load."""

from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    posexplode,
    shiftrightunsigned,
)

# Caps the directory at about a million slots, which limits the data collected and broadcast.
MAX_DEPTH = 20
# Measure loads this many bits deeper than uniform keys need, so skewed buckets can split further.
_SPARE_DEPTH = 3


@dataclass(frozen=True)
class HashDirectory:
    """A directory with one slot for each value of a key's leading ``depth`` bits.

    Each slot holds the local depth of its bucket. A bucket of local depth ``d`` covers the range of
    keys that share their first ``d`` bits, and its id is the index of its first slot.
    """

    local_depths: tuple[int, ...]

    @property
    def depth(self) -> int:
        """The global depth."""
        return len(self.local_depths).bit_length() - 1

    @classmethod
    def fit(cls, loads: DataFrame, total_load: int, capacity: int) -> Self:
        """Build a directory from ``key`` and ``load`` columns, collecting only per-slot totals."""
        max_depth = min(MAX_DEPTH, (total_load // capacity).bit_length() + _SPARE_DEPTH)
        load_by_slot = dict(
            loads.groupBy(_slot(max_depth)).agg(F.sum("load")).collect()
        )
        return cls.grow(
            [load_by_slot.get(slot, 0) for slot in range(2**max_depth)], capacity
        )

    @classmethod
    def grow(cls, loads: list[int], capacity: int) -> Self:
        """Split buckets until each is within ``capacity`` or reaches the granularity of ``loads``.

        The directory doubles whenever a bucket that must split has only one slot.
        """
        prefix_sums = [0, *accumulate(loads)]
        local_depths, depth = [0], 0
        while (width := len(loads) >> depth) > 1:
            must_split = [
                local == depth
                and prefix_sums[start + width] - prefix_sums[start] > capacity
                for local, start in zip(local_depths, range(0, len(loads), width))
            ]
            if not any(must_split):
                break
            new_depths = [
                local + split for local, split in zip(local_depths, must_split)
            ]
            local_depths, depth = [
                local for local in new_depths for _ in range(2)
            ], depth + 1
        return cls(tuple(local_depths))

    def buckets(self) -> list[int]:
        """Return the bucket id for each slot."""
        unused_bits = (self.depth - local for local in self.local_depths)
        return [slot >> bits << bits for slot, bits in enumerate(unused_bits)]

    def route(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``key`` in the directory."""
        pointers = posexplode(from_json(lit(str(self.buckets())), "array<int>"))
        slots = df.sparkSession.range(1, numPartitions=1).select(
            pointers.alias("slot", "bucket")
        )
        return df.join(broadcast(slots), _slot(self.depth) == col("slot")).drop("slot")


def _slot(depth: int) -> Column:
    """Return the leading ``depth`` bits of ``key``. Shifts twice, as a 64-bit shift is a no-op."""
    return shiftrightunsigned(shiftrightunsigned("key", 1), 63 - depth)
