"""Bloom filtering to isolate the candidate rows for a join or deduplication without a shuffle."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tillworks.plans.execution import materialized
from tillworks.plans.sizing import is_small

# The bit array is capped at 8 MiB. Keys beyond its capacity raise the false positive rate.
MAX_WORDS = 2**20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# Number of hash bits needed to address one bit in a 64-bit word.
_BIT_INDEX_WIDTH = 6
# Skip the Bloom filter if a hash table of the keys, including per-key overhead, fits this limit.
MAX_EXACT_BYTES = 2**20
_NON_KEY_BYTES = 64


def key_hashes(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``key_hash`` of each row, including rows with a null key."""
    return rows.select(xxhash64(key).alias("key_hash"))


def duplicate_hashes(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``key_hashes`` that occur more than once."""
    return (
        key_hashes(rows, key)
        .groupBy("key_hash")
        .count()
        .filter("count > 1")
        .drop("count")
    )


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of ``key_hashes``, which should come from a materialized or cached DataFrame.

    The hashes are counted unless their count is passed as ``size``.
    """

    hashes: DataFrame
    size: int | None = None
    stored_words: DataFrame | None = None

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches on ``key``.

        Rows with the same key go to the same output, and each output rescans ``rows``. A small
        input is not worth building the filter for, so unless the filter is already materialized,
        all its rows are returned as possible matches.
        """
        if self.stored_words is None and is_small(rows):
            return rows, rows.limit(0)
        hashed_df = rows.withColumn("key_hash", xxhash64(key))
        joined_df = hashed_df.join(
            broadcast(self._words), self._word == col("sieve_word"), "left"
        )
        may_match = (
            col("sieve_bits").bitwiseAND(_key_bitmask()).eqNullSafe(_key_bitmask())
        )
        return joined_df.filter(may_match).select(rows.columns), joined_df.filter(
            ~may_match
        ).select(rows.columns)

    @contextmanager
    def built_once(self) -> Iterator["Sieve"]:
        """Yield the filter with its bit array materialized, so each plan need not rebuild it."""
        with materialized(self._words) as words_df:
            yield Sieve(self.hashes, self._size, words_df)

    @property
    def _words(self) -> DataFrame:
        if self.stored_words is not None:
            return self.stored_words
        hashes_by_word = self.hashes.groupBy(self._word.alias("sieve_word"))
        return hashes_by_word.agg(bit_or(_key_bitmask()).alias("sieve_bits"))

    @property
    def _word(self) -> Column:
        return (
            shiftrightunsigned("key_hash", _BITS_PER_KEY * _BIT_INDEX_WIDTH)
            % self._word_count
        )

    @property
    def _word_count(self) -> int:
        return min(self._size // _KEYS_PER_WORD + 1, MAX_WORDS)

    @cached_property
    def _size(self) -> int:
        return self.hashes.count() if self.size is None else self.size


def exclude_keys(
    rows: DataFrame, excluded_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Anti-join ``rows`` against ``excluded_df`` on ``key``.

    The result has two parts: rows that the join may have shuffled, and the rest. A small key set
    is excluded in one scan of ``rows``. A large one uses a ``Sieve``, which takes two scans.
    """
    key_count = None
    if not is_small(rows):
        key_length = octet_length(col(key).cast("string"))
        key_count, key_bytes = excluded_df.agg(count("*"), F.sum(key_length)).first()
        if key_count * _NON_KEY_BYTES + (key_bytes or 0) <= MAX_EXACT_BYTES:
            left, right = col(key), col("gone_key")
            # A string-keyed hash table would take a whole memory page, so equi-join on the hash.
            is_excluded = (xxhash64(left) == xxhash64(right)) & left.between(
                right, right
            )
            keys_df = excluded_df.select(
                left.cast(rows.schema[key].dataType).alias("gone_key")
            )
            return rows.limit(0), rows.join(
                broadcast(keys_df), is_excluded, "left_anti"
            )
    candidates_df, unmatched_df = Sieve(key_hashes(excluded_df, key), key_count).split(
        rows, key
    )
    return candidates_df.join(excluded_df.select(key), key, "left_anti"), unmatched_df


def _key_bitmask() -> Column:
    """Return the bitmask that a ``key_hash`` sets in its word."""
    bit_positions = (
        shiftrightunsigned("key_hash", index * _BIT_INDEX_WIDTH).bitwiseAND(
            2**_BIT_INDEX_WIDTH - 1
        )
        for index in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    masks = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
