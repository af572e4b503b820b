"""Crash-safe commits to a Parquet table using a write-ahead journal.

New rows are written once, to a staging directory with the table's layout. A journal entry then
records the pending commit. The remaining steps are renames, which the next writer completes if this
one fails. Replaced partitions move to ``_journal/<table>/superseded``; nothing is deleted.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from tillworks import storage
from tillworks.operators.joins import prefilter_by_keys
from tillworks.operators.sieve import Sieve, key_hashes, duplicate_hashes, exclude_keys
from tillworks.plans.execution import materialized, run_for_each
from tillworks.plans.sizing import is_small
from tillworks.sources.parquet_table import ParquetTable, Partition

_EMPTY_ENTRY = {"marks": {}, "change": None, "is_indexed": False}


class Summary(NamedTuple):
    """An aggregate ``table``, partitioned by the base table's leading partition columns.

    ``add`` merges new rows into existing totals, so appending to a partition does not require
    scanning it. ``cancel`` does the same for deletes by turning removed rows into negative totals
    for ``add``. Without ``cancel``, any partition with deleted rows is fully reaggregated.
    """

    table: ParquetTable
    add: Callable[[DataFrame, DataFrame], DataFrame]
    cancel: Callable[[DataFrame], DataFrame] | None = None


class KeySearch(NamedTuple):
    """Reusable key lookup state: a range predicate, a hash filter and index rows (``listed``)."""

    in_range: Column
    sieve: Sieve
    listed: DataFrame


@dataclass(frozen=True)
class Journal:
    """Commits to ``table``, keeping its ``summary`` and ``key``-to-partition index in sync."""

    table: ParquetTable
    summary: Summary | None = None
    key: str | None = None

    def recover(self) -> dict[str, int]:
        """Complete any interrupted commit and return the latest value of each progress marker.

        Call this before reading the table to compute the next change.
        """
        entry = self._read_note()
        if entry["change"]:
            self._finish(entry)
        return entry["marks"]

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[Partition] = (),
        marks: Mapping[str, int] | None = None,
        at_hand: bool = False,
    ) -> set[Partition]:
        """Clear the partitions in ``replacing``, append ``df`` and return the affected partitions.

        ``marks`` are progress markers, such as a source batch ID, committed with the rows. Set
        ``at_hand`` if ``df`` is materialized or cached, so an append need not reread staged files.
        """
        self._stage_rows(df)
        return self._publish(
            replacing, marks, added=df if at_hand and not replacing else None
        )

    def upsert(
        self,
        df: DataFrame,
        displaced: DataFrame,
        by: str,
        marks: Mapping[str, int] | None = None,
        bulk: DataFrame | None = None,
    ) -> set[Partition]:
        """Delete the ``displaced`` rows and insert ``df`` and ``bulk`` in a single commit.

        ``displaced`` identifies existing rows by the key column ``by`` and includes their partition
        columns. Other rows in those partitions are copied without a shuffle. ``bulk`` must be
        materialized, and only its fragmented partitions are shuffled. All inputs are read more than
        once. If the summary defines ``cancel``, ``displaced`` must contain each row exactly once,
        with its stored values.
        """
        rewrite_partitions = self.table.partitions_of(displaced)
        shuffled_df, colocated_df = exclude_keys(
            self.table.read_partitions(rewrite_partitions), displaced, by
        )
        fragmented_df = shuffled_df.unionByName(df)
        if bulk is not None:
            bulk_fragmented, bulk_colocated = self.table.split_scattered(bulk)
            fragmented_df = fragmented_df.unionByName(bulk_fragmented)
            colocated_df = colocated_df.unionByName(bulk_colocated)
            df = df.unionByName(bulk)
        self._stage_rows(fragmented_df, colocated_df)
        return self._publish(rewrite_partitions, marks, added=df, removed=displaced)

    @contextmanager
    def split_contested(
        self, df: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame, KeySearch | None]]:
        """Yield ``(possible key conflicts, conflict-free rows, search)`` for a ``with`` block.

        A key conflicts if it is duplicated in ``df`` or already in the table. Only key hashes are
        shuffled. ``df`` should be materialized or cached. If the key index was searched, ``search``
        can be passed to ``rows_with_keys`` for reuse; otherwise it is None.
        """
        if is_small(df):
            yield df, df.limit(0), None
            return
        keys = df.select(self.key)
        table_exists = self.table.exists()
        with ExitStack() as stack:
            if table_exists:
                in_range = self._in_range_of(keys)
                keys_in_range = self._listed_keys().filter(in_range)
                index_df = prefilter_by_keys(keys_in_range, keys, self.key)
                if index_df is not keys_in_range:
                    # Materialize the few matches to avoid a second full scan of the key index.
                    index_df = stack.enter_context(materialized(index_df))
                keys = keys.union(index_df.select(self.key))
            conflict_hashes = stack.enter_context(
                materialized(duplicate_hashes(keys, self.key))
            )
            hash_filter = stack.enter_context(Sieve(conflict_hashes).built_once())
            search = (
                KeySearch(in_range, hash_filter, index_df) if table_exists else None
            )
            yield *hash_filter.split(df, self.key), search

    def rows_with_keys(
        self, lookup_df: DataFrame, search: KeySearch | None = None
    ) -> DataFrame:
        """Return existing rows whose key is in ``lookup_df``, a materialized or cached DataFrame.

        The key index is filtered by key range and used to prune partitions. Passing the ``search``
        that produced ``lookup_df`` avoids rereading its keys, but the result may then include false
        positives, which the caller's own join must drop.
        """
        keys = lookup_df.select(
            col(self.key).cast(self.table.schema[self.key].dataType)
        )
        in_range, hash_filter, index_df = search or KeySearch(
            self._in_range_of(keys),
            Sieve(key_hashes(keys, self.key)),
            self._listed_keys(),
        )

        def prefilter(df: DataFrame) -> DataFrame:
            return hash_filter.split(df.filter(in_range), self.key)[0]

        hash_matches = xxhash64(self.key) == col("key_hash")
        matched_keys = prefilter(index_df).join(
            hash_filter.hashes, hash_matches, "left_semi"
        )
        candidates = prefilter(
            self.table.read_partitions(self.table.partitions_of(matched_keys))
        )
        return candidates if search else candidates.join(keys, self.key, "left_semi")

    def reindex(
        self, marks: Mapping[str, int] | None = None, df: DataFrame | None = None
    ) -> None:
        """Rebuild the key index and set ``marks`` after a full table write.

        Pass the table's contents as ``df``, if available, to avoid listing all its directories.
        """
        self._tables()["keys"].overwrite(
            self.table.read_or_empty() if df is None else df
        )
        entry = self._read_note()
        self._write_note(
            entry | {"is_indexed": True, "marks": entry["marks"] | dict(marks or {})}
        )

    def discard(self) -> None:
        """Reset the journal, including any interrupted commit, before a table rebuild."""
        if storage.exists(self.table.spark, self._path("note.json")):
            self._write_note(_EMPTY_ENTRY)

    def _listed_keys(self) -> DataFrame:
        if not self._read_note()["is_indexed"]:
            self.reindex()
        return self._tables()["keys"].read_or_empty()

    def _in_range_of(self, keys: DataFrame) -> Column:
        min_key, max_key = map(lit, keys.agg(F.min(self.key), F.max(self.key)).first())
        return col(self.key).between(min_key, max_key)

    def _stage_rows(self, df: DataFrame, *colocated_dfs: DataFrame) -> None:
        if self._read_note()["change"]:
            raise RuntimeError(
                f"Recover the interrupted change to {self.table.path} first"
            )
        self._staged("rows").overwrite(df, *colocated_dfs)

    def _publish(
        self,
        replacing: Collection[Partition],
        marks: Mapping[str, int] | None,
        added: DataFrame | None = None,
        removed: DataFrame | None = None,
    ) -> set[Partition]:
        """Commit the staged rows. Callers may pass the ``added`` and ``removed`` rows if known."""
        entry = self._read_note()
        staged_partitions = self._staged("rows").stored_partitions()
        replaced = {"rows": self.table.stored_among(replacing), "keys": set()}
        if self.summary:
            depth = len(self.summary.table.partition_by)
            affected = {
                partition[:depth] for partition in staged_partitions | replaced["rows"]
            }
            replaced["totals"] = self.summary.table.stored_among(affected)
        self._stage_followers(replaced, added, removed)

        change = {name: sorted(replaced[name]) for name in self._tables()}
        entry = {
            "marks": entry["marks"] | dict(marks or {}),
            "change": {"name": uuid.uuid4().hex, "replaced": change},
            "is_indexed": entry["is_indexed"] or not self.table.exists(),
        }
        self._write_note(entry)
        self._finish(entry)
        return staged_partitions | set(replacing)

    def _stage_followers(
        self,
        replaced: Mapping[str, set[Partition]],
        added: DataFrame | None,
        removed: DataFrame | None,
    ) -> None:
        """Stage summary and key index updates. A replaced key gets an additional index entry."""
        if not self.summary and not self.key:
            return
        read_staged = cache(self._staged("rows").read)
        updates = {}
        if self.summary:
            totals_df = self.summary.table.read_partitions(replaced["totals"])
            if added is not None and self._can_cancel(replaced):
                if removed is not None:
                    retractions = self.summary.cancel(removed)
                    totals_df = totals_df.unionByName(
                        retractions, allowMissingColumns=True
                    )
                updates["totals"] = self.summary.add(totals_df, added)
            else:
                totals_df = totals_df.filter(~self.table.is_in(replaced["rows"]))
                updates["totals"] = self.summary.add(totals_df, read_staged())
        if self.key and added is not None:
            updates["keys"] = added
        elif self.key:
            existing_df = self.table.read_partitions(replaced["rows"])
            updates["keys"] = read_staged().join(
                existing_df, [self.key, *self.table.partition_by], "anti"
            )
        spark = self.table.spark
        run_for_each(
            spark, updates, lambda name: self._staged(name).overwrite(updates[name])
        )

    def _can_cancel(self, replaced: Mapping[str, set[Partition]]) -> bool:
        """Return whether the summary defines ``cancel`` and covers every replaced partition."""
        depth = len(self.summary.table.partition_by)
        affected = {partition[:depth] for partition in replaced["rows"]}
        return self.summary.cancel is not None and affected <= replaced["totals"]

    def _finish(self, entry: dict[str, Any]) -> None:
        for name, partitions in entry["change"]["replaced"].items():
            archive_dir = self._path("superseded", entry["change"]["name"], name)
            self._tables()[name].set_aside(list(map(tuple, partitions)), archive_dir)
            self._tables()[name].take_files(self._staged(name))
        self._write_note(entry | {"change": None})

    def _tables(self) -> dict[str, ParquetTable]:
        tables = {"rows": self.table}
        if self.summary:
            tables["totals"] = self.summary.table
        if self.key:
            fields = [
                self.table.schema[name] for name in (self.key, *self.table.partition_by)
            ]
            path, sort_by = self._path("keys"), (self.key,)
            tables["keys"] = ParquetTable(
                self.table.spark, path, StructType(fields), sort_by=sort_by
            )
        return tables

    def _staged(self, name: str) -> ParquetTable:
        return replace(self._tables()[name], path=self._path("staged", name))

    def _read_note(self) -> dict[str, Any]:
        return _EMPTY_ENTRY | (
            storage.read_json(self.table.spark, self._path("note.json")) or {}
        )

    def _write_note(self, entry: dict[str, Any]) -> None:
        storage.write_record(self.table.spark, self._path("note.json"), entry)

    def _path(self, *parts: str) -> str:
        parent, _, table_name = self.table.path.rpartition("/")
        return storage.join(parent, "_journal", table_name, *parts)
