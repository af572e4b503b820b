"""Warehouse storage as Parquet tables under one root directory.

Releases alternate between two directories (blue-green). A full refresh writes to the inactive one
and then points ``current_release.json`` at it, so readers switch to all the new tables atomically.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks import storage
from tillworks.plans.execution import run_for_each, run_concurrently
from tillworks.schemas import LONG, TRANSACTION_TEXT
from tillworks.sources.journal import Journal, Summary
from tillworks.sources.parquet_table import ParquetTable
from tillworks.warehouse.model import (
    DAILY_FACT_TABLE,
    FACT_TABLE,
    MONTH_KEY,
    SCHEMAS,
    Star,
    add_to_daily_facts,
    aggregate_daily_facts,
    with_month_key,
)

STAGING_TABLE = "stg_transactions"
TABLE_SCHEMAS = {STAGING_TABLE: TRANSACTION_TEXT} | SCHEMAS

# The metadata entry in the fact table's journal that holds the maximum transaction key.
HIGHEST_KEY = "highest_key"

_RELEASES = ("release_a", "release_b")


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of ``key``, or 0 if the table is empty."""
    return df.agg(F.max(key)).first()[0] or 0


@dataclass(frozen=True)
class Warehouse:
    """The staging table and star schema of a ``release``, defaulting to the published one."""

    spark: SparkSession
    root: str
    release: str | None = None

    def table(self, name: str) -> ParquetTable:
        """Return one of the tables in ``TABLE_SCHEMAS``.

        Facts are partitioned by day. Daily aggregates are partitioned by month and sorted by date.
        """
        path = storage.join(self.root, self.release or self._published_release(), name)
        if name not in (FACT_TABLE, DAILY_FACT_TABLE):
            return ParquetTable(self.spark, path, TABLE_SCHEMAS[name])
        schema = StructType(list(TABLE_SCHEMAS[name])).add(MONTH_KEY, LONG)
        if name == FACT_TABLE:
            return ParquetTable(self.spark, path, schema, (MONTH_KEY, "date_key"))
        return ParquetTable(self.spark, path, schema, (MONTH_KEY,), ("date_key",))

    def journal(self, name: str) -> Journal:
        """Return the journal for updating a table in place.

        Changes to the transaction facts are propagated to the region-day fact table.
        """
        if name != FACT_TABLE:
            return Journal(self.table(name))

        def update_daily_facts(
            daily_facts: DataFrame, new_facts: DataFrame
        ) -> DataFrame:
            return with_month_key(add_to_daily_facts(daily_facts, new_facts))

        return Journal(
            self.table(FACT_TABLE),
            Summary(self.table(DAILY_FACT_TABLE), update_daily_facts),
            "transaction_id",
        )

    def read(self, name: str) -> DataFrame:
        """Read a table without its month partition column."""
        return self.table(name).read().drop(MONTH_KEY)

    def star(self) -> Star:
        """Read the current dimension and transaction fact tables from a single release."""
        pinned = Warehouse(
            self.spark, self.root, self.release or self._published_release()
        )
        return Star(*(pinned.table(name).read() for name in Star._fields))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the named tables."""

        def overwrite(name: str) -> None:
            journal, df = self.journal(name), tables[name]
            journal.discard()
            journal.table.overwrite(
                with_month_key(df) if journal.table.partition_by else df
            )

        run_for_each(self.spark, tables, overwrite)

    def create_missing(self) -> None:
        """Create any missing star schema tables, consistent with the existing ones."""
        tables = {name: self.table(name).read_or_empty() for name in Star._fields}
        tables[DAILY_FACT_TABLE] = aggregate_daily_facts(tables[FACT_TABLE])
        self.replace(
            {name: df for name, df in tables.items() if not self.table(name).exists()}
        )

    def adopt(self, star: Star) -> None:
        """Import a copy of an externally built star schema, preserving its surrogate keys."""
        tables = star._asdict()
        facts = tables.pop(FACT_TABLE)

        def copy_facts() -> None:
            journal = self.journal(FACT_TABLE)
            journal.discard()
            journal.table.overwrite(
                *journal.table.split_scattered(with_month_key(facts))
            )

        tables[DAILY_FACT_TABLE] = aggregate_daily_facts(facts)
        run_concurrently(self.spark, copy_facts, lambda: self.replace(tables))
        self.index_facts(facts)

    def index_facts(self, facts: DataFrame) -> None:
        """Record the partitions and maximum key of the newly written ``facts`` for later merges."""
        metadata = {HIGHEST_KEY: get_max_key(facts, "transaction_key")}
        self.journal(FACT_TABLE).reindex(metadata, with_month_key(facts))

    def draft(self) -> "Warehouse":
        """Return the inactive release, in which to build the next one."""
        (inactive_release,) = set(_RELEASES) - {self._published_release()}
        return Warehouse(self.spark, self.root, inactive_release)

    def publish(self, draft: "Warehouse") -> None:
        """Publish a completed ``draft`` as the current release."""
        storage.write_record(
            self.spark, self._release_record, {"release": draft.release}
        )

    def register_views(self) -> None:
        """Register a temporary view over the current contents of each existing table."""
        for name in TABLE_SCHEMAS:
            table = self.table(name)
            if table.exists():
                table.read().drop(MONTH_KEY).createOrReplaceTempView(name)

    @property
    def _release_record(self) -> str:
        return storage.join(self.root, "current_release.json")

    def _published_release(self) -> str:
        record = storage.read_json(self.spark, self._release_record)
        return record["release"] if record else _RELEASES[0]
