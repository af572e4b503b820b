"""A directory of Parquet files with an explicit schema and partition layout."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StringType, StructType

from tillworks import storage
from tillworks.operators.frames import small_frame
from tillworks.operators.validation import require_columns
from tillworks.plans.sizing import (
    input_bytes,
    is_small,
    repartition_to_cores,
    target_partition_bytes,
)

# Partition column values, in order. Each is an integer or a plain string that needs no escaping.
Partition = tuple[int | str, ...]

# Upper bounds for small and medium writes, as multiples of the target partition size.
_SMALL_WRITE_THRESHOLD = 1 / 128
_MEDIUM_WRITE_THRESHOLD = 4
_MAX_RANGES = 32
# A partition needs no shuffle if it produces at most _FEW_FILES files, plus one for every
# _MIN_ROWS_PER_FILE rows.
_FEW_FILES = 4
_MIN_ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class ParquetTable:
    """Reads and writes one table. An unpartitioned table has the single partition ``()``.

    ``gather`` shuffles rows by partition before a write. Tables with few partitions can disable it,
    at the cost of one file per task and partition. ``rows_per_file`` caps the number of rows in
    each output file; 0 means no limit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    gather: bool = True
    rows_per_file: int = 0

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, raising an error if the table does not exist."""
        return self._scan([self.path])

    def read_below(self, *prefix: int | str) -> DataFrame:
        """Read the rows, if any, whose partition values start with ``prefix``."""
        return self._scan_existing([prefix])

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self.read_below()

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions, listing only their parent directories."""
        parents = {partition[:-1] for partition in partitions}
        return self._scan_existing(parents).filter(self.is_in(partitions))

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of ``rows``, one small tuple per directory."""
        if not self.partition_by:
            return set() if rows.isEmpty() else {()}
        return set(map(tuple, rows.select(*self.partition_by).distinct().collect()))

    def stored_partitions(self) -> set[Partition]:
        """Return all partitions that exist in storage."""
        paths = storage.glob(self.spark, self._folder(("*",) * len(self.partition_by)))
        return set(map(self._partition_at, paths))

    def stored_among(self, partitions: Collection[Partition]) -> set[Partition]:
        """Return the subset of ``partitions`` that exist in storage."""
        return {
            part
            for part in partitions
            if storage.exists(self.spark, self._folder(part))
        }

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching rows in any of ``partitions``."""
        if not partitions or not self.partition_by:
            return lit(bool(partitions))
        names = ", ".join(
            repr("/".join(map(str, partition))) for partition in sorted(partitions)
        )
        return expr(f"concat_ws('/', {', '.join(self.partition_by)}) IN ({names})")

    def split_scattered(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a materialized DataFrame into ``(fragmented, colocated)`` rows.

        A table partition is fragmented if its rows span too many tasks. Small inputs are treated as
        entirely fragmented.
        """
        if is_small(rows):
            return rows, rows.limit(0)
        file_stats = rows.groupBy(*self.partition_by, spark_partition_id()).count()
        has_few_files = count("*") <= _FEW_FILES + F.sum("count") / _MIN_ROWS_PER_FILE
        flagged_df = file_stats.groupBy(*self.partition_by).agg(
            has_few_files.alias("are_few")
        )
        is_colocated = self.is_in(
            self.partitions_of(flagged_df.filter("are_few").dropna())
        )
        return rows.filter(~is_colocated), rows.filter(is_colocated)

    def overwrite(self, rows: DataFrame, *colocated_dfs: DataFrame) -> None:
        """Overwrite the whole table. Any ``colocated_dfs`` are included without a shuffle."""
        writer = self._writer(rows, "overwrite", *colocated_dfs)
        writer.option("partitionOverwriteMode", "static").save(self.path)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._writer(rows, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def set_aside(self, partitions: Collection[Partition], archive_dir: str) -> None:
        """Move existing partitions to ``archive_dir``, skipping any already archived."""
        archive = replace(self, path=archive_dir)
        pending = set(partitions) - archive.stored_among(partitions)
        storage.move_all(
            self.spark, {self._folder(part): archive._folder(part) for part in pending}
        )

    def take_files(self, staged: "ParquetTable") -> None:
        """Move the remaining files from ``staged``, which must share this layout, into this table.

        New partitions are moved as whole directories.
        """
        partitions = staged.stored_partitions()
        existing = self.stored_among(partitions)
        targets = {
            staged._folder(part): self._folder(part) for part in partitions - existing
        }
        for partition in existing:
            for file in storage.glob(
                self.spark, f"{staged._folder(partition)}/*.parquet"
            ):
                targets[file] = storage.join(
                    self._folder(partition), file.rpartition("/")[2]
                )
        storage.move_all(self.spark, targets)

    def _partition_at(self, path: str) -> Partition:
        values = dict(
            segment.split("=", 1) for segment in path.split("/") if "=" in segment
        )
        return tuple(
            (
                values[name]
                if self.schema[name].dataType == StringType()
                else int(values[name])
            )
            for name in self.partition_by
        )

    def _folder(self, partition: Partition) -> str:
        segments = (
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        )
        return storage.join(self.path, *segments)

    def _scan_existing(self, partitions: Collection[Partition]) -> DataFrame:
        return self._scan(
            list(map(self._folder, sorted(self.stored_among(partitions))))
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return small_frame(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).to(self.schema)

    def _writer(
        self, rows: DataFrame, mode: str, *colocated_dfs: DataFrame
    ) -> DataFrameWriter:
        rows = require_columns(rows, self.schema.names).to(self.schema)
        if self.partition_by and self.gather:
            rows = gather_partitions(rows, self.partition_by)
        for df in colocated_dfs:
            rows = rows.unionByName(
                require_columns(df, self.schema.names).to(self.schema)
            )
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = rows.write.format("parquet").mode(mode).option("compression", "snappy")
        if self.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        return writer.partitionBy(*self.partition_by)


def gather_partitions(rows: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Repartition to minimize output files while splitting large partitions across tasks.

    The rebalance hint does this, but only splits partitions that exceed the target size, so medium
    writes use range partitioning instead. Small writes, whose cost is dominated by directory
    creation, are repartitioned by the partition columns.
    """
    spark = rows.sparkSession
    size_ratio = input_bytes(rows) / target_partition_bytes(spark)
    if size_ratio <= _SMALL_WRITE_THRESHOLD:
        return repartition_to_cores(rows, *partition_by)
    if size_ratio > _MEDIUM_WRITE_THRESHOLD:
        return rows.hint("rebalance", *partition_by)
    range_keys = (
        xxhash64(*partition_by),
        spark_partition_id(),
        xxhash64(*rows.columns),
    )
    return rows.repartitionByRange(
        min(spark.sparkContext.defaultParallelism, _MAX_RANGES), *range_keys
    )
