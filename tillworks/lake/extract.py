"""Incrementally extract transactions from an operational system into the raw zone.

The source can be any Spark DataFrame, such as a database table read over JDBC, or an application's
paginated API.
"""

import uuid
from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, current_date, lit

from tillworks import storage
from tillworks.functions.dates import utc_iso_time
from tillworks.lake.raw import RawZone
from tillworks.lake.zones import Lake
from tillworks.operators.constraints import ConstraintError
from tillworks.operators.frames import union_all
from tillworks.operators.validation import require_columns
from tillworks.plans.execution import materialize, store
from tillworks.schemas import INSTANT, LONG, TEXT_FIELDS, TRANSACTION_COLUMNS, schema
from tillworks.sources.paged_api import PagedApi


@dataclass(frozen=True)
class IncrementalExtractor:
    """Cursor-based extractor for the source system identified by ``name``.

    ``cursor`` is a non-null, non-decreasing source column, such as a sequence number or insertion
    date; its values need not be unique. Cursor bounds are pushed down to the source as filters. To
    parallelize a source that Spark would read in one task, such as a database, the new range of a
    numeric or temporal cursor is split into ``connections`` range predicates.
    """

    lake: Lake
    name: str
    cursor: str
    connections: int = 1

    def bookmark(self) -> dict[str, Any]:
        """Return the last non-empty ``pull`` ID and its high-water mark ``reached``, as a string."""
        record = storage.read_json(self.lake.spark, self._path("bookmark.json"))
        return record or {"pull": None, "reached": None}

    def pull(self, source_df: DataFrame, until: int | str | date | None = None) -> None:
        """Land new rows from ``source_df``, up to and including the cursor value ``until``.

        New rows may share the bookmarked cursor value, so that value is re-read and previously
        landed rows are subtracted with ``exceptAll``. Rows are partitioned by ``ingestion_date``,
        which defaults to today. A null cursor raises ``ConstraintError``.

        Files are staged, the bookmark is advanced, and then the files are moved into the raw zone.
        The next pull therefore retries or completes an interrupted one without landing a row twice.
        """
        require_columns(source_df, (*TRANSACTION_COLUMNS, self.cursor))
        bookmark = self.bookmark()
        if bookmark["pull"] is not None:
            self._publish(bookmark["pull"])
        extracted_df, high_water_mark = self._read(
            source_df, bookmark["reached"], until
        )
        if high_water_mark is None:
            return
        landed_df = extracted_df.limit(0)
        if bookmark["pull"] is not None:
            landed_df = self.lake.spark.read.parquet(
                self._path(f"last-rows-{bookmark['pull']}")
            )
        is_at_bookmark = col("position").eqNullSafe(bookmark["reached"])
        new_df = extracted_df.filter(~is_at_bookmark).union(
            extracted_df.filter(is_at_bookmark).exceptAll(landed_df)
        )
        if new_df.isEmpty():
            return

        pull_id = uuid.uuid4().hex
        boundary_df = new_df.union(landed_df).filter(col("position") == high_water_mark)
        store(boundary_df, self._path(f"last-rows-{pull_id}"))
        ingestion_date = coalesce("ingestion_date", current_date())
        self._staging(pull_id).land_rows(
            new_df.withColumn("ingestion_date", ingestion_date)
        )
        new_bookmark = {"pull": pull_id, "reached": high_water_mark}
        storage.write_record(self.lake.spark, self._path("bookmark.json"), new_bookmark)
        self._publish(pull_id)

    def pull_api(self, api: PagedApi, until: int | str | None = None) -> None:
        """Run ``pull`` on an API with an integer cursor, starting at the bookmark (inclusive)."""
        api_schema = schema(**TEXT_FIELDS | {self.cursor: LONG})
        high_water_mark = self.bookmark()["reached"]
        start_after = high_water_mark and str(int(high_water_mark) - 1)
        self.pull(
            api.read(self.lake.spark, api_schema, start_after, self.connections), until
        )

    def _read(
        self, source_df: DataFrame, start: str | None, end: Any
    ) -> tuple[DataFrame, str | None]:
        """Materialize a cursor range as strings and return it with its maximum ``position``."""
        cursor = col(self.cursor)
        cursor_type = source_df.schema[self.cursor].dataType

        def format_cursor(value: Column) -> Column:
            return (
                utc_iso_time(value) if cursor_type == INSTANT else value.cast("string")
            )

        if start is not None:
            source_df = source_df.filter(
                cursor.isNull() | (cursor >= lit(start).cast(cursor_type))
            )
        if end is not None:
            source_df = source_df.filter(
                cursor.isNull() | (cursor <= lit(end).cast(cursor_type))
            )
        min_cursor, max_cursor, high_water_mark, null_count = source_df.agg(
            F.min(cursor),
            F.max(cursor),
            format_cursor(F.max(cursor)),
            count_if(cursor.isNull()),
        ).first()
        if null_count:
            raise ConstraintError(
                f"{null_count} rows of {self.name} have no {self.cursor}"
            )
        if high_water_mark is None:
            return source_df, None

        ingestion_date = (
            col("ingestion_date")
            if "ingestion_date" in source_df.columns
            else lit(None)
        )
        range_df = self._in_slices(
            source_df.filter(cursor <= lit(high_water_mark).cast(cursor_type)),
            min_cursor,
            max_cursor,
        )
        extracted_df = range_df.select(
            *(col(name).cast("string") for name in TRANSACTION_COLUMNS),
            ingestion_date.cast("date").alias("ingestion_date"),
            format_cursor(cursor).alias("position"),
        )
        return materialize(extracted_df), high_water_mark

    def _in_slices(self, df: DataFrame, min_cursor: Any, max_cursor: Any) -> DataFrame:
        """Return ``df`` as a union of cursor ranges, unbounded at both ends so no rows are lost."""
        steps = range(1, self.connections)
        bounds = sorted(
            {
                min_cursor + (max_cursor - min_cursor) * step // self.connections
                for step in steps
            }
        )
        if not bounds:
            return df
        cursor = col(self.cursor)
        inner_predicates = (
            (cursor > low) & (cursor <= high) for low, high in pairwise(bounds)
        )
        return union_all(
            map(df.where, (cursor <= bounds[0], *inner_predicates, cursor > bounds[-1]))
        )

    def _publish(self, pull_id: str) -> None:
        def get_target_path(staged_path: str) -> str:
            partition_dir, file_name = staged_path.split("/")[-2:]
            return storage.join(
                self.lake.raw.path, partition_dir, f"{self.name}-{file_name}"
            )

        spark = self.lake.spark
        pattern = storage.join(self._staging(pull_id).path, "*=*", "*.csv")
        storage.move_all(
            spark,
            {file: get_target_path(file) for file in storage.glob(spark, pattern)},
        )

    def _staging(self, pull_id: str) -> RawZone:
        return RawZone(self.lake.spark, self._path(f"pull-{pull_id}"))

    def _path(self, name: str) -> str:
        return storage.join(self.lake.root, "_extracts", self.name, name)
