"""Helpers for inspecting Spark query plans and execution."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tillworks.sources.parquet_table import ParquetTable

# Spark settings that force the library's large-data code paths on small inputs.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def plan_of(frame: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


def capture_input_row_counts(
    monkeypatch: pytest.MonkeyPatch, owner: Any, name: str
) -> list[int]:
    """Patch ``owner.name`` to append each call's input row count to the returned list."""
    original, row_counts = getattr(owner, name), []

    def record_row_count(df: DataFrame, *args: Any) -> Any:
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(owner, name, record_row_count)
    return row_counts


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Record each table overwrite's physical plans in the returned dict, keyed by directory name."""
    original, plans = ParquetTable.overwrite, {}

    def record_plans(table: ParquetTable, *dfs: DataFrame) -> None:
        plans[Path(table.path).name] = "".join(map(plan_of, dfs))
        original(table, *dfs)

    monkeypatch.setattr(ParquetTable, "overwrite", record_plans)
    return plans


def max_partition_fraction(frame: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(
        row[0] for row in frame.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
