"""Utilities for controlling when and how often Spark evaluates a DataFrame."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from tillworks import storage

Result = TypeVar("Result")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a table in the shared work folder and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner the
    actual size of the result.
    """
    return store(
        rows,
        storage.join(storage.create_work_folder(rows.sparkSession, "rows"), "rows"),
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running streams don't accumulate files."""
    with storage.brief_work_folder(rows.sparkSession) as temp_dir:
        yield store(rows, storage.join(temp_dir, "rows"))


@contextmanager
def cached(rows: DataFrame, now: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost cache blocks are recomputed.

    If ``now`` is set, the cache is populated eagerly so plans built in the context know its size.
    """
    rows.persist()
    try:
        if now:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the context, have Spark delete each action's shuffle files as soon as it finishes.

    Otherwise they remain until garbage collection, and a multi-step job holds all of them at
    once. An explicit session setting is left unchanged.
    """
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def with_pushdown_barrier(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown for downstream filters on it.

    Catalyst pushes a filter below the projections it depends on by inlining their expressions, so
    a filter on parsed values would reparse every row once per reference. It cannot push the
    filter below the generator that produces the column.
    """
    return rows.withColumn(output_col, explode(array(expr)))


def where_parsed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed values without predicate pushdown; see ``with_pushdown_barrier``."""
    return (
        with_pushdown_barrier(rows, "is_kept", condition)
        .filter("is_kept")
        .drop("is_kept")
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_for_each(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``action`` for each name using ``run_concurrently``, and return the results by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, *(partial(action, name) for name in names)))
    )
