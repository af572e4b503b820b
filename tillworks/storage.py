"""Path and metadata file utilities for any Hadoop-compatible file system."""

import json
import tempfile
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from tillworks.session import is_local

_MAX_CONCURRENT_RENAMES = 16


def join(root: str, *parts: str) -> str:
    """Join path segments onto the ``root`` path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, as it appears in file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Adapt ``path`` for a file stream source, converting a single file to an exact-match glob."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return path
    return join(
        fs.makeQualified(hadoop_path).getParent().toString(),
        f"{{{hadoop_path.getName()}}}",
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move each source to its target. Renames are I/O-bound, so they run concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(lambda source: move(spark, source, targets[source]), targets))


def touch_in_order(spark: SparkSession, paths: Iterable[str]) -> None:
    """Touch each file in order so that modification times are strictly increasing."""
    for path in paths:
        time.sleep(0.001)
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.setTimes(hadoop_path, time.time_ns() // 10**6, -1)


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Parse a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically overwrite a small JSON file with ``record``."""
    write_bytes(spark, path, json.dumps(record).encode() + b"\n")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically overwrite a small file, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = _hadoop_fs_class(spark, "Path")(
        hadoop_path.getParent(), f".{hadoop_path.getName()}.draft"
    )
    stream = fs.create(temp_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_enum = _hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _hadoop_fs_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(temp_path, hadoop_path, options)


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a working directory shared by all executors and deleted on application exit.

    The directory is created under ``spark.checkpoint.dir``, which must point to shared storage.
    Only local sessions may leave it unset.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    path = join(
        base_dir or tempfile.gettempdir(), f"tillworks-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def brief_work_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory from ``create_work_folder`` and delete it on context exit."""
    temp_dir = create_work_folder(spark, "brief")
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _hadoop_fs_class(spark, "Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _hadoop_fs_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
