"""Exact top-k inner product search over candidates sorted by descending norm.

Queries and candidates are split into blocks, and each task scans one block of each, so neither side
is broadcast. Every query first scans the candidates with the largest norms. The k-th score found
there becomes its pruning threshold (the ``bar`` column): the query skips blocks whose norms are too
small to reach it, and in the remaining blocks only products whose upper bound reaches it are
computed. The bounds follow Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in
Recommender Systems" (2017).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from tillworks.llm import batches
from tillworks.llm.pruned_scan import NO_THRESHOLD, Vectors, as_matrix, scan_top_k
from tillworks.operators.numbering import number_rows
from tillworks.plans.execution import materialize, where_parsed

# Use the fewest leading components that capture this fraction of the candidates' squared norms.
_LEADING_ENERGY = 0.9
# Below this norm, no inner product overflows 64 bits.
_MAX_NORM = 2.0**31
_MIN_BLOCK_ROWS = 256
_TILE_KEYS = ["query_block", "block"]


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x). Non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = 2**20
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all if there are fewer.

    Both DataFrames need a ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and a query never matches its
    own id.

    Rows are dropped if the id, the vector or any component is null, or if the vector's norm is
    2**31 or more. Short and empty vectors are zero-padded. Duplicate queries each get their own
    results, and duplicate candidates are ranked separately. ``block_cells`` limits the number of
    values in a block and does not affect results.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = candidates.sparkSession
    batches.ship_package(spark)
    queries, candidates = _rank_by_norm(queries), _rank_by_norm(candidates)
    rotation, n_leading = _compute_singular_vectors(candidates)

    n_rows = candidates.count()
    target_rows = max(
        n_rows // int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_BLOCK_ROWS
    )
    max_rows = max(block_cells // len(rotation), 1)
    block_rows = min(target_rows, max_rows)
    candidates = candidates.withColumn("block", expr(f"number div {block_rows}"))
    queries = queries.withColumn("query_block", expr(f"number div {max_rows}"))

    def search(probes: DataFrame) -> DataFrame:
        return _scan_tiles(probes, candidates, rotation, n_leading, k)

    defaults = {"bar": lit(NO_THRESHOLD), "bar_id": lit(NO_THRESHOLD)}
    initial_probes = queries.withColumns(defaults).withColumn(
        "block", _explode_block_ids(last=0)
    )
    initial_top_k = materialize(_select_top_k(search(initial_probes), k))
    thresholds = initial_top_k.filter(f"rank = {k}").selectExpr(
        "number", "score AS bar", "vec_id AS bar_id"
    )
    max_norms = (
        candidates.filter("block > 0")
        .groupBy("block")
        .agg(F.max("length").alias("longest"))
    )
    remaining_probes = (
        queries.join(thresholds, "number", "left")
        .withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        )
        .withColumn("block", _explode_block_ids(last=n_rows // block_rows))
        .join(max_norms, "block")
        .filter("length * longest * 1.00001d >= bar")
    )
    top_k = _select_top_k(
        initial_top_k.drop("rank").unionByName(search(remaining_probes)), k
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _explode_block_ids(last: int) -> Column:
    return explode(expr(f"sequence(0L, {last}L)"))


def _rank_by_norm(df: DataFrame) -> DataFrame:
    """Materialize valid vectors with their norm (``length``) and ``number`` (0 for the largest)."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed = df.selectExpr(
        "CAST(vec_id AS long) AS id", "CAST(vector AS array<long>) AS vector"
    )
    with_norm = typed.withColumn("length", sqrt(squared_norm))
    valid = where_parsed(with_norm, col("id").isNotNull() & (col("length") < _MAX_NORM))
    return number_rows(valid, [desc("length"), "id"], "number", after=-1)


def _compute_singular_vectors(candidates: DataFrame) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, via the Gram matrix, and the leading component count."""
    n_dims = candidates.agg(F.max(size("vector"))).first()[0] or 1

    def compute_partial_gram(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dims, n_dims))
        for batch in partition:
            matrix = as_matrix(batch["vector"], n_dims).astype(np.float64)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.flatnonzero(gram), "value": gram[gram != 0]})

    cells = (
        candidates.select("vector")
        .mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    gram = np.zeros((n_dims, n_dims))
    gram.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    rotation, energies, _ = np.linalg.svd(gram, hermitian=True)
    return rotation, 1 + int(
        np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum())
    )


def _scan_tiles(
    probes: DataFrame,
    candidates: DataFrame,
    rotation: np.ndarray,
    n_leading: int,
    k: int,
) -> DataFrame:
    """For each query row in ``probes``, scan the candidate block given by its ``block`` column."""

    def scan_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
        thresholds = np.stack([queries["bar"].to_numpy(), queries["bar_id"].to_numpy()])
        sorted_block = Vectors.of(block.sort_by("number"), rotation, n_leading)
        rows, scores, ids = scan_top_k(
            Vectors.of(queries, rotation, n_leading), thresholds, sorted_block, k
        )
        query_keys = queries.select(["number", "id"]).take(rows).columns
        return pa.table(
            [*query_keys, ids, scores], names=["number", "query_id", "vec_id", "score"]
        )

    tile_candidates = candidates.join(probes.select(_TILE_KEYS).distinct(), "block")
    columns = [*_TILE_KEYS, "number", "id", "vector"]
    return (
        probes.select(*columns, "bar", "bar_id")
        .groupBy(_TILE_KEYS)
        .cogroup(tile_candidates.select(columns).toDF(*columns).groupBy(_TILE_KEYS))
        .applyInArrow(scan_tile, "number long, query_id long, vec_id long, score long")
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("number").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)
