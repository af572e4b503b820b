"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, ``A @ A.T`` holds all pairwise overlaps.

1. Count shingles across the corpus. Drop columns with a single entry, which contribute nothing off
   the diagonal, then drop rows that can no longer reach the minimum overlap for their size.
2. Deduplicate the pruned rows. This merges exact duplicates, as well as templated documents that
   differ only in unique shingles. Group rows with the same anchor into panels of bounded size.
3. Find candidate tiles (pairs of panels). A tile is multiplied only if its panels share a prefix
   column and pass the size filter; all other tiles provably contain no links.
4. For each tile, accumulate the overlaps, discard pairs below the threshold, and emit a spanning
   forest of the rest. Merge the forests into connected components.

A large cluster of near-duplicates is spread over many tiles. Counting its links takes time quadratic
in its number of distinct rows, but document pairs are never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillworks.llm import incidence
from tillworks.llm.corpus_counts import count_keys, map_with_totals
from tillworks.llm.documents import (
    ROW_KEY,
    filter_by_decisions,
    select_keyed_text,
    row_order,
)
from tillworks.llm.word_blocks import BLOCK_BYTES, store_blocks
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.plans.execution import materialize, short_lived_shuffles

_COLUMN_BYTES = 8


@dataclass(frozen=True)
class BlockingConfig:
    """Size limits that bound per-task memory. They do not affect results."""

    block_bytes: int = BLOCK_BYTES
    panel_rows: int = 1024
    panel_bytes: int = 4 * 2**20


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component), ``n_links`` (the number of other rows it links to), ``kept`` (whether
    it is the first in its component) and ``text_hash``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width`` words
    is a single shingle. Null texts and texts without words have no shingles and no links. Texts are
    never truncated. Null ids sort last. Duplicate rows link to each other and get the same result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    with short_lived_shuffles(documents.sparkSession):
        rows = materialize(
            _build_matrix_rows(documents, width, min_jaccard, blocking.block_bytes)
        )
        sets = materialize(_deduplicate_sets(rows))
        links = materialize(_compute_links(_assign_panels(sets, blocking), min_jaccard))
        clusters = materialize(_assign_components(sets, links, min_jaccard))

    representative = coalesce("first", row_order())
    return lookup(
        rows.select(*ROW_KEY, "n_shingles", "set_key"), clusters, "set_key"
    ).select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (representative == row_order()).alias("kept"),
        "text_hash",
    )


def drop_near_copies(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document per cluster from ``cluster_near_duplicates``, with all its columns."""
    clusters = cluster_near_duplicates(documents, width, threshold)
    return filter_by_decisions(documents, clusters.filter("n_links > 0"))


def _build_matrix_rows(
    documents: DataFrame, width: int, min_jaccard: Fraction, block_bytes: int
) -> DataFrame:
    blocks = store_blocks(select_keyed_text(documents), block_bytes)
    frequencies = count_keys(blocks, partial(incidence.column_counts, width=width))
    to_rows = partial(incidence.matrix_rows, width=width, threshold=min_jaccard)
    schema = f"doc_id long, text_hash long, {incidence.ROW_SCHEMA}"
    return map_with_totals(blocks, [frequencies], to_rows, schema)


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by non-null ``set_key``, recording the count and the ``first`` row's key."""
    set_columns = [
        first(name).alias(name)
        for name in ("n_shingles", "anchor", "prefix", "columns")
    ]
    return (
        rows.filter("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            count("*").alias("copies"), F.min(row_order()).alias("first"), *set_columns
        )
        .withColumn("n_columns", expr(f"length(columns) div {_COLUMN_BYTES}"))
    )


def _assign_panels(sets: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Assign each set a ``panel`` by anchor, salting skewed anchors across several panels."""
    n_bytes = F.sum("n_columns") * _COLUMN_BYTES
    load_factor = greatest(
        count("*") / blocking.panel_rows, n_bytes / blocking.panel_bytes
    )
    skewed_anchors = (
        sets.groupBy("anchor").agg(ceil(load_factor).alias("parts")).filter("parts > 1")
    )
    salt = pmod(xxhash64("set_key"), "parts")
    return lookup(sets, materialize(skewed_anchors), "anchor").withColumn(
        "panel", xxhash64("anchor", salt)
    )


def _find_candidate_tiles(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Find panel pairs that may contain a link. ``other`` is null for links within one panel.

    Each row's suffix length, counted from the first shared column, bounds the other row's size.
    """
    prefix = posexplode("prefix").alias("skipped", "shingle")
    postings = (
        sets.select("panel", "n_shingles", "n_columns", prefix)
        .groupBy("shingle", "panel")
        .agg(
            count("*").alias("n_sets"),
            (F.min("n_shingles") * min_jaccard.numerator).alias("needs"),
            F.max(
                _scaled_max_set_size(col("n_columns") - col("skipped"), min_jaccard)
            ).alias("offers"),
        )
    )
    return (
        postings.alias("a")
        .join(postings.alias("b"), "shingle")
        .filter("a.panel < b.panel OR a.panel = b.panel AND a.n_sets > 1")
        .filter("a.needs <= b.offers AND b.needs <= a.offers")
        .selectExpr("a.panel AS one", "nullif(b.panel, a.panel) AS other")
        .distinct()
    )


def _scaled_max_set_size(overlap: Column, min_jaccard: Fraction) -> Column:
    """Return the largest set size that can link at this overlap, times the threshold's numerator."""
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        - col("n_shingles") * min_jaccard.numerator
    )


def _compute_links(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    def multiply_tiles(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, tiles):
            pairs = zip(batch["left_sets"], batch["right_sets"])
            yield pa.concat_batches(
                incidence.compute_tile_links(left.values, right.values, min_jaccard)
                for left, right in pairs
            )

    member = struct("set_key", "n_shingles", "copies", "columns")
    panels = sets.groupBy("panel").agg(collect_list(member))
    tiles = materialize(_find_candidate_tiles(sets, min_jaccard)).join(
        panels.toDF("one", "left_sets"), "one"
    )
    off_diagonal = tiles.join(panels.toDF("other", "right_sets"), "other")
    all_tiles = off_diagonal.unionByName(
        tiles.filter("other IS NULL"), allowMissingColumns=True
    )
    return all_tiles.select("left_sets", "right_sets").mapInArrow(
        multiply_tiles, incidence.LINK_SCHEMA
    )


def _assign_components(
    sets: DataFrame, links: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the sets whose documents have links, with ``n_links`` and the component's ``first``."""
    duplicates_match = col(
        "n_shingles"
    ) * min_jaccard.numerator <= _scaled_max_set_size(col("n_columns"), min_jaccard)
    inner_links = (
        when(duplicates_match, col("copies") - 1).otherwise(0).alias("inner_links")
    )
    components = connected_components(
        links.select("set_key", "root").filter("set_key != root")
    )
    linked_sets = (
        links.groupBy("set_key")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components.toDF("set_key", "component"), "set_key")
    )
    members = materialize(
        sets.select("set_key", inner_links, "first")
        .join(linked_sets, "set_key", "left")
        .select(
            "set_key",
            "first",
            coalesce("component", "set_key").alias("component"),
            (coalesce("n_links", lit(0)) + col("inner_links")).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    return lookup(members.drop("first"), representatives, "component").drop("component")
