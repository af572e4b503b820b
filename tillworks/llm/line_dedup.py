"""Passage deduplication using content-defined chunking of lines.

A rolling hash over the last few line hashes determines chunk boundaries. A passage is therefore
split the same way wherever it appears, and inserting a line only affects nearby chunks. A short
passage, or either end of a long one, shares its chunk with the surrounding text. To cover every
repeated passage in full, each sliding window of the minimum removable length is also treated as a
chunk. Chunks are compared by hash first, and byte for byte only in documents that contain a
duplicate hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillworks.llm.documents import (
    broadcast_if_small,
    select_keyed_text,
    row_order,
    split_by_keys,
)
from tillworks.operators.dedup import repeated_rows
from tillworks.plans.execution import materialize, short_lived_shuffles

_CHUNK_POSITION_COLUMNS = ["document", "first_line", "n_lines"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    The rolling hash spans ``window`` lines and marks a boundary every ``mean_lines`` on average.
    A chunk has at least ``min_lines`` non-blank lines; shorter segments merge with a neighbour.
    """

    window: int = 2
    mean_lines: int = 3
    min_lines: int = 2

    def __post_init__(self) -> None:
        if min(self.window, self.mean_lines, self.min_lines) < 1:
            raise ValueError(f"All sizes must be positive: {self}")


def split_into_chunks(
    documents: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    with_windows: bool = False,
) -> DataFrame:
    """Return one row per ``chunk``, with its ``document``, ``first_line`` and ``n_lines``.

    The chunks cover the whole text if it has at least ``min_lines`` non-blank lines; shorter texts
    yield no chunks. ``with_windows`` adds every sliding window of ``min_lines`` non-blank lines,
    including any blank lines between them.
    """
    non_blank = transform(
        "lines", lambda line, index: when(_is_non_blank(line), index + 1)
    )

    def build_chunk_ending_at(end: Column, index: Column) -> Column:
        return _build_chunk(coalesce(get("ends", index - 1), lit(0)) + 1, end)

    chunks = transform("ends", build_chunk_ending_at)
    if with_windows:
        chunks = _with_windows(chunks, config.min_lines)
    return (
        select_keyed_text(documents)
        .select(row_order().alias("document"), split("text", "\n").alias("lines"))
        .withColumn("hashes", transform("lines", lambda line: xxhash64(line)))
        .withColumn("filled", array_compact(non_blank))
        .withColumn("marks", _boundary_candidates(config))
        .withColumn("ends", _chunk_ends(config.min_lines))
        .select("document", inline(chunks))
        .select(
            "document",
            "first_line",
            size("lines").alias("n_lines"),
            array_join("lines", "\n").alias("chunk"),
        )
    )


def remove_repeated_chunks(
    documents: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove byte-identical runs of ``min_lines`` or more lines, within and across documents.

    Returns one row per input row: ``doc_id``, the remaining ``text``, and the ``removed_chunks``
    and ``removed_lines`` counts. Overlapping or adjacent chunks count as one. With ``keep_first``,
    the occurrence with the lowest id and line number is kept, except for lines that overlap a later
    occurrence of some run, so every line survives somewhere in the corpus. Null ids sort last.

    Null and empty texts are returned unchanged, and a text with all its lines removed becomes
    empty. Texts are never truncated. Rows with the same id and text are treated as one document
    and all get the same result.
    """
    chunks = split_into_chunks(documents, config, with_windows=True)
    hashed = chunks.withColumn("chunk", xxhash64("chunk"))
    with short_lived_shuffles(documents.sparkSession):
        candidates = materialize(
            repeated_rows(materialize(hashed), "chunk").drop("chunk")
        )
        candidate_docs, _ = split_by_keys(
            documents.select("doc_id", "text"),
            candidates.select("document.*").distinct(),
        )
        retained = _retained_chunk_positions(
            split_into_chunks(candidate_docs, config, with_windows=True), keep_first
        )
        removals = materialize(
            _merge_line_ranges(
                candidates.join(retained, _CHUNK_POSITION_COLUMNS, "left_anti")
            )
        )
    removals = broadcast_if_small(removals, removals.select(explode("cuts")).count())
    return _remove_line_ranges(
        select_keyed_text(documents).join(
            removals, row_order() == col("document"), "left"
        )
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _build_chunk(first: Column, last: Column) -> Column:
    """Build a chunk of lines ``first`` to ``last``. Slicing would copy all ``lines`` per chunk."""
    lines = transform(sequence(first, last), lambda line: get("lines", line - 1))
    return struct(first.alias("first_line"), lines.alias("lines"))


def _with_windows(chunks: Column, width: int) -> Column:
    """Add every sliding window of ``width`` non-blank lines, without duplicating any chunk."""

    def is_window(lines: Column) -> Column:
        has_width = size(F.filter(lines, _is_non_blank)) == width
        return (
            has_width & _is_non_blank(lines[0]) & _is_non_blank(element_at(lines, -1))
        )

    count = greatest(array_size("filled") - width + 1, lit(0))
    windows = zip_with(
        F.slice("filled", 1, count), F.slice("filled", width, count), _build_chunk
    )
    return concat(F.filter(chunks, lambda chunk: ~is_window(chunk.lines)), windows)


def _boundary_candidates(config: ChunkingConfig) -> Column:
    """Return the 1-based positions in ``filled`` after which the rolling hash marks a boundary."""
    boundaries = transform(
        "filled", lambda line, i: when(_is_chunk_boundary(line, config), i + 1)
    )
    return array_compact(boundaries)


def _chunk_ends(min_lines: int) -> Column:
    """Return each chunk's last line. Short segments merge forward; a short tail merges backward."""
    n_non_blank = array_size("filled")

    def is_valid_boundary(boundary: Column, index: Column) -> Column:
        previous = coalesce(get("marks", index - 1), lit(0))
        return least(boundary - previous, n_non_blank - boundary) >= min_lines

    inner_ends = transform(
        F.filter("marks", is_valid_boundary), lambda pos: get("filled", pos - 1)
    )
    return when(
        n_non_blank >= min_lines, array_append(inner_ends, array_size("hashes"))
    )


def _is_chunk_boundary(line: Column, config: ChunkingConfig) -> Column:
    """Check whether the cyclic polynomial hash of the window ending at a line marks a boundary."""
    rolling_hash = lit(0).cast("long")
    for lag in range(config.window):
        line_hash = coalesce(get("hashes", line - 1 - lag), lit(0))
        rotated = shiftleft(line_hash, lag).bitwiseOR(
            shiftrightunsigned(line_hash, 64 - lag)
        )
        rolling_hash = rolling_hash.bitwiseXOR(rotated)
    return pmod(rolling_hash, config.mean_lines) == 0


def _retained_chunk_positions(chunks: DataFrame, keep_first: bool) -> DataFrame:
    """Return the positions of the chunks to keep, at most one per distinct chunk text.

    A chunk's occurrences are never collected in one place, however frequent the chunk is.
    """
    position = struct(*_CHUNK_POSITION_COLUMNS)
    return (
        chunks.groupBy(xxhash64("chunk"), "chunk")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .filter(lit(keep_first) | (col("first") == col("last")))
        .select("first.*")
    )


def _merge_line_ranges(positions: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent line ranges into a sorted ``cuts`` array."""

    def find_endpoints(step: int) -> Column:
        return F.filter(
            "gone", lambda line, i: ~get("gone", i + step).eqNullSafe(line + step)
        )

    def build_range(first: Column, last: Column) -> Column:
        return struct(first.alias("first_line"), (last - first + 1).alias("n_lines"))

    covered_lines = sequence("first_line", col("first_line") + col("n_lines") - 1)
    return (
        positions.select("document", explode(covered_lines).alias("line"))
        .groupBy("document")
        .agg(sort_array(collect_set("line")).alias("gone"))
        .select(
            "document",
            zip_with(find_endpoints(-1), find_endpoints(1), build_range).alias("cuts"),
        )
    )


def _remove_line_ranges(documents: DataFrame) -> DataFrame:
    """Remove the line ranges in ``cuts`` from each text. Null ``cuts`` leaves it unchanged."""
    starts = array_prepend(
        transform("cuts", lambda span: span.first_line + span.n_lines), 1
    )
    ends = array_append("cuts.first_line", size("lines") + 1)
    retained = zip_with(
        starts, ends, lambda start, end: F.slice("lines", start, end - start)
    )
    removed_lines = aggregate(
        "cuts.n_lines", lit(0), lambda acc, n_lines: acc + n_lines
    )
    lines = when(col("cuts").isNotNull(), split("text", "\n"))
    return documents.withColumn("lines", lines).select(
        "doc_id",
        coalesce(array_join(flatten(retained), "\n"), "text").alias("text"),
        coalesce(array_size("cuts"), lit(0)).alias("removed_chunks"),
        coalesce(removed_lines, lit(0)).alias("removed_lines"),
    )
