import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from tests.llm.support import (
    create_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import sort_rows, collect_rows
from tillworks.llm import batches, incidence, ragged
from tillworks.llm.jaccard import (
    BlockingConfig,
    drop_near_copies,
    cluster_near_duplicates,
)


def mutate_text(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def build_corpus():
    words = [f"w{i}" for i in range(400)]
    texts = [
        *(None, "", " \t\n", "Two words", "two\vWORDS", "two"),
        *("É b c", "é b c", "a a a", "a a a a"),
        # Three-word shingle overlaps of 9/10 (exactly at a threshold) and 8/10.
        *(" ".join(words[:length]) for length in (12, 11, 10)),
        # A transitive chain in which only adjacent documents match.
        *(" ".join(words[start : start + 100]) for start in range(100, 160, 4)),
        *(mutate_text(generate_text(1, 120), seed, seed % 4) for seed in range(90)),
        *(
            mutate_text(generate_text(seed % 9, 30 + seed % 9), seed, seed % 2)
            for seed in range(40)
        ),
        *(
            f"{generate_text(2, 60)} {generate_text(100 + seed, seed)}"
            for seed in range(20)
        ),
        # Two templates whose variants are too dissimilar to match each other. The first template
        # is also included on its own, and all of its variants match it.
        generate_text(4, 100),
        *(
            f"{generate_text(4 + i % 2, 100)} {generate_text(i, 8, [f'{i}a', f'{i}b'])}"
            for i in range(8)
        ),
        *(mutate_text(generate_text(3, 20_000), seed, 50) for seed in range(2)),
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "same id"),
        (None, "two"),
        (None, "no id"),
    ]


def brute_force_clusters(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = words_of(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})

    def is_similar(left, right):
        overlap = len(left & right)
        return bool(left) and overlap >= threshold * (len(left) + len(right) - overlap)

    adjacency = [
        {i for i, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            frontier := set().union(*(adjacency[member] for member in component))
            - component
        ):
            component |= frontier
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), len(
            adjacency[i] - {i}
        )


@pytest.mark.parametrize(
    ("width", "threshold", "blocking"),
    [
        (3, "0.9", BlockingConfig()),
        (5, "0.8", BlockingConfig(block_bytes=3000, panel_rows=8)),
        (1, "0.5", BlockingConfig(panel_bytes=4000)),
    ],
)
def test_clusters_match_brute_force(spark, width, threshold, blocking):
    docs_df = with_conflicting_columns(create_df(spark, build_corpus()))
    clusters_df = cluster_near_duplicates(docs_df, width, float(threshold), blocking)
    assert collect_rows(
        clusters_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == sort_rows(brute_force_clusters(build_corpus(), width, Fraction(threshold)))


def test_keeps_min_id_row_per_cluster_and_preserves_columns(spark, as_if_large):
    text = generate_text(1, 200)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, mutate_text(text, 1, 1)),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_rows(deduped_df, "doc_id", "kept") == [
        (5, "own"),
        (8, "own"),
        (9, "own"),
    ]


def test_template_variants_collapse_to_one_matrix_row(spark):
    text_col = concat_ws(" ", lit(generate_text(1, 40)), "id").alias("text")
    docs_df = spark.range(30_000).select(col("id").alias("doc_id"), text_col)
    clusters_df = cluster_near_duplicates(
        docs_df, blocking=BlockingConfig(panel_rows=1)
    )
    assert collect_rows(clusters_df.groupBy("component_id", "n_links").count()) == [
        (0, 29_999, 30_000)
    ]


def test_overlap_counts_are_exact_for_sparse_and_dense_columns(monkeypatch):
    monkeypatch.setattr(incidence, "_WORKING_CELLS", 500)
    matrix = np.random.default_rng(1).random((100, 300)) < np.linspace(0, 1, 300) ** 4

    def build_panel(rows):
        sizes = rows.sum(axis=1)
        columns = batches.pack(
            np.nonzero(rows)[1].copy(), ragged.lengths_to_offsets(sizes)
        )
        return incidence.Panel.of(
            batches.to_struct_array(columns=columns, n_shingles=sizes, copies=sizes)
        )

    left = matrix[:40].astype(int)
    right = matrix[40:].astype(int)
    assert np.array_equal(
        incidence.count_overlaps(build_panel(left), build_panel(right)), left @ right.T
    )
