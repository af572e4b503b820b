import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_df, with_conflicting_columns
from tests.support.compare import sort_rows, collect_rows
from tillworks.llm import pruned_scan
from tillworks.llm.inner_product_search import quantize, top_inner_products

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def generate_skewed_vectors(count):
    """Generate vectors with widely varying norms and most variance along a few rotated axes."""
    rng = np.random.default_rng(1)
    rotation, _ = np.linalg.qr(rng.normal(size=(12, 12)))
    vectors = rng.normal(size=(count, 12)) * 0.6 ** np.arange(12) @ rotation
    return np.rint(30 * vectors * rng.lognormal(0, 1, (count, 1))).astype(int).tolist()


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or []))
        ]

    for query_id, query in filter_valid(queries):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(("k", "block_cells"), [(5, 2**20), (7, 600), (70, 600)])
def test_top_k_matches_brute_force(spark, k, block_cells):
    edge_cases = [
        None,
        [1, None],
        [],
        [0] * 12,
        [50],
        [9] * 14,
        [2**30 + 1, 1],
        [2**30 + 1, 2],
    ]
    vectors = [*edge_cases, *generate_skewed_vectors(500), *[[40] * 12] * 250]
    candidates = [*enumerate(vectors), (7, vectors[7]), (None, [99] * 12)]
    queries = [*candidates[:8], *candidates[::9], (2000, [-3] * 20)]
    input_dfs = (
        with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, candidates)
    )
    result_df = top_inner_products(*input_dfs, k, block_cells)
    assert collect_rows(result_df) == sort_rows(
        brute_force_top_k(queries, candidates, k)
    )


def test_includes_negative_scores_when_fewer_than_k_candidates(spark):
    vectors_df = create_df(
        spark, [(1, [1, 1]), (2, [-5, 0]), (3, [2**40, 0])], VECTOR_SCHEMA
    )
    assert collect_rows(top_inner_products(vectors_df, vectors_df, 20)) == [
        (1, 1, 2, -5),
        (2, 1, 1, -5),
    ]


def test_pruning_skips_most_inner_products(monkeypatch):
    vectors = np.array(generate_skewed_vectors(4000))
    evaluated = []
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    table = pa.table({"id": range(len(vectors)), "vector": vectors.tolist()})
    rotation = np.linalg.svd(vectors, full_matrices=False).Vh.T
    queries, candidates = (
        pruned_scan.Vectors.of(t, rotation, 4) for t in (table[::40], table)
    )
    exact_products = pruned_scan.exact_products

    def spy_exact_products(*args):
        evaluated.extend(args[1])
        return exact_products(*args)

    monkeypatch.setattr(pruned_scan, "exact_products", spy_exact_products)
    top_k = pruned_scan.scan_top_k(
        queries, np.full((2, 100), pruned_scan.NO_THRESHOLD), candidates, 10
    )
    assert top_k.shape == (3, 1000) and len(evaluated) < 0.02 * 100 * 4000


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, 0.999, float("nan"), float("-inf"), None]
    quantized_df = create_df(spark, [(values,)], "values array<float>").select(
        quantize("values", 64)
    )
    assert quantized_df.first()[0] == [32, -1, 63, None, None, None]
