"""Tests for the predefined corpus queries on the sample dataset and an empty dataset."""

import hashlib
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, query_duckdb, collect_rows
from tillworks.llm import queries

QUERIES = [
    queries.nearest_embeddings,
    queries.exact_copies,
    queries.packed_pieces,
    queries.near_copies,
    queries.token_digests,
    queries.document_languages,
    queries.document_likelihoods,
    queries.document_toxicity,
    queries.texts_without_repeats,
]


def read_sql(name):
    return (Path(queries.__file__).parent / "sql" / f"{name}.sql").read_text()


@pytest.mark.parametrize("name", ["nearest_embeddings", "exact_copies", "near_copies"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir), read_sql(name), sample_dir
    )


def test_likelihood_baseline_matches_sql_and_model_beats_it_on_held_out_texts(
    spark, sample_dir
):
    actual = sorted(queries.document_likelihoods(spark, sample_dir).collect())
    held_out = [row for row in actual if row.held_out]
    held_out_cte = (
        f"WITH held_out(doc_id) AS (SELECT unnest({[row.doc_id for row in held_out]}))"
    )
    expected = query_duckdb(
        f"{held_out_cte} FROM ({read_sql('unigram_scores')}) ORDER BY 1", sample_dir
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected]
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_token_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in query_duckdb(
        "SELECT doc_id, text FROM documents ORDER BY 1", sample_dir
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(decoded))
        )
    assert collect_rows(queries.token_digests(spark, sample_dir)) == expected


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    true_labels = dict(query_duckdb("SELECT doc_id, lang FROM documents", sample_dir))
    rows = queries.document_languages(spark, sample_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in rows)
        >= 0.98 * len(rows)
        > 0
    )


def test_predicts_toxicity_of_held_out_documents(spark, sample_dir):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    # Exclude garbled texts labelled toxic: a third of them no longer contain an insult.
    labels_sql = "SELECT doc_id, toxic FROM labels WHERE toxic = 0 OR quality = 1"
    true_labels = dict(query_duckdb(labels_sql, larger_sample_dir))
    rows = (
        queries.document_toxicity(spark, larger_sample_dir).filter("held_out").collect()
    )
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, tokenizer_dir, query):
    assert query(spark, empty_corpus).collect() == []
