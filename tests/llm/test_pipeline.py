import numpy as np
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support.compare import collect_column
from tests.support.failures import failing
from tillworks import storage
from tillworks.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, TABLES, read
from tillworks.plans.execution import materialize

CLEAN_DOC_IDS = list(range(100, 200))
# Document IDs expected to remain after each stage, in addition to CLEAN_DOC_IDS.
RETAINED_IDS_BY_STAGE = {
    "language_id": [None, 4, 5, 6, 7, 7, *range(20, 50)],
    "toxicity": [None, 4, 5, 6, 7, 7],
    "exact_dedup": [None, 5, 6, 7],
    "jaccard_join": [None, 5, 7],
}


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    """Write a synthetic corpus with non-alphabetic, duplicate, near-duplicate and toxic texts."""
    long_text = generate_text(1, 3000)
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = {
        None: generate_text(3, 40),
        1: None,
        2: "",
        3: "1234",
        4: long_text.upper(),
        5: long_text,
        6: f"{long_text} ba",
    }
    toxic_texts = {
        i: f"{generate_text(i, 30)} worthless {generate_text(-i, 10)}"
        for i in range(20, 50)
    }
    rows = [
        *(
            edge_cases | toxic_texts | {i: generate_text(i, 40) for i in CLEAN_DOC_IDS}
        ).items(),
        *[(7, generate_text(2, 40))] * 2,
    ]
    docs_df = create_df(
        spark, [(*row, "aa", None, None) for row in rows], TABLES["documents"]
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(i, None, int(i in toxic_texts)) for i in [*toxic_texts, *CLEAN_DOC_IDS]]
    create_df(spark, labels, TABLES["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_filters_expected_rows_and_preserves_schema(
    spark, dataset, tokenizer_dir
):
    docs_df = with_conflicting_columns(read(spark, dataset, "documents"))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, dataset))
        assert docs_df.dtypes == input_dtypes
        assert (
            collect_column(docs_df, "doc_id")
            == RETAINED_IDS_BY_STAGE[name] + CLEAN_DOC_IDS
        ), name
    first_pieces_df = packing_stage(spark, docs_df, dataset).filter(col("piece") == 0)
    assert collect_column(first_pieces_df, "doc_id") == collect_column(
        docs_df, "doc_id"
    )


def test_failed_run_resumes_and_writes_all_tokens(
    spark, empty_corpus, tokenizer, tmp_path
):
    texts = [generate_text(seed, 300) for seed in range(12)]
    retained_df = create_df(spark, enumerate(texts))
    for name in RETAINED_IDS_BY_STAGE:
        retained_df.write.parquet(str(tmp_path / name))
    with failing(storage, "move"):
        corpus_pipeline.publish(spark, empty_corpus, str(tmp_path))
    assert not (tmp_path / "sequences").exists()

    counts = corpus_pipeline.publish(spark, empty_corpus, str(tmp_path))
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert counts == dict.fromkeys(RETAINED_IDS_BY_STAGE, len(texts)) | {
        "sequences": len(sequences)
    }
    pieces = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= SEQUENCE_TOKENS
        pieces += [piece.tolist() for piece in np.split(ids, sequence.offsets[1:])]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert sorted(pieces) == sorted(
        [*encoding.ids, END_OF_DOCUMENT] for encoding in encodings
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus, tokenizer_dir):
    packed_df = corpus_pipeline.run_pipeline(spark, empty_corpus)
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
