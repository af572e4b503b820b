"""From raw documents to a plan of training sequences: filter, deduplicate and pack.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory used to
train the two classifiers. Every stage except the last filters rows and preserves all input
columns, regardless of their names. All stages support empty input.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillworks import storage
from tillworks.llm import queries
from tillworks.llm.exact_dedup import deduplicate_documents
from tillworks.llm.jaccard import drop_near_copies
from tillworks.plans.execution import materialize
from tillworks.session import get_session

MIN_LANGUAGE_PROBABILITY = 0.5
TOXIC_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language meets ``MIN_LANGUAGE_PROBABILITY``.

    Null texts and texts without letters are dropped. Duplicate rows are all kept or all dropped.
    """
    prediction = queries.train_language_identifier(spark, sf_dir).predict("text")
    return docs.filter(prediction["probability"] >= MIN_LANGUAGE_PROBABILITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic sentence. Null and empty texts are kept."""
    return docs.filter(
        queries.train_toxicity_classifier(spark, sf_dir).score("text") < TOXIC_SCORE
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID.

    Null text is treated as an empty string.
    """
    return deduplicate_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8.
    Null texts and texts without words never match and are always kept.
    """
    return drop_near_copies(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences and return one row per chunk.

    Long texts are split into multiple chunks. A null or empty text yields only the end token.
    """
    return queries.packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on a dataset's documents, materializing each result to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, int]:
    """Write each filter's output and the final token ``sequences`` under ``output_dir``.

    Each stage directory is committed atomically and skipped if it already exists, so an
    interrupted run resumes after its last completed stage. Returns the row count per directory.
    """
    *filters, _ = STAGES
    steps = [
        *filters,
        ("sequences", lambda spark, docs, _: queries.training_sequences(docs)),
    ]
    docs, counts = queries.read(spark, sf_dir, "documents"), {}
    for name, step in steps:
        path = storage.join(output_dir, name)
        if not storage.exists(spark, path):
            staging_path = storage.join(output_dir, f"_{name}-{uuid.uuid4().hex}")
            step(spark, docs, sf_dir).write.parquet(staging_path)
            storage.move(spark, staging_path, path)
        docs = spark.read.parquet(path)
        counts[name] = docs.count()
    return counts


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="a folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args()
    counts = publish(get_session("tillworks corpus pipeline"), args.data, args.output)
    for name, count in counts.items():
        print(f"{name}: {count} rows")


if __name__ == "__main__":
    main()
