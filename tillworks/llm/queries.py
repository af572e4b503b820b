"""Corpus queries over a dataset directory that stores each input as ``<table>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tillworks.llm.bpe import Vocabulary
from tillworks.llm.exact_dedup import find_duplicates
from tillworks.llm.inner_product_search import quantize, top_inner_products
from tillworks.llm.jaccard import cluster_near_duplicates
from tillworks.llm.language_id import LanguageIdentifier
from tillworks.llm.language_model import InterpolatedModel
from tillworks.llm.line_dedup import remove_repeated_chunks
from tillworks.llm.packing import pack_pieces
from tillworks.llm.pieces import assemble_sequences, split_into_pieces
from tillworks.llm.toxicity import ToxicityClassifier
from tillworks.sources.dataset import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
    "conversations": "conv_id long, turn long, role string, text string",
}

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table using its schema from ``TABLES``."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the standard vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(os.path.join(tokenizer_dir, VOCABULARY_FILE))


def train_language_identifier(spark: SparkSession, data_dir: str) -> LanguageIdentifier:
    """Train a language identifier on the documents, holding out one of five folds."""
    return LanguageIdentifier.fit(
        read(spark, data_dir, "documents").filter(~_in_fold(0, of=5))
    )


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train a toxicity classifier on the labels, holding out one of five folds."""
    labels = read(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return ToxicityClassifier.fit(read(spark, data_dir, "documents"), labels)


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = split_into_pieces(
        documents, load_vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents as in ``packing_plan`` and return one row of token ids per sequence."""
    pieces = split_into_pieces(
        documents, load_vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = read(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding", 64)
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    return find_duplicates(read(spark, data_dir, "documents")).drop("text_hash")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.9 Jaccard similarity over three-word shingles."""
    clusters = cluster_near_duplicates(
        read(spark, data_dir, "documents"), width=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokens = load_vocabulary().round_trip("text").alias("tokens")
    ids_csv = array_join(col("tokens.ids").cast("array<string>"), ",")
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", tokens)
        .select(
            "doc_id",
            size("tokens.ids").cast("long").alias("n_tokens"),
            sha2(ids_csv, 256).alias("ids_sha256"),
            sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and a held-out flag."""
    prediction = (
        train_language_identifier(spark, data_dir).predict("text").alias("guess")
    )
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", _in_fold(0, of=5).alias("held_out"), prediction)
        .select("doc_id", "held_out", "guess.*")
        .withColumnsRenamed({"language": "lang_pred", "probability": "score"})
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on six of seven folds."""
    return InterpolatedModel.fit(
        read(spark, data_dir, "documents"), _in_fold(2, of=7)
    ).scores()


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and a held-out flag."""
    score = train_toxicity_classifier(spark, data_dir).score("text").alias("score")
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", _in_fold(0, of=5).alias("held_out"), score)
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(read(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
