"""Language identification by logistic regression on TF-IDF weights of character n-grams.

Document frequencies are counted over all training documents. The weights are trained on a bounded
sample: in each epoch, every shard runs FTRL from the shared state, and the states are averaged. One
shard is held out for temperature calibration. Prediction requires no shuffle.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, make_valid_utf8

from tillworks.llm import batches, ragged, training
from tillworks.llm.characters import CharacterLookupTable, texts_to_code_points
from tillworks.llm.ftrl import FtrlOptimizer, SparseRows
from tillworks.plans.execution import materialize

UNDETERMINED = "und"

_LONGEST_NGRAM = 3
# N-grams are hashed to this many bits, leaving room in a uint32 for the row index within a batch.
_FEATURE_BITS = 18
_N_FEATURES = 2**_FEATURE_BITS
_PORTION_BYTES = 2**18
# The 32-bit multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# With fewer rows, the data is better used for training than held out for calibration.
_MIN_ROWS_TO_CALIBRATE = 100


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Its size depends only on the number of languages."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_per_language: int = 4000,
        epochs: int = 3,
        optimizer: FtrlOptimizer = FtrlOptimizer(),
    ) -> Self:
        """Train on the rows with non-null ``text`` and ``lang``.

        The weights are trained on at most ``max_per_language`` untruncated texts per language.
        ``doc_id`` is used only for sampling. Rows are not deduplicated.
        """
        batches.ship_package(documents.sparkSession)
        labelled = documents.select("doc_id", "text", col("lang").alias("label"))
        counts = training.label_counts(labelled)
        if not counts:
            return cls([UNDETERMINED], np.ones(_N_FEATURES), np.zeros((_N_FEATURES, 1)))
        languages = list(counts)
        examples = labelled.dropna(subset=["text", "label"])
        idf = _compute_idf(examples)

        class_index = array_position(lit(languages), col("label")) - 1
        sample = training.stratified_sample(examples, counts, max_per_language)
        sample = materialize(
            sample.select("text", class_index.alias("class"), "shard", "draw")
        )
        is_holdout = (col("shard") == 0) & lit(
            sum(counts.values()) >= _MIN_ROWS_TO_CALIBRATE
        )
        state = np.zeros((2, _N_FEATURES, len(languages)), np.float32)
        for _ in range(epochs):
            state = _train_epoch(state, sample.filter(~is_holdout), idf, optimizer)
        return cls(languages, idf, optimizer.weights(state))._calibrated(
            sample.filter(is_holdout)
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``language`` of the full text and its ``probability``.

        Ties go to the language that sorts first. Null texts and texts without letters get ``und``
        with probability 0. If the model had no training data, all other texts get ``und`` with
        probability 1.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            logits, has_letters = self._logits(texts)
            probabilities = np.exp(training.log_softmax(logits / self.temperature))
            predictions = np.where(
                has_letters, probabilities.argmax(axis=1), len(self.languages)
            )
            return batches.to_struct_array(
                language=pa.array([*self.languages, UNDETERMINED]).take(predictions),
                probability=probabilities.max(axis=1) * has_letters,
            )

        schema = "language string, probability double"
        return batches.map_texts(predict_batch, text, schema, _PORTION_BYTES)

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts, has_letters = count_hashed_ngrams(texts)
        return (
            _tf_idf(counts, self.idf).times(self.weights).astype(np.float64),
            has_letters,
        )

    def _calibrated(self, holdout: DataFrame) -> Self:
        n_classes = len(self.languages)

        def compute_logits(texts: pa.Array) -> pa.Array:
            return batches.to_list_array(
                self._logits(texts)[0].ravel(), n_classes * np.arange(len(texts) + 1)
            )

        logits = batches.map_texts(
            compute_logits, "text", "array<double>", _PORTION_BYTES
        )
        scored = holdout.select(logits.alias("logits"), "class").toArrow()
        matrix = (
            scored["logits"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_classes)
        )
        return replace(
            self,
            temperature=training.fit_temperature(matrix, scored["class"].to_numpy()),
        )


def _encode_character(character: str) -> int:
    """Return 0 for a word separator, else twice the lowercase code point, plus 1 for a letter."""
    category = unicodedata.category(character)[0]
    return 2 * ord(character.lower()[0]) + (category == "L") if category in "LM" else 0


_CHARACTER_CODES = CharacterLookupTable(_encode_character)


def count_hashed_ngrams(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return the hashed n-gram counts for each text, and whether the text contains a letter."""
    code_points, offsets = texts_to_code_points(texts)
    codes = _CHARACTER_CODES(code_points).view(np.uint32)
    padding = _LONGEST_NGRAM - 1
    has_letters = ragged.reduce_segments(np.bitwise_or, codes, offsets) & 1 == 1
    codes = np.insert(codes, np.repeat(offsets[1:], padding), 0)
    row_keys = np.arange(len(offsets), dtype=np.uint32) << _FEATURE_BITS
    char_row_keys = np.repeat(row_keys[:-1], np.diff(offsets) + padding)

    cells = []
    hashes = np.full(len(codes), _HASH_MULTIPLIER)
    for _ in range(_LONGEST_NGRAM):
        hashes = (np.roll(hashes, 1) + codes) * _HASH_MULTIPLIER
        cells.append(char_row_keys | hashes >> 32 - _FEATURE_BITS)
    cells, counts = ragged.value_counts(np.concatenate(cells))
    features = (cells % _N_FEATURES).astype(np.int64)
    return SparseRows(features, counts, np.searchsorted(cells, row_keys)), has_letters


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    return replace(counts, values=values).normalised()


def _compute_idf(examples: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition counts. An extra feature holds the document total."""

    def count_documents(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in partition:
            counts[-1] += len(batch)
            for rows in batches.iter_batch_slices(batch["text"], _PORTION_BYTES):
                np.add.at(
                    counts, count_hashed_ngrams(batch["text"][rows])[0].features, 1
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        examples.select(make_valid_utf8("text").alias("text"))
        .mapInArrow(count_documents, "feature long, count long")
        .groupBy("feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    frequencies = np.zeros(_N_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["count"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _train_epoch(
    state: np.ndarray, sample: DataFrame, idf: np.ndarray, optimizer: FtrlOptimizer
) -> np.ndarray:
    """Train one epoch per shard, then average each state cell over the shards that updated it."""

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state.copy()
        for batch in shard.sort_by("draw").to_batches(optimizer.batch_rows):
            features = _tf_idf(count_hashed_ngrams(batch["text"])[0], idf)
            optimizer.step(local_state, features, batch["class"].to_numpy())
        cells = np.flatnonzero((local_state != state).any(axis=0))
        grad_sums, squared_sums = local_state.reshape(2, -1)[:, cells]
        return pa.table({"cell": cells, "sum": grad_sums, "squares": squared_sums})

    updates = (
        sample.withColumn("text", make_valid_utf8("text"))
        .groupBy("shard")
        .applyInArrow(train_shard, "cell long, sum float, squares float")
        .groupBy("cell")
        .avg("sum", "squares")
        .toArrow()
    )
    cells, *means = (column.to_numpy() for column in updates.columns)
    merged_state = state.copy()
    merged_state.reshape(2, -1)[:, cells] = means
    return merged_state
