"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel between two sentences is the sum of the string kernel over all their word pairs. It is
approximated using the most discriminative words as landmarks. A sentence's margin is then a sum
over its words, so each distinct word is compared with the landmarks once per batch. A text's score
is the maximum over its sentences. Scoring requires no shuffle.

A labelled text may have one or more sentences. Every sentence of a clean text is clean, while at
least one sentence of a toxic text is toxic. Following Andrews et al., "Support Vector Machines for
Multiple-Instance Learning", training alternates between selecting each text's highest-scoring
sentence and refitting the SVM on those sentences plus the clean ones from earlier passes.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillworks.llm import batches, ragged, training
from tillworks.llm.landmarks import choose_landmarks
from tillworks.llm.sentences import Sentences
from tillworks.llm.string_kernel import Spectrum, SubsequenceKernel
from tillworks.llm.svm import fit_svm, nystroem_map
from tillworks.plans.execution import materialize

_BATCH_BYTES = 2 * 2**20
_CLEAN_MARGIN = -1.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity classifier.

    Training samples at most ``per_label`` whole texts per class. Each of the ``passes`` collects
    one value per text and landmark to the driver. The landmarks are the ``suspects`` (the most
    discriminative words) and their ``look_alikes`` (similarly spelled words). ``cost`` is the SVM's
    C parameter, which trades off training error against regularisation.
    """

    per_label: int = 2000
    suspects: int = 192
    look_alikes: int = 128
    passes: int = 4
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted SVM with one coefficient per landmark and a bias."""

    kernel: SubsequenceKernel
    landmarks: Spectrum
    coefficients: np.ndarray
    bias: float = _CLEAN_MARGIN
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on document ``text`` joined on ``doc_id`` to a ``toxic`` label of 0 or 1.

        Null ids and labels are ignored, and conflicting labels resolve to 1. If either class has no
        text containing words, the model is left untrained and scores every text as clean.
        """
        examples = _labelled_sample(documents, labels, config.per_label)
        kernel = config.kernel
        landmark_words, initial_coefs = choose_landmarks(
            examples, kernel, config.suspects, config.look_alikes
        )
        model = cls(kernel, kernel.spectrum(landmark_words), initial_coefs)
        if not len(landmark_words):
            return model

        projection = nystroem_map(kernel.matrix(landmark_words, model.landmarks))
        model = replace(model, coefficients=projection @ (projection.T @ initial_coefs))
        # Seed the clean examples with the empty sentence (a zero vector).
        clean_features = np.zeros((1, projection.shape[1]))
        for _ in range(config.passes):
            features, is_toxic = model._worst_sentences(examples, projection)
            clean_features = np.concatenate([clean_features, features[~is_toxic]])
            weights, bias = _fit_balanced_svm(
                features[is_toxic], clean_features, config.cost
            )
            model = replace(model, coefficients=projection @ weights, bias=bias)
        logits = np.outer(features @ weights + bias, [0, 1])
        return replace(
            model, temperature=training.fit_temperature(logits, is_toxic.astype(int))
        )

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1 for a text of any length; 0.5 or higher is toxic.

        Nulls and texts without words get the score of an empty sentence.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            sentences = Sentences.of(texts)
            max_margins = ragged.reduce_segments(
                np.maximum, self._sums(sentences), sentences.text_offsets
            )
            return pa.array(
                (1 + np.tanh((max_margins + self.bias) / (2 * self.temperature))) / 2
            )

        return batches.map_texts(score_batch, text, "double", _BATCH_BYTES)

    def _sums(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's margin, excluding the bias."""
        word_scores = self.kernel.project(
            sentences.vocabulary, self.landmarks, self.coefficients
        )
        return ragged.reduce_segments(
            np.add, word_scores[sentences.words], sentences.offsets
        )

    def _worst_sentences(
        self, examples: DataFrame, projection: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features of each text's highest-scoring sentence and a mask of toxic labels.

        Texts without words are skipped.
        """
        n_features = projection.shape[1]

        def extract_features(texts: pa.Array) -> pa.Array:
            sentences = Sentences.of(texts)
            has_words = np.diff(sentences.text_offsets) > 0
            ranked = np.lexsort(
                (-self._sums(sentences), ragged.segment_ids(sentences.text_offsets))
            )
            word_ids, offsets = sentences.words_of(
                ranked[sentences.text_offsets[:-1][has_words]]
            )
            words = sentences.vocabulary.take(word_ids)
            word_features = self.kernel.project(words, self.landmarks, projection)
            features = ragged.reduce_segments(np.add, word_features, offsets).astype(
                np.float32
            )
            return batches.pack(
                features.ravel(), ragged.lengths_to_offsets(has_words * n_features)
            )

        features = batches.map_texts(
            extract_features, "text", "binary", _BATCH_BYTES // 2
        )
        table = (
            examples.select(features.alias("worst"), "label", "draw")
            .toArrow()
            .sort_by("draw")
        )
        values, offsets = batches.unpack(table["worst"], np.float32)
        return (
            values.reshape(-1, n_features),
            table["label"].to_numpy()[np.diff(offsets) > 0] == 1,
        )


def _labelled_sample(
    documents: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Return a stratified sample of labelled documents.

    Labels are sampled before the join so that they are small enough to broadcast.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    counts = {0: 1, 1: 1} | training.label_counts(valid_labels)
    sampled_labels = training.stratified_sample(valid_labels, counts, per_label)
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id", "label", "draw").agg(
        F.max("text").alias("text")
    )
    return materialize(deduplicated.repartition(training.NUM_SHARDS))


def _fit_balanced_svm(
    toxic: np.ndarray, clean: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the SVM with balanced class weights, so both classes have the same total cost."""
    class_sizes = np.array([len(toxic), len(clean)])
    costs = np.repeat(cost * class_sizes.mean() / class_sizes, class_sizes)
    return fit_svm(
        np.concatenate([toxic, clean]), np.repeat([1, -1], class_sizes), costs
    )
