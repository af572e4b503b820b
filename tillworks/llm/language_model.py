"""An n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. The weights depend on the token's bucket, which is determined by its longest observed
context and that context's frequency. They are fitted on leave-one-out counts: each training
document is subtracted from the counts and predicted from the remaining documents.

The counts stay distributed. The model is never pruned, and only the weights are collected.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from tillworks.llm import mixture, ragged
from tillworks.llm.corpus_counts import count_keys, map_with_totals
from tillworks.llm.word_blocks import BLOCK_BYTES, WordBlock, ngram_keys, store_blocks
from tillworks.plans.execution import short_lived_shuffles

_END_OF_TEXT = 2

_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    "base_score double, score double"
)


@dataclass(frozen=True)
class TrainingSize:
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class InterpolatedModel:
    """A corpus with its n-gram counts and per-bucket mixture ``weights``."""

    blocks: DataFrame
    counts: list[DataFrame]
    size: TrainingSize
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        held_out: Column,
        order: int = 3,
        block_bytes: int = BLOCK_BYTES,
    ) -> Self:
        """Fit the model on ``text``, excluding documents where ``held_out`` is true.

        Each text is tokenized into words, with A-Z lowercased, plus an end-of-text token. Null text
        is treated as empty and so has one token. Texts are not truncated or deduplicated.
        """
        if not 1 <= order <= mixture.MAX_ORDER:
            raise ValueError(
                f"The order must be from 1 to {mixture.MAX_ORDER}, not {order}"
            )
        flagged_documents = documents.select(
            col("doc_id").cast("long").alias("doc_id"),
            held_out.eqNullSafe(True).alias("held_out"),
            "text",
        )
        blocks = store_blocks(flagged_documents, block_bytes)
        # The highest order has the largest shuffle, so run it first while storage use is lowest.
        counts = [
            count_keys(blocks, partial(_count_ngrams, order=n))
            for n in range(order, 0, -1)
        ][::-1]
        size = _compute_training_size(blocks, counts[0])
        cells = map_with_totals(
            blocks,
            counts,
            partial(_compute_leave_one_out_estimates, size=size),
            mixture.CELLS_SCHEMA,
        )
        with short_lived_shuffles(documents.sparkSession):
            return cls(blocks, counts, size, mixture.learn_weights(cells, order))

    def scores(self) -> DataFrame:
        """Score every document, including held-out ones. An empty corpus yields no rows.

        ``score`` is the text's log10 probability, and ``perplexity`` is normalised by ``n_tokens``.
        ``base_score`` is the log10 probability under an add-one unigram model, ``n_known`` counts
        in-vocabulary tokens, and ``train_tokens`` is the number of tokens in the training set.
        Both scores are 0 if there is no training data.
        """
        score_block = partial(_score_block, size=self.size, weights=self.weights)
        scored = map_with_totals(self.blocks, self.counts, score_block, _SCORE_SCHEMA)
        return scored.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


@dataclass(frozen=True)
class _Tokens:
    """The tokens of a block, with a mask selecting the training tokens."""

    values: np.ndarray
    offsets: np.ndarray
    is_training: np.ndarray

    @classmethod
    def of(cls, block: WordBlock) -> Self:
        offsets = block.offsets + np.arange(len(block.offsets))
        is_held_out = block.documents["held_out"].to_numpy(zero_copy_only=False)
        values = np.insert(block.words, block.offsets[1:], _END_OF_TEXT)
        return cls(values, offsets, np.repeat(~is_held_out, np.diff(offsets)))

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys and the index of the one ending at each token."""
        return np.unique(
            ngram_keys(self.values, self.offsets, order), return_inverse=True
        )


def _count_ngrams(block: WordBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens.of(block)
    keys, ngram_indices = tokens.ngrams(order)
    return keys, np.bincount(ngram_indices[tokens.is_training], minlength=len(keys))


def _compute_training_size(blocks: DataFrame, unigrams: DataFrame) -> TrainingSize:
    n_documents = blocks.select(explode("documents.held_out")).filter("NOT col").count()
    n_tokens, vocab_size = unigrams.agg(F.sum("n_counted"), F.sum("n_keys")).first()
    return TrainingSize(n_documents, n_tokens or 0, vocab_size or 0)


def _compute_leave_one_out_estimates(
    block: WordBlock, totals: list[np.ndarray], size: TrainingSize
) -> pa.Table:
    """Compute leave-one-document-out estimates and count training tokens by bucket and cell."""
    tokens = _Tokens.of(block)
    doc_indices = ragged.segment_ids(tokens.offsets)
    counts = []
    for order, total in enumerate(totals, 1):
        _, ngram_indices = tokens.ngrams(order)
        _, pair_ids = np.unique(doc_indices << 32 | ngram_indices, return_inverse=True)
        counts.append(
            total[ngram_indices] - np.bincount(pair_ids)[pair_ids] * tokens.is_training
        )
    n_other_tokens = (
        size.tokens - np.diff(tokens.offsets)[doc_indices] * tokens.is_training
    )
    estimates, buckets = _estimate_probabilities(
        counts,
        tokens.offsets,
        n_other_tokens,
        max(size.documents - 1, 0),
        size.vocabulary,
    )
    return mixture.count_tokens_by_cell(estimates, buckets, tokens.is_training)


def _score_block(
    block: WordBlock, totals: list[np.ndarray], size: TrainingSize, weights: np.ndarray
) -> pa.Table:
    tokens = _Tokens.of(block)
    counts = [total[tokens.ngrams(order)[1]] for order, total in enumerate(totals, 1)]
    n_train_tokens = np.full(len(tokens.values), size.tokens)
    estimates, buckets = _estimate_probabilities(
        counts, tokens.offsets, n_train_tokens, size.documents, size.vocabulary
    )
    mixture_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    add_one_probs = (counts[0] + 1) / (size.tokens + size.vocabulary + 1)
    return block.annotated(
        n_tokens=np.diff(tokens.offsets),
        n_known=ragged.reduce_segments(np.add, counts[0] > 0, tokens.offsets),
        train_tokens=np.full(len(block.documents), size.tokens),
        base_score=ragged.reduce_segments(
            np.add, np.log10(add_one_probs), tokens.offsets
        ),
        score=ragged.reduce_segments(np.add, np.log10(mixture_probs), tokens.offsets),
    )


def _estimate_probabilities(
    counts: list[np.ndarray],
    offsets: np.ndarray,
    n_tokens: np.ndarray,
    n_documents: int,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token estimates (a uniform row, then one row per order) and bucket ids.

    Every token except end-of-text has a successor, so a context's count equals that of the n-gram
    ending one token earlier. At the start of a text, the context count is the number of documents.
    """
    estimates = np.empty((len(counts) + 1, len(n_tokens)))
    estimates[0] = 1 / (vocab_size + 1)
    buckets = np.zeros(len(n_tokens), np.int32)
    context_counts = n_tokens
    for order, count in enumerate(counts, 1):
        estimates[order] = count / np.maximum(context_counts, 1)
        np.copyto(
            buckets,
            mixture.assign_buckets(order, context_counts),
            where=context_counts > 0,
        )
        context_counts = ragged.lag(count, offsets, n_documents)
    return estimates, buckets
