"""Select the landmark words whose kernel values form the feature space of a toxicity classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    sort_array,
    sqrt,
    substring,
)

from tillworks.llm import batches
from tillworks.llm.sentences import Sentences
from tillworks.llm.string_kernel import SubsequenceKernel
from tillworks.plans.execution import materialize

_PORTION_BYTES = 2**20
# Words that share their first five UTF-32 characters are treated as having the same stem.
_STEM_BYTES = 5 * 4
# Confidence level of the Wilson interval, in standard deviations.
_WILSON_Z_SCORE = 2


def choose_landmarks(
    examples: DataFrame, kernel: SubsequenceKernel, n_toxic: int, n_hard_negatives: int
) -> tuple[pa.Array, np.ndarray]:
    """Return landmark words and initial weights from labelled texts, or none if a class is absent.

    Selects the ``n_toxic`` words most confidently associated with toxic texts, by word and by stem.
    Adds ``n_hard_negatives`` similar words that are common in clean texts, which help define the
    decision boundary.
    """
    counts = materialize(_count_sentence_frequencies(examples))
    base_rate = counts.agg(F.sum("toxic") / F.sum("all")).first()[0] or 0
    if base_rate in (0, 1):
        return pa.array([], pa.binary()), np.zeros(0)

    stem_window = Window.partitionBy(substring("word", 1, _STEM_BYTES))
    word_score = _wilson_lower_bound(col("toxic"), col("all"))
    stem_score = _wilson_lower_bound(
        F.sum("toxic").over(stem_window), F.sum("all").over(stem_window)
    )
    score = (word_score + greatest(word_score, stem_score)) / 2 - base_rate
    words, scores = _best(
        counts.withColumn("merit", score).filter("toxic > 0"), n_toxic
    )
    weights = (scores - scores.min(initial=0)) ** 2
    spectrum = kernel.spectrum(words)

    def compute_similarity(other_words: pa.Array) -> pa.Array:
        return pa.array(kernel.project(other_words, spectrum, weights))

    similarity = batches.map_in_batches(
        compute_similarity, col("word"), "double", _PORTION_BYTES
    )
    candidates = counts.filter(~col("word").isin(words.to_pylist()))
    negatives, _ = _best(
        candidates.withColumn("merit", similarity * expr("log1p(all - toxic)")),
        n_hard_negatives,
    )
    return pa.concat_arrays([words, negatives]), np.append(
        weights, np.zeros(len(negatives))
    )


def _count_sentence_frequencies(examples: DataFrame) -> DataFrame:
    """Count the sentences containing each word: ``all``, and those found only in ``toxic`` texts.

    Sentences are deduplicated first, so that copies of a text do not inflate the counts.
    """

    def split_sentences(texts: pa.Array) -> pa.Array:
        parsed = Sentences.of(texts)
        words = batches.to_list_array(
            parsed.vocabulary.take(parsed.words), parsed.offsets
        )
        return batches.to_list_array(words, parsed.text_offsets)

    sentences = batches.map_texts(
        split_sentences, "text", "array<array<binary>>", _PORTION_BYTES
    )
    return (
        examples.select("label", explode(sentences).alias("words"))
        .groupBy(sort_array("words").alias("words"))
        .agg(F.min("label").alias("label"))
        .select("label", explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), count("*").alias("all"))
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval."""
    margin = _WILSON_Z_SCORE * sqrt(
        successes * (1 - successes / trials) + _WILSON_Z_SCORE**2 / 4
    )
    return (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2)


def _best(words: DataFrame, k: int) -> tuple[pa.Array, np.ndarray]:
    top_k = (
        words.select("word", "merit").orderBy(desc("merit"), "word").limit(k).toArrow()
    )
    return top_k["word"].combine_chunks(), top_k["merit"].to_numpy()
