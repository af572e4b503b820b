import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    create_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillworks.llm import mixture
from tillworks.llm.language_model import InterpolatedModel

ORDER = 3
TEXTS = [
    None,
    "",
    "Ba KE\tli",
    "É é",
    "x" * 70_000,
    generate_text(0, 3000),
    "never seen before",
]
ROWS = [
    *enumerate(
        TEXTS
        + [generate_text(seed % 50, 5 + seed, ["ba", "ke", "li"]) for seed in range(60)]
    ),
    *[(2, TEXTS[2]), (None, "ba ke")],
]


def is_held_out(doc_id):
    return doc_id is not None and doc_id % 5 == 1


def extract_ngrams(text):
    """Return each token's n-grams, shortest first. None is the end token and "" is left padding."""
    tokens = [""] * (ORDER - 1) + words_of(text) + [None]
    ends = range(ORDER, len(tokens) + 1)
    return [[tuple(tokens[end - n : end]) for n in range(1, ORDER + 1)] for end in ends]


def count_ngrams(texts):
    ngrams = [
        ngram for text in texts for token in extract_ngrams(text) for ngram in token
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


TRAINING_TEXTS = [text for doc_id, text in ROWS if not is_held_out(doc_id)]
COUNTS, CONTEXTS = count_ngrams(TRAINING_TEXTS)
VOCABULARY_SIZE = sum(len(ngram) == 1 for ngram in COUNTS)


def estimates_of(token, counts=COUNTS, contexts=CONTEXTS):
    longest_match = [ngram for ngram in token if contexts[ngram[:-1]]][-1]
    estimates = [counts[ngram] / max(contexts[ngram[:-1]], 1) for ngram in token]
    return mixture.assign_buckets(len(longest_match), contexts[longest_match[:-1]]), [
        1 / (VOCABULARY_SIZE + 1),
        *estimates,
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_conflicting_columns(create_df(spark, ROWS))
    return InterpolatedModel.fit(
        docs_df, col("doc_id") % 5 == 1, ORDER, block_bytes=1500
    )


def test_scores_match_reference_counts(model):
    scores = model.scores().collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    for row in scores:
        tokens = extract_ngrams(dict(ROWS)[row.doc_id])
        unigram_counts = [COUNTS[token[0]] for token in tokens]
        laplace_probs = [
            (count + 1) / (CONTEXTS[()] + VOCABULARY_SIZE + 1)
            for count in unigram_counts
        ]
        interpolated_probs = [
            model.weights[bucket] @ probs for bucket, probs in map(estimates_of, tokens)
        ]
        assert (row.held_out, row.train_tokens) == (
            is_held_out(row.doc_id),
            CONTEXTS[()],
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            np.count_nonzero(unigram_counts),
        )
        assert row.base_score == pytest.approx(
            sum(map(math.log10, laplace_probs)), rel=1e-12
        )
        assert row.score == pytest.approx(
            sum(map(math.log10, interpolated_probs)), rel=1e-12
        )


def test_weights_approach_likelihood_of_exact_deleted_interpolation(model):
    events = []
    for text in TRAINING_TEXTS:
        doc_counts, doc_contexts = count_ngrams([text])
        leave_one_out_counts = COUNTS - doc_counts, CONTEXTS - doc_contexts
        events += [
            estimates_of(token, *leave_one_out_counts) for token in extract_ngrams(text)
        ]
    buckets, estimates = (np.array(column) for column in zip(*events))
    optimal_loglik = uniform_loglik = 0
    for bucket in set(buckets):
        probs = estimates[buckets == bucket].T
        prior = np.full(ORDER + 1, 1 / (ORDER + 1))
        optimal_loglik += np.log(
            mixture.maximise_likelihood(probs, np.ones(probs.shape[1]), prior) @ probs
        ).sum()
        uniform_loglik += np.log(prior @ probs).sum()
    model_loglik = np.log((model.weights[buckets] * estimates).sum(axis=1)).sum()
    assert model_loglik - uniform_loglik > 0.99 * (optimal_loglik - uniform_loglik) > 0


@pytest.mark.parametrize(
    "context", [("", ""), ("ba", "ke"), ("unseen", "ba"), ("ba", "unseen")]
)
def test_conditional_probabilities_sum_to_one(model, context):
    words = [ngram[0] for ngram in COUNTS if len(ngram) == 1] + ["unseen"]
    tokens = ([(*context, word)[-n:] for n in range(1, ORDER + 1)] for word in words)
    total = sum(
        model.weights[bucket] @ probs for bucket, probs in map(estimates_of, tokens)
    )
    assert total == pytest.approx(1)


def test_all_tokens_are_unknown_without_training_data(spark):
    (row,) = (
        InterpolatedModel.fit(create_df(spark, [(1, "a b")]), lit(True), 2)
        .scores()
        .collect()
    )
    assert row == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
