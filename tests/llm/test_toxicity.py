import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tillworks.llm import batches
from tillworks.llm.sentences import MAX_WORDS, Sentences
from tillworks.llm.string_kernel import SubsequenceKernel
from tillworks.llm.svm import fit_svm, nystroem_map
from tillworks.llm.toxicity import ToxicityClassifier

LABEL_SCHEMA = "doc_id long, toxic int"
# All abusive text in this file is synthetic test data.
INSULTS = ("idiot", "moron", "stupid", "worthless")


def generate_text_with_word(seed, word):
    return f"{generate_text(seed, 20)} {word} {generate_text(-seed, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text_with_word(i, INSULTS[i % 4] if i < 80 else "") for i in range(300)
    ]
    labels = [(i, int(i < 80)) for i in range(300)]
    edge_case_texts = [(300, None), (301, ""), (None, "bake"), (0, texts[0])]
    edge_case_labels = [
        (300, 1),
        (301, 0),
        (None, 1),
        (100, None),
        (0, 0),
        (0, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*enumerate(texts), *edge_case_texts])
    )
    return ToxicityClassifier.fit(
        docs_df,
        with_conflicting_columns(
            create_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
        ),
    )


def scores(spark, model, texts):
    scored_df = create_df(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


def test_classifies_unseen_texts(spark, model):
    toxic_texts = [
        generate_text_with_word(1000 + i, word) for i, word in enumerate(INSULTS * 5)
    ]
    clean_texts = [
        None,
        "",
        "...",
        generate_text(1, 50_000),
        *(generate_text(2000 + i, 60) for i in range(20)),
    ]
    assert (
        0
        <= max(scores(spark, model, clean_texts))
        < 0.5
        < min(scores(spark, model, toxic_texts))
        <= 1
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "I.d.i.o.t!",
        "m o r o n",
        "stu-pid",
        "stuupid",
        "worthxless",
        "idiiot",
        "ＭＯＲＯＮ",
    ]
    assert (
        min(
            scores(
                spark, model, [generate_text_with_word(7, word) for word in obfuscated]
            )
        )
        > 0.5
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    assert (
        scores(spark, model, [generate_text(1, 400_000).replace(".", "") + " moron"])[0]
        > 0.5
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, labels):
    model = ToxicityClassifier.fit(
        create_df(spark, [(1, "moron")]), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert max(scores(spark, model, ["moron", None])) < 0.5


def test_sentences_split_on_punctuation_newlines_and_max_words():
    long_sentence = " ".join(f"w{i}" for i in range(MAX_WORDS + 1))
    parsed = Sentences.of(
        pa.array(["Ab, ab cd. E-f?\ngh.ij x y z", None, "a b", long_sentence])
    )
    words = [
        word.decode("utf-32-le")
        for word in parsed.vocabulary.take(parsed.words).to_pylist()
    ]
    sentences = batches.to_list_array(
        batches.to_list_array(pa.array(words), parsed.offsets), parsed.text_offsets
    )
    first, second, third, fourth = sentences.to_pylist()
    assert (first, second, third) == (
        [["ab", "cd"], ["ef"], ["ghij", "xyz"]],
        [],
        [["a", "b"]],
    )
    assert list(map(len, fourth)) == [MAX_WORDS, 1]


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 15, 0.5, 1)]
)
def test_kernel_matches_brute_force_subsequence_count(kernel):
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                skips := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_skips:
                weights["".join(padded[i] for i in indices)] += kernel.decay**skips
        norm = math.hypot(*weights.values())
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    words = ["cat", "cart", "a", "banana", "bandana", "größe"]
    vectors = [extract_features(word) for word in words]
    cosines = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    encoded = pa.array([word.encode("utf-32-le") for word in words])
    gram = kernel.matrix(encoded, kernel.spectrum(encoded))
    assert np.allclose(gram, cosines**kernel.degree)
    embeddings = gram @ nystroem_map(gram)
    assert np.allclose(embeddings @ embeddings.T, gram)


def test_svm_finds_maximum_margin():
    features = np.array([[0.0, 0], [0, 1], [-5, 0], [2, 0], [2, 1], [9, 9]])
    weights, bias = fit_svm(features, np.repeat([-1, 1], 3), np.full(6, 1e6))
    assert [*weights, bias] == pytest.approx([1, 0, -1], abs=1e-3)
