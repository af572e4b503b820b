import numpy as np
import pytest

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support.compare import collect_rows
from tillworks.llm import training
from tillworks.llm.ftrl import FtrlOptimizer, SparseRows
from tillworks.llm.language_id import LanguageIdentifier

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two use the same letters in different combinations.
SYLLABLES = {
    "aa": "ba ke li mo nu".split(),
    "bb": "bu ka le mi no".split(),
    "cc": "да ко ми не ру".split(),
}


def generate_labelled_texts(seeds, n_words):
    return [
        (generate_text(seed, n_words, SYLLABLES[lang]), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(generate_labelled_texts(range(80), 25))
    ]
    edge_cases = [
        (None, "ba ke", "aa"),
        (900, None, "aa"),
        (901, "", "bb"),
        (902, "zzz", None),
        rows[0],
    ]
    return with_conflicting_columns(
        create_df(spark, rows + edge_cases, LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageIdentifier.fit(labelled)


def collect_predictions(spark, model, texts):
    predictions_df = create_df(spark, enumerate(texts)).select(
        "doc_id", model.predict("text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_predicts_language_of_unseen_texts(spark, model):
    texts, languages = zip(*generate_labelled_texts(range(100, 130), 8))
    predicted, probabilities = zip(
        *collect_predictions(spark, model, [text.title() for text in texts])
    )
    assert predicted == languages
    assert 0.5 < min(probabilities) <= max(probabilities) <= 1


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(
        collect_predictions(spark, model, [None, "", " \n", "12 + 3 €", "́"])
    ) == {("und", 0.0)}


def test_long_text_prediction_is_not_limited_to_prefix(spark, model):
    text = "ba ke. " + "1234 " * 100_000 + generate_text(1, 200, SYLLABLES["cc"])
    assert collect_predictions(spark, model, [text])[0][0] == "cc"


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = LanguageIdentifier.fit(labelled.repartition(3))
    assert (
        np.allclose(refit_model.weights, model.weights)
        and refit_model.temperature == model.temperature
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1, "ba", None)], ("und", 1.0)),
        ([(1, "ba", "aa")], ("aa", 1.0)),
        ([(1, None, "bb"), (2, None, "aa")], ("aa", 0.5)),
    ],
    ids=["no language", "one language", "a tie"],
)
def test_predicts_with_degenerate_training_data(spark, rows, expected):
    model = LanguageIdentifier.fit(create_df(spark, rows, LABELLED_SCHEMA), epochs=1)
    assert collect_predictions(spark, model, ["ke", None]) == [expected, ("und", 0.0)]


def test_stratified_sample_is_capped_and_keeps_all_rare_label_rows(spark):
    examples_df = spark.range(5000).selectExpr(
        "id", "if(id < 5, 'rare', 'usual') AS label"
    )
    sample_df = training.stratified_sample(
        examples_df, training.label_counts(examples_df), per_label=200
    )
    counts = dict(collect_rows(sample_df.groupBy("label").count()))
    assert counts["rare"] == 5 and 150 < counts["usual"] <= 200


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert training.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_l1_penalty_zeroes_uninformative_feature():
    optimizer = FtrlOptimizer(l1=0.5)
    state = np.zeros((2, 3, 2))
    features = SparseRows(
        np.array([0, 2, 1, 2]), np.array([1, 1, 1, 0.9]), np.array([0, 2, 4])
    )
    for _ in range(30):
        optimizer.step(state, features, np.array([0, 1]))
    assert np.sign(optimizer.weights(state)).tolist() == [[1, -1], [-1, 1], [0, 0]]
