"""Tests for language identification using synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from flowprep.llm.language import (
    LanguageLearner,
    LanguageModel,
    fit_temperature,
    count_ngrams,
    count_document_frequencies,
)
from tests.llm.samples import (
    SYLLABLES,
    collect_by_id,
    documents,
    prose,
    add_conflicting_columns,
)

LABELLED_ROWS = [
    (n, prose(n, 30, language), language)
    for n, language in enumerate(list(SYLLABLES) * 40)
]
INVALID_ROWS = [
    (None, None, "aa"),
    (-1, "123", "digits"),
    (-2, prose(0, 30, "aa"), None),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageLearner().fit(
        documents(spark, LABELLED_ROWS + INVALID_ROWS + LABELLED_ROWS[:5])
    )


def test_predicts_language_of_unseen_texts_ignoring_input_label(spark, model):
    expected = dict(enumerate(list(SYLLABLES) * 20))
    unseen_df = documents(
        spark,
        [(n, prose(1_000 + n, 12, language), "aa") for n, language in expected.items()],
    )
    predictions = collect_by_id(model.predict(unseen_df))
    assert {n: row.lang_pred for n, row in predictions.items()} == expected
    assert 0.8 < np.mean([row.score for row in predictions.values()]) < 1
    assert model.languages == tuple(SYLLABLES)


def test_save_and_load_preserve_predictions(spark, model, folder):
    model.save(folder)
    docs = documents(spark, LABELLED_ROWS[:9])
    assert collect_by_id(LanguageModel.load(folder).predict(docs)) == collect_by_id(
        model.predict(docs)
    )


def test_small_training_set_is_classified_correctly_and_retained(spark):
    docs = documents(spark, LABELLED_ROWS[:4])
    assert all(
        row.kept and row.lang_pred == row.lang
        for row in LanguageLearner().fit(docs).predict(docs).collect()
    )


def test_predict_handles_edge_case_rows(spark, model):
    mixed_language_text = prose(1, 2_000, "aa") + prose(2, 100_000, "cc")
    docs = documents(
        spark,
        [(0, None), (1, ""), (2, "12 !? 😀"), (None, mixed_language_text), (4, "漢")],
    )
    predictions = collect_by_id(
        model.predict(add_conflicting_columns(docs, "SCORE", "lang_pred"))
    )
    assert [
        (predictions[n].lang_pred, predictions[n].score, predictions[n].kept)
        for n in range(3)
    ] == [("und", 0, False)] * 3
    assert (
        predictions[None].lang_pred == "cc" and predictions[None]["odd.name"] == "mine"
    )
    assert predictions[4].lang_pred in SYLLABLES and not predictions[4].kept


def test_fit_is_independent_of_row_order_and_partitioning(spark, model):
    refitted_model = LanguageLearner().fit(
        documents(
            spark,
            (LABELLED_ROWS + INVALID_ROWS + LABELLED_ROWS[:5])[::-1],
            partitions=5,
        )
    )
    assert (
        np.array_equal(refitted_model.weights, model.weights)
        and refitted_model.temperature == model.temperature
    )


def test_downsampling_preserves_rare_language(spark):
    rows = [
        (n, prose(n, 20, language), language)
        for n, language in enumerate(["bb"] * 2_000 + ["cc"] * 3)
    ]
    assert LanguageLearner(max_examples=30).fit(documents(spark, rows)).languages == (
        "bb",
        "cc",
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageLearner().fit(documents(spark, []))
    assert empty_model.predict(documents(spark, [])).count() == 0
    assert empty_model.predict(documents(spark, [(0, "word")])).first()[-3:] == (
        "und",
        0,
        True,
    )


def test_ngram_counts_and_document_frequencies_match_reference(spark):
    texts = ["Abab, É!", "...", "é"]
    normalized_texts = [" abab é ", "", " é "]
    ngrams = [
        [text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]
        for text in normalized_texts
    ]
    _, counts, sizes = count_ngrams(pa.array(texts))
    assert list(map(sorted, np.split(counts, sizes.cumsum()[:-1]))) == [
        sorted(map(g.count, set(g))) for g in ngrams
    ]
    frequencies = count_document_frequencies(documents(spark, enumerate(texts)))
    assert sorted(frequencies[frequencies > 0]) == sorted(
        sum(ngram in g for g in ngrams) for ngram in set().union(*ngrams)
    )


def test_single_ftrl_step_matches_expected_weights_and_l1_zeroes_weak_features():
    learner = LanguageLearner(epochs=1, learning_rate=2, smoothing=1, l1=0.1, l2=0.25)
    weights = learner.follow_the_leader(
        [(np.array([0, 1]), np.array([1, 0.1], np.float32), 0)], 2, 2
    )
    np.testing.assert_allclose(weights, [[0.4, -0.4], [0, 0]], atol=1e-6)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (4_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
