"""Tests for text statistics, quality voting rules and the rule ensemble."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowprep.llm.frames import sample_labelled_texts
from flowprep.llm.quality_rules import (
    AGAINST,
    FOR,
    LabelModel,
    drop_low_quality,
    expectation_maximisation,
)
from flowprep.llm.rule_ensemble import Condition, RuleEnsemble, RuleLearner
from flowprep.llm.statistics import count_texts, with_statistics
from flowprep.operators.lookups import create_local_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_low_quality_text,
    prose,
    add_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    ["a ", "a b c d ", "\n", " ", "\r", "é", "#", "\xa0", "\x1c", "😀", "a\n"]
)


def make_mixed_quality_texts(doc_ids):
    """Return (doc_id, text) rows, with low-quality text for IDs divisible by 5."""
    return [(n, prose(n) if n % 5 else make_low_quality_text(n)) for n in doc_ids]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


@settings(deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS, max_size=40).map("".join)
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_text_counts_match_reference(texts):
    actual = count_texts(pa.array(texts))
    for i, text in enumerate(texts):
        expected = brute_force.compute_text_counts(text)
        assert {name: actual[name][i] for name in expected} == expected


def test_additional_text_counts_match_known_values():
    actual = count_texts(pa.array(["Go go go, NOW!! 42 |\nÉtude ends.\n\nso so"]))
    expected = {
        "n_lines": 3,
        "n_finished_lines": 1,
        "n_letters": 22,
        "n_capitals": 5,
        "n_digits": 2,
    }
    expected |= {
        "n_doubled_marks": 1,
        "n_letter_words": 8,
        "n_plain_words": 7,
        "n_short_words": 5,
    }
    expected |= {"n_distinct_words": 9, "n_stutters": 1}
    assert {name: actual[name][0] for name in expected} == expected


def test_expectation_maximisation_recovers_prior_and_vote_probabilities():
    rng = np.random.default_rng(0)
    reject_probs = np.array([[0.95, 0.9, 0.8, 0.7, 0.4], [0.02, 0.05, 0.1, 0.05, 0.4]])
    true_labels = (rng.random(20_000) < 0.8).astype(int)
    votes = np.where(
        rng.random((len(true_labels), 5)) < reject_probs[true_labels], AGAINST, FOR
    )
    prior, vote_probs = expectation_maximisation(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert prior == pytest.approx(0.8, abs=0.01)
    np.testing.assert_allclose(vote_probs[:, :, AGAINST], reject_probs, atol=0.02)


def test_label_model_rejects_low_quality_texts_but_tolerates_one_negative_vote(spark):
    edge_case_rows = [
        (500, prose(1).replace("\n", " ") + " and"),
        (501, None),
        (502, prose(2, 19)),
        (None, f"{prose(3)} " * 900),
    ]
    stats_df = with_statistics(
        add_conflicting_columns(
            documents(spark, make_mixed_quality_texts(range(200)) + edge_case_rows),
            "n_words",
            "KEPT",
        )
    )
    model = LabelModel.fit(stats_df)
    actual = collect_by_id(model.assess(stats_df))
    assert [actual[n].kept for n in range(200)] == [n % 5 > 0 for n in range(200)]
    assert actual[500].n_objections == 1 and actual[500].kept
    assert all(actual[n].base_failed and not actual[n].kept for n in (501, 502, None))
    assert model.accuracies()["plain_word_share"] > model.accuracies()["stutter_share"]


def test_drop_low_quality_preserves_rows_and_columns_of_clean_corpus(spark):
    rows = [
        (n, prose(n, 25 + 5 * n, language))
        for n, language in enumerate(["aa", "bb", "cc"] * 40)
    ]
    docs = add_conflicting_columns(
        documents(spark, rows + rows[:3]), "kept", "original", "n_words"
    )
    assert sorted(drop_low_quality(docs).collect()) == sorted(docs.collect())


def test_sparse_rule_ensemble_classifies_unseen_texts(spark):
    labels_df = labels(
        spark,
        [
            *((n, int(n % 5 > 0)) for n in range(250)),
            (1, 1),
            (250, None),
            (None, 0),
            (999, 0),
        ],
    )
    model = RuleLearner(n_trees=8).fit(
        documents(spark, make_mixed_quality_texts([*range(260), 1, 2])), labels_df
    )
    unseen_df = add_conflicting_columns(
        documents(
            spark, [*make_mixed_quality_texts(range(300, 400)), (0, None), (1, "")]
        ),
        "score",
        "n_words",
    )
    predictions = collect_by_id(model.predict(unseen_df))
    assert [predictions[n].predicted for n in range(300, 400)] == [
        int(n % 5 > 0) for n in range(300, 400)
    ]
    assert 0 < len(model.weights) == len(model.describe()) < 30
    assert (
        0 <= predictions[0].score == predictions[1].score <= 1
        and predictions[0].n_words == "mine"
    )


def test_reloaded_ensemble_scores_by_weighted_sum_of_rules(spark, folder):
    is_long = Condition("n_words", True, 2.0)
    has_few_symbols = Condition("symbols_per_word", False, 1e-05)
    RuleEnsemble(-1.0, {(is_long,): 1.0, (is_long, has_few_symbols): 2.0}).save(folder)
    model = RuleEnsemble.load(folder)
    predictions = collect_by_id(
        model.predict(documents(spark, enumerate(["a b", "a b #", "a b c " * 300_000])))
    )
    assert [predictions[n].score for n in range(3)] == pytest.approx(
        1 / (1 + np.exp([1, 0, -2]))
    )
    assert [predictions[n].predicted for n in range(3)] == [0, 1, 1]


def test_single_class_model_predicts_smoothed_prior(spark):
    docs = documents(spark, make_mixed_quality_texts(range(3)))
    model = RuleLearner().fit(docs, labels(spark, [(0, 1), (1, 1)]))
    assert [row.score for row in model.predict(docs).collect()] == pytest.approx(
        [0.75] * 3
    )


def test_sampling_respects_size_limit_and_deduplicates_texts(spark):
    docs = documents(spark, [(n, f"text {max(n, 500)}") for n in range(1_000)])
    sample_df = sample_labelled_texts(
        docs,
        labels(spark, [(n, 1) for n in range(5_000)]),
        ["quality"],
        200,
        "doc_id",
        "text",
    )
    texts = [row.text for row in sample_df.collect()]
    assert 70 < len(texts) == len(set(texts)) < 130
