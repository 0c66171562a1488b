"""Tests for the toxicity classifier chain. The abusive words are invented, apart from a few mild real ones."""

import numpy as np

from flowprep.llm.linear import SparseMatrix, fit_logistic, sigmoid
from flowprep.llm.toxicity import ChainLearner, ClassifierChain
from flowprep.operators.lookups import create_local_df
from tests.llm.samples import collect_by_id, documents, prose, add_conflicting_columns


def to_sparse(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseMatrix(
        rows, columns, matrix[rows, columns].astype(float), *matrix.shape
    )


def make_comment(doc_id):
    """Return a comment with an insult if `doc_id` is divisible by 4 and a threat if it is divisible by 7."""
    return f"{prose(doc_id, 20)} {'Grobnik' * (doc_id % 4 == 0)} {'zappfle' * (doc_id % 7 == 0)}"


def test_reloaded_chain_predicts_categories_for_unseen_and_edge_case_texts(
    spark, folder
):
    rows = [(n, n % 4 == 0, n % 7 == 0, n % 4 == 0 or n % 7 == 0) for n in range(300)]
    rows += [rows[0], (300, None, True, True)]
    labels_df = create_local_df(
        spark, rows, "doc_id long, rude boolean, menace boolean, toxic boolean"
    )
    chain = ChainLearner().fit(
        documents(spark, [(n, make_comment(n)) for n in range(301)]),
        labels_df,
        labels_df.columns[1:],
    )
    assert chain.links[-1].earlier_weights.min() > 0
    chain.save(folder)

    edge_case_rows = [(0, None), (1, ""), (None, prose(0, 50) * 3_000 + " GROBNIKS!")]
    unseen_df = documents(
        spark, [(n, make_comment(n)) for n in range(400, 500)] + edge_case_rows
    )
    predictions = collect_by_id(
        ClassifierChain.load(folder).predict(
            add_conflicting_columns(unseen_df, "cues", "p_rude")
        )
    )
    for n in range(400, 500):
        assert [p > 0.5 for p in predictions[n][-3:]] == [
            n % 4 == 0,
            n % 7 == 0,
            n % 4 == 0 or n % 7 == 0,
        ]
    assert (
        predictions[0].p_toxic == predictions[1].p_toxic < 0.1
        and predictions[0].cues == "mine"
    )
    assert predictions[None].p_rude > 10 * predictions[0].p_rude


def test_seed_words_assign_categories_to_toxic_examples(spark):
    words = ["idiot", "scum", "grobnik", *[""] * 7]
    docs = documents(
        spark, [(n, f"{prose(n, 20)} {words[n % 10]}") for n in range(310)]
    )
    labels_df = create_local_df(
        spark, [(n, int(n % 10 < 3)) for n in range(300)], "doc_id long, toxic int"
    )
    predictions = collect_by_id(
        ChainLearner().fit_seeded(docs, labels_df).predict(docs)
    )
    flags = [[int(p > 0.5) for p in predictions[n][-4:]] for n in range(300, 304)]
    assert flags == [[1, 0, 0, 1], [0, 1, 0, 1], [0, 0, 0, 1], [0, 0, 0, 0]]


def test_chain_uses_out_of_fold_predictions_to_avoid_label_leakage():
    target = np.random.default_rng(0).integers(2, size=200)
    learner = ChainLearner(min_association=-np.inf, l1=0.0)
    (first, second), (out_of_fold_probs, _) = learner.fit_links(
        to_sparse(np.eye(200)), {"first": target, "second": target}
    )
    assert ((first.intercept + first.word_weights > 0) == target).all()
    # Each example has a unique word, so every example in a held-out fold must get the same probability.
    assert (
        out_of_fold_probs.reshape(-1, learner.n_folds)
        == out_of_fold_probs[: learner.n_folds]
    ).all() and second.earlier_weights[0] < 1


def test_fit_logistic_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((500, 12)) < 0.2
    target = rng.random(500) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1] - 1)
    intercept, weights = fit_logistic(to_sparse(features), target, l1=5.0, l2=0.5)
    residuals = sigmoid(intercept + features @ weights) - target
    gradient = features.T @ residuals + 0.5 * weights
    assert (
        abs(residuals.sum()) < 0.05
        and (weights == 0).sum() > 5
        and np.abs(gradient).max() < 5.05
    )
    np.testing.assert_allclose(
        gradient[weights != 0], -5 * np.sign(weights[weights != 0]), atol=0.05
    )
