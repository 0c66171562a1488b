"""Tests for evaluation and scoring against hand-computed results."""

from math import exp, inf

import pytest

from flowprep.operators.lookups import create_local_df
from flowprep.plans import curves, evaluation, scoring
from flowprep.schema import TABLE_SCHEMAS
from flowprep.sources.folders import Folder

# By descending score: three attacks, an attack tied with a benign flow, two benign flows, an attack, a benign flow.
OUTCOMES = [
    (1, 0.9),
    (1, 0.8),
    (1, 0.7),
    (1, 0.6),
    (0, 0.6),
    (0, 0.5),
    (0, 0.4),
    (1, 0.3),
    (0, 0.2),
]
INVALID_OUTCOMES = [(None, 0.95), (0, None), (0, inf)]


def make_leaf(value):
    return None, None, None, None, None, value


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("by-hand")))
    label_pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 2), (None, 3)]
    rows_by_table = {
        "binary_scores": [
            (0, "m", actual, 0, score) for actual, score in OUTCOMES + INVALID_OUTCOMES
        ],
        "class_scores": [
            (0, "m", actual, predicted, None) for actual, predicted in label_pairs
        ],
        "saved_scaler": [("duration_us", 1, 10.0, 2.0)],
        "saved_centres": [("binary", 0, [-1.0]), ("binary", 1, [3.0])],
        "saved_components": [("binary", 1, [1.0, 0.0], [2.0, 10.0])],
        "saved_trees": [
            (
                0,
                "binary",
                1,
                [
                    (1, 0.0, 1, 2, 1.0, None),
                    make_leaf(-2.0),
                    (1, 5.0, 3, 4, 1.0, None),
                    make_leaf(-0.5),
                    make_leaf(1.0),
                ],
            ),
            (1, "binary", 1, [make_leaf(0.5)]),
        ],
    }
    for name, rows in rows_by_table.items():
        folder.write_table(
            f"{name}.parquet", create_local_df(spark, rows, TABLE_SCHEMAS[name])
        )
    events = [(1, 8), (2, 12), (2, 12), (3, 14), (4, None)]
    folder.write_table(
        "live_flows.parquet",
        create_local_df(spark, events, "event_id bigint, duration_us bigint"),
    )
    return folder.location


def collect_by_threshold(df):
    return [
        tuple(row)
        for row in df.drop("model").orderBy("threshold", ascending=False).collect()
    ]


def test_roc_keeps_corners_and_endpoints_and_groups_tied_scores(spark, tables):
    assert collect_by_threshold(curves.roc_points(spark, tables)) == [
        (inf, 0, 0, 0.0, 0.0),
        (0.9, 1, 0, 0.2, 0.0),
        (0.7, 3, 0, 0.6, 0.0),
        (0.6, 4, 1, 0.8, 0.25),
        (0.4, 4, 3, 0.8, 0.75),
        (0.3, 5, 3, 1.0, 0.75),
        (0.2, 5, 4, 1.0, 1.0),
    ]
    assert curves.roc_auc(spark, tables).first().auc == (4 + 4 + 4 + 3.5 + 1) / 20


def test_precision_recall_runs_from_full_precision_to_full_recall(spark, tables):
    points = collect_by_threshold(curves.pr_points(spark, tables))
    assert len(points) == 9
    assert [points[0], points[4], points[-1]] == [
        (inf, 0, 0, 1, 0),
        (0.6, 4, 1, 0.8, 0.8),
        (0.2, 5, 4, 5 / 9, 1),
    ]


@pytest.mark.parametrize(
    ("percent", "point"), [(24.0, (0.7, 3, 0, 0.6, 0)), (25.0, (0.6, 4, 1, 0.8, 0.25))]
)
def test_alert_threshold_respects_false_positive_limit_without_splitting_ties(
    spark, tables, percent, point
):
    assert collect_by_threshold(curves.alert_thresholds(spark, tables, percent)) == [
        point
    ]


def test_macro_metrics_include_class_seen_only_in_predictions(spark, tables):
    precision = (1 + 1 / 2 + 0) / 3
    recall = (2 / 3 + 1 / 2 + 0) / 3
    f1 = (4 / 5 + 1 / 2 + 0) / 3
    assert evaluation.macro_metrics(spark, tables).first()[1:] == pytest.approx(
        (5, 3, 3 / 5, precision, recall, f1)
    )


def test_saved_model_scores_match_hand_computed_values(spark, tables):
    # The z-scores -1, 1 and 2 fall in clusters 0, 0 (a tie) and 1, and give the components -4, 0 (a tie) and 12.
    rows = scoring.detect_live_flows(spark, tables).orderBy("event_id").collect()
    assert [(row.scored, row.predicted) for row in rows] == [
        (True, 0),
        (True, 0),
        (True, 1),
        (False, None),
    ]
    assert [row.score for row in rows[:3]] == pytest.approx(
        [1 / (1 + exp(-margin)) for margin in (-1.5, 0, 1.5)]
    )
