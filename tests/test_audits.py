"""Tests for label conflicts, drift, calibration and alert sessionization against hand-computed results."""

from datetime import datetime, timedelta
from math import log, nan

import pytest

from flowprep.operators.audits import (
    compute_label_agreement,
    compute_feature_drift,
    compute_calibration_bins,
    with_magnitude_bins,
)
from flowprep.operators.incidents import sessionize_alerts
from flowprep.operators.lookups import create_local_df


def magnitudes(spark, *vectors):
    return with_magnitude_bins(
        create_local_df(
            spark, [(vector,) for vector in vectors], "features array<double>"
        )
    )


def test_label_agreement_uses_majority_vote_and_breaks_ties_by_first_class(spark):
    rows = [
        *[("b", [1.0])] * 3,
        ("a", [1.0]),
        ("a", [0.0]),
        ("c", [-0.0]),
        ("a", [2.0]),
        *[("c", [3.0])] * 2,
    ]
    agreement_df = compute_label_agreement(
        create_local_df(spark, rows, "class_name string, features array<double>")
    )
    assert sorted(agreement_df.collect()) == [
        ("a", 3, 3, 2, 2, 1),
        ("b", 3, 1, 3, 3, 0),
        ("c", 3, 2, 3, 1, 1),
    ]


def test_magnitude_bins_preserve_sign_and_separate_zero(spark):
    bins = (
        magnitudes(spark, [-1e300, -1.0, -0.0, 0.5, 1.0, 3.0, 3.5, 1e300])
        .first()
        .magnitudes
    )
    assert bins == [-127, -1, 0, 1, 1, 2, 3, 127]


def test_drift_is_reported_only_for_shifted_feature(spark):
    baseline_df = magnitudes(spark, [1.0, 5.0], [1.0, 5.0], [1.0, 5.0], [100.0, 5.0])
    current_df = magnitudes(spark, *[[90.0, 6.0]] * 4)
    drifted, stable = sorted(compute_feature_drift(baseline_df, current_df).collect())
    # With additive smoothing of 0.5 per bin, the proportions go from 0.7 and 0.3 to 0.1 and 0.9.
    assert tuple(drifted) == pytest.approx(
        (0, 4, 4, 0.6 * log(7) + 0.6 * log(3), 0.75)
    ) and stable == (1, 4, 4, 0, 0)
    assert min(compute_feature_drift(baseline_df, magnitudes(spark)).collect()) == (
        0,
        4,
        0,
        None,
        None,
    )


def test_calibration_ignores_unlabelled_rows_and_invalid_probabilities(spark):
    outcomes = [
        (0, 0.0),
        (1, 0.25),
        (0, 0.5),
        (1, 1.0),
        (None, 0.1),
        (1, None),
        (1, nan),
        (1, 1.5),
    ]
    predictions_df = create_local_df(
        spark,
        [("m", *row) for row in outcomes],
        "model string, actual int, score double",
    )
    lower, upper = sorted(compute_calibration_bins(predictions_df, 2).collect())
    assert lower == ("m", 1, 2, 0.125, 0.5, 0.75**2 / 2) and upper == (
        "m",
        2,
        2,
        0.75,
        0.5,
        0.5**2 / 2,
    )


def test_incident_spans_time_buckets_and_ends_only_when_gap_is_exceeded(spark):
    def to_timestamp(seconds):
        return (
            None
            if seconds is None
            else datetime(1970, 1, 1) + timedelta(seconds=seconds)
        )

    rows = [
        ("a", to_timestamp(seconds), 0.75)
        for seconds in (None, None, -59, 2, 2, 62, 121, 181.5)
    ] + [(None, to_timestamp(62), 1.0)]
    alerts_df = create_local_df(
        spark, rows, "source_ip string, started_at timestamp_ntz, score double"
    )
    assert sessionize_alerts(alerts_df, timedelta(minutes=1)).orderBy(
        "source_ip", "incident_no"
    ).collect() == [
        (None, 1, to_timestamp(62), to_timestamp(62), 1, 1.0),
        ("a", 1, None, None, 2, 0.75),
        ("a", 2, to_timestamp(-59), to_timestamp(-59), 1, 0.75),
        ("a", 3, to_timestamp(2), to_timestamp(121), 4, 0.75),
        ("a", 4, to_timestamp(181.5), to_timestamp(181.5), 1, 0.75),
    ]
