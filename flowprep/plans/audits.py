"""Audit jobs for training label conflicts, feature drift in live traffic and detector score calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from flowprep.operators.audits import (
    compute_label_agreement,
    compute_feature_drift,
    compute_calibration_bins,
    with_magnitude_bins,
)
from flowprep.operators.cleaning import select_labelled_flows, select_valid_flows
from flowprep.schema import FEATURES
from flowprep.sources.tables import read_table


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, labelled flows per class that have duplicate features, with matching or conflicting labels.

    Duplicates leak across a random split and inflate test scores. Flows that disagree with the majority label of
    their duplicates are irreducible errors for any model using these features, so they limit achievable accuracy.
    """
    return compute_label_agreement(
        select_labelled_flows(read_table(spark, data_dir, "flows"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the valid training flows and the valid live events.

    Compares full distributions because outliers dominate the mean of a long-tailed feature. A ``psi`` above 0.25
    is a common threshold for retraining. Redelivered events are deduplicated.
    """
    flows_df = with_magnitude_bins(
        select_valid_flows(read_table(spark, data_dir, "flows"), keep=[])
    )
    events_df = with_magnitude_bins(
        select_valid_flows(read_table(spark, data_dir, "live_flows"), keep=["event_id"])
    )
    drift_df = compute_feature_drift(flows_df, events_df.distinct()).withColumn(
        "feature", get(lit(list(FEATURES)), "place")
    )
    return drift_df.selectExpr(
        "feature", "n_before AS n_flows", "n_after AS n_events", "psi", "max_gap"
    )


def score_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compute reliability diagram bins that show whether each detector's scores are calibrated probabilities."""
    return compute_calibration_bins(read_table(spark, data_dir, "binary_scores"), bands)
