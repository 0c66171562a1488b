"""Exact and sketch-based ROC and precision-recall curves for the stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowprep.operators.curves import (
    PER_CLASS,
    ScoreCounts,
    detector_outcomes,
    one_vs_rest_outcomes,
)
from flowprep.sources.tables import read_table


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corner points of each detector's exact ROC curve."""
    return ScoreCounts.exact(_read_detector_outcomes(spark, data_dir)).curves().roc()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact ROC AUC."""
    return ScoreCounts.exact(_read_detector_outcomes(spark, data_dir)).areas()


def pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact precision-recall curve."""
    return (
        ScoreCounts.exact(_read_detector_outcomes(spark, data_dir))
        .curves()
        .precision_recall()
    )


def alert_thresholds(
    spark: SparkSession, data_dir: str, false_alarm_percent: float = 1.0
) -> DataFrame:
    """Select the threshold that maximises each detector's recall subject to a maximum false positive rate."""
    return (
        ScoreCounts.exact(_read_detector_outcomes(spark, data_dir))
        .curves()
        .operating_points(false_alarm_percent)
    )


def roc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC curve per multiclass model and class."""
    return (
        ScoreCounts.exact(_read_one_vs_rest_outcomes(spark, data_dir), PER_CLASS)
        .curves()
        .roc()
    )


def auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per multiclass model and class."""
    return ScoreCounts.exact(
        _read_one_vs_rest_outcomes(spark, data_dir), PER_CLASS
    ).areas()


def roc_micro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each multiclass model's micro-averaged ROC curve and AUC."""
    return (
        ScoreCounts.exact(_read_one_vs_rest_outcomes(spark, data_dir))
        .curves()
        .roc("auc")
    )


def pr_micro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each multiclass model's micro-averaged precision-recall curve."""
    return (
        ScoreCounts.exact(_read_one_vs_rest_outcomes(spark, data_dir))
        .curves()
        .precision_recall()
    )


def approx_roc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each detector's ROC curve on a 101-point grid for plotting, in a single pass at any input size."""
    return (
        ScoreCounts.sketched(_read_detector_outcomes(spark, data_dir))
        .curves()
        .roc_grid()
    )


def approx_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each class's one-vs-rest ROC AUC to within 0.001, in a single pass without shuffling the scores."""
    return ScoreCounts.sketched(
        _read_one_vs_rest_outcomes(spark, data_dir), PER_CLASS
    ).areas()


def _read_detector_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return detector_outcomes(read_table(spark, data_dir, "binary_scores"))


def _read_one_vs_rest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_vs_rest_outcomes(read_table(spark, data_dir, "class_scores"))
