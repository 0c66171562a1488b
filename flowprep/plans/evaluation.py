"""Evaluate the stored predictions of detectors (``binary_scores``) and multiclass models (``class_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, desc_nulls_last, get

from flowprep.operators import metrics
from flowprep.operators.curves import ScoreCounts, detector_outcomes
from flowprep.operators.lookups import join_lookup
from flowprep.runtime import prepare_job_folder
from flowprep.schema import BENIGN
from flowprep.sources.tables import read_table


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion counts, accuracy, precision, recall and F1."""
    return metrics.compute_binary_metrics(read_table(spark, data_dir, "binary_scores"))


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each multiclass model's accuracy and macro-averaged precision, recall and F1."""
    averages = metrics.compute_average_metrics(
        metrics.compute_class_metrics(read_table(spark, data_dir, "class_scores"))
    )
    return averages.select(
        "model",
        "n_rows",
        "n_classes",
        "accuracy",
        "macro_precision",
        "macro_recall",
        "macro_f1",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by actual and predicted class for each multiclass model."""
    return metrics.build_confusion_matrix(read_table(spark, data_dir, "class_scores"))


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each multiclass model's per-class and overall metrics, as a ``table`` and as ``text`` files."""
    output = prepare_job_folder(spark, "classification_report", output_dir)
    report = output.write_table(
        "table",
        metrics.build_classification_report(
            read_table(spark, data_dir, "class_scores")
        ),
    )
    metrics.write_report_text(report, output.path("text"))
    return report


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the detectors by F1 and then ROC AUC, and write the ``comparison`` table."""
    scores = read_table(spark, data_dir, "binary_scores")
    auc_by_model = ScoreCounts.exact(detector_outcomes(scores)).areas()
    model_metrics = metrics.compute_binary_metrics(scores).join(
        auc_by_model, "model", "left"
    )
    ranked = metrics.with_rank(model_metrics, desc("f1"), desc_nulls_last("auc"))
    comparison = ranked.select(
        "model", "place", "n_rows", "accuracy", *metrics.METRICS, "auc"
    )
    return prepare_job_folder(spark, "model_leaderboard", output_dir).write_table(
        "comparison", comparison
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map actual and predicted class indices to class names, and add the probability of the predicted class."""
    scores, classes = (
        read_table(spark, data_dir, name) for name in ("class_scores", "saved_classes")
    )
    for join_key in ("actual", "predicted"):
        class_lookup = classes.selectExpr(
            f"class_index AS {join_key}", f"class_name AS {join_key}_name"
        )
        scores = join_lookup(scores, class_lookup, join_key, "left")
    confidence = get("probabilities", "predicted").alias("confidence")
    return scores.select(
        "sample_id", "model", "actual_name", "predicted_name", confidence
    )


def missed_attacks_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's false negative count and rate per attack class.

    Both score tables are pre-aggregated by sample, so a heavily duplicated ``sample_id`` cannot skew the join.
    """
    attack_classes = read_table(spark, data_dir, "saved_classes").where(
        col("class_name") != BENIGN
    )
    samples = (
        read_table(spark, data_dir, "class_scores")
        .groupBy("sample_id")
        .agg(F.min("actual").alias("class_index"))
    )
    prediction_counts = (
        read_table(spark, data_dir, "binary_scores")
        .groupBy("sample_id", "model")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("predicted") != 1).alias("n_missed"),
        )
    )
    return (
        prediction_counts.join(
            join_lookup(samples, attack_classes, "class_index"), "sample_id"
        )
        .groupBy("model", "class_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_missed").alias("n_missed"))
        .withColumn("miss_rate", col("n_missed") / col("n_rows"))
    )
