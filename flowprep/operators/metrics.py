"""Compute classification metrics from ``(model, actual, predicted)`` rows.

All metrics derive from counts that are partially aggregated before the shuffle, which avoids skew by model or class.
Rows with a null ``actual`` are excluded, and a zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    format_number,
    format_string,
    lit,
    row_number,
    try_divide,
    when,
)

METRICS = ("precision", "recall", "f1")


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 columns computed from ``tp``, ``fp`` and ``fn``."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    ratios = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return counts.withColumns(
        {name: coalesce(try_divide(*ratio), lit(0.0)) for name, ratio in ratios.items()}
    )


def compute_binary_metrics(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics per model, treating class 1 as positive and all others as negative."""
    actual = col("actual") == 1
    pred = col("predicted") == 1
    conditions = {
        "tn": ~actual & ~pred,
        "fp": ~actual & pred,
        "fn": actual & ~pred,
        "tp": actual & pred,
    }
    counts = (
        predictions.where(col("actual").isNotNull())
        .groupBy("model")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    )
    return with_metrics(counts.withColumn("accuracy", expr("(tp + tn) / n_rows")))


def compute_confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the non-zero cells of each model's confusion matrix."""
    labelled_df = predictions.where(col("actual").isNotNull())
    return labelled_df.groupBy("model", "actual", "predicted").agg(
        count("*").alias("n_rows")
    )


def build_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return each model's dense confusion matrix over its observed classes, including zero counts."""
    counts = compute_confusion_counts(predictions)
    classes = counts.select(
        "model", explode(array("actual", "predicted")).alias("actual")
    ).distinct()
    class_pairs = classes.join(
        classes.withColumnRenamed("actual", "predicted"), "model"
    )
    return class_pairs.join(counts, ["model", "actual", "predicted"], "left").fillna(
        0, ["n_rows"]
    )


def compute_class_metrics(predictions: DataFrame) -> DataFrame:
    """Compute one-vs-rest counts and metrics per model and class, in a single aggregation to support streaming."""
    class_index = col("class_index")
    actual = col("actual") == class_index
    pred = col("predicted") == class_index
    counts = (
        predictions.where(col("actual").isNotNull())
        .withColumn(
            "class_index", explode(array_distinct(array("actual", "predicted")))
        )
        .groupBy("model", "class_index")
        .agg(
            count_if(actual & pred).alias("tp"),
            count_if(~actual & pred).alias("fp"),
            count_if(actual & ~pred).alias("fn"),
        )
    )
    return with_metrics(counts)


def compute_average_metrics(class_metrics: DataFrame) -> DataFrame:
    """Compute accuracy and the unweighted (``macro_``) and support-weighted (``weighted_``) averages per model."""
    support = col("tp") + col("fn")
    return class_metrics.groupBy("model").agg(
        F.sum(support).alias("n_rows"),
        count("*").cast("int").alias("n_classes"),
        (F.sum("tp") / F.sum(support)).alias("accuracy"),
        F.sum("tp").alias("n_correct"),
        *(avg(name).alias(f"macro_{name}") for name in METRICS),
        *(
            (F.sum(col(name) * support) / F.sum(support)).alias(f"weighted_{name}")
            for name in METRICS
        ),
    )


def build_classification_report(predictions: DataFrame) -> DataFrame:
    """Report metrics and support per model: one ``entry`` per class, plus accuracy and macro and weighted averages."""
    class_metrics = compute_class_metrics(predictions)
    summary_entries = compute_average_metrics(class_metrics).selectExpr(
        "model",
        """stack(3,
            'accuracy', NULL, NULL, accuracy,
            'macro avg', macro_precision, macro_recall, macro_f1,
            'weighted avg', weighted_precision, weighted_recall, weighted_f1
        ) AS (entry, precision, recall, f1)""",
        "n_rows AS support",
    )
    class_entries = class_metrics.selectExpr(
        "model", "string(class_index) AS entry", *METRICS, "tp + fn AS support"
    )
    return class_entries.unionByName(summary_entries)


def write_report_text(report: DataFrame, path: str, digits: int = 4) -> None:
    """Write a classification report as one fixed-width text file per ``model=<name>`` partition directory."""
    fmt = "%14s %10s %10s %10s %12s"
    metric_cols = (coalesce(format_number(name, digits), lit("")) for name in METRICS)
    entry_window = Window.partitionBy("model").orderBy(
        col("entry").try_cast("int").asc_nulls_last(), "entry"
    )
    header = when(col("line_no") == 1, fmt % ("", *METRICS, "support"))
    separator = when(col("entry") == "accuracy", "")
    (
        report.withColumn("line_no", row_number().over(entry_window))
        .withColumn(
            "text",
            concat_ws(
                "\n",
                header,
                separator,
                format_string(fmt, "entry", *metric_cols, "support"),
            ),
        )
        .sortWithinPartitions("model", "line_no")
        .select("model", "text")
        .write.mode("overwrite")
        .partitionBy("model")
        .text(path)
    )


def with_rank(models: DataFrame, *order_by: Column) -> DataFrame:
    """Add each model's rank as ``place``, breaking ties by model name. Expects one row per model."""
    return models.withColumn(
        "place", row_number().over(Window.orderBy(*order_by, "model"))
    )
