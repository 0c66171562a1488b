"""Write evaluation reports for a model's test set predictions."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from flowprep.operators import metrics
from flowprep.operators.curves import (
    PER_CLASS,
    Curves,
    ScoreCounts,
    detector_outcomes,
    one_vs_rest_outcomes,
)
from flowprep.runtime import checkpoint_dataframe, run_concurrently, write_tables
from flowprep.sources.folders import Folder


def write_test_reports(
    folder: Folder, predictions: DataFrame, binary: bool
) -> dict[str, Any]:
    """Write a model's metrics, confusion matrix, classification report and curves, and return the summary metrics.

    Multiclass models get both micro-averaged (``micro_*``) and per-class (``class_*``) curves.
    """
    writers = [_write_metrics, _write_pooled_curves]
    summary_metrics, auc, *_ = run_concurrently(
        folder.spark,
        *(partial(write, folder, predictions, binary) for write in writers),
        lambda: folder.write_table(
            "confusion_matrix", metrics.build_confusion_matrix(predictions)
        ),
        lambda: metrics.write_report_text(
            metrics.build_classification_report(predictions),
            folder.path("class_report"),
        ),
        *([] if binary else [partial(_write_class_curves, folder, predictions)]),
    )
    return {**summary_metrics, "auc": auc}


def _write_metrics(
    folder: Folder, predictions: DataFrame, binary: bool
) -> dict[str, Any]:
    if binary:
        metrics_df = metrics.compute_binary_metrics(predictions)
    else:
        metrics_df = metrics.compute_average_metrics(
            metrics.compute_class_metrics(predictions)
        )
    return (
        folder.write_table("measures", metrics_df)
        .drop("model", "n_rows", "n_classes")
        .first()
        .asDict()
    )


def _write_pooled_curves(
    folder: Folder, predictions: DataFrame, binary: bool
) -> float | None:
    prefix, get_outcomes = (
        ("", detector_outcomes) if binary else ("micro_", one_vs_rest_outcomes)
    )
    curves = _checkpoint_curves(ScoreCounts.exact(get_outcomes(predictions)).curves())
    tables = {
        "roc_area": curves.areas(),
        "roc": curves.roc(),
        "precision_recall": curves.precision_recall(),
    }
    auc_df, *_ = write_tables(
        folder, {prefix + name: table for name, table in tables.items()}
    )
    return auc_df.first().auc


def _write_class_curves(folder: Folder, predictions: DataFrame) -> None:
    curves = _checkpoint_curves(
        ScoreCounts.exact(one_vs_rest_outcomes(predictions), PER_CLASS).curves()
    )
    write_tables(folder, {"class_roc": curves.roc(), "class_roc_areas": curves.areas()})


def _checkpoint_curves(curves: Curves) -> Curves:
    return replace(curves, points=checkpoint_dataframe(curves.points))
