"""Monitor deployed models for feature drift and prediction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowprep.operators.cleaning import select_valid_flows
from flowprep.operators.metrics import compute_class_metrics
from flowprep.operators.scaling import compute_drift
from flowprep.runtime import prepare_job_folder
from flowprep.sources import artifacts
from flowprep.sources.folders import Folder
from flowprep.sources.tables import read_table, stream_table
from flowprep.streaming.deliveries import EVENT_KEY_COLUMNS, first_deliveries
from flowprep.streaming.sinks import UpsertTable, run_stream


def stream_scaler_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running ``statistics`` for each input feature of the live feed, with its drift from the saved scaler."""
    output = prepare_job_folder(spark, "stream_scaler_refresh", output_dir)
    scaler = artifacts.load_scaler(Folder(spark, model_dir or data_dir))
    valid_df = select_valid_flows(
        stream_table(spark, data_dir, "live_flows"),
        scaler.features,
        keep=EVENT_KEY_COLUMNS,
    )
    stats_df = compute_drift(first_deliveries(valid_df), scaler)
    table = UpsertTable(output / "statistics", stats_df.schema, ["feature"])
    run_stream(stats_df, output, table.upsert, "update", every)
    features_df = read_table(spark, model_dir or data_dir, "saved_scaler").select(
        "feature"
    )
    return features_df.join(table.read(), "feature", "left").fillna(0, ["n_events"])


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each multiclass model's per-class metrics into ``measures`` as labelled predictions arrive."""
    output = prepare_job_folder(spark, "stream_model_metrics", output_dir)
    metrics_df = compute_class_metrics(stream_table(spark, data_dir, "class_scores"))
    table = UpsertTable(
        output / "measures", metrics_df.schema, ["model", "class_index"]
    )
    run_stream(metrics_df, output, table.upsert, "update", every)
    return table.read()
