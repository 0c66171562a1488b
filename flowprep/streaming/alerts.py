"""Streaming inference on the live feed using a saved model.

Records are scored before any shuffle, and irrelevant rows are filtered out before deduplication. As a result, only
narrow rows are shuffled, and each stream keeps state only for the events it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from flowprep.functions.vectors import assemble_features
from flowprep.models.deployed import DeployedModel
from flowprep.operators.cleaning import select_valid_flows
from flowprep.runtime import cached, prepare_job_folder
from flowprep.schema import ALERT_SCORE_THRESHOLD, BENIGN
from flowprep.sources.tables import stream_table
from flowprep.streaming.deliveries import EVENT_KEY_COLUMNS, first_deliveries
from flowprep.streaming.sinks import (
    AppendTable,
    UpsertTable,
    format_batch_name,
    run_stream,
)


def stream_detect_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append one row to ``alerts`` per event flagged by the saved detector, and report the invalid event count."""
    output = prepare_job_folder(spark, "stream_detect_flows", output_dir)
    model = DeployedModel.load(spark, model_dir or data_dir, "binary")
    flows_df = stream_table(spark, data_dir, "live_flows")
    scored_df = model.detect(
        flows_df.select(
            *EVENT_KEY_COLUMNS,
            "source_ip",
            "destination_ip",
            "started_at",
            assemble_features(model.inputs),
        )
    )
    is_invalid = col("score").isNull()
    events_df = first_deliveries(
        scored_df.where(is_invalid | (col("score") > ALERT_SCORE_THRESHOLD))
    )
    alerts_table = AppendTable(output / "alerts", events_df.schema)
    totals_folder = output / "skipped"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            alerts_table.append(batch_df.where(~is_invalid), batch_id)
            n_skipped = batch_df.where(is_invalid).count()
        # Add to the previous batch's total so that a replayed batch isn't counted twice.
        total_skipped = n_skipped + (
            totals_folder.read_json(format_batch_name(batch_id - 1)) if batch_id else 0
        )
        totals_folder.write_json(format_batch_name(batch_id), total_skipped)
        output.report(events_skipped=total_skipped)

    run_stream(events_df, output, write_batch, "append", every)
    return alerts_table.read()


def stream_alert_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert hourly event counts per predicted attack class into ``counts``. Late events update their own window."""
    output = prepare_job_folder(spark, "stream_alert_counts", output_dir)
    model = DeployedModel.load(spark, model_dir or data_dir, "multiclass")
    flows_df = stream_table(spark, data_dir, "live_flows").where(
        col("started_at").isNotNull()
    )
    counts_df = (
        model.classify(
            select_valid_flows(
                flows_df, model.inputs, keep=[*EVENT_KEY_COLUMNS, "started_at"]
            )
        )
        .where(col("class_name") != BENIGN)
        .select(
            *EVENT_KEY_COLUMNS,
            window("started_at", "1 hour").start.alias("window_start"),
            "class_name",
        )
        .transform(first_deliveries)
        .groupBy("window_start", "class_name")
        .agg(count("*").alias("n_alerts"))
    )
    table = UpsertTable(
        output / "counts", counts_df.schema, ["window_start", "class_name"]
    )
    run_stream(counts_df, output, table.upsert, "update", every)
    return table.read()


def stream_source_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score flows with the saved detector and upsert alert statistics per source IP into ``sources``.

    Built-in aggregates are partially computed before the shuffle, so a high-volume IP doesn't overload one task.
    """
    output = prepare_job_folder(spark, "stream_source_alerts", output_dir)
    model = DeployedModel.load(spark, model_dir or data_dir, "binary")
    flows_df = stream_table(spark, data_dir, "live_flows").where(
        col("source_ip").isNotNull()
    )
    is_alert = col("score") > ALERT_SCORE_THRESHOLD
    source_stats_df = (
        model.detect(
            select_valid_flows(
                flows_df,
                model.inputs,
                keep=[*EVENT_KEY_COLUMNS, "source_ip", "started_at"],
            )
        )
        .transform(first_deliveries)
        .groupBy("source_ip")
        .agg(
            count("*").alias("n_flows"),
            count_if(is_alert).alias("n_alerts"),
            F.max("score").alias("max_score"),
            F.min(when(is_alert, col("started_at"))).alias("first_alert_at"),
            F.max(when(is_alert, col("started_at"))).alias("last_alert_at"),
        )
    )
    table = UpsertTable(output / "sources", source_stats_df.schema, ["source_ip"])
    run_stream(source_stats_df, output, table.upsert, "update", every)
    return table.read()
