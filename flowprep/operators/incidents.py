"""Sessionize alerts into incidents, so analysts see one row per burst of alerts from a source."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lag, lit, pmod


def sessionize_alerts(alerts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group each ``source_ip``'s alerts into incidents, splitting on ``started_at`` gaps longer than ``max_gap``.

    Null sources are treated as one source, and a source's alerts with a null timestamp form its first incident.
    Alerts are pre-aggregated into time buckets of length ``max_gap``, so a bucket never spans two incidents. The
    window over each source then processes one row per bucket, regardless of alert volume.
    """
    if max_gap <= timedelta(0):
        raise ValueError("The pause that ends an incident must be positive")
    epoch_micros = expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', started_at)"
    )
    bucket_start = epoch_micros - pmod(
        epoch_micros, lit(max_gap // timedelta(microseconds=1))
    )
    buckets = alerts.groupBy("source_ip", bucket_start.alias("slot")).agg(
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
        count("*").alias("n_alerts"),
        F.max("score").alias("max_score"),
    )
    source_window = Window.partitionBy("source_ip").orderBy("slot")
    is_new_incident = coalesce(
        col("first_at") > lag("last_at").over(source_window) + lit(max_gap), lit(True)
    )
    return (
        buckets.withColumn("incident_no", count_if(is_new_incident).over(source_window))
        .groupBy("source_ip", "incident_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_alerts").alias("n_alerts"),
            F.max("max_score").alias("max_score"),
        )
    )
