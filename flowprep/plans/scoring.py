"""Apply and inspect saved models. Models are loaded from ``model_dir``, which defaults to ``data_dir``.

The live feed contains duplicate events. Rows are scored before any shuffle and only the narrow results are
deduplicated, which is far cheaper than shuffling 80 input columns per row.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from flowprep.functions.numbers import all_finite
from flowprep.functions.vectors import map_features, assemble_features, expand_features
from flowprep.models.catalogue import TOP_COMPONENTS
from flowprep.models.deployed import DeployedModel
from flowprep.operators.cleaning import select_labelled_flows, select_valid_flows
from flowprep.operators.importance import accuracy_drops
from flowprep.operators.incidents import sessionize_alerts
from flowprep.operators.projection import COMPONENTS
from flowprep.runtime import run_concurrently, prepare_job_folder
from flowprep.schema import ALERT_SCORE_THRESHOLD, SEED
from flowprep.sources import artifacts
from flowprep.sources.captures import (
    parse_file_headers,
    read_capture_lines,
    parse_typed_rows,
)
from flowprep.sources.folders import Folder
from flowprep.sources.tables import read_table


def assign_saved_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the nearest cluster and centroid distance for each valid live event and saved model."""
    return _assign_nearest_clusters(
        read_table(spark, data_dir, "live_flows"), Folder(spark, model_dir or data_dir)
    )


def rank_unusual_flows(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, top: int = 100
) -> DataFrame:
    """Return the live events farthest from their nearest saved centroid; these outliers may be unknown attacks."""
    live_flows = read_table(spark, data_dir, "live_flows")
    models = Folder(spark, model_dir or data_dir)
    events = _assign_nearest_clusters(
        live_flows, models, "multiclass", ("source_ip", "destination_ip")
    ).drop("model")
    order = (desc("distance"), "event_id")
    return (
        events.orderBy(*order)
        .limit(top)
        .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def project_saved_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Project valid live events onto each saved model's components and write them to ``components/model=<name>``."""
    embeddings = artifacts.load_embeddings(Folder(spark, model_dir or data_dir))
    first_embedding = next(iter(embeddings.values()))
    events = map_features(
        select_valid_flows(
            read_table(spark, data_dir, "live_flows"),
            first_embedding.scaler.features,
            keep=["event_id"],
        ),
        lambda matrix: [embedding.apply(matrix) for embedding in embeddings.values()],
        ", ".join(f"features_{i} array<double>" for i in range(len(embeddings))),
    )
    unpivoted = events.dropDuplicates(["event_id"]).select(
        "event_id", _unpivot_by_model(list(embeddings), "features")
    )
    output = prepare_job_folder(spark, "project_saved_components", output_dir)
    pc_cols = first_embedding.projection.names
    written = output.write_table(
        "components", expand_features(unpivoted, pc_cols), partition_by=["model"]
    )
    return written.select("event_id", "model", assemble_features(pc_cols).alias("pcs"))


def detect_live_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each live event as benign or attack and write the ``events`` table; invalid events get a null score."""
    model = DeployedModel.load(spark, model_dir or data_dir, "binary")
    live_flows = read_table(spark, data_dir, "live_flows").select(
        "event_id", assemble_features(model.inputs)
    )
    events = (
        model.detect(live_flows)
        .dropDuplicates(["event_id"])
        .selectExpr(
            "event_id",
            "score IS NOT NULL AS scored",
            "score",
            f"int(score > {ALERT_SCORE_THRESHOLD}) AS predicted",
        )
    )
    return prepare_job_folder(spark, "detect_live_flows", output_dir).write_table(
        "events", events
    )


def alert_incidents(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    quiet_minutes: float = 15.0,
) -> DataFrame:
    """Sessionize the saved detector's live alerts into incidents per source IP, with a ``quiet_minutes`` timeout."""
    model = DeployedModel.load(spark, model_dir or data_dir, "binary")
    live_flows = read_table(spark, data_dir, "live_flows")
    scored = model.detect(
        select_valid_flows(
            live_flows, model.inputs, keep=["event_id", "source_ip", "started_at"]
        )
    )
    alerts = scored.where(col("score") > ALERT_SCORE_THRESHOLD).dropDuplicates(
        ["event_id"]
    )
    return sessionize_alerts(alerts, timedelta(minutes=quiet_minutes))


def classify_live_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the class and class probabilities of each valid live event, and write the ``events`` table."""
    output = prepare_job_folder(spark, "classify_live_flows", output_dir)
    model = DeployedModel.load(spark, model_dir or data_dir, "multiclass")
    live_flows = read_table(spark, data_dir, "live_flows")
    events = model.classify(
        select_valid_flows(live_flows, model.inputs, keep=["event_id"])
    ).dropDuplicates(["event_id"])
    written, n_skipped = run_concurrently(
        spark,
        lambda: output.write_table(
            "events",
            events.select("event_id", "class_index", "class_name", "probabilities"),
        ),
        live_flows.where(~all_finite(live_flows, model.inputs))
        .select("event_id")
        .distinct()
        .count,
    )
    output.report(events_skipped=n_skipped)
    return written


def detect_capture_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the rows of raw capture files, labelled or not, with the saved detector and write them to ``flows``.

    Returns the total, scored and flagged row counts and the maximum score for each file with data rows.
    """
    model = DeployedModel.load(spark, model_dir or data_dir, "binary")
    lines = read_capture_lines(spark, data_dir)
    flows = parse_typed_rows(lines, parse_file_headers(lines), model.inputs).drop(
        "is_valid"
    )
    scored = prepare_job_folder(spark, "detect_capture_flows", output_dir).write_table(
        "flows", model.detect(flows)
    )
    return scored.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count("score").alias("n_scored"),
        count_if(col("score") > ALERT_SCORE_THRESHOLD).alias("n_flagged"),
        F.max("score").alias("max_score"),
    )


def evaluate_saved_detector(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved detector's alert rate per class: recall for attacks, false positive rate for ``BENIGN``."""
    model = DeployedModel.load(spark, model_dir or data_dir, "binary")
    flows = select_labelled_flows(
        read_table(spark, data_dir, "flows"), model.inputs
    ).select("class_name", "features")
    n_flagged = count_if(col("score") > ALERT_SCORE_THRESHOLD)
    return (
        model.detect(flows)
        .groupBy("class_name")
        .agg(
            count("*").alias("n_flows"),
            n_flagged.alias("n_flagged"),
            (n_flagged / count("*")).alias("flagged_share"),
            avg("score").alias("mean_score"),
        )
    )


def permutation_importances(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Compute the drop in the saved detector's accuracy when each raw input feature is permuted."""
    model = DeployedModel.load(spark, model_dir or data_dir, "binary")
    flows = select_labelled_flows(read_table(spark, data_dir, "flows"), model.inputs)
    eval_set = flows.selectExpr("row_id", "binary_label AS label", "features")
    return accuracy_drops(
        eval_set,
        lambda matrix: model.margins(matrix).argmax(axis=1),
        model.inputs,
        seed,
    )


def saved_model_importances(
    spark: SparkSession, data_dir: str, top: int = TOP_COMPONENTS
) -> DataFrame:
    """Return the most important components of each saved boosted model, ranked by mean split gain."""
    trees = read_table(spark, data_dir, "saved_trees")
    splits = (
        trees.select("model", inline("nodes"))
        .where(col("leaf").isNull())
        .select("model", "component", "gain")
    )
    all_components = (
        trees.select("model")
        .distinct()
        .selectExpr("model", f"explode(sequence(1, {COMPONENTS})) AS component")
    )
    model_window = Window.partitionBy("model")
    return (
        splits.withColumn("is_split", lit(True))
        .unionByName(all_components, allowMissingColumns=True)
        .groupBy("model", "component")
        .agg(
            count("is_split").alias("n_splits"),
            coalesce(avg("gain"), lit(0.0)).alias("gain"),
        )
        .withColumn(
            "importance",
            coalesce(try_divide("gain", F.sum("gain").over(model_window)), lit(0.0)),
        )
        .withColumn(
            "place", row_number().over(model_window.orderBy(desc("gain"), "component"))
        )
        .where(col("place") <= top)
        .selectExpr(
            "model",
            "place",
            "concat('PC', component) AS feature",
            "n_splits",
            "importance",
        )
    )


def _assign_nearest_clusters(
    live_flows: DataFrame,
    models: Folder,
    model_name: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    scaler, clusterings = run_concurrently(
        models.spark,
        lambda: artifacts.load_scaler(models),
        lambda: artifacts.load_clusterings(models),
    )
    model_names = [model_name] if model_name else list(clusterings)

    def assign_clusters(matrix: np.ndarray) -> list[np.ndarray]:
        scaled = scaler.apply(matrix)
        return [
            column
            for name in model_names
            for column in clusterings[name].nearest(scaled)
        ]

    events = map_features(
        select_valid_flows(live_flows, scaler.features, keep=["event_id", *keep]),
        assign_clusters,
        ", ".join(
            f"cluster_no_{i} int, distance_{i} double" for i in range(len(model_names))
        ),
    ).dropDuplicates(["event_id"])
    return events.select(
        "event_id", *keep, _unpivot_by_model(model_names, "cluster_no", "distance")
    )


def _unpivot_by_model(models: list[str], *columns: str) -> Column:
    """Unpivot the columns ``<name>_0``, ``<name>_1``, etc. into one row per model."""
    structs = [
        struct(
            lit(model).alias("model"),
            *(col(f"{name}_{i}").alias(name) for name in columns),
        )
        for i, model in enumerate(models)
    ]
    return inline(array(*structs))
