"""Train a detector incrementally on a stream of labelled flows, without reprocessing earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when

from flowprep.models.gaussian import IncrementalDetector
from flowprep.operators.cleaning import select_labelled_flows
from flowprep.operators.lottery import ticket
from flowprep.runtime import prepare_job_folder
from flowprep.schema import ALERT_SCORE_THRESHOLD, FEATURES, SEED
from flowprep.sources.folders import Folder
from flowprep.sources.tables import FILES_PER_BATCH, read_table, stream_table
from flowprep.streaming.sinks import format_batch_name, list_batch_numbers, run_stream


def learn_from_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    seed: int = SEED,
) -> DataFrame:
    """Train a binary attack detector on the files added to ``flows``, then score all flows with the latest model.

    The model for batch n is saved as ``models/batch=n`` and always starts from the model for batch n - 1, so
    replays are idempotent. About 20% of flows are held out for testing, based on their row ID.
    """
    output = prepare_job_folder(spark, "learn_from_stream", output_dir)
    models = output / "models"

    def prepare_examples(flows_df: DataFrame) -> DataFrame:
        split = when(
            pmod(ticket("hold out", seed, "row_id"), lit(5)) == 0, "test"
        ).otherwise("train")
        return select_labelled_flows(flows_df).select(
            "row_id", "binary_label", split.alias("split"), "features"
        )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        _load_model_after_batch(models, batch_id - 1).learn(batch_df).save(
            models / format_batch_name(batch_id)
        )

    train_df = prepare_examples(
        stream_table(spark, data_dir, "flows", files_per_batch)
    ).where("split = 'train'")
    run_stream(train_df, output, train_on_batch, "append", every)
    latest_model = _load_model_after_batch(
        models, max(list_batch_numbers(models), default=-1)
    )
    scored_df = latest_model.score(
        prepare_examples(read_table(spark, data_dir, "flows"))
    )
    return scored_df.withColumn(
        "predicted", (col("score") > ALERT_SCORE_THRESHOLD).cast("int")
    )


def _load_model_after_batch(models: Folder, batch_id: int) -> IncrementalDetector:
    if batch_id < 0:
        return IncrementalDetector.blank(len(FEATURES))
    return IncrementalDetector.load(models / format_batch_name(batch_id))
