"""End-to-end jobs that build balanced, standardised train and test sets from raw capture files.

Each job writes CSV datasets to ``sets``, fitted artifacts to ``models``, plot data to ``tables``, and a
``summary.json`` in its output folder. A rerun overwrites them. Each job returns summary statistics of the written
datasets, so they can be validated before a long training run.

By default the features are those of the flow table. With ``discover_features`` they are inferred from the headers
(all columns except identifiers and the label), which supports captures from other exporters.

These jobs scale and oversample before splitting. Use ``prepare_train_fitted_set`` to avoid data leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, transform, when, xxhash64

from flowprep.functions.labels import class_name, exact_attack_flag
from flowprep.operators.capture_quality import feature_columns
from flowprep.operators.classes import BINARY_CLASSES, LabelEncoder, with_class_values
from flowprep.operators.feature_tables import (
    ATTACK_HEAT_MAP_FEATURES,
    build_correlation_table,
    top_variance_indices,
)
from flowprep.operators.moments import Moments
from flowprep.operators.projection import main_plane
from flowprep.operators.sampling import (
    ATTACK_ROWS,
    ROWS_PER_SIDE,
    RebalanceResult,
    balance_attacks,
    balance_binary_classes,
    shuffle_into_partitions,
)
from flowprep.operators.scaling import Scaler
from flowprep.operators.splitting import Split, stratified_split
from flowprep.runtime import (
    checkpoint_dataframe,
    run_concurrently,
    prepare_job_folder,
    write_tables,
)
from flowprep.schema import BENIGN, FEATURES, SEED
from flowprep.sources import artifacts
from flowprep.sources.captures import (
    parse_file_headers,
    read_capture_lines,
    parse_typed_rows,
)
from flowprep.sources.folders import Folder
from flowprep.sources.model_sets import LABEL_COLUMNS, ModelSet


def prepare_binary_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_side: int = ROWS_PER_SIDE,
    discover_features: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Build a balanced, standardised benign-vs-attack dataset from capture files, skipping unlabelled files.

    Returns the written row count and each feature's sum and sum of squares, per split and label.
    """
    output = prepare_job_folder(spark, "prepare_binary_set", output_dir)
    model_set, sample = write_binary_set(
        data_dir, output, per_side, discover_features, seed
    )
    n_clean = {label: sample.before.get(label, 0) for label in sample.after}
    stats = with_class_values(
        _aggregate_feature_sums(model_set, "split", "label"), "label", n_clean=n_clean
    )
    return stats.selectExpr(
        "split", "label AS binary_label", "n_clean", "n_rows", "z_sums", "z_squares"
    )


def prepare_attack_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    total: int = ATTACK_ROWS,
    discover_features: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Build a class-balanced, label-encoded, standardised attack-only dataset from capture files.

    Returns the written row counts and each feature's sum and sum of squares, per class.
    """
    output = prepare_job_folder(spark, "prepare_attack_set", output_dir)
    model_set, sample = write_attack_set(
        data_dir, output, total, discover_features, seed
    )
    stats = _aggregate_feature_sums(model_set, "label").withColumn(
        "class_name", model_set.classes.decode("label")
    )
    return with_class_values(stats, "class_name", n_clean=sample.before).selectExpr(
        "class_name",
        "label AS class_index",
        "n_clean",
        "n_rows - n_test AS n_train",
        "n_test",
        "z_sums",
        "z_squares",
    )


def write_binary_set(
    data_dir: str,
    output: Folder,
    per_side: int = ROWS_PER_SIDE,
    discover_features: bool = False,
    seed: int = SEED,
) -> tuple[ModelSet, RebalanceResult]:
    """Write all outputs of ``prepare_binary_set`` and return the dataset and its rebalancing result."""
    spark = output.spark
    lines = read_capture_lines(spark, data_dir)
    headers = checkpoint_dataframe(parse_file_headers(lines))
    labelled_headers = headers.where("has_label")
    skipped_files = headers.where("NOT has_label").select("file_name")
    features = feature_columns(labelled_headers) if discover_features else FEATURES
    # Invalid rows get a null label, so the sampling step counts them without an extra pass.
    label_expr = when(col("is_valid"), exact_attack_flag())
    flows = parse_typed_rows(lines, labelled_headers, features).select(
        "row_id", label_expr.alias("label"), "features"
    )
    sample = balance_binary_classes(flows, "label", per_side, seed)

    dataset = _SampledDataset.of(
        sample.rows.select(*flows.columns), sample.size, features, seed
    )
    tables = {
        "skipped_files": skipped_files,
        "class_counts": BINARY_CLASSES.count_table(spark, sample.after),
        "correlations": build_correlation_table(
            spark,
            dataset.moments,
            features,
            top_variance_indices(dataset.moments.spread()),
        ),
        "main_plane": main_plane(dataset.rows.drop("row_id"), dataset.moments),
    }
    model_set = dataset.write(output, LABEL_COLUMNS["binary"], BINARY_CLASSES, tables)
    output.report(
        files_skipped=skipped_files.count(),
        rows_read=sum(sample.before.values()),
        rows_invalid=sample.before.get(None, 0),
        rows_drawn=sample.size,
    )
    return model_set, sample


def write_attack_set(
    data_dir: str,
    output: Folder,
    total: int = ATTACK_ROWS,
    discover_features: bool = False,
    seed: int = SEED,
) -> tuple[ModelSet, RebalanceResult]:
    """Write all outputs of ``prepare_attack_set`` and return the dataset and its rebalancing result."""
    spark = output.spark
    lines = read_capture_lines(spark, data_dir)
    headers = checkpoint_dataframe(parse_file_headers(lines))
    features = feature_columns(headers) if discover_features else FEATURES
    # Benign rows keep their class name and invalid attacks get null, so sampling counts both without an extra pass.
    class_expr = when(col("is_valid") | (class_name() == BENIGN), class_name())
    flows = parse_typed_rows(
        lines, headers, features, numbers_if=class_name() != BENIGN
    )
    flows = flows.select("row_id", class_expr.alias("class_name"), "features")
    sample = balance_attacks(flows, "class_name", total, seed)

    encoder = LabelEncoder(tuple(sample.after))
    encoded = encoder.encode(sample.rows, code="label").withColumn(
        "row_id", xxhash64("label", "draw_no")
    )
    dataset = _SampledDataset.of(
        encoded.select("row_id", "label", "features"), sample.size, features, seed
    )
    tables = {
        "class_counts": encoder.count_table(
            spark, dict(enumerate(sample.after.values()))
        ),
        "correlations": build_correlation_table(
            spark, dataset.moments, features[:ATTACK_HEAT_MAP_FEATURES]
        ),
        "main_plane": main_plane(
            dataset.rows.drop("row_id"), dataset.moments, dataset.scaler
        ),
    }
    model_set = dataset.write(output, LABEL_COLUMNS["attacks"], encoder, tables)
    output.report(
        rows_read=sum(sample.before.values()),
        rows_benign=sample.before.get(BENIGN, 0),
        rows_invalid=sample.before.get(None, 0),
        rows_drawn=sample.size,
        oversampled=sample.oversampled,
    )
    return model_set, sample


class _SampledDataset(NamedTuple):
    """A shuffled sample of ``(row_id, label, features)`` rows with its moments, scaler and train/test split."""

    rows: DataFrame
    moments: Moments
    scaler: Scaler
    split: Split

    @classmethod
    def of(
        cls, rows: DataFrame, n_rows: int, features: Sequence[str], seed: int
    ) -> _SampledDataset:
        rows = checkpoint_dataframe(shuffle_into_partitions(rows, n_rows, seed))
        moments, split = run_concurrently(
            rows.sparkSession,
            lambda: Moments.measure(rows, len(features)),
            lambda: stratified_split(rows, "label", seed=seed),
        )
        return cls(rows, moments, moments.spread().scaler(features), split)

    def write(
        self,
        output: Folder,
        label: str,
        classes: LabelEncoder,
        tables: dict[str, DataFrame],
    ) -> ModelSet:
        scaled = self.split.map(self.scaler.transform)
        model_set, *_ = run_concurrently(
            output.spark,
            lambda: ModelSet.write(
                output / "sets", scaled, self.scaler.features, label, classes
            ),
            lambda: artifacts.save_scaler(output / "models", self.scaler),
            lambda: artifacts.save_classes(output / "models", classes),
            lambda: write_tables(output / "tables", tables),
        )
        return model_set


def _aggregate_feature_sums(model_set: ModelSet, *group_cols: str) -> DataFrame:
    summary = (
        Summarizer.metrics("sum", "normL2")
        .summary(array_to_vector(col("features")))
        .alias("summary")
    )
    counts = expr("count(*) AS n_rows"), expr("count_if(split = 'test') AS n_test")
    sums = {
        "z_sums": vector_to_array(col("summary.sum")),
        "z_squares": transform(
            vector_to_array(col("summary.normL2")), lambda norm: norm * norm
        ),
    }
    return (
        model_set.read_both()
        .groupBy(*group_cols)
        .agg(*counts, summary)
        .withColumns(sums)
        .drop("summary")
    )
