"""Clean, deduplicate and label the ``flows`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from flowprep.functions.labels import (
    caseless_attack_flag,
    class_name,
    exact_attack_flag,
)
from flowprep.functions.numbers import all_finite
from flowprep.functions.vectors import assemble_features
from flowprep.operators.classes import LabelEncoder, with_balanced_weights
from flowprep.operators.cleaning import (
    filter_attacks,
    class_counts,
    drop_invalid_rows,
    deduplicate_records,
    estimate_distinct_records,
    count_invalid_values,
    select_labelled_flows,
)
from flowprep.runtime import run_concurrently, prepare_job_folder
from flowprep.schema import FEATURES
from flowprep.sources import artifacts
from flowprep.sources.csv_sets import read_csv_set, write_csv_set
from flowprep.sources.tables import read_table


def clean_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a model-ready ``flows`` table: drop identifiers and rows with invalid features, and trim labels."""
    output = prepare_job_folder(spark, "clean_flows", output_dir)
    flows_df = read_table(spark, data_dir, "flows")
    valid_df = flows_df.where(all_finite(flows_df, FEATURES)).withColumn(
        "label", class_name()
    )
    clean_df = output.write_table(
        "flows", valid_df.selectExpr("row_id", *FEATURES, "label")
    )
    output.write_lines(artifacts.FEATURE_NAMES_FILE, FEATURES)
    n_before, n_after = run_concurrently(spark, flows_df.count, clean_df.count)
    output.report(
        rows_before=n_before, rows_removed=n_before - n_after, rows_after=n_after
    )
    return clean_df.select("row_id", "label", assemble_features(FEATURES))


def dedup_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop invalid rows, deduplicate and write ``flows``. Flows that differ in an identifier are not duplicates."""
    output = prepare_job_folder(spark, "dedup_flows", output_dir)
    flows_df = read_table(spark, data_dir, "flows")
    deduplicated_df = output.write_table(
        "flows", deduplicate_records(drop_invalid_rows(flows_df))
    )
    n_before, n_after = run_concurrently(spark, flows_df.count, deduplicated_df.count)
    output.report(rows_before=n_before, rows_after=n_after)
    return deduplicated_df.select("row_id", "flow_id", "label", "n_copies")


def approx_distinct_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct valid flows per label, avoiding the shuffle that deduplication requires."""
    return estimate_distinct_records(
        drop_invalid_rows(read_table(spark, data_dir, "flows")), "label"
    )


def invalid_values_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per feature, to show which features cause rows to be dropped."""
    return count_invalid_values(read_table(spark, data_dir, "flows"))


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the valid, labelled flows as the CSV dataset ``flows`` and read them back as a consumer would."""
    output = prepare_job_folder(spark, "csv_round_trip", output_dir)
    flows_df = drop_invalid_rows(
        read_table(spark, data_dir, "flows").selectExpr("row_id", *FEATURES, "label")
    )
    write_csv_set(output, "flows", flows_df)
    output.write_lines(artifacts.FEATURE_NAMES_FILE, FEATURES)
    return read_csv_set(output, "flows", flows_df.schema).select(
        "row_id", assemble_features(FEATURES), "label"
    )


def binary_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each flow as benign or attack by both exact and case-insensitive matching, and flag disagreements."""
    labels_df = read_table(spark, data_dir, "flows").select(
        "row_id",
        class_name().alias("stripped_label"),
        exact_attack_flag().alias("exact_label"),
        caseless_attack_flag().alias("caseless_label"),
    )
    count_aggs = [
        count_if(col(f"{rule}_label") == flag).alias(f"{rule}_{label_name}")
        for rule in ("exact", "caseless")
        for flag, label_name in enumerate(("benign", "attack"))
    ]
    prepare_job_folder(spark, "binary_labels", output_dir).report(
        **labels_df.agg(*count_aggs).first().asDict()
    )
    return labels_df.withColumn(
        "rules_differ", expr("coalesce(caseless_label != exact_label, false)")
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per class before and after cleaning, to show the class imbalance that sampling must correct."""
    return class_counts(read_table(spark, data_dir, "flows"))


def encode_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each labelled flow's class as a dense index, and save the mapping for decoding predictions."""
    flows_df = read_table(spark, data_dir, "flows").where(col("label").isNotNull())
    classes_df = flows_df.select("row_id", class_name().alias("class_name"))
    encoder = LabelEncoder.fit(classes_df)
    artifacts.save_classes(
        prepare_job_folder(spark, "encode_labels", output_dir) / "models", encoder
    )
    return encoder.encode(classes_df)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each attack flow so that rare and common classes contribute equally to training."""
    attacks_df = select_labelled_flows(
        filter_attacks(read_table(spark, data_dir, "flows"))
    )
    return with_balanced_weights(
        attacks_df.select("row_id", "class_name"), "class_name"
    )
