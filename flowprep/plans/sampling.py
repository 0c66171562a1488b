"""Rebalance, shuffle and split the ``flows`` table.

Sample sizes are exact, and results are deterministic for a given input and seed. Splits are written to a single
``sets`` table partitioned by ``split``, with one partition per set (e.g. ``sets/split=train``).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowprep.functions.labels import (
    caseless_attack_flag,
    class_name,
    exact_attack_flag,
)
from flowprep.functions.vectors import assemble_features, expand_features
from flowprep.operators.classes import with_class_values
from flowprep.operators.cleaning import (
    filter_attacks,
    select_labelled_flows,
    select_valid_flows,
)
from flowprep.operators.sampling import (
    ATTACK_ROWS,
    BENIGN_PER_ATTACK,
    CLASS_CAP,
    ROWS_PER_SIDE,
    balance_attacks,
    balance_binary_classes,
    cap_per_class,
    count_oversampled_copies,
    cut_benign,
    add_shuffle_index,
    oversample,
)
from flowprep.operators.scaling import Scaler
from flowprep.operators.splitting import (
    DEFAULT_TEST_FRACTION,
    random_split,
    stratified_split,
)
from flowprep.runtime import run_concurrently, prepare_job_folder
from flowprep.schema import FEATURES, SEED
from flowprep.sources import artifacts
from flowprep.sources.folders import Folder
from flowprep.sources.tables import read_table


def sample_balanced_binary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_side: int = ROWS_PER_SIDE,
    seed: int = SEED,
) -> DataFrame:
    """Sample equal numbers of benign and attack flows: ``per_side`` of each, capped at the minority class size."""
    output = prepare_job_folder(spark, "sample_balanced_binary", output_dir)
    flows = select_valid_flows(read_table(spark, data_dir, "flows")).withColumn(
        "binary_label", exact_attack_flag()
    )
    sample = balance_binary_classes(flows, "binary_label", per_side, seed)
    written = _write_flows(output, sample.rows)
    undersized_classes = [
        label for label in sample.after if sample.before.get(label, 0) < per_side
    ]
    output.report(
        available=sample.before, drawn=sample.after, short_sides=undersized_classes
    )
    return written.selectExpr("binary_label", "int(draw_no)", "row_id", "n_available")


def balance_attack_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    total: int = ATTACK_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Resample attack classes to equal size, ``total`` rows overall, sampling rare classes with replacement."""
    output = prepare_job_folder(spark, "balance_attack_classes", output_dir)
    attacks = select_valid_flows(
        filter_attacks(read_table(spark, data_dir, "flows"))
    ).withColumn("class_name", class_name())
    sample = balance_attacks(attacks, "class_name", total, seed)
    written = _write_flows(output, sample.rows)
    output.report(
        available=sample.before, drawn=sample.after, oversampled=sample.oversampled
    )
    return written.selectExpr(
        "class_name", "int(draw_no)", "row_id", "n_available", "with_replacement"
    )


def downsample_benign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_attack: Fraction = BENIGN_PER_ATTACK,
    seed: int = SEED,
) -> DataFrame:
    """Keep all attack flows and downsample benign flows to ``per_attack`` times the attack count."""
    output = prepare_job_folder(spark, "downsample_benign", output_dir)
    downsampled = cut_benign(
        _read_case_insensitive_binary_flows(spark, data_dir), per_attack, seed
    )
    _write_flows(output, downsampled.rows.where("kept").drop("kept"))
    output.report(before=downsampled.before, after=downsampled.after)
    return downsampled.rows.select("row_id", "binary_label", "kept")


def oversample_minority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Balance benign and attack flows by randomly oversampling the minority class, keeping all original rows."""
    output = prepare_job_folder(spark, "oversample_minority", output_dir)
    balanced = oversample(
        _read_case_insensitive_binary_flows(spark, data_dir), seed=seed
    )
    written = _write_flows(output, balanced.rows)
    output.report(before=balanced.before, after=balanced.after)
    return count_oversampled_copies(
        written.select("row_id", "binary_label", "copy_no"), balanced.oversampled
    )


def cap_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = CLASS_CAP,
    seed: int = SEED,
) -> DataFrame:
    """Randomly sample at most ``cap`` flows per raw label value."""
    output = prepare_job_folder(spark, "cap_classes", output_dir)
    capped = cap_per_class(_read_labelled_flows(spark, data_dir), "label", cap, seed)
    _write_flows(output, capped.rows.where("kept").drop("kept"))
    output.report(before=capped.before, after=capped.after)
    return with_class_values(capped.rows, "label", n_class=capped.before).select(
        "row_id", "label", "n_class", "kept"
    )


def shuffle_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write all flows, including invalid ones, in a reproducible random order recorded in ``shuffle_no``."""
    output = prepare_job_folder(spark, "shuffle_flows", output_dir)
    shuffled = output.write_table(
        "flows", add_shuffle_index(read_table(spark, data_dir, "flows"), seed)
    )
    return shuffled.select("row_id", "label", "shuffle_no")


def split_stratified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test: Fraction = DEFAULT_TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the flows into train and test sets, stratified by class."""
    output = prepare_job_folder(spark, "split_stratified", output_dir)
    split = stratified_split(
        _read_labelled_flows(spark, data_dir, "class_name"),
        "class_name",
        test,
        seed=seed,
    )
    written = _write_sets(output, split.rows)
    train_counts = split.sizes["train"]
    undersized_classes = [
        name
        for name in train_counts
        if train_counts[name] + split.sizes["test"][name] < 2
    ]
    output.report(
        train=train_counts,
        test=split.sizes["test"],
        classes_below_two_flows=undersized_classes,
    )
    return with_class_values(
        written.select("row_id", "class_name", "split"),
        "class_name",
        n_class_train=train_counts,
    )


def split_random(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test: Fraction = DEFAULT_TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split the flows into train and test sets of exact sizes, without stratification."""
    split = random_split(_read_labelled_flows(spark, data_dir), test, seed)
    return _write_sets(
        prepare_job_folder(spark, "split_random", output_dir), split.rows
    ).select("row_id", "label", "split")


def split_three_way(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test: Fraction = DEFAULT_TEST_FRACTION,
    validation: Fraction = DEFAULT_TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the flows into stratified train, validation and test sets, for training with early stopping."""
    split = stratified_split(
        _read_labelled_flows(spark, data_dir, "class_name"),
        "class_name",
        test,
        validation,
        seed,
    )
    written = _write_sets(
        prepare_job_folder(spark, "split_three_way", output_dir), split.rows
    )
    class_counts = {
        f"n_class_{name}": split.sizes[name] for name in ("train", "validation")
    }
    return with_class_values(
        written.select("row_id", "class_name", "split"), "class_name", **class_counts
    )


def prepare_train_fitted_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Prepare a binary dataset without leakage: split first, then fit the scaler and oversample on train rows only.

    Writes the oversampled ``train`` table, the ``test`` table and the scaler.
    """
    output = prepare_job_folder(spark, "prepare_train_fitted_set", output_dir)
    flows = _read_labelled_flows(spark, data_dir, "binary_label").drop("label")
    split = stratified_split(flows, "binary_label", seed=seed).rows
    train, test = (split.where(col("split") == name) for name in ("train", "test"))
    scaler, balanced = run_concurrently(
        spark, lambda: Scaler.fit(train, FEATURES), lambda: oversample(train, seed=seed)
    )
    train, test, _ = run_concurrently(
        spark,
        lambda: _write_flows(output, scaler.transform(balanced.rows), "train"),
        lambda: _write_flows(output, scaler.transform(test), "test"),
        lambda: artifacts.save_scaler(output / "models", scaler),
    )
    columns = ("row_id", "binary_label", "split")
    train_with_counts = count_oversampled_copies(
        train.select(*columns, "copy_no", assemble_features(FEATURES)),
        balanced.oversampled,
    )
    test_with_counts = test.select(
        *columns, assemble_features(FEATURES), lit(1).alias("n_copies")
    )
    return train_with_counts.unionByName(test_with_counts).selectExpr(
        *columns, "n_copies", "features AS z"
    )


def _read_labelled_flows(
    spark: SparkSession, data_dir: str, *derived: str
) -> DataFrame:
    return select_labelled_flows(read_table(spark, data_dir, "flows")).select(
        "row_id", "features", "label", *derived
    )


def _read_case_insensitive_binary_flows(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return _read_labelled_flows(spark, data_dir).withColumn(
        "binary_label", caseless_attack_flag()
    )


def _write_flows(output: Folder, rows: DataFrame, name: str = "flows") -> DataFrame:
    return output.write_table(name, expand_features(rows, FEATURES))


def _write_sets(output: Folder, rows: DataFrame) -> DataFrame:
    return output.write_table(
        "sets", expand_features(rows, FEATURES), partition_by=["split"]
    )
