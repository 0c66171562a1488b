"""Filter and deduplicate flows for modelling, and report data quality statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    least,
    lit,
    pmod,
    posexplode,
    size,
    try_divide,
    xxhash64,
)

from flowprep.functions.labels import class_name, exact_attack_flag
from flowprep.functions.names import quoted
from flowprep.functions.numbers import all_finite, is_finite
from flowprep.functions.vectors import assemble_features
from flowprep.operators.lookups import create_local_df
from flowprep.schema import BENIGN, FEATURES

# 64 HyperLogLog sketches of 2**12 registers give a standard error of 0.2%; small counts are nearly exact.
_N_SKETCHES = 64
_SKETCH_BITS = 12


def select_valid_flows(
    flows: DataFrame,
    input_cols: Sequence[str] = FEATURES,
    keep: Sequence[str] = ("row_id", "label"),
) -> DataFrame:
    """Return the ``keep`` columns and an assembled ``features`` array for flows whose inputs are all finite."""
    return flows.where(all_finite(flows, input_cols)).select(
        *keep, assemble_features(input_cols)
    )


def select_labelled_flows(
    flows: DataFrame, input_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Return valid flows with a non-null label, adding ``class_name`` and ``binary_label``."""
    return select_valid_flows(
        flows.where(col("label").isNotNull()), input_cols
    ).withColumns({"class_name": class_name(), "binary_label": exact_attack_flag()})


def filter_attacks(flows: DataFrame) -> DataFrame:
    """Return flows whose trimmed label is not ``BENIGN``."""
    return flows.where(class_name() != BENIGN)


def drop_invalid_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any column."""
    return df.where(all_finite(df, df.columns))


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the lowest id and the row count as ``n_copies``.

    Partial aggregation runs before the shuffle, so each task emits a heavily duplicated record only once.
    """
    key_cols = [quoted(name) for name in df.columns if name != "row_id"]
    deduplicated_df = df.groupBy(*key_cols).agg(
        F.min("row_id").alias("row_id"), count("*").alias("n_copies")
    )
    return deduplicated_df.select("row_id", *key_cols, "n_copies")


def estimate_distinct_records(df: DataFrame, group_col: str) -> DataFrame:
    """Return the exact row count (``n_flows``) and approximate distinct count (``n_distinct``) per group.

    Only HyperLogLog sketches are shuffled. Records are hash-bucketed into several sketches per group to avoid skew.
    """
    record_hash = xxhash64(*(quoted(name) for name in df.columns if name != "row_id"))
    estimate = hll_sketch_estimate(hll_sketch_agg("record", _SKETCH_BITS))
    return (
        df.select(group_col, record_hash.alias("record"))
        .groupBy(group_col, pmod("record", lit(_N_SKETCHES)))
        .agg(
            count("*").alias("n_flows"), least(estimate, count("*")).alias("n_distinct")
        )
        .groupBy(group_col)
        .agg(F.sum("n_flows").alias("n_flows"), F.sum("n_distinct").alias("n_distinct"))
    )


def class_counts(flows: DataFrame) -> DataFrame:
    """Count total and valid flows per class, and compute each class's ``share`` of all valid flows."""
    counts = flows.groupBy(
        class_name().alias("class_name"), (class_name() != BENIGN).alias("is_attack")
    ).agg(
        count("*").alias("n_flows"),
        count_if(all_finite(flows, FEATURES)).alias("n_clean"),
    )
    return counts.withColumn(
        "share", try_divide("n_clean", F.sum("n_clean").over(Window.partitionBy()))
    )


def count_invalid_values(
    flows: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Count each feature's nulls, NaNs and infinities, and the rows where it is the only invalid feature."""

    def is_invalid(value: Column) -> Column:
        return value.isNull() | ~is_finite(value)

    value = col("value")
    conditions = {
        "n_null": value.isNull(),
        "n_nan": isnan(value),
        "n_infinite": F.abs(value) == float("inf"),
        "n_sole_cause": col("n_faults") == 1,
    }
    counts = (
        flows.where(~all_finite(flows, feature_cols))
        .select(assemble_features(feature_cols))
        .withColumn("n_faults", size(F.filter("features", is_invalid)))
        .select("n_faults", posexplode("features").alias("place", "value"))
        .where(is_invalid(value))
        .groupBy("place")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    feature_names_df = create_local_df(
        flows.sparkSession, enumerate(feature_cols), "place int, feature string"
    )
    return (
        feature_names_df.join(counts, "place", "left")
        .select("feature", *conditions)
        .fillna(0)
    )
