"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    exp,
    forall,
    isnotnull,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from flowprep.functions.names import quoted
from flowprep.runtime import prepare_job_folder

# The maximum number of hot keys that ``skew_left_join`` broadcasts, and the minimum row count for a key to qualify.
MAX_HOT_KEYS = 10_000
MIN_HOT_KEY_ROWS = 100

# A transform that adds columns to a DataFrame with a ``text`` column.
TextScorer = Callable[[DataFrame], DataFrame]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.select("*", struct.alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_scorer_columns(
    docs: DataFrame,
    scorer: TextScorer,
    output_cols: Sequence[str],
    text_col: str = "text",
) -> DataFrame:
    """Apply ``scorer`` to the text and add its ``output_cols``, discarding any intermediate columns."""
    temp_col = temp_column_name()
    scored_df = scorer(_isolate_text(docs, text_col)).select(
        "original.*", F.struct(*map(quoted, output_cols)).alias(temp_col)
    )
    return with_struct_fields(scored_df, col(temp_col)).drop(temp_col)


def filter_by_scorer(
    docs: DataFrame, scorer: TextScorer, text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``scorer`` marks as ``kept``, with their original columns unchanged."""
    return scorer(_isolate_text(docs, text_col)).where("kept").select("original.*")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often lambdas in ``func`` reference it."""
    return transform(array(value), lambda x: func(x))[0]


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new table in shared storage, so it is computed once and survives executor loss."""
    return prepare_job_folder(df.sparkSession, name).write_table("rows", df)


def skew_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table that has one row per key, with the key's row count in ``df`` as ``n_rows``.

    Hot keys use a broadcast join, so rows with a hot or null key are never shuffled. Every other key has
    fewer than ``MIN_HOT_KEY_ROWS`` rows or accounts for at most ``1 / MAX_HOT_KEYS`` of all rows.
    """
    hot_keys_df = (
        lookup_df.where(col("n_rows") >= MIN_HOT_KEY_ROWS)
        .orderBy(desc("n_rows"), join_key)
        .limit(MAX_HOT_KEYS)
    )
    broadcast_df = broadcast(
        df.sparkSession.createDataFrame(hot_keys_df.toArrow(), hot_keys_df.schema)
    )
    hot_or_null_df = df.join(broadcast_df, join_key, "left").where(
        col(join_key).isNull() | col("n_rows").isNotNull()
    )
    remaining_df = (
        df.where(col(join_key).isNotNull())
        .join(broadcast_df, join_key, "left_anti")
        .join(lookup_df, join_key, "left")
    )
    return remaining_df.unionByName(hot_or_null_df).drop("n_rows")


def uniform_hash(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic, uniform value in [0, 1), so that retries sample the same rows."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_labelled_texts(
    docs: DataFrame,
    labels_df: DataFrame,
    target_cols: Sequence[str],
    max_rows: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labels and return a ``ticket`` hash, ``text`` and 0/1 ``targets`` array per example.

    Labels are sampled first, which makes them small enough to broadcast, so only the sampled texts are shuffled.
    Labels with a null or no matching document are dropped, and examples are deduplicated by text and targets.
    """
    targets = array(
        *(col(quoted(name)).cast("boolean").cast("int") for name in target_cols)
    )
    texts_df = docs.select(
        col(quoted(key_col)).alias("key"), col(quoted(text_col)).alias("text")
    )
    valid_df = labels_df.select(
        col(quoted(key_col)).alias("key"), targets.alias("targets")
    )
    valid_df = (
        valid_df.where(forall("targets", isnotnull))
        .distinct()
        .join(texts_df.select("key").distinct(), "key", "semi")
    )
    valid_df = materialize(
        valid_df.withColumn("ticket", uniform_hash("key", "targets")), "labels"
    )
    sampled_df = (
        valid_df.where(col("ticket") * valid_df.count() < max_rows)
        .orderBy("ticket")
        .limit(max_rows)
    )
    examples_df = texts_df.join(broadcast(sampled_df), "key")
    return examples_df.select(
        uniform_hash("text", "targets").alias("ticket"), "text", "targets"
    ).dropDuplicates(["ticket"])


def _isolate_text(docs: DataFrame, text_col: str) -> DataFrame:
    """Select ``text`` and nest the full row in an ``original`` struct to avoid collisions with intermediate columns."""
    return docs.select(
        F.struct("*").alias("original"), col(quoted(text_col)).alias("text")
    )
