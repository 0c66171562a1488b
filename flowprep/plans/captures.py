"""Ingest and validate raw capture files. ``data_dir`` contains either CSV files or a ``capture_lines`` archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from flowprep.functions.labels import class_name, stripped
from flowprep.functions.names import column_names
from flowprep.functions.vectors import assemble_features, expand_features
from flowprep.operators.capture_quality import (
    column_profile,
    feature_columns,
    file_manifest,
    header_fields,
    row_accounts,
)
from flowprep.operators.classes import collect_class_sizes
from flowprep.operators.lookups import create_local_df
from flowprep.operators.scaling import summarize_features_by_class
from flowprep.runtime import checkpoint_dataframe, prepare_job_folder, write_tables
from flowprep.schema import FEATURE_TYPES, FEATURES, IDENTIFIERS
from flowprep.sources.captures import (
    parse_file_headers,
    read_capture_lines,
    parse_rows_by_header,
    parse_typed_rows,
)

# Capture timestamps are day/month/year plus a time of day. Reordering and casting avoids any time zone conversion.
_STARTED_AT = """try_cast(
    regexp_replace(regexp_extract(started_at, '^ *([0-9]+/[0-9]+/[0-9]{4} [0-9:]+) *$'), '(.+)/(.+)/(.+) ', '$3-$2-$1 ')
    AS timestamp_ntz
)"""


def ingest_capture_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all capture files by column name into one typed table; invalid values become null.

    Writes the ``flows`` table and a ``files`` table with each file's row and column counts.
    """
    output = prepare_job_folder(spark, "ingest_capture_files", output_dir)
    lines_df = read_capture_lines(spark, data_dir)
    headers_df = checkpoint_dataframe(parse_file_headers(lines_df))
    parsed_df = (
        parse_typed_rows(lines_df, headers_df)
        .drop("row_id", "is_valid")
        .withColumnRenamed("started_at", "started_text")
        .withColumn("label", stripped("label"))
    )
    flows_df = output.write_table("flows", expand_features(parsed_df, FEATURES))
    files_df = output.write_table(
        "files",
        headers_df.selectExpr("file_name", "size(names) AS n_columns", "n_rows"),
    )
    n_files, n_rows = files_df.agg(count("*"), F.sum("n_rows")).first()
    output.report(n_files=n_files, n_rows=n_rows or 0, n_columns=len(flows_df.columns))
    return flows_df.select(
        *parsed_df.drop("features").columns, assemble_features(FEATURES)
    )


def build_flow_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the capture files as ``flows.parquet``, so that the output folder can be the data folder of other jobs.

    Each row gets a ``row_id`` from its file and line. Labels stay as written, as do infinities and NaN in double
    columns. Text, and whatever a whole-number column cannot hold, becomes null; the row's ``nulled`` then names the
    feature, and the summary counts these. Captures with none of the known features are refused. Returns the rows
    and the period loaded per label.
    """
    lines_df = read_capture_lines(spark, data_dir)
    headers_df = checkpoint_dataframe(parse_file_headers(lines_df))
    if not headers_df.isEmpty() and set(feature_columns(headers_df)).isdisjoint(
        FEATURES
    ):
        raise ValueError(
            f"No header in {data_dir} names a known feature; clean_any_captures takes any names"
        )
    feature_exprs = [
        (
            f"IF(readings[{i}] = rint(readings[{i}]), try_cast(readings[{i}] AS bigint), NULL)"
            if dtype == "bigint"
            else f"readings[{i}]"
        )
        for i, dtype in enumerate(FEATURE_TYPES.values())
    ]
    parsed_df = parse_typed_rows(lines_df, headers_df, as_written=True).withColumn(
        "started_at", expr(_STARTED_AT)
    )
    parsed_df = parsed_df.selectExpr(
        "row_id",
        *IDENTIFIERS,
        *map("{} AS {}".format, feature_exprs, FEATURES),
        "label",
        "filled",
    )
    nulled_exprs = (
        f"IF(filled[{i}] AND {name} IS NULL, '{name}', NULL)"
        for i, name in enumerate(FEATURES)
    )
    parsed_df = parsed_df.withColumn(
        "nulled", expr(f"array_compact(array({', '.join(nulled_exprs)}))")
    ).drop("filled")
    output = prepare_job_folder(spark, "build_flow_table", output_dir)
    flows_df = output.write_table("flows.parquet", parsed_df)
    output.report(
        values_nulled=collect_class_sizes(
            flows_df.select(explode("nulled").alias("feature")), "feature"
        )
    )
    time_range_aggs = F.min("started_at").alias("first_started_at"), F.max(
        "started_at"
    ).alias("last_started_at")
    return flows_df.groupBy("label").agg(count("*").alias("n_flows"), *time_range_aggs)


def clean_any_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert labelled captures from any exporter to a numeric table, inferring the features from their headers.

    Skips files without a label column and keeps only rows with a finite value for every feature across the
    remaining files. Writes ``flows`` and ``features``, which maps headers to column names. Returns the range and
    mean of each feature per class, computed from the written table.
    """
    output = prepare_job_folder(spark, "clean_any_captures", output_dir)
    lines_df = read_capture_lines(spark, data_dir)
    headers_df = checkpoint_dataframe(parse_file_headers(lines_df))
    labelled_headers_df = headers_df.where("has_label")
    feature_names = feature_columns(labelled_headers_df, naming=lambda header: header)
    columns = column_names(feature_names, taken=["class_name"])
    valid_df = parse_rows_by_header(lines_df, labelled_headers_df, feature_names).where(
        "is_valid"
    )
    mapping_rows = zip(
        range(1, len(feature_names) + 1), feature_names, columns, strict=True
    )
    tables = {
        "flows": expand_features(
            valid_df.select(class_name().alias("class_name"), "features"), columns
        ),
        "features": create_local_df(
            spark, mapping_rows, "feature_no int, feature string, column_name string"
        ).coalesce(1),
        "skipped_files": headers_df.where("NOT has_label").select("file_name"),
    }
    flows_df, _, skipped_files_df = write_tables(output, tables)
    n_read = labelled_headers_df.agg(F.sum("n_rows")).first()[0] or 0
    n_valid = flows_df.count()
    output.report(
        files_skipped=skipped_files_df.count(),
        rows_read=n_read,
        rows_invalid=n_read - n_valid,
    )
    return summarize_features_by_class(
        flows_df.select("class_name", assemble_features(columns)), feature_names
    )


def capture_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each capture file's encoding, shape and suitability for training, as a check before ingestion."""
    return file_manifest(read_capture_lines(spark, data_dir, suffix=""))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's raw header to clean, unique names and classify each column as identifier, feature or label."""
    return header_fields(parse_file_headers(read_capture_lines(spark, data_dir)))


def profile_capture_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which capture columns are numeric, and count the values that a numeric cast would lose."""
    lines_df = read_capture_lines(spark, data_dir)
    return column_profile(lines_df, parse_file_headers(lines_df))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each capture file's row count into invalid, unlabelled, benign and attack rows."""
    lines_df = read_capture_lines(spark, data_dir)
    headers_df = checkpoint_dataframe(parse_file_headers(lines_df))
    return row_accounts(
        parse_typed_rows(lines_df, headers_df), headers_df.select("file_name")
    )
