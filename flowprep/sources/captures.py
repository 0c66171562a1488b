"""Read capture exports: CSV files with inconsistent encodings, column orders and header spellings.

Spark's CSV reader applies one header to a whole folder and would silently swap reordered columns. Instead, captures
are read as raw lines ``(file_name, line_no, raw_line)``. Each file's header and encoding are detected first and
then joined to its lines, so one scan handles any number of layouts and large files are read in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowprep.functions.labels import stripped
from flowprep.functions.names import (
    LABEL_HEADER,
    deduplicate_names,
    name_array,
    table_column,
    underscored,
)
from flowprep.functions.numbers import (
    classify_field,
    is_finite,
    parse_non_finite,
    null_if_missing,
    split_numeric_fields,
    try_cast_int,
)
from flowprep.operators.lookups import join_lookup
from flowprep.runtime import apply_defaults
from flowprep.schema import FEATURES, IDENTIFIERS, NUMERIC_IDENTIFIERS
from flowprep.sources.capture_files import CSV_SUFFIX, read_folder_lines
from flowprep.sources.folders import Folder
from flowprep.sources.tables import read_table

UTF_8 = "utf-8"
LATIN_1 = "latin-1"

_ARCHIVE_FILE = "capture_lines.parquet"


def read_capture_lines(
    spark: SparkSession, data_dir: str, suffix: str = CSV_SUFFIX
) -> DataFrame:
    """Read the lines of the files in ``data_dir`` whose names end in ``suffix``.

    If the folder contains a ``capture_lines`` archive table, read the lines from that table instead.
    """
    folder = Folder(spark, data_dir)
    if folder.exists(_ARCHIVE_FILE):
        return read_table(spark, data_dir, "capture_lines").where(
            col("file_name").endswith(suffix)
        )
    apply_defaults(spark)
    return read_folder_lines(folder, suffix)


def contains_captures(folder: Folder) -> bool:
    """Return whether a folder contains capture files or an archive of their lines."""
    return folder.exists(_ARCHIVE_FILE) or any(
        name.endswith(CSV_SUFFIX) for name in folder.names()
    )


def compute_captures_digest(spark: SparkSession, data_dir: str) -> str:
    """Return a SHA-256 digest of the names and sizes of the files that ``read_capture_lines`` reads."""
    folder = Folder(spark, data_dir)
    patterns = (
        (_ARCHIVE_FILE, f"{_ARCHIVE_FILE}/*")
        if folder.exists(_ARCHIVE_FILE)
        else (f"*{CSV_SUFFIX}",)
    )
    file_sizes = sorted(
        entry for pattern in patterns for entry in folder.file_sizes(pattern).items()
    )
    return hashlib.sha256(repr(file_sizes).encode()).hexdigest()


def is_csv() -> Column:
    """Match capture files by suffix, excluding incomplete ``.csv.tmp`` and unrelated ``.CSV`` files."""
    return col("file_name").endswith(CSV_SUFFIX)


def is_data_row() -> Column:
    """Match non-empty lines after the header."""
    return expr("line_no > 1 AND octet_length(raw_line) > 0")


def parse_file_headers(lines: DataFrame, encoding: str | None = None) -> DataFrame:
    """Return each file's ``encoding``, ``n_rows``, header (``raw_names`` and cleaned ``names``) and ``has_label``.

    Unless ``encoding`` is given, a file is read as UTF-8 if all its lines are valid UTF-8, and as Latin-1 otherwise.
    """
    detected_encoding = expr(
        f"IF(bool_and(is_valid_utf8(string(raw_line))), '{UTF_8}', '{LATIN_1}')"
    )
    headers = lines.groupBy("file_name").agg(
        (lit(encoding) if encoding else detected_encoding).alias("encoding"),
        count_if(is_data_row()).alias("n_rows"),
        # The set holds only the header line. Unlike max() on binary, collect_set() avoids a sort-based aggregation.
        expr("get(collect_set(IF(line_no = 1, raw_line, NULL)), 0) AS raw_line"),
    )
    raw_names = split(_decode_line(), ",")
    headers = _add_columns_without_inlining(
        headers, raw_names=raw_names, bare_names=transform(raw_names, stripped)
    )
    headers = _add_columns_without_inlining(
        headers, names=deduplicate_names(col("bare_names"))
    )
    return headers.withColumn("has_label", array_contains("names", LABEL_HEADER)).drop(
        "raw_line", "bare_names"
    )


def parse_header_names(lines: DataFrame, encoding: str) -> DataFrame:
    """Run ``parse_file_headers`` on first lines only. This requires a known encoding and omits ``n_rows``."""
    return parse_file_headers(lines.where("line_no = 1"), encoding).drop("n_rows")


def parse_typed_rows(
    lines: DataFrame,
    headers: DataFrame,
    features: Sequence[str] = FEATURES,
    as_written: bool = False,
    numbers_if: Column | None = None,
) -> DataFrame:
    """Parse the data rows of the files in ``headers``, resolving fields by column name.

    The result has ``file_name``, ``row_id``, the identifiers (``started_at`` still as a string), the untrimmed
    ``label``, ``features`` with nulls for invalid values, and ``is_valid`` for rows without such nulls.
    ``as_written`` adds ``readings``, which preserves infinities and NaN, and ``filled``, a mask of non-empty fields.
    Numeric parsing dominates the runtime, so rows whose ``label`` fails ``numbers_if`` skip it and get nulls instead.
    """
    layouts = _add_columns_without_inlining(
        headers, columns=transform("names", table_column)
    ).select(
        "file_name",
        "encoding",
        _find_column_indices(IDENTIFIERS, "columns").alias("identifier_places"),
        _find_column_indices(features, "columns").alias("feature_places"),
        _find_column_indices([LABEL_HEADER], "names")[0].alias("label_place"),
    )

    def parse_identifier(index: int, name: str) -> Column:
        if name in NUMERIC_IDENTIFIERS:
            return try_cast_int(
                _parse_number_at(expr(f"identifier_places[{index}]"))
            ).alias(name)
        return null_if_missing(expr(f"get(fields, identifier_places[{index}])")).alias(
            name
        )

    def restore_non_finite(value: Column, place: Column) -> Column:
        return coalesce(
            value, parse_non_finite(get("fields", place)), _parse_number_at(place)
        )

    extra_columns = (
        zip_with("features", "feature_places", restore_non_finite).alias("readings"),
        transform("feature_places", lambda place: get("fields", place) != "").alias(
            "filled"
        ),
    )
    should_parse = lit(True) if numbers_if is None else numbers_if
    df = _add_columns_without_inlining(
        _decode_rows(lines, layouts), fields=split("line", ",")
    )
    df = df.withColumn("label", null_if_missing(get("fields", "label_place")))
    df = _add_columns_without_inlining(
        df, strict_fields=when(should_parse, split_numeric_fields(col("line")))
    )
    return _add_columns_without_inlining(
        df, features=when(should_parse, _parse_finite_numbers_at("feature_places"))
    ).select(
        "file_name",
        "row_id",
        *(parse_identifier(index, name) for index, name in enumerate(IDENTIFIERS)),
        "label",
        "features",
        forall("features", isnotnull).alias("is_valid"),
        *([inline(array(struct(*extra_columns)))] if as_written else []),
    )


def parse_rows_by_header(
    lines: DataFrame, headers: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return ``label``, ``features`` and ``is_valid`` as in ``parse_typed_rows``, matching exact header names."""
    layouts = headers.select(
        "file_name",
        "encoding",
        _find_column_indices(features, "names").alias("feature_places"),
        _find_column_indices([LABEL_HEADER], "names")[0].alias("label_place"),
    )
    return _add_columns_without_inlining(
        _split_rows_into_fields(lines, layouts),
        features=_parse_finite_numbers_at("feature_places"),
    ).select(
        null_if_missing(get("fields", "label_place")).alias("label"),
        "features",
        forall("features", isnotnull).alias("is_valid"),
    )


def parse_complete_records(
    lines: DataFrame,
    headers: DataFrame,
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Parse rows, dropping those with a missing or infinite value in the label or any requested column.

    Columns are matched by underscored name. The result has ``row_id``, the untrimmed ``label``, the numeric columns
    as ``features`` and the text columns as ``texts``. Numbers in text columns are normalised to compare by value.
    """
    layouts = _add_columns_without_inlining(
        headers, united=transform("names", underscored)
    ).select(
        "file_name",
        "encoding",
        _find_column_indices(numeric_columns, "united").alias("feature_places"),
        _find_column_indices(text_columns, "united").alias("text_places"),
        _find_column_indices([LABEL_HEADER], "united")[0].alias("label_place"),
    )

    def parse_text_at(place: Column) -> Column:
        field = get("fields", place)
        kind = classify_field(field)
        return when(kind == "text", field).when(
            kind == "number", (field.try_cast("double") + 0.0).cast("string")
        )

    label = get("fields", "label_place")
    df = _add_columns_without_inlining(
        _split_rows_into_fields(lines, layouts),
        label=when(classify_field(label).isin("number", "text"), label),
        features=_parse_finite_numbers_at("feature_places"),
        texts=transform("text_places", parse_text_at),
    )
    is_complete = (
        col("label").isNotNull()
        & forall("features", isnotnull)
        & forall("texts", isnotnull)
    )
    return df.where(is_complete).select("row_id", "label", "features", "texts")


def _decode_line() -> Column:
    return expr(
        f"IF(encoding = '{UTF_8}', string(raw_line), decode(raw_line, 'ISO-8859-1'))"
    )


def _find_column_indices(column_names: Sequence[str], header_column: str) -> Column:
    """Return the 0-based index of each column name in a file's header array, or -1 if it is absent."""
    return transform(
        name_array(column_names),
        lambda name: (array_position(header_column, name) - 1).cast("int"),
    )


def _decode_rows(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join data rows to their file's layout, adding a ``row_id`` and the decoded ``line``."""
    return join_lookup(lines.where(is_data_row()), layouts, "file_name").withColumns(
        {"row_id": xxhash64("file_name", "line_no"), "line": _decode_line()}
    )


def _split_rows_into_fields(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join data rows to their file's layout, add a ``row_id`` and split each line into fields."""
    df = _decode_rows(lines, layouts)
    return _add_columns_without_inlining(
        df, fields=split("line", ","), strict_fields=split_numeric_fields(col("line"))
    )


def _parse_number_at(place: Column) -> Column:
    return get("strict_fields", place).try_cast("double")


def _parse_finite_numbers_at(indices_column: str) -> Column:
    """Parse the fields at the given indices as doubles, with nulls for invalid or non-finite values.

    Only these fields are cast, because failed casts are slow and every IP address and label would fail.
    """
    return transform(
        transform(indices_column, _parse_number_at),
        lambda value: when(is_finite(value), value),
    )


def _add_columns_without_inlining(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Catalyst would inline a plain alias into every filter and array lambda that uses it, splitting a line
    once per field. Wrapping the expressions in a generator prevents this.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
