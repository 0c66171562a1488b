"""Numeric validation and parsing for typed columns and raw capture file fields."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    rint,
    split,
    substr,
    when,
)

from flowprep.functions.names import quoted

# Strict decimal syntax. Spark's cast is more lenient: it also accepts '1.0d', '0x1p3' and tab-padded digits.
_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"\A *+[+-]?{_DECIMAL} *+\z"
_INFINITY = r"\A *+[+-]?(?:inf|Infinity) *+\z"
_NON_NUMERIC_CHARS = r"[^0-9eE+\-., ]++"

# Match a numeric field too short to overflow and a text field, respectively. Both include the leading comma.
_PLAIN_NUMBER_FIELD = r",-?[0-9]{1,99}+(?:\.[0-9]*+)?(?:[eE][+-]?[0-9]{1,2})?(?![^,])"
_TEXT_FIELD = rf",(?!(?:0|NaN| *+[+-]?(?:{_DECIMAL}|inf|Infinity) *+)(?![^,]))[^,]++"


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def all_finite(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite, in a form that pushes down to the Parquet scan."""
    dtypes = dict(df.dtypes)
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns]
    predicates += [
        f"abs({quoted(name)}) < double('inf')"
        for name in columns
        if dtypes[name] in ("float", "double")
    ]
    return expr(" AND ".join(predicates))


def null_if_missing(field: Column) -> Column:
    """Convert empty and ``NaN`` capture fields to null, leaving other values unchanged."""
    return when(~field.isin("", "NaN"), field)


def classify_field(field: Column) -> Column:
    """Classify a capture field as ``missing``, ``number``, ``infinite`` or ``text``."""
    return (
        when(field.isNull() | field.isin("", "NaN"), "missing")
        .when(
            field.rlike(_NUMBER),
            when(F.abs(field.try_cast("double")) < math.inf, "number").otherwise(
                "infinite"
            ),
        )
        .when(field.rlike(_INFINITY), "infinite")
        .otherwise("text")
    )


def parse_non_finite(field: Column) -> Column:
    """Parse a NaN or infinity literal in a capture field as a double. Return null for any other value."""
    return when((field == "NaN") | field.rlike(_INFINITY), field.try_cast("double"))


def normalize_line_pattern(line: Column) -> Column:
    """Replace plain numeric fields with ``0`` and text fields with ``x``.

    Many lines reduce to the same pattern, and every field keeps its classification.
    """
    normalized = regexp_replace(concat(lit(","), line), _PLAIN_NUMBER_FIELD, ",0")
    return substr(regexp_replace(normalized, _TEXT_FIELD, ",x"), lit(2))


def split_numeric_fields(line: Column) -> Column:
    """Split a line on commas, masking characters so that only decimal numbers can be cast to double.

    Replacing non-numeric characters with ``?`` makes Spark's lenient cast strict, using one
    regex pass per line instead of one per field.
    """
    return split(regexp_replace(line, _NON_NUMERIC_CHARS, "?"), ",")


def try_cast_int(value: Column) -> Column:
    """Cast a double to int, returning null if it has a fractional part or is out of range."""
    return when(value == rint(value), value.try_cast("int"))
