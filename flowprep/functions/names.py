"""Helpers for quoting column names and deriving them from capture file headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    size,
    split,
    transform,
    translate,
    when,
)

LABEL_HEADER = "Label"

# Headers that are flow identifiers rather than features.
IDENTIFIER_HEADERS = (
    "Flow ID",
    "Flow_ID",
    "Source IP",
    "Destination IP",
    "Timestamp",
    "Protocol",
    "Source Port",
    "Destination Port",
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in SQL, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def name_array(names: Sequence[str]) -> Column:
    """Build an array of header names from one comma-separated literal, since headers cannot contain commas."""
    return F.slice(split(lit(",".join(names)), ","), 1, len(names))


def deduplicate_names(names: Column) -> Column:
    """Append the suffix ``.n`` to the n-th duplicate of each name in an array."""

    def add_suffix(name: Column, index: Column) -> Column:
        prior_count = size(F.filter(F.slice(names, 1, index), lambda x: x == name))
        return when(prior_count == 0, name).otherwise(concat_ws(".", name, prior_count))

    return transform(names, add_suffix)


def column_names(headers: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """Convert headers to unique column names, appending underscores to resolve case-insensitive collisions."""
    names = []
    seen = {"", *(name.lower() for name in taken)}
    for name in headers:
        while name.lower() in seen:
            name += "_"
        names.append(name)
        seen.add(name.lower())
    return names


def underscored(name: Column) -> Column:
    """Replace spaces in a header name with underscores, so ``Flow ID`` matches ``Flow_ID``."""
    return translate(name, " ", "_")


def table_column(name: Column) -> Column:
    """Map a header name to its column name in the flow table."""
    return when(name == "Timestamp", "started_at").otherwise(
        lower(translate(name, " .", "__"))
    )


def classify_header(name: Column) -> Column:
    """Classify a header name as ``label``, ``identifier`` or ``feature``."""
    return (
        when(name == LABEL_HEADER, "label")
        .when(name.isin(*IDENTIFIER_HEADERS), "identifier")
        .otherwise("feature")
    )
