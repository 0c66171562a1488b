"""Column expressions that convert raw labels to class names or binary attack flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_like

from flowprep.schema import BENIGN

# Every character with the Unicode property White_Space. Spark's trim() removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNLABELLED = "nan"


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def class_name(label: Column | str = "label") -> Column:
    """Return the trimmed label, or the class name ``nan`` if the label is null."""
    return coalesce(stripped(label), lit(UNLABELLED))


def exact_attack_flag(label: Column | str = "label") -> Column:
    """Return 0 if the trimmed label is exactly ``BENIGN``, otherwise 1 (including for null labels)."""
    return (class_name(label) != BENIGN).cast("int")


def caseless_attack_flag(label: Column | str = "label") -> Column:
    """Return 0 if the untrimmed label is ``benign`` (ignoring ASCII case), null if it is null, otherwise 1."""
    return (~regexp_like(label, lit(rf"(?i)\A{BENIGN}\z"))).cast("int")
