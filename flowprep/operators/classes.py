"""Class counts, label encoding and class weights.

Every model stores its class list, so the number of classes has a hard limit. This also bounds the tables broadcast here.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, get, lit
from pyspark.sql.types import LongType, StructField, StructType

from flowprep.operators.lookups import collect_bounded, join_lookup, create_local_df
from flowprep.schema import BENIGN

MAX_CLASSES = 100_000


def collect_class_sizes(rows: DataFrame, class_col: str) -> dict[Hashable, int]:
    """Return the row count per class, sorted by class in ascending order (code-point order for strings)."""
    counts = collect_bounded(
        rows.groupBy(class_col).count(), MAX_CLASSES, f"classes in column {class_col}"
    )
    return dict(sorted(counts, key=lambda row: (row[0] is None, row[0])))


def build_class_lookup(
    rows: DataFrame, class_col: str, records: Iterable[Sequence], *columns: str
) -> DataFrame:
    """Build a broadcast lookup table from (class, integers...) records, with the join key typed to match ``rows``."""
    fields = [
        StructField(class_col, rows.schema[class_col].dataType),
        *(StructField(name, LongType()) for name in columns),
    ]
    return broadcast(create_local_df(rows.sparkSession, records, StructType(fields)))


def with_class_values(
    rows: DataFrame, class_col: str, **columns: Mapping[Hashable, int | None]
) -> DataFrame:
    """Add integer columns from per-class mappings, dropping rows whose class appears in none of them."""
    classes = sorted(
        {label for mapping in columns.values() for label in mapping} - {None}
    )
    records = [
        (label, *(mapping.get(label) for mapping in columns.values()))
        for label in classes
    ]
    return rows.join(
        build_class_lookup(rows, class_col, records, *columns), class_col
    ).select(*rows.columns, *columns)


def with_balanced_weights(rows: DataFrame, class_col: str) -> DataFrame:
    """Add a ``weight`` column that gives every class the same total weight and sums to the row count."""
    sizes_df = rows.groupBy(class_col).agg(count("*").alias("size"))
    weights_df = sizes_df.select(
        class_col, expr("sum(size) OVER () / (count(*) OVER () * size) AS weight")
    )
    return join_lookup(rows, weights_df, class_col).select(*rows.columns, "weight")


@dataclass(frozen=True)
class LabelEncoder:
    """Maps each class name to its index in ``names``."""

    names: tuple[str, ...]

    @classmethod
    def fit(cls, rows: DataFrame, class_col: str = "class_name") -> LabelEncoder:
        """Fit an encoder on the distinct non-null class names, sorted in code-point order."""
        return cls(
            tuple(
                name
                for name in collect_class_sizes(rows, class_col)
                if name is not None
            )
        )

    def encode(
        self, rows: DataFrame, class_col: str = "class_name", code: str = "class_index"
    ) -> DataFrame:
        """Add each row's class index as the column named by ``code``. Rows with unknown classes are dropped."""
        name_to_index = {name: index for index, name in enumerate(self.names)}
        return with_class_values(rows, class_col, **{code: name_to_index}).withColumn(
            code, col(code).cast("int")
        )

    def decode(self, code: Column | str) -> Column:
        """Return the class name for an index, or null if the index is unknown."""
        return get(lit(list(self.names)).cast("array<string>"), code)

    def count_table(
        self, spark: SparkSession, class_sizes: Mapping[int, int]
    ) -> DataFrame:
        """Build a table of row counts per class for the class distribution bar chart."""
        rows = [(index, self.names[index], size) for index, size in class_sizes.items()]
        return create_local_df(
            spark, rows, "label int, class_name string, n_rows bigint"
        )


BINARY_CLASSES = LabelEncoder((BENIGN, "ATTACK"))
