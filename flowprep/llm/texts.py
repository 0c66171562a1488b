"""Helpers for applying vectorised functions to whole texts in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flowprep.functions.names import quoted
from flowprep.llm.arrays import flatten_binary, batch_slices
from flowprep.llm.frames import with_struct_fields
from flowprep.runtime import ship_package

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Per-row overhead added to each text's size, which caps the row count in a chunk of empty texts.
_ROW_BYTES = 64

# Workers hold a whole batch's results in memory, so limit the batch size unless the session already sets it.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Fields = Mapping[str, np.ndarray | pa.Array]


def sanitize_text(name: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(quoted(name)).cast("string")), lit(""))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``chunk_bytes`` of ``text``. An oversized text gets its own chunk."""
    for batch in batches:
        for rows in batch_slices(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, chunk_bytes
        ):
            yield batch[rows]


def with_text_fields(
    docs: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Fields],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``compute`` to each chunk of texts. Only the text leaves the JVM."""
    ship_package(docs.sparkSession)
    if docs.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})], chunk_bytes):
            fields = pa.record_batch(dict(compute(chunk["text"])))
            results.append(
                fields.select(schema.names).to_struct_array().cast(arrow_type)
            )
        return pa.concat_arrays(results)

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it in every filter on its result.
    compute_udf = arrow_udf(process_batch, schema).asNondeterministic()
    return with_struct_fields(docs, compute_udf(sanitize_text(text)))


def pad_texts(texts: pa.Array, padding: str) -> pa.Array:
    """Add ``padding`` to the start and end of each text."""
    pad_scalar = pa.scalar(padding, texts.type)
    return pc.binary_join_element_wise(
        pad_scalar, texts, pad_scalar, pa.scalar("", texts.type)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and each text's length in code points."""
    joined = str(flatten_binary(texts)[0], "utf-8")
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def all_characters() -> np.ndarray:
    """Return all Unicode characters, indexed by code point, for building lookup tables."""
    return np.arange(0x110000, dtype="<u4").view("<U1")


@cache
def letter_table() -> np.ndarray:
    """Return a boolean lookup table of which code points are Unicode letters."""
    return np.strings.isalpha(all_characters())
