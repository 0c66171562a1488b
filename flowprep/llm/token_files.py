"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

Documents are sorted by key and written in shards of three files each, all little-endian and without headers:

- ``NAME.bin``: the token ids as uint16, or uint32 if the vocabulary requires it;
- ``NAME.idx``: uint64 offsets into the token ids, one per document plus a final end offset;
- ``NAME.key``: the int64 key of each document.

The Parquet table ``shards`` is the manifest. It lists each shard's sizes and base offsets (the cumulative sizes of
all preceding shards). ``format.json`` is written last and acts as the completion marker.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from flowprep.functions.names import quoted
from flowprep.llm.arrays import to_binary_array, batch_slices
from flowprep.llm.texts import sanitize_text
from flowprep.llm.tokenizing import DocumentTokenizer
from flowprep.runtime import prepare_job_folder, ship_package
from flowprep.sources.folders import Folder

SHARDS_DIR = "shards"
FORMAT_FILE = "format.json"

# Sentinel for a null key. Like null, it sorts first.
NULL_KEY = np.iinfo(np.int64).min

_DOCUMENTS_PER_BATCH = 1 << 16
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ShardReader:
    """Random-access reader for one shard. ``path`` has no suffix, and ranges are zero-based within the shard."""

    path: str
    id_type: str

    def keys(self, start: int, stop: int) -> np.ndarray:
        return self._read("key", "<i8", start, stop)

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offset of each document in the range, followed by the end offset of the last one."""
        return self._read("idx", "<u8", start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        return self._read("bin", self.id_type, start, stop)

    def document(self, index: int) -> np.ndarray:
        return self.ids(*self.offsets(index, index + 1))

    def _read(self, suffix: str, dtype: str, start: int, stop: int) -> np.ndarray:
        """Read a slice as a memory-mapped view, or with a ranged read if the filesystem isn't local."""
        filesystem, path = fs.FileSystem.from_uri(f"{self.path}.{suffix}")
        itemsize = np.dtype(dtype).itemsize
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            file.seek(int(start) * itemsize)
            return np.frombuffer(
                file.read_buffer(int(stop - start) * itemsize), dtype, int(stop - start)
            )


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    output_dir: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> str:
    """Tokenize all documents, write them in ascending order of their integer keys, and return the output location.

    The folder must be new or empty, and accessible through ``pyarrow.fs`` on every executor. Null or empty text is
    encoded as just the end-of-document token. Null keys sort first. Rows with duplicate keys are all written, ordered
    by text hash, and may span shards. Retries are safe: each task attempt writes to a unique file name, and the
    manifest lists only the attempts that Spark accepted.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if output_dir is not None and Folder(spark, str(output_dir)).exists(FORMAT_FILE):
        raise FileExistsError(f"{output_dir} already holds a tokenized corpus")
    folder = prepare_job_folder(spark, "token_files", output_dir)
    base_uri = folder.uri("")
    id_type = "<u2" if tokenizer.largest_id < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(filter(len, batches), None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
        n_documents = 0
        n_tokens = 0
        filesystem, path = fs.FileSystem.from_uri(base_uri)
        filesystem.create_dir(path)
        with ExitStack() as stack:
            id_file, offset_file, key_file = (
                stack.enter_context(
                    filesystem.open_output_stream(f"{path}/{name}.{suffix}")
                )
                for suffix in ("bin", "idx", "key")
            )
            offset_file.write(np.zeros(1, "<u8"))
            for chunk, ids, offsets in tokenizer.encode(
                itertools.chain([first_batch], batches)
            ):
                id_file.write(ids.astype(id_type))
                offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
                key_file.write(
                    chunk["key"].fill_null(NULL_KEY).to_numpy().astype("<i8")
                )
                n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(ids)
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "name": [name],
                "n_documents": [n_documents],
                "n_tokens": [n_tokens],
            }
        )

    keyed_df = docs.select(
        col(quoted(key)).cast("bigint").alias("key"), sanitize_text(text).alias("text")
    )
    # Salt hot keys by text hash and duplicate rows by source partition. Unlike row numbers, both are stable on retry.
    salted_df = keyed_df.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned_df = salted_df.repartitionByRange("key", "digest", "origin")
    sorted_df = partitioned_df.sortWithinPartitions("key", "digest").select(
        "key", "text"
    )
    shards = sorted_df.mapInArrow(
        write_shard, "shard bigint, name string, n_documents bigint, n_tokens bigint"
    )
    # This unpartitioned window computes prefix sums over just one row per shard.
    window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    base_offsets = {
        f"{unit}_base": F.sum(f"n_{unit}s").over(window) - col(f"n_{unit}s")
        for unit in ("document", "token")
    }
    n_shards = folder.write_table(SHARDS_DIR, shards.withColumns(base_offsets)).count()
    folder.write_json(
        FORMAT_FILE,
        {
            "id_type": id_type,
            "end_id": tokenizer.end_id,
            "key": key,
            "n_shards": n_shards,
        },
    )
    return folder.location


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per document: its key, global token offset ``start``, ``n_tokens``, and ``ids`` packed as uint32."""
    ship_package(spark)
    folder = Folder(spark, str(location))
    metadata = folder.read_json(FORMAT_FILE)
    base_uri = folder.uri("")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            reader = ShardReader(f"{base_uri}/{entry['name']}", metadata["id_type"])
            for start in range(0, entry["n_documents"], _DOCUMENTS_PER_BATCH):
                stop = min(start + _DOCUMENTS_PER_BATCH, entry["n_documents"])
                yield from _read_document_batches(
                    reader, start, stop, entry["token_base"]
                )

    shards = spark.read.parquet(folder.path(SHARDS_DIR)).repartition(
        max(1, metadata["n_shards"])
    )
    documents = shards.mapInArrow(
        read_shards, "key bigint, start bigint, n_tokens bigint, ids binary"
    )
    return documents.withColumnRenamed("key", metadata["key"])


def _read_document_batches(
    reader: ShardReader, start: int, stop: int, token_base: int
) -> Iterator[pa.RecordBatch]:
    keys = reader.keys(start, stop)
    offsets = reader.offsets(start, stop)
    for row_slice in batch_slices(np.diff(offsets), _IDS_PER_BATCH):
        batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
        ids = reader.ids(batch_offsets[0], batch_offsets[-1]).astype("<u4")
        yield pa.record_batch(
            {
                "key": pa.array(keys[row_slice], mask=keys[row_slice] == NULL_KEY),
                "start": token_base + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": to_binary_array(ids, batch_offsets - batch_offsets[0]).cast(
                    pa.binary()
                ),
            }
        )
