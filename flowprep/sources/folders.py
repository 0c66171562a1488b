"""Table and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flowprep.functions.names import quoted

log = logging.getLogger("flowprep")

SUMMARY_FILE = "summary.json"


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store folder. Each write overwrites only the named entry."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.path(name))

    def path(self, name: str) -> str:
        return f"{str(self.location).rstrip('/')}/{name}"

    def uri(self, name: str) -> str:
        """Return the entry's fully qualified path, for consumers that treat a path without a scheme as local."""
        fs, path = self._resolve(name)
        return fs.makeQualified(path).toString().removeprefix("file:")

    def exists(self, name: str = "") -> bool:
        fs, path = self._resolve(name)
        return fs.exists(path)

    def is_file(self, name: str) -> bool:
        fs, path = self._resolve(name)
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder doesn't exist yet."""
        fs, path = self._resolve("")
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob pattern, keyed by file name."""
        fs, path = self._resolve(pattern)
        return {
            status.getPath().getName(): status.getLen()
            for status in fs.globStatus(path) or ()
            if status.isFile()
        }

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back, which also truncates its lineage."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*map(quoted, df.columns))
        )

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, path = self._resolve(name)
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        self.write_bytes(name, "".join(f"{line}\n" for line in lines).encode())

    def publish_lines(self, name: str, lines: Iterable[str]) -> None:
        """Write a new file atomically, so a stream watching the folder never reads a partial file."""
        temp_name = f"_{uuid.uuid4().hex}"
        self.write_lines(temp_name, lines)
        fs, temp_path = self._resolve(temp_name)
        if not fs.rename(temp_path, self._resolve(name)[1]):
            raise OSError(f"Cannot publish {self.path(name)}")

    def write_json(self, name: str, content: Any, indent: int | None = None) -> None:
        self.write_lines(name, [json.dumps(content, ensure_ascii=False, indent=indent)])

    def read_text(self, name: str) -> str:
        fs, path = self._resolve(name)
        stream = fs.open(path)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_text(name))

    def find_json(self, name: str) -> Any:
        """Read a JSON file, returning None if it is missing or malformed, e.g. after an interrupted write."""
        try:
            return self.read_json(name) if self.exists(name) else None
        except json.JSONDecodeError:
            return None

    def report(self, **summary: Any) -> None:
        """Log a job summary and save it alongside the job's outputs."""
        log.info("%s: %s", self.location, summary)
        self.write_json(SUMMARY_FILE, summary, indent=2)

    def _resolve(self, name: str) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
