"""Tables kept as appended parts, published one version at a time.

A version is a manifest: a small file that lists the parts of the table and how
far each writer has come.  It appears by one rename after its parts are
complete, so readers see a write as a whole or not at all, a stopped write
leaves the version before it untouched, and a repeated one is recognised.

A write adds a part of its own size.  Parts are merged when the newer ones
together have grown to about the size of the next older one, so a row is
rewritten a logarithmic number of times and a table has few parts.  Parts of
older versions stay, for their readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.io import hadoop_path


class Manifests:
    """Numbered JSON files in a folder; each appears as a whole, by one rename, and the last one counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def numbers(self) -> list[int]:
        fs, folder = hadoop_path(self.spark, self.folder)
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())

    def read(self, number: int | None = None) -> dict | None:
        """Content of file ``number``, by default the last one; None without any."""
        found = self.numbers() if number is None else [number]
        if not found:
            return None
        fs, file = hadoop_path(self.spark, f"{self.folder}/{found[-1]}.json")
        stream = fs.open(file)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, content: dict, number: int | None = None) -> None:
        """Add ``content`` as the next file, or as ``number`` if nobody else has."""
        number = max(self.numbers(), default=0) + 1 if number is None else number
        fs, file = hadoop_path(self.spark, f"{self.folder}/{number}.json")
        _, draft = hadoop_path(self.spark, f"{self.folder}/{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        out.write(json.dumps(content).encode())
        out.close()
        if fs.exists(file) or not fs.rename(draft, file):
            raise RuntimeError(f"{file} was published by another writer")


class VersionedTable:
    """One current row per ``key`` in the folder ``path``.

    Of several rows with equal keys the one with the largest ``newest`` columns
    is current, and the earlier write at a tie; without ``newest``, the latest
    write is.  Rows of one write must then have different keys.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, key: Sequence[str],
                 newest: Sequence[str] = ()):
        self.spark, self.path, self.key, self.newest = spark, path.rstrip("/"), list(key), list(newest)
        self.manifests = Manifests(spark, f"{self.path}/versions")
        self.schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[int]:
        return self.manifests.numbers()

    def manifest(self, version: int | None = None) -> dict:
        """Version, parts and progress of ``version``, by default the last one."""
        return self.manifests.read(version) or {"version": 0, "parts": [], "progress": {}}

    def read(self, version: int | None = None) -> DataFrame:
        """The current rows, as of ``version`` if one is given."""
        return self._merged(self.manifest(version)["parts"])

    def append(self, rows: DataFrame, writer: str | None = None, step: int = 0) -> bool:
        """Add ``rows`` as a new version.

        With ``writer``, steps must grow; one that a version already holds is
        skipped, and False is returned.
        """
        now = self.manifest()
        if writer is not None and now["progress"].get(writer, -1) >= step:
            return False
        part = self._write(self._current(rows.select(*self.schema.names).withColumn("_write", F.lit(0))) if self.newest else rows)
        parts = now["parts"] + [part] if part["rows"] else now["parts"]
        recent = _recent(parts)
        if recent > 1:
            parts = parts[:-recent] + [self._write(self._merged(parts[-recent:]))]
        progress = now["progress"] if writer is None else now["progress"] | {writer: step}
        version = now["version"] + 1
        self.manifests.publish({"version": version, "parts": parts, "progress": progress}, version)
        return True

    def _merged(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        frames = [reader.parquet(f"{self.path}/parts/{part['name']}") for part in parts]
        if len(frames) == 1:
            return frames[0]
        return self._current(reduce(DataFrame.unionByName, [df.withColumn("_write", F.lit(i)) for i, df in enumerate(frames)]))

    def _current(self, rows: DataFrame) -> DataFrame:
        rest = [name for name in self.schema.names if name not in self.key]
        if not rest:
            return rows.select(*self.key).distinct()
        order = F.struct(*self.newest, -F.col("_write")) if self.newest else F.col("_write")
        best = rows.groupBy(*self.key).agg(F.max_by(F.struct(*rest), order).alias("_row"))
        return best.select(*[F.col(name) if name in self.key else F.col("_row")[name].alias(name) for name in self.schema.names])

    def _write(self, rows: DataFrame) -> dict:
        name = uuid.uuid4().hex
        rows.select(*self.schema.names).write.parquet(f"{self.path}/parts/{name}")
        return {"name": name, "rows": self.spark.read.schema(self.schema).parquet(f"{self.path}/parts/{name}").count()}


def _recent(parts: list[dict]) -> int:
    """How many of the last parts to merge: each is at most twice as large as all newer ones together."""
    count, newer = 0, 0
    for part in reversed(parts):
        if count and part["rows"] > 2 * newer:
            break
        count, newer = count + 1, newer + part["rows"]
    return count
