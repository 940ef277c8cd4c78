"""Comma-separated exports of differing layout, read record by record.

Every file has a header line; files with equal headers are read together.
Columns are matched by name, under any of their known names, so their order and
number may differ.  A damaged record costs only itself: it is kept with its
file, its text and the reason.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.io import hadoop_path

# Cells keep their white space and line breaks.  Spark reads an empty cell as its null marker, one that no
# text holds, and a quoted empty cell as blank text.
CSV_FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "\0null", "emptyValue": "",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "PERMISSIVE"}
RAW = "_raw_record"


def export_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the export files directly in ``folder``."""
    store, path = hadoop_path(spark, folder)
    return sorted(status.getPath().toString() for status in store.listStatus(path)
                  if status.isFile() and not status.getPath().getName().startswith(("_", ".")))


def file_layouts(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Files by their header line; empty files have none."""
    def first_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            headers = []
            for path in frame["path"]:
                # Hadoop writes file:/a/b, which other readers spell file:///a/b.
                store, place = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if not path.startswith("file://") else path)
                with store.open_input_stream(place) as file:
                    start = b""
                    while b"\n" not in start and (more := file.read(1 << 16)):
                        start += more
                    headers.append(start.partition(b"\n")[0].decode())
            yield frame.assign(header=headers)

    listed = spark.createDataFrame([(path,) for path in paths], "path string")
    out: dict[str, list[str]] = {}
    for row in listed.mapInPandas(first_lines, "path string, header string").where("header <> ''").collect():
        out.setdefault(row["header"], []).append(row["path"])
    return out


def read_exports(spark: SparkSession, folder: str, schema: T.StructType, key: str, names: Mapping[str, str]) -> DataFrame:
    """Every record of the export files in ``folder`` with the columns of ``schema``.

    ``names`` maps other names in use to those of ``schema``.  Further columns:
    ``status`` (``loaded`` or ``quarantined``), ``reason`` (``cells`` for too few
    or too many cells, ``type`` for a value not of its column's type),
    ``source_file`` and ``raw_record``.  A quarantined record keeps ``key`` only.
    A column that a layout lacks is null.  Store the result before counting it,
    as the cells of a record are only checked when all are read.
    """
    parts = [_read_layout(spark, header, paths, schema, key, names) for header, paths in file_layouts(spark, export_files(spark, folder)).items()]
    columns = T.StructType(schema.fields + [T.StructField(n, T.StringType()) for n in ("status", "reason", "source_file", "raw_record")])
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], columns)


def _read_layout(spark: SparkSession, header: str, paths: list[str], schema: T.StructType, key: str, names: Mapping[str, str]) -> DataFrame:
    cells = [names.get(cell.strip(' "\r'), cell.strip(' "\r')) for cell in header.split(",")]
    text = T.StructType([T.StructField(cell, T.StringType()) for cell in [*cells, RAW]])
    rows = spark.read.schema(text).options(columnNameOfCorruptRecord=RAW, **CSV_FORMAT).csv(paths)
    typed = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in cells else F.lit(None).cast(f.dataType) for f in schema.fields}
    wrong = reduce(lambda a, b: a | b, [F.col(f"`{name}`").isNotNull() & typed[name].isNull() for name in typed if name in cells], F.lit(False))
    reason = F.when(F.col(RAW).isNotNull(), "cells").when(wrong, "type")
    text_of = F.coalesce(F.col(RAW), F.to_csv(F.struct(*[F.col(f"`{cell}`") for cell in cells])))
    return rows.select(
        *[F.when(reason.isNull() | F.lit(name == key), value).alias(name) for name, value in typed.items()],
        F.when(reason.isNull(), "loaded").otherwise("quarantined").alias("status"), reason.alias("reason"),
        F.col("_metadata.file_path").alias("source_file"), F.when(reason.isNotNull(), text_of).alias("raw_record"))
