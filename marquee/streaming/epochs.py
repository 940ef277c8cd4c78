"""Epoch folders and commit markers shared by the streaming jobs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.tables import table_path


def stream_path(data_dir: str, name: str) -> str:
    """Path pattern that a file stream can read for raw table ``name``.

    A table stored as one file is named by a glob that matches only that file,
    because a stream source lists a folder or a pattern.
    """
    path = table_path(data_dir, name)
    return path[:-1] + f"[{path[-1]}]"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    fs, p, jvm = _fs(spark, f"{root}/_commits")
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = re.fullmatch(r"(\d+)", st.getPath().getName())
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    epochs = [e for e in committed_epochs(spark, root) if before is None or e < before]
    return epochs[-1] if epochs else None


def commit(spark: SparkSession, root: str, epoch: int) -> None:
    fs, p, jvm = _fs(spark, f"{root}/_commits/{epoch}")
    fs.create(p, True).close()


def epoch_rows(spark: SparkSession, path: str, upto: int | None, schema) -> DataFrame:
    """Rows of ``path/epoch=N`` folders with N <= ``upto`` (partition pruned)."""
    fs, p, jvm = _fs(spark, path)
    if upto is None or not fs.exists(p):
        return spark.createDataFrame([], schema)
    with_epoch = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    df = spark.read.schema(with_epoch).option("basePath", path).parquet(path)
    return df.filter(F.col("epoch") <= upto).drop("epoch")


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Overwrite the folder of one epoch (idempotent when an epoch is replayed)."""
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
