"""File readers and stage writers.

Stage tables are Parquet folders.  A folder counts as complete when Spark's
commit marker ``_SUCCESS`` is in it, which is what resumable jobs test before
skipping a stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.tables import DUMP_NULL


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Header CSV export whose quoted cells may hold commas and line breaks."""
    return (spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("escape", '"').option("quote", '"')
            .csv(path))


def read_dump(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
              schema: T.StructType | str | None = None) -> DataFrame:
    """Tab-separated catalog dump: ``\\N`` is null, quoting is off."""
    reader = (spark.read.option("sep", "\t").option("header", True)
              .option("quote", "").option("nullValue", DUMP_NULL))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def dump_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn the dump's ``\\N`` marker into SQL null in the given text columns."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) != F.lit(DUMP_NULL), F.col(c)) for c in cols})


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (Spark wrote ``_SUCCESS``)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_first_available(spark: SparkSession, paths: Sequence[str],
                         schema: T.StructType | str, fmt: str = "parquet",
                         source_col: str | None = "source_path") -> DataFrame:
    """Read the first path that exists, tagging rows with it; empty if none exists.

    Used to prefer a saved progress table over raw input.
    """
    for path in paths:
        if path_exists(spark, path):
            df = spark.read.schema(schema).format(fmt).load(path)
            return df.withColumn(source_col, F.lit(path)) if source_col else df
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    df = spark.createDataFrame([], schema)
    return df.withColumn(source_col, F.lit(None).cast("string")) if source_col else df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", quote_all: bool = False,
                partition_by: Sequence[str] | None = None) -> None:
    """Overwrite a stage output.  CSV exports carry a header and double embedded
    quotes, as ``read_table`` expects."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
        if quote_all:
            writer = writer.option("quoteAll", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def pending(df: DataFrame, done: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not yet in ``done``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(done.select(*keys).distinct(), keys, "left_anti")


def restrict_to(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys``."""
    cols = [on] if isinstance(on, str) else list(on)
    return df.join(keys.select(*cols), cols, "left_semi")


def append_new(spark: SparkSession, df: DataFrame, path: str, key: str | Sequence[str]) -> None:
    """Append rows whose key is not yet stored at ``path``, so a rerun resumes.

    Each call commits atomically: a stopped append leaves no rows behind.
    """
    todo = df
    if path_exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path)
        todo = pending(df, stored, key)
    todo.write.mode("append").parquet(path)


def stage(spark: SparkSession, df: DataFrame, out: str | None, name: str,
          partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as stage ``name`` under ``out`` and return the stored table.

    Reading the written table back cuts the lineage, so later stages do not
    recompute this one and a lost executor costs only the current stage.  With
    no output folder the frame is returned unchanged.
    """
    if not out:
        return df
    path = f"{out}/{name}"
    write_table(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy (cuts the lineage).

    Used before overwriting a table the frame was computed from.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """A copy of ``df`` whose plan is a plain scan, for inputs read by many jobs.

    Writes a Parquet table under the session's checkpoint folder (a shared
    folder on a cluster) and reads it back: the rows are computed once, later
    jobs neither recompute nor re-plan the lineage, and a lost executor costs
    only a re-read.  Without a checkpoint folder the rows are cached instead.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        import uuid
        path = f"{folder.rstrip('/')}/marquee-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    df = df.persist()
    df.count()
    return df
