"""Spark session settings and the output-folder convention of the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session settings every job assumes: ANSI semantics stay on (the jobs use
# try_* functions), adaptive execution re-plans joins and splits skewed
# partitions, and timestamps are read without a zone shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "marquee.output.dir"


def build_session(master: str | None = None, app_name: str = "marquee",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str | None:
    """Folder that stage tables are written under.

    An explicit argument wins; otherwise the session setting
    ``marquee.output.dir``.  ``None`` means the job only computes its result.
    """
    if out_dir:
        return out_dir.rstrip("/")
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    return value.rstrip("/") if value else None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.sparkContext.getCheckpointDir()
