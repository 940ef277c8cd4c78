"""Streaming jobs over the revision feed.

``dedup``: one row per revision, the earliest delivery, appended as it arrives.

``daily counts``: a delivery is dropped when its revision already arrived, or
when its edit time is more than the allowed delay below the largest edit time
of all earlier deliveries (kept or dropped).  Counts per article and day of
the kept revisions; a day is final once the largest edit time seen passes its
end by the delay, and final days are appended to the output table.

The "largest earlier edit time" is a running maximum in arrival order.  It is
computed without a global sort: per arrival hour a maximum, a running maximum
over the (few) hours, and a running maximum inside each hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import signals
from marquee.sources import tables
from marquee.streaming import epochs

ALLOWED_DELAY = dt.timedelta(hours=24)
COUNT_SCHEMA = "article string, day date, edit_count bigint"


def prior_running_max(df: DataFrame, value: str, order: list[str], bucket: Column) -> DataFrame:
    """Add ``_prior``: the largest ``value`` over rows strictly earlier in ``order``."""
    df = df.withColumn("_bk", bucket)
    per = df.groupBy("_bk").agg(F.max(value).alias("_bmax"))
    w_b = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select("_bk", F.max("_bmax").over(w_b).alias("_before"))
    w_in = Window.partitionBy("_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_within", F.max(value).over(w_in)).join(offsets, "_bk")
    return df.withColumn("_prior", F.greatest("_before", "_within")).drop("_bk", "_before", "_within")


def daily_step(batch: DataFrame, state_max, arrived: DataFrame, delay: dt.timedelta = ALLOWED_DELAY
               ) -> DataFrame:
    """Kept deliveries of one micro-batch given the state before it.

    ``state_max`` is the largest edit time of all earlier batches (or None);
    ``arrived`` holds revision ids of all earlier deliveries.
    """
    order = ["logged_at", "rev_id"]
    rows = prior_running_max(batch, "ts", order, F.date_trunc("hour", "logged_at"))
    if state_max is not None:
        rows = rows.withColumn("_prior", F.greatest(F.col("_prior"), F.lit(state_max)))
    first = F.row_number().over(Window.partitionBy("rev_id").orderBy(*order))
    rows = rows.withColumn("_first", first == 1)
    seen = arrived.select("rev_id").distinct().withColumn("_seen", F.lit(True))
    rows = rows.join(seen, "rev_id", "left")
    late = F.col("_prior").isNotNull() & (F.col("ts") < F.col("_prior") - F.lit(delay))
    return rows.filter(F.col("_first") & F.col("_seen").isNull() & ~late).drop(
        "_prior", "_first", "_seen")


def day_counts(kept: DataFrame) -> DataFrame:
    return kept.groupBy("article", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("edit_count"))


def _finished(day: Column, max_ts, delay: dt.timedelta) -> Column:
    end = F.date_add(day, 1).cast("timestamp_ntz")
    return (end + F.lit(delay)) <= F.lit(max_ts)


def run_daily_counts(spark: SparkSession, source: str, root: str, schema, max_files: int | None = None,
                     delay: dt.timedelta = ALLOWED_DELAY) -> DataFrame:
    """Run the daily-count stream over ``source`` until no input is left; return the result."""
    count_schema = T._parse_datatype_string(COUNT_SCHEMA)
    max_schema = T._parse_datatype_string("max_ts timestamp_ntz")
    id_schema = T._parse_datatype_string("rev_id bigint")

    def step(batch: DataFrame, epoch: int) -> None:
        if epoch in epochs.committed_epochs(spark, root):
            return
        prev = epochs.last_committed(spark, root, before=epoch)
        mx = None
        pending = spark.createDataFrame([], count_schema)
        if prev is not None:
            mx = spark.read.parquet(f"{root}/_state/epoch={prev}/max").first()["max_ts"]
            pending = spark.read.schema(count_schema).parquet(f"{root}/_state/epoch={prev}/pending")
        batch = batch.persist()
        bounds = batch.agg(F.min("rev_id").alias("lo"), F.max("rev_id").alias("hi"),
                           F.max("ts").alias("mx")).first()
        if bounds["lo"] is None:
            batch.unpersist()
            return
        arrived = epochs.epoch_rows(spark, f"{root}/_arrived", prev, id_schema).filter(
            F.col("rev_id").between(bounds["lo"], bounds["hi"]))
        counts = day_counts(daily_step(batch, mx, arrived, delay))
        merged = pending.unionByName(counts).groupBy("article", "day").agg(
            F.sum("edit_count").alias("edit_count"))
        new_max = max(v for v in (mx, bounds["mx"]) if v is not None)
        merged = merged.withColumn("_done", _finished(F.col("day"), new_max, delay))
        staged = f"{root}/_staging/epoch={epoch}"
        merged.write.mode("overwrite").parquet(staged)
        merged = spark.read.parquet(staged)
        epochs.write_epoch(merged.filter("_done").drop("_done"), f"{root}/output", epoch)
        merged.filter(~F.col("_done")).drop("_done").write.mode("overwrite").parquet(
            f"{root}/_state/epoch={epoch}/pending")
        spark.createDataFrame([(new_max,)], max_schema).write.mode("overwrite").parquet(
            f"{root}/_state/epoch={epoch}/max")
        epochs.write_epoch(batch.select("rev_id").distinct(), f"{root}/_arrived", epoch)
        batch.unpersist()
        epochs.commit(spark, root, epoch)

    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(source).writeStream.foreachBatch(step)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_daily_counts(spark, root)


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final days plus the still-open days of the last committed epoch."""
    count_schema = T._parse_datatype_string(COUNT_SCHEMA)
    last = epochs.last_committed(spark, root)
    done = epochs.epoch_rows(spark, f"{root}/output", last, count_schema)
    if last is None:
        return done
    open_days = spark.read.schema(count_schema).parquet(f"{root}/_state/epoch={last}/pending")
    return done.unionByName(open_days)


def dedup_step(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """First delivery of each revision in the batch that no earlier batch delivered."""
    first = signals.first_deliveries(batch)
    return first.join(earlier.select("rev_id"), "rev_id", "left_anti")


def run_dedup(spark: SparkSession, source: str, root: str, schema, max_files: int | None = None
              ) -> DataFrame:
    """Run the dedup stream over ``source`` until no input is left; return the table."""
    def step(batch: DataFrame, epoch: int) -> None:
        if epoch in epochs.committed_epochs(spark, root):
            return
        prev = epochs.last_committed(spark, root, before=epoch)
        bounds = batch.agg(F.min("rev_id").alias("lo"), F.max("rev_id").alias("hi")).first()
        if bounds["lo"] is None:
            return
        # Revision ids grow with edit time, so the id range prunes old files by their statistics.
        earlier = epochs.epoch_rows(spark, f"{root}/output", prev, schema).filter(
            F.col("rev_id").between(bounds["lo"], bounds["hi"]))
        epochs.write_epoch(dedup_step(batch, earlier).select(*schema.fieldNames()), f"{root}/output", epoch)
        epochs.commit(spark, root, epoch)

    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(source).writeStream.foreachBatch(step)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_dedup(spark, root, schema)


def read_dedup(spark: SparkSession, root: str, schema) -> DataFrame:
    return epochs.epoch_rows(spark, f"{root}/output", epochs.last_committed(spark, root), schema)


def edits_schema() -> T.StructType:
    return tables.schema_of("page_edits")
