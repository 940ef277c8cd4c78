"""Streaming upsert of review fetches into the current review table.

A micro-batch adds a part with its newest fetches and publishes it together with
its number.  The newest fetch per (film, position) is current, so a replayed
batch changes nothing, and a stop at any point leaves the former version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.reviews import review_table


def run_review_upserts(spark: SparkSession, source: str, root: str, schema, max_files: int | None = None
                       ) -> DataFrame:
    table = review_table(spark, f"{root}/table")
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (reader.parquet(source).writeStream.foreachBatch(lambda batch, epoch: table.append(batch, "fetches", epoch))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
