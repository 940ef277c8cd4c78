"""Places of rows in a global order, from totals of its range partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm import text as tx
from marquee.llm.scratch import Stored


def with_places(rows: DataFrame, order: list[Column], amount: str) -> tuple[DataFrame, int]:
    """``rows`` with the number of rows (``rows_before``) and the sum of ``amount``
    (``amount_before``) that stand before each in the given order, and the sum over all.

    Rows are range-partitioned, so equal sort keys alone share a task.  Each
    partition numbers its own rows and is written once; one total per partition
    then shifts them.  Rows with equal keys take any order among themselves.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", tx.BATCH_BYTES)
    own = [("part", T.IntegerType()), ("rows_before", T.LongType()), ("amount_before", T.LongType())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, total = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            amounts = batch.column(amount).to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(amounts)
            places = [np.full(len(amounts), part, np.int32), seen + np.arange(len(amounts)), ends - amounts]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, places)], [*batch.schema.names, *(n for n, _ in own)])
            if len(amounts):
                seen, total = seen + len(amounts), int(ends[-1])

    schema = T.StructType(rows.schema.fields + [T.StructField(n, t) for n, t in own])
    stored = Stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(count, schema), "places").df
    shifts, seen, total = [], 0, 0
    for part in stored.groupBy("part").agg(F.count("*").alias("n"), F.sum(amount).alias("amount")).orderBy("part").collect():
        shifts.append((part["part"], seen, total))
        seen, total = seen + part["n"], total + part["amount"]
    starts = F.broadcast(spark.createDataFrame(shifts, "part int, first_row long, first_amount long"))
    placed = stored.join(starts, "part").withColumns({
        "rows_before": F.col("rows_before") + F.col("first_row"), "amount_before": F.col("amount_before") + F.col("first_amount")})
    return placed.drop("part", "first_row", "first_amount"), total
