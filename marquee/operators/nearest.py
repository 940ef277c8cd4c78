"""The rows nearest in amount among those of an earlier day.

"Earlier" splits into few plain groups: day A comes before day B exactly if, at
the highest bit where they differ, A has 0 and B has 1.  So for every bit the
days that agree above it form a group whose 0 rows are all earlier than its 1
rows, and in it only the order of amounts matters.  One sort over all groups,
range-partitioned so that a large group spans many tasks, then puts a row's
nearest ones right before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources import io


def _lists(rows: pa.StructArray, places: np.ndarray, valid: np.ndarray) -> pa.ListArray:
    """One list per row of ``places``, of the ``rows`` at its valid ones."""
    offsets = np.concatenate([[0], np.cumsum(valid.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), rows.take(pa.array(places[valid])))


def _last_before(size: int):
    """Task over sorted rows: for each asking row the last ``size`` offering rows of its run before it.

    The partition's last row holds its first and last run and what the next partition has to know of the latter.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, last, runs, held = TaskContext.get().partitionId(), None, None, 0, None

        def out(ids, found, opening, last_run):
            n = len(ids)
            return pa.RecordBatch.from_arrays(
                [ids, found, pa.array([part] * n, pa.int32()), opening, pa.array([first] * n, pa.string()), pa.array([last_run] * n, pa.string())],
                ["asker", "found", "part", "opening", "first_run", "last_run"])

        for batch in batches:
            if not batch.num_rows:
                continue
            run, offers = batch.column("run").cast(pa.string()), batch.column("offers").to_numpy(zero_copy_only=False)
            first = run[0].as_py() if first is None else first
            new = np.concatenate([[last is not None and run[0].as_py() != last], pc.not_equal(run[1:], run[:-1]).to_numpy(zero_copy_only=False)])
            number, last = runs + np.cumsum(new), run[-1].as_py()
            offered = batch.column("row").filter(pa.array(offers))
            of_run = number[offers]
            if held is not None:
                offered, of_run = pa.concat_arrays([held, offered]), np.concatenate([np.full(len(held), runs), of_run])
            before = len(offered) - offers.sum() + np.cumsum(offers)[~offers]
            places = before[:, None] - np.arange(size, 0, -1)
            valid = (places >= 0) & (of_run[np.maximum(places, 0)] == number[~offers][:, None]) if len(offered) else np.zeros(places.shape, bool)
            asking = batch.column("row").filter(pa.array(~offers))
            yield out(asking.field("id"), _lists(offered, places, valid), pa.array(number[~offers] == 0), None)
            runs = int(number[-1])
            held = offered.take(pa.array(np.flatnonzero(of_run == runs)[-size:]))
        if held is not None:
            whole = np.arange(len(held))[None, :]
            yield out(pa.array([None], asking.field("id").type), _lists(held, whole, np.ones(whole.shape, bool)), pa.array([False]), last)

    return scan


def nearest_earlier(rows: DataFrame, size: int = 10) -> DataFrame:
    """For each asking row the ``size`` offering rows of its group and an earlier day that are nearest in amount.

    ``rows`` has a unique ``id``, a ``group`` text, ``day`` (date), ``amount``,
    the flags ``asks`` and ``offers``, and any further columns; none of the named
    ones is null.  Ties go to the later day, then to the smaller ``id``.  Returns
    ``id`` and ``nearest``, a list of structs of ``day``, ``amount``, ``id`` and
    the further columns; rows without any partner are left out.
    """
    spark = rows.sparkSession
    more = [c for c in rows.columns if c not in ("id", "group", "day", "amount", "asks", "offers")]
    row = F.struct("day", "amount", "id", *more)
    start, end = rows.agg(F.min("day"), F.max("day")).first()
    bits = (end - start).days.bit_length() if start else 0
    if not bits:
        return rows.select("id", F.array(row).alias("nearest")).limit(0)
    split = (rows.withColumn("since", F.date_diff("day", F.lit(start)))
             .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))))
             .withColumn("later", F.expr("shiftright(since, bit) & 1 = 1")).where("if(later, asks, offers)")
             .withColumn("side", F.explode(F.array(F.lit(1), F.lit(-1)))))
    # Equal amounts count as below: there offers come before the asking row, on the other side after it.
    ordered = split.select(
        F.concat_ws("/", "side", "bit", F.expr("shiftright(since, bit + 1)"), "group").alias("run"), (F.col("side") * F.col("amount")).alias("place"),
        (F.col("later") == (F.col("side") == 1)).alias("turn"), "since", (~F.col("later")).alias("offers"), row.alias("row"))
    order = [F.col("run"), F.col("place"), F.col("turn"), F.col("since"), F.col("row.id").desc()]
    kind = T.StructType([
        T.StructField("asker", rows.schema["id"].dataType), T.StructField("found", T.ArrayType(ordered.schema["row"].dataType)),
        T.StructField("part", T.IntegerType()), T.StructField("opening", T.BooleanType()), T.StructField("first_run", T.StringType()),
        T.StructField("last_run", T.StringType())])
    found = io.cut_lineage(ordered.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_last_before(size), kind))

    # A run may begin in earlier partitions: one row of at most ``size`` offers per partition tells what they held.
    carried, known, run = [], [], None
    for tail in found.where("last_run is not null").orderBy("part").collect():
        known = known if tail.first_run == run else []
        carried.append((tail.part, known))
        known, run = ((known if tail.last_run == tail.first_run else []) + tail.found)[-size:], tail.last_run
    before = spark.createDataFrame(carried, T.StructType([T.StructField("from_part", T.IntegerType()), T.StructField("carried", kind["found"].dataType)]))
    partners = (found.where("last_run is null").join(F.broadcast(before), F.expr("opening and part = from_part"), "left")
                .select("asker", F.concat("found", F.coalesce("carried", F.expr("slice(found, 1, 0)"))).alias("found")).where("size(found) > 0")
                .groupBy(F.col("asker").alias("id")).agg(F.flatten(F.collect_list("found")).alias("found")))
    ranked = F.transform("found", lambda r: F.struct(
        F.abs(r["amount"] - F.col("amount")).alias("gap"), (-F.unix_date(r["day"])).alias("recent"), r["id"].alias("id"), r.alias("row")))
    return (partners.join(rows.select("id", "amount"), "id")
            .select("id", F.transform(F.slice(F.array_sort(ranked), 1, size), lambda r: r["row"]).alias("nearest")))
