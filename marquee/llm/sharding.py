"""Balanced shards of a corpus: one global order, cut at equal numbers of bytes.

Documents are ordered by a hash of their text, so copies are neighbours and
every shard mixes all sources.  The bytes before each document come from running
sums inside range partitions and one total per partition.  A shard ends where
these bytes reach its target, at the nearer edge of the document that stands
there, or of its group of copies if that moves the cut by little.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.ordering import with_places

# Counted for each document beside its text, for its id and length.
ROW_BYTES = 16
# Part of a shard's bytes by which a cut may move to keep copies together.
SLACK = 0.01


def _cuts(placed: DataFrame, step: int, shards: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows before each shard but the first; at most one document is fetched for each."""
    start, end = F.col("amount_before"), F.col("amount_before") + F.col("size")
    at_target = F.floor(start / F.lit(step)) != F.floor(end / F.lit(step))
    edges = F.struct(start.alias("bytes"), F.col("rows_before").alias("rows")), F.struct(end.alias("bytes"), (F.col("rows_before") + 1).alias("rows"))
    marked = placed.select("copies", edges[0].alias("first"), edges[1].alias("last"), at_target.alias("at_target"))
    crossed = marked.where("at_target").collect()
    copies = placed.sparkSession.createDataFrame([(c,) for c in {row["copies"] for row in crossed}], "copies long")
    groups = {row["copies"]: (row["first"], row["last"]) for row in marked.join(F.broadcast(copies), "copies").groupBy("copies").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).collect()}
    cuts = []
    for row in sorted(crossed, key=lambda r: r["first"]["bytes"]):
        for shard in range(row["first"]["bytes"] // step + 1, min(row["last"]["bytes"] // step, shards - 1) + 1):
            nearest = lambda sides: min(sides, key=lambda edge: abs(edge["bytes"] - shard * step))
            cut = nearest(groups[row["copies"]])
            if abs(cut["bytes"] - shard * step) > slack * step:
                cut = nearest((row["first"], row["last"]))
            cuts.append((cut["bytes"], cut["rows"]))
    sides = np.array(cuts, np.int64).reshape(-1, 2)
    return sides[:, 0], sides[:, 1]


def assign_shards(docs: DataFrame, shards: int = 40, keep: Sequence[str] = (), slack: float = SLACK) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes and 16 more.  Shards are numbered from 0
    and hold equal sizes, up to half a document and ``slack`` at either end;
    slots are numbered from 0 in each.  Copies of a text share a shard unless
    that would move a cut by more than ``slack`` of a shard.  Columns named in
    ``keep`` follow in a struct ``document``, so their names never clash.

    A null text counts as empty.  Repeated rows and null ids get slots of their
    own.  A document larger than a shard leaves the next ones empty.
    """
    raw = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    kept = [F.struct(*keep).alias("document")] if keep else []
    sized = docs.select("doc_id", (F.octet_length(raw) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
                        F.xxhash64(raw).alias("copies"), *kept)
    placed, total = with_places(sized, [F.col("copies"), F.col("doc_id")], "size")
    ends, rows = _cuts(placed, -(-total // shards), shards, slack) if total else (np.zeros(0), np.zeros(0))
    firsts = np.append(0, rows)

    @F.pandas_udf("shard int, slot long")
    def place(amount_before: pd.Series, rows_before: pd.Series) -> pd.DataFrame:
        shard = np.searchsorted(ends, amount_before, side="right")
        return pd.DataFrame({"shard": shard, "slot": rows_before - firsts[shard]})

    return (placed.withColumn("place", place("amount_before", "rows_before"))
            .select("doc_id", "size", "text_crc32", "place.shard", "place.slot", *(["document"] if keep else [])))


def write_shards(docs: DataFrame, folder: str, shards: int = 40, slack: float = SLACK) -> None:
    """Write all rows and columns of ``docs`` to ``folder``, one Parquet folder a shard.

    Each row has its ``slot`` and its columns in the struct ``document``.
    """
    assign_shards(docs, shards, docs.columns, slack).select("shard", "slot", "document").write.partitionBy("shard").parquet(folder)
