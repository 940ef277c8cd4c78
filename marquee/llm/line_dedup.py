"""Removal of passages that earlier documents already hold.

Lines and the sentences within them are normalised and hashed, digests are grouped over the whole corpus, and
each digest keeps the occurrence ranked first (smallest ``doc_id``, then
offset).  Other occurrences are repeated.  Where they follow each other in a
text and make up a long run, they are cut out; their offsets in the original text
are kept beside the result.  A lone short sentence or heading stays, since it
repeats without being copied text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm import text as tx
from marquee.llm.scratch import Stored

# Shorter lines (headings, list items, sign-offs) repeat without being copied text.
MIN_WORDS = 5
# Words that repeated units in a row need together to be cut.
MIN_RUN = 25
SPAN_LIST = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
# White space after a full stop, question or exclamation mark, closing quotes and brackets between.
SENTENCE_GAP = re.compile(rb"""(?<=[.!?])["')\]]*(\s+)""")


def text_units(raw: bytes, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Byte offsets and digest of each line, and of each sentence that is a part of one, of ``min_words``
    words or more; case and spacing don't count."""
    start = 0
    for line in raw.split(b"\n"):
        gaps = [gap.span(1) for gap in SENTENCE_GAP.finditer(line)]
        pieces = {(0, len(line)), *zip([0, *(stop for _, stop in gaps)], [*(begin for begin, _ in gaps), len(line)])}
        for begin, stop in sorted(pieces):
            unit = tx.words(line[begin:stop])
            if len(unit) >= min_words:
                yield start + begin, start + stop, hashlib.blake2b(b" ".join(unit), digest_size=16).digest()
        start += len(line) + 1


@F.pandas_udf(SPAN_LIST)
def outermost(found: pd.Series) -> pd.Series:
    """Spans in order, without those inside another."""
    out = []
    for spans in found:
        kept = []
        for start, stop in sorted(((s["start"], s["stop"]) for s in spans), key=lambda s: (s[0], -s[1])):
            if not kept or stop > kept[-1]["stop"]:
                kept.append({"start": start, "stop": stop})
        out.append(kept)
    return pd.Series(out, dtype=object)


def repeated_units(docs: DataFrame, min_words: int = MIN_WORDS, last: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (byte offsets) of the lines and sentences that occur earlier in the ranking.

    Rows without ``doc_id`` have no rank and take no part.  Documents whose
    ``doc_id`` is in ``last`` rank behind all others.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in tx.blocks(frames):
            rows = [(i, *unit) for i, raw in zip(frame["doc_id"], frame["raw"]) for unit in text_units(raw, min_words)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "stop", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    units = Stored(tx.with_bytes(docs.where(F.col("doc_id").isNotNull()))
                        .mapInPandas(cut, f"doc_id {kind}, start long, stop long, digest binary"), "lines").df
    rank = F.struct("doc_id", "start")
    if last is not None:
        units = units.join(last.select("doc_id").distinct().withColumn("late", F.lit(1)), "doc_id", "left")
        rank = F.struct(F.coalesce("late", F.lit(0)).alias("late"), "doc_id", "start")
    first = units.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (units.join(first, "digest").where(rank != F.col("first"))
            .groupBy("doc_id").agg(outermost(F.collect_set(F.struct("start", "stop"))).alias("spans")))


def long_runs(raw: bytes, spans: Sequence, min_words: int, min_run: int) -> list[tuple[int, int]]:
    """The spans that hold ``min_run`` words or more together with their neighbours; fewer than ``min_words`` words lie between two neighbours."""
    kept, run, total = [], [], 0
    for start, stop in ((s["start"], s["stop"]) for s in spans):
        if run and len(tx.words(raw[run[-1][1]:start])) >= min_words:
            kept += run if total >= min_run else []
            run, total = [], 0
        run.append((start, stop))
        total += len(tx.words(raw[start:stop]))
    return kept + (run if total >= min_run else [])


def without_spans(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without its spans and the white space after each; a line of which a part stays keeps its break."""
    parts, at = [], 0
    for start, stop in spans:
        if start > at:
            parts.append(raw[at:start])
        at = stop
        if raw[at:at + 1] != b"\n" or not parts or parts[-1].endswith(b"\n"):
            at += 1
    return b"".join([*parts, raw[at:]])


def _cutting(min_words: int, min_run: int):
    """Function of the columns text and repeated spans that gives the remaining ``text`` and the ``removed`` spans."""
    @F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", SPAN_LIST)]))
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, spans in zip(texts, repeated):
            cuts = []
            if text is not None and spans is not None and len(spans):
                raw = text.encode()
                cuts = long_runs(raw, spans, min_words, min_run)
                text = without_spans(raw, cuts).decode() if cuts else text
            kept.append(text)
            removed.append([{"start": start, "stop": stop} for start, stop in cuts])
        return pd.DataFrame({"text": pd.Series(kept, dtype=object), "removed": pd.Series(removed, dtype=object)})

    return cut


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_run: int = MIN_RUN) -> DataFrame:
    """``doc_id``, the remaining ``text`` and ``removed`` spans for every row of ``docs``.

    Lines and sentences of ``min_words`` words or more that an earlier text holds
    leave where ``min_run`` words of them stand in a row; with ``min_run`` 0 each
    leaves.  ``removed`` holds byte offsets in the original UTF-8 text; the line
    break after a removed line goes with it.  Null texts stay null, texts without
    a long repeated run stay as they are, and a text that is all repeated
    becomes empty.  Rows that repeat a ``doc_id`` count as the same document.
    """
    spans = repeated_units(docs, min_words)
    return (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(spans, "doc_id", "left")
            .select("doc_id", _cutting(min_words, min_run)("text", "spans").alias("cut")).select("doc_id", "cut.*"))


def clean_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, last: DataFrame | None = None, min_run: int = MIN_RUN) -> DataFrame:
    """``docs`` with all its columns, long runs of repeated lines and sentences cut from ``text``.

    Null texts stay null, and rows without ``doc_id`` stay as they are.  Rows that
    repeat a ``doc_id`` count as one document.  Documents in ``last`` keep a
    passage only if no other document has it.
    """
    spans = repeated_units(docs, min_words, last).toDF("repeated_in", "repeated_spans")
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("whole"))
    cut = _cutting(min_words, min_run)("whole.text", "repeated_spans")
    return (whole.join(spans, F.col("doc_id") == F.col("repeated_in"), "left").select("whole", cut.alias("cut"))
            .select(F.col("whole").withField("text", F.col("cut.text")).alias("whole")).select("whole.*"))
