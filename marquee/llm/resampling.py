"""Documents drawn so that their words resemble a target's.

Texts are cut by an untrained splitter of the tokenizers library.  Runs of
consecutive words are hashed into buckets.  A bucket's gain compares its share
in the target with that in the corpus; a document's weight is the sum over its
runs.  Adding Gumbel noise that depends on the id alone and taking the highest
scores draws documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from marquee.llm import text as tx
from marquee.llm.ordering import with_places
from marquee.llm.scratch import Stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
# Long texts are split piece by piece, as each word found takes some 200 bytes.
PIECE_BYTES = 1 << 16


def _pieces(raw: bytes) -> Iterator[str]:
    """The lower-cased text in pieces that end between words."""
    raw, start = raw.lower(), 0
    while start < len(raw):
        gap = _GAP.search(raw, start + PIECE_BYTES)
        stop = gap.end() if gap else len(raw)
        yield raw[start:stop].decode("utf-8", "replace")
        start = stop


def word_runs(raw: bytes, splitter: pre_tokenizers.Split, longest: int) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 of every run of up to ``longest`` words, joined by one space."""
    n_words, codes, before = 0, [], []
    for piece in _pieces(raw):
        spans = [span for _, span in splitter.pre_tokenize_str(piece)]
        found = [piece[start:stop] for start, stop in spans]
        n_words += len(found)
        codes.append(np.fromiter((zlib.crc32(word.encode()) for word in found), np.uint32, len(found)))
        if longest > 1:
            line = before + found
            # Runs that end in this piece; earlier ones are counted already.
            runs = [" ".join(line[end - n:end]) for n in range(2, longest + 1) for end in range(max(len(before) + 1, n), len(line) + 1)]
            codes.append(np.fromiter((zlib.crc32(run.encode()) for run in runs), np.uint32, len(runs)))
            before = line[1 - longest:]
    return n_words, np.concatenate(codes) if codes else np.zeros(0, np.uint32)


def hashed_features(docs: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the bucket of each run of words, as 32-bit integers."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        splitter = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        for frame in tx.blocks(frames):
            found = [word_runs(raw, splitter, longest) for raw in frame["raw"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": [n for n, _ in found],
                                "features": [(codes % buckets).astype("<u4").tobytes() for _, codes in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tx.with_bytes(docs).mapInPandas(split, f"doc_id {kind}, n_words long, features binary")


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """Runs in each bucket; tasks count their own before the shuffle."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for frame in frames:
            for codes in frame["features"]:
                counts += np.bincount(np.frombuffer(codes, "<u4"), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    found = features.select("features").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    size, n, m = float(len(corpus)), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (n + size) / ((s + 1) * (m + size))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: str = "2024") -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with ``min_words`` words or more are drawn:
    those with the highest scores, ties to the smaller id, ranked from 1.
    Others have no rank.  ``target`` needs a column ``text`` only.

    Null and empty texts have no features and weight 0.  A null id counts as
    empty in the noise and ranks first among equal scores.  Repeated rows count
    and rank one by one.  Without a target, all buckets hold its smoothing only.
    """
    features = Stored(hashed_features(docs, buckets, longest), "features").df
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), buckets, longest)
    gains = bucket_gains(histogram(features, buckets), histogram(wanted, buckets))

    @F.pandas_udf("long")
    def weigh(features: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(codes, "<u4")].sum()) for codes in features], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(place)))
    scored = (features.select("doc_id", "n_words", (F.octet_length("features") / 4).cast("long").alias("n_features"), weigh("features").alias("weight"))
              .withColumn("score", F.col("weight") + noise)
              .withColumn("eligible", (F.col("n_words") >= min_words).cast("long")))
    placed, eligible = with_places(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "eligible")
    drawn = (F.col("eligible") == 1) & (F.col("rows_before") < percent * eligible // 100)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("rows_before") + 1).alias("rank"))
