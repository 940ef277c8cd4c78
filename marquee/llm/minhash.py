"""Near-duplicate documents by MinHash, with links confirmed on whole shingle sets.

1. Each text's set of word shingles gets the minima of many universal hash
   functions.  Equal sets form a class, and one text stands for it.
2. Minima are banded.  In each bucket of a band, all members are compared with
   the smallest id: a first, linear round of candidates.
3. Confirmed links give components.  Where a bucket still holds several
   components, the members outside its main one are compared with all others
   block by block on their signatures, and the survivors are confirmed too.

A signature also holds the parity of the shingles that fall on each of some
thousand places.  Shared shingles cancel out between two texts, so every place
where parities differ proves a shingle that only one of them has.  That rules
out members of a group of copies that miss the threshold by little, which the
minima can't tell from links, and never rules out a link.

So texts that share a bucket and reach the threshold always end up connected,
though the pairs inside a large group of copies are never listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import text as tx
from marquee.llm.components import connected_components
from marquee.llm.scratch import Stored

# With 32 bands of 4 minima, a pair at similarity 0.8 misses every bucket once in 20 million.
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
SHINGLE_WORDS = 5
PERCENT = 80
# Standard deviations that a pair's share of equal minima may fall below the threshold.
SLACK = 5.5
PLACE_BITS = 11
SKETCH = np.dtype([("minima", "u1", HASHES), ("parity", "<u8", 2 ** PLACE_BITS // 64), ("size", "<i8")])
# Members of a bucket whose signatures one row holds.
BLOCK = 512


def _factors() -> tuple[np.ndarray, np.ndarray]:
    factors = np.random.default_rng(11).integers(0, 2 ** 63, (2, HASHES, 1), np.uint64)
    return factors[0] * np.uint64(2) + np.uint64(1), factors[1]


def shingle_sets(raws: list[bytes], k: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``k``-word shingles; a text of fewer words is one shingle."""
    flat = np.frombuffer((b"\n".join(raws) + b"\n").translate(tx.LOWER), np.uint8)
    bounds = np.cumsum([0, *(len(r) + 1 for r in raws)])
    starts, ends, _ = tx.word_bounds(flat)
    hashes = tx.hash_words(flat, starts, ends)
    cuts = np.searchsorted(starts, bounds)
    rolled = tx.mix(hashes)
    for n in range(1, k):
        rolled[:-n] = tx.mix(rolled[:-n] * tx.ROLL + hashes[n:])
    out = []
    for start, stop in zip(cuts[:-1], cuts[1:]):
        if stop - start >= k:
            out.append(np.unique(rolled[start:stop - k + 1]))
        else:
            out.append(np.frombuffer(hashlib.blake2b(hashes[start:stop].tobytes(), digest_size=8).digest(), np.uint64)[:stop - start])
    return out


def minima(shingles: np.ndarray, factors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Smallest value of each hash function over the set, its upper 32 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):
        values = factors[0] * shingles[at:at + 512]
        values += factors[1]
        np.minimum(least, values.min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def sketch(shingles: np.ndarray, least: np.ndarray) -> bytes:
    """A byte of each minimum, the parity of each place, and the size of the set."""
    counts = np.bincount((shingles >> np.uint64(64 - PLACE_BITS)).astype(np.int64), minlength=2 ** PLACE_BITS)
    found = np.zeros((), SKETCH)
    found["minima"], found["parity"], found["size"] = least.astype(np.uint8), np.packbits(counts & 1).view("<u8"), len(shingles)
    return found.tobytes()


def signatures(docs: DataFrame, k: int) -> DataFrame:
    """Per row: set size, digest of the set, one bucket per band, and the sketch."""
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = _factors()
        places = np.arange(BANDS, dtype=np.uint64)
        for frame in tx.blocks(frames):
            rows = []
            for found in shingle_sets(frame["raw"].tolist(), k):
                least = minima(found, factors)
                bucket = places
                for row in least.reshape(BANDS, ROWS).T:
                    bucket = tx.mix(bucket * tx.ROLL + row)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                             bucket.view(np.int64), sketch(found, least)))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "buckets", "sketch"]).assign(doc_id=frame["doc_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tx.with_bytes(docs).mapInPandas(
        sign, f"doc_id {kind}, n_shingles long, digest binary, buckets array<long>, sketch binary")


def confirm(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose shingle sets reach the similarity."""
    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at:at + 256]
                left, right = shingle_sets(part["left"].tolist(), k), shingle_sets(part["right"].tolist(), k)
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)])
                sizes = np.array([len(x) + len(y) for x, y in zip(left, right)])
                yield part.loc[100 * shared >= percent * (sizes - shared), ["a", "b"]]

    kind = pairs.schema["a"].dataType.simpleString()
    return (pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInPandas(check, f"a {kind}, b {kind}"))


def similar_sketches(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether enough minima agree, and few enough parities differ, for the pair to reach the similarity."""
    share = percent / 100
    least = HASHES * share - SLACK * np.sqrt(HASHES * share * (1 - share))
    alike = (left["minima"] == right["minima"]).sum(-1) >= least
    apart = np.bitwise_count(left["parity"] ^ right["parity"]).sum(-1, dtype=np.int64)
    return alike & ((100 + percent) * apart <= (100 - percent) * (left["size"] + right["size"]))


def leader_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Members of each bucket with its smallest id, where their signatures allow the similarity."""
    cells = members.select("doc_id", F.explode("buckets").alias("bucket"))
    leaders = (cells.groupBy("bucket").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
               .where("b < last").drop("last"))
    pairs = cells.join(leaders, "bucket").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sides = [np.frombuffer(b"".join(frame[c]), SKETCH) for c in ("left", "right")]
            yield frame.loc[similar_sketches(*sides, percent), ["a", "b"]]

    sketch = members.select("doc_id", "sketch")
    kind = members.schema["doc_id"].dataType.simpleString()
    return (pairs.join(sketch.toDF("a", "left"), "a").join(sketch.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInPandas(check, f"a {kind}, b {kind}"))


def open_pairs(members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket, lie in different components, and have similar signatures."""
    placed = (members.join(components.toDF("doc_id", "component"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    cells = placed.select("doc_id", "component", F.explode("buckets").alias("bucket"))
    mixed = (cells.groupBy("bucket", "component").agg(F.count("*").alias("n"))
             .groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("components"))
             .where("components > 1")
             .select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("main.n") / BLOCK).cast("int").alias("inner"),
                     F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("outer")))
    # Members of the largest component fill the inner blocks, which don't meet each other; the others
    # fill the outer blocks, which meet every block, one at a time.
    in_main, place = F.col("component") == F.col("main"), F.xxhash64("doc_id")
    own = F.when(in_main, F.pmod(place, F.col("inner"))).otherwise(F.col("inner") + F.pmod(place, F.col("outer"))).cast("int")
    meets = F.array_remove(F.sequence(F.when(in_main, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1), F.col("own"))
    rows = (cells.join(mixed, "bucket").withColumn("own", own).withColumn("other", F.explode(meets))
            .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
            .join(members.select("doc_id", "sketch"), "doc_id")
            .groupBy("bucket", "x", "y").agg(F.collect_list(F.struct("doc_id", "component", "sketch")).alias("rows"))
            .select("rows.doc_id", "rows.component", "rows.sketch"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for ids, component, sketch in zip(frame["doc_id"], frame["component"], frame["sketch"]):
                names, counts = np.unique(component, return_counts=True)
                order = np.argsort(component == names[counts.argmax()], kind="stable")
                ids, component, signs = ids[order], component[order], np.frombuffer(b"".join(sketch), SKETCH)[order]
                for i in range(len(ids) - counts.max()):
                    other = i + 1 + np.flatnonzero(component[i + 1:] != component[i])
                    hits = ids[other[similar_sketches(signs[i], signs[other], percent)]]
                    found += [(max(ids[i], j), min(ids[i], j)) for j in hits]
            yield pd.DataFrame(found, columns=["a", "b"]).drop_duplicates()

    kind = members.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(compare, f"a {kind}, b {kind}").distinct()


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Texts are linked when ``100 * intersection >= percent * union`` of their
    shingle sets.  ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the row that has it.  Null and empty texts are linked with
    nothing.  Repeated rows count as one document; rows without ``doc_id`` get no
    component and are kept.
    """
    signed = Stored(signatures(docs, shingle_words), "signatures").df
    filled = signed.where("doc_id is not null and n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("head"))
    heads = Stored(filled.join(classes.select(F.col("head").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
                   .select("doc_id", "buckets", "sketch"), "members")
    texts = tx.with_bytes(docs)
    links = Stored(confirm(leader_pairs(heads.df, percent), texts, shingle_words, percent), "confirmed")
    components = connected_components(links.df)
    rest = Stored(open_pairs(heads.df, components, percent), "open")
    if not rest.df.isEmpty():
        components = connected_components(links.df.union(confirm(rest.df, texts, shingle_words, percent)))
    labels = classes.join(components.toDF("head", "component"), "head", "left").select(
        "digest", F.coalesce("component", "head").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                           last: DataFrame | None = None) -> DataFrame:
    """Rows of ``docs`` with all their columns, one document of each group of near duplicates.

    The smallest id stays, but one whose ``doc_id`` is in ``last`` only if the
    group has no other.  Null and empty texts and rows without ``doc_id`` stay.
    Rows that repeat a ``doc_id`` stay or go together; they go only if every one
    of their texts has a copy elsewhere.
    """
    groups = group_near_duplicates(docs, shingle_words, percent).where("doc_id is not null").select("doc_id", "component_id")
    if last is not None:
        groups = groups.join(last.select("doc_id").distinct().withColumn("late", F.lit(1)), "doc_id", "left")
    rank = F.struct(*([F.coalesce("late", F.lit(0)).alias("late")] if last is not None else []), "doc_id")
    best = groups.groupBy("component_id").agg(F.min(rank).getField("doc_id").alias("best"))
    gone = groups.join(best, "component_id").groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("best")).alias("stays")).where(~F.col("stays"))
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
