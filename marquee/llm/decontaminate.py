"""Search of benchmark items in training texts with suffix arrays.

Each shard of training texts gets an array of its word suffixes in sorted
order.  A suffix of a benchmark item is found by binary search; every training
suffix that shares its first ``window`` words is a match, which is then
followed word by word to its full length.

Only words of the benchmark can match, so a shard orders just those suffixes
that start with a long enough run of benchmark words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import text as tx

WINDOW = 10
# Benchmark text held by a task at once; a larger benchmark is searched part after part.
ITEM_BYTES = 32 << 20
# Pairs of equal suffixes looked at together; a text that repeats a word has one for each place in text and item.
PAIRS = 1 << 20
MATCHES = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"


class Suffixes(NamedTuple):
    """Benchmark suffixes that share a search depth: sorted keys, and where each starts in ``flat``."""

    depth: int
    vocabulary: dict[bytes, int]
    flat: np.ndarray      # word numbers of the items, each item followed by 0
    owner: np.ndarray     # item of each place of flat
    first: np.ndarray     # place of each item's first word
    starts: np.ndarray
    ids: list[str]


def item_suffixes(items: list[tuple[str, bytes]], window: int) -> list[Suffixes]:
    """Group items by search depth: ``window`` words, or all words of a shorter item."""
    by_depth: dict[int, list[tuple[str, list[bytes]]]] = defaultdict(list)
    for item_id, raw in items:
        if cut := tx.words(raw, tx.LOWER_ALNUM):
            by_depth[min(window, len(cut))].append((item_id, cut))
    found = []
    for depth, group in sorted(by_depth.items()):
        vocabulary: dict[bytes, int] = {}
        flat = [n for _, cut in group for n in (*(vocabulary.setdefault(w, len(vocabulary) + 1) for w in cut), 0)]
        lengths = np.array([len(cut) for _, cut in group])
        first = np.cumsum(lengths + 1) - lengths - 1
        found.append(Suffixes(depth, vocabulary, np.array(flat, np.int64), np.repeat(np.arange(len(group)), lengths + 1),
                              first, tx.gather(first, lengths - depth + 1), [i for i, _ in group]))
    return found


def suffix_keys(flat: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` words of each suffix as one byte string, which sorts as the words do."""
    return np.ascontiguousarray(flat[starts[:, None] + np.arange(depth)].astype(">u4")).view(f"S{4 * depth}").ravel()


def match_shard(flat: np.ndarray, test: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in the shard, places in the items, and lengths of the longest verbatim matches.

    ``flat`` holds word numbers, 0 for words the items lack and between
    documents.  A match that merely continues one a word earlier is left out.
    """
    breaks = np.flatnonzero(np.append(flat, 0) == 0)
    known = np.flatnonzero(flat)
    starts = known[breaks[np.searchsorted(breaks, known)] - known >= test.depth]
    nothing = np.zeros(0, np.int64)
    if not len(starts):
        return nothing, nothing, nothing
    keys = suffix_keys(flat, starts, test.depth)
    order = np.argsort(keys, kind="stable")
    keys, starts = keys[order], starts[order]
    wanted = suffix_keys(test.flat, test.starts, test.depth)
    low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
    cuts = np.flatnonzero(np.diff(np.cumsum(high - low) // PAIRS)) + 1
    found = []
    for a, b in pairwise([0, *cuts, len(low)]):
        sizes = high[a:b] - low[a:b]
        at, other = starts[tx.gather(low[a:b], sizes)], np.repeat(test.starts[a:b], sizes)
        begins = (at == 0) | (flat[at - 1] != test.flat[other - 1]) | (flat[at - 1] == 0)
        found.append((at[begins], other[begins]))
    at, other = map(np.concatenate, zip(*found))
    lengths = np.full(len(at), test.depth)
    padded, going = np.append(flat, 0), np.arange(len(at))
    while len(going):
        ours, theirs = padded[at[going] + lengths[going]], test.flat[other[going] + lengths[going]]
        going = going[(ours == theirs) & (ours != 0)]
        lengths[going] += 1
    return at, other, lengths


def search_block(raws: list[bytes], tests: list[Suffixes]) -> tuple[list[int], list[list[dict]]]:
    """Word counts and matches of each text of a block, which serves as one shard."""
    cut = tx.cut_words(raws, tx.LOWER_ALNUM)
    spelled = cut.spell(np.arange(len(cut.first)))
    sizes = np.diff(cut.bounds)
    first = cut.bounds[:-1] + np.arange(len(raws))
    matches: list[list[dict]] = [[] for _ in raws]
    for test in tests:
        numbers = np.array([test.vocabulary.get(word, 0) for word in spelled], np.int64)
        flat = np.insert(numbers[cut.which], cut.bounds[1:], 0)
        at, other, lengths = match_shard(flat, test)
        doc, item = np.searchsorted(first, at, "right") - 1, test.owner[other]
        for d, i, item_word, doc_word, n in zip(doc, item, other - test.first[item], at - first[doc], lengths):
            matches[d].append({"item_id": test.ids[i], "item_word": item_word, "doc_word": doc_word, "n_words": n})
    return sizes.tolist(), matches


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` for every row of ``docs``.

    ``matches`` lists every longest run of words that a text shares verbatim
    with an item of ``items`` (``item_id``, ``text``): at least ``window``
    words, or the whole of a shorter item.  Words are runs of letters and
    digits, with A-Z lower-cased.  Null and empty texts have no words and no
    matches; items without words or without an id match nothing.

    The benchmark reaches the tasks in parts of at most ``ITEM_BYTES`` (one
    item at least), and each part is searched in all texts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    tests = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    total = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(total // ITEM_BYTES) + 1
    found = tx.with_bytes(docs, F.lit(0).alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    for part in range(parts):
        rows = tests.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).distinct().orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1])) for r in rows])

        def search(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            suffixes = item_suffixes(shared.value, window)
            for frame in tx.blocks(frames):
                sizes, matches = search_block(frame["raw"].tolist(), suffixes)
                before = [list(m) for m in frame["matches"]]
                yield frame.assign(n_words=sizes, matches=[b + m for b, m in zip(before, matches)])

        found = found.mapInPandas(search, f"doc_id {kind}, n_words long, matches {MATCHES}, raw binary")
    return found.drop("raw")


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows of ``docs`` without a match, all columns as they are.

    Rows with a null ``doc_id`` cannot be told apart and stay.
    """
    hit = find_items(docs, items, window).where(F.size("matches") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)
