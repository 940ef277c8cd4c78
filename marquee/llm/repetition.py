"""Quality rules on repetition: characters inside repeated word n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import text as tx

# Largest share of a text's word characters inside repeated n-grams, by n-gram length.
NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_SHARE, LINE_CHAR_SHARE = 0.30, 0.20
SYMBOLS = b"#*$%&|<>"
WINDOW = 8


_SYMBOL = tx.byte_flags(SYMBOLS)


def repeated_lines(raw: bytes) -> tuple[int, int, int]:
    """Lines with a word; those equal to an earlier line; the characters of the latter."""
    seen: set[bytes] = set()
    lines = repeats = chars = 0
    for line in raw.split(b"\n"):
        if line.strip():
            lines += 1
            if line in seen:
                repeats += 1
                chars += len(line.decode("utf-8", "replace"))
            seen.add(line)
    return lines, repeats, chars


def repeated_words(hashes: np.ndarray, doc: np.ndarray, lengths: range) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram length in rising order, which words lie in an n-gram found twice or more in their document.

    The hash of an n-gram rolls on from that of its first n - 1 words.  An
    n-gram can only repeat where the shorter one at its start does, so each
    length sorts just what the one before left.
    """
    n_words = len(hashes)
    rolled = hashes + doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    at = np.arange(n_words)
    for n in range(2, lengths.stop):
        at = at[at + n <= n_words]
        at = at[doc[at] == doc[at + n - 1]]
        rolled[at] = (rolled[at] ^ (rolled[at] >> np.uint64(29))) * tx.ROLL + hashes[at + n - 1]
        if n in lengths:
            order = np.argsort(rolled[at])
            ranked = rolled[at[order]]
            same = ranked[1:] == ranked[:-1]
            at = np.sort(at[order[np.append(same, False) | np.append(False, same)]]) if len(order) else at
            edges = np.bincount(at, minlength=n_words + 1) - np.bincount(at + n, minlength=n_words + 1)
            yield n, np.cumsum(edges)[:n_words] > 0


def measure_block(raws: list[bytes]) -> dict[str, np.ndarray]:
    """Counts for each text of a block."""
    n = len(raws)
    flat = np.frombuffer(b"\n".join(raws) + b"\n", np.uint8)
    sizes = np.array([len(r) + 1 for r in raws])
    bounds = np.append(0, np.cumsum(sizes))
    per_doc = lambda flags: np.diff(np.append(0, np.cumsum(flags))[bounds])
    character = (flat & 0xC0) != 0x80
    starts, ends, filled = tx.word_bounds(flat)
    before = np.append(0, np.cumsum(filled & character))
    chars = before[ends] - before[starts]
    doc = np.searchsorted(bounds, starts, "right") - 1
    hashes = tx.hash_words(flat, starts, ends)
    lines = np.array([repeated_lines(r) for r in raws]).reshape(n, 3)
    out = {"n_words": np.bincount(doc, minlength=n), "word_chars": np.diff(before[bounds]),
           "n_symbols": per_doc(_SYMBOL[flat]), "n_chars": per_doc(character) - 1,
           "n_lines": lines[:, 0], "n_dup_lines": lines[:, 1], "dup_line_chars": lines[:, 2]}
    for length, inside in repeated_words(hashes, doc, range(min(NGRAM_SHARES), max(NGRAM_SHARES) + 1)):
        out[f"dup_{length}gram_chars"] = np.bincount(doc[inside], weights=chars[inside], minlength=n).astype(np.int64)
        if length == WINDOW:
            out["n_repeat_words"] = np.bincount(doc[inside], minlength=n)
    return out


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_chars", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words",
           *(f"dup_{n}gram_chars" for n in NGRAM_SHARES)]


def measure_repetition(docs: DataFrame) -> DataFrame:
    """One row of counts per row of ``docs`` (``doc_id``, ``text``); a null text counts as empty.

    ``n_repeat_words`` are words inside 8-word windows found at least twice,
    ``dup_<n>gram_chars`` word characters inside repeated n-grams, and
    ``n_dup_lines`` lines with a word that equal an earlier line.  Other
    columns of ``docs`` are not read, so their names cannot clash.
    """
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in tx.blocks(frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"], **measure_block(frame["raw"].tolist())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tx.with_bytes(docs).mapInPandas(measure, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in _COUNTS))


def is_repetitive() -> Column:
    """True where any share of repeated n-gram or line characters passes its limit."""
    rules = [F.col(f"dup_{n}gram_chars") > share * F.col("word_chars") for n, share in NGRAM_SHARES.items()]
    rules += [F.col("n_dup_lines") > LINE_SHARE * F.col("n_lines"),
              F.col("dup_line_chars") > LINE_CHAR_SHARE * F.col("n_chars")]
    found = F.lit(False)
    for rule in rules:
        found = found | rule
    return found


def judge_repetition(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Counts of every document with ``base_failed`` (too short, or too many
    words in repeated windows) and ``kept`` (neither that nor repetitive)."""
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measure_repetition(docs).withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & ~is_repetitive()))
