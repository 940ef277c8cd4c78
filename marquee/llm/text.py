"""Helpers the corpus operators share: words, blocks of documents, ragged arrays.

Words are cut from UTF-8 bytes, so a table look-up lower-cases A-Z and blanks
separators at once and ``bytes.split`` does the rest; other letters pass as
they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Byte tables: A-Z to a-z; the second also blanks every ASCII byte that is no letter or digit.
LOWER = bytes(range(256)).lower()
LOWER_ALNUM = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER)

# Text of one block; keeps a Python worker's arrays to some ten MB.
BLOCK_BYTES = 1 << 20
# Rows that Spark hands to Python at once; its own limit counts rows, whose texts may be long.
BATCH_BYTES = 4 << 20


def byte_flags(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SPACE = byte_flags(b" \t\n\v\f\r")
ROLL = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2 ** 63, 256, np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling factor and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(ROLL), -1, 2 ** 64))
    series = lambda factor: np.multiply.accumulate(np.append(np.uint64(1), np.full(size, factor, np.uint64)))
    return series(ROLL), series(inverse)


def hash_words(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word of a flat byte array, as a difference of running sums moved back to power 0."""
    size = (len(flat) // BLOCK_BYTES + 1) * BLOCK_BYTES
    forward, back = _powers(size)
    running = np.append(np.uint64(0), np.cumsum(_BYTE_CODES[flat] * forward[:len(flat)]))
    return (running[ends] - running[starts]) * back[starts]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, one to one."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(29))


def word_bounds(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a byte array that ends in white space, and which bytes lie in words."""
    filled = ~_SPACE[flat]
    before = np.append(False, filled[:-1])
    return np.flatnonzero(filled & ~before), np.flatnonzero(~filled & before), filled


def words(raw: bytes, table: bytes | None = LOWER) -> list[bytes]:
    """Words between ASCII white space, after mapping bytes through ``table``."""
    return (raw.translate(table) if table else raw).split()


def with_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, the given columns and the text as UTF-8 bytes (``raw``, null: empty).

    Sets the session's Arrow batch size for the Python step that follows.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    raw = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select("doc_id", *columns, raw.alias("raw"))


def blocks(frames: Iterator[pd.DataFrame], limit: int = BLOCK_BYTES, least: int = 0) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of ``raw``, one row at least.

    Every row counts for ``least`` bytes or more, which bounds the rows of a piece.
    """
    for frame in frames:
        if len(frame):
            piece = np.cumsum(np.maximum(frame["raw"].str.len().to_numpy(), least)) // limit
            cuts = np.flatnonzero(np.diff(piece)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(frame)]):
                yield frame.iloc[start:stop].reset_index(drop=True)


class Words(NamedTuple):
    """Words of a block of texts: ``bounds`` counts those before each text, ``which`` numbers equal ones alike."""

    flat: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray    # of each distinct word
    first: np.ndarray     # a place where it stands
    which: np.ndarray

    def spell(self, chosen: np.ndarray) -> list[bytes]:
        """The distinct words with the given numbers."""
        raw, at = self.flat.tobytes(), self.first[chosen]
        return [raw[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist())]


def cut_words(raws: list[bytes], table: bytes | None = None) -> Words:
    """Words between ASCII white space, after mapping bytes through ``table``."""
    joined = b"\n".join(raws) + b"\n"
    flat = np.frombuffer(joined.translate(table) if table else joined, np.uint8)
    starts, ends, _ = word_bounds(flat)
    hashes = mix(hash_words(flat, starts, ends))
    order = np.argsort(hashes)
    ranked = hashes[order]
    heads = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(heads) - 1
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raws)]))
    return Words(flat, starts, ends, bounds, ranked[heads], order[heads], which)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``[start, start + length)``, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def remainder(modulus: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``modulus``: a fixed split into training and held-out rows."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus, F.lit(0))
