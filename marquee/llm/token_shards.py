"""Token ids as raw binary shards with a minimal perfect hash index.

A shard holds the ids of a range of documents, one after the other in rising
``doc_id`` order.  The index is cut into parts by key hash.  A part stores no
keys: a minimal perfect hash gives each key a slot of its own, and the slot
holds a fingerprint, the shard, the offset and the number of ids, so a look-up
takes the same few steps at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import files
from marquee.llm import text as tx
from marquee.llm.bpe import WordBpe, byte_letters, vocabulary_path
from marquee.llm.scratch import Stored

KEYS_PER_PART = 500_000
# Latin text without combining marks, spaces or "<" needs no normalising beyond lower case.
SIMPLE = regex.compile(r"[!-;=-~\u00A1-\u024F]+").fullmatch
SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u8")])


class LibraryEncoder(WordBpe):
    """The ``tokenizers`` library, run once per distinct piece of text."""

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.letters = str.maketrans({chr(b): letter for b, letter in enumerate(byte_letters())})

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of plain words go straight to the library's model, all others through its whole pipeline."""
        merge, ids = self.tokenizer.model.tokenize, []
        for piece in pieces:
            if piece.isalpha():
                ids.append([token.id for token in merge(piece.lower().decode())])
            else:
                text = piece.decode("utf-8", "replace")
                if SIMPLE(text):
                    ids.append([token.id for part in self.pieces.findall(text.lower())
                                for token in merge(part.encode().decode("latin-1").translate(self.letters))])
                else:
                    ids.append(self.tokenizer.encode(text, add_special_tokens=False).ids)
        lengths = np.array([len(found) for found in ids], np.int64)
        return np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum())), lengths


@lru_cache(maxsize=2)
def load_encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def slot_hashes(low: np.ndarray, high: np.ndarray, level: int) -> np.ndarray:
    return tx.mix(low + high * np.uint64(2 * level + 1))


def build_index(low: np.ndarray, high: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit tables of a minimal perfect hash over distinct 128-bit keys, and each key's slot.

    At each level keys that have their bit alone keep it; the others move on to
    the next, smaller table.
    """
    levels, slots, left, used = [], np.zeros(len(low), np.int64), np.arange(len(low)), 0
    while len(left):
        size = 2 * len(left) + 1
        place = (slot_hashes(low[left], high[left], len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        rank = np.cumsum(alone) - 1
        settled = alone[place]
        slots[left[settled]] = used + rank[place[settled]]
        used += int(alone.sum())
        levels.append(alone)
        left = left[~settled]
    return levels, slots


def find_slots(levels: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The slot of each key; keys outside the index get any slot or -1, which the fingerprint tells."""
    slots, left, used = np.full(len(low), -1), np.arange(len(low)), 0
    for number, alone in enumerate(levels):
        place = (slot_hashes(low[left], high[left], number) % np.uint64(len(alone))).astype(np.int64)
        settled = alone[place]
        slots[left[settled]] = used + np.cumsum(alone)[place[settled]] - 1
        used += int(alone.sum())
        left = left[~settled]
    return slots


def save_index(path: str, levels: list[np.ndarray], table: np.ndarray) -> None:
    """Number of levels, their sizes, their bits, then the slots."""
    with files.new_file(path) as out:
        out.write(np.array([len(levels), *map(len, levels)], "<u8").tobytes())
        for alone in levels:
            out.write(np.packbits(alone).tobytes())
        out.write(table.tobytes())


def load_index(path: str) -> tuple[list[np.ndarray], np.ndarray]:
    with files.open_file(path) as file:
        sizes = np.frombuffer(file.read(8 * int.from_bytes(file.read(8), "little")), "<u8").astype(int)
        levels = [np.unpackbits(np.frombuffer(file.read((n + 7) // 8), np.uint8), count=n).astype(bool) for n in sizes]
        return levels, np.frombuffer(file.read(), SLOT)


def _keys(parts: int) -> dict[str, Column]:
    return {"low": F.xxhash64("doc_id"), "high": F.xxhash64("doc_id", F.lit(1)),
            "part": F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(parts)).cast("int")}


def _unsigned(frame: pd.DataFrame, column: str) -> np.ndarray:
    return frame[column].to_numpy(np.int64).view(np.uint64)


def _by_part(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Whole parts from rows sorted by part."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        for part, rows in frame.groupby("part", sort=True):
            if held and held[0]["part"].iloc[0] != part:
                yield int(held[0]["part"].iloc[0]), pd.concat(held, ignore_index=True)
                held = []
            held.append(rows)
    if held:
        yield int(held[0]["part"].iloc[0]), pd.concat(held, ignore_index=True)


class TokenShards:
    """A folder of shards and index parts, as ``write_token_shards`` leaves it."""

    def __init__(self, folder: str, dtype: np.dtype, parts: int, before: dict[int, int]):
        self.folder, self.dtype, self.parts, self.before = folder, dtype, parts, before

    def locate(self, keys: DataFrame) -> DataFrame:
        """``doc_id``, ``shard``, ``offset`` and ``n_tokens`` of the given ``doc_id``s; unknown ones are left out."""
        folder = self.folder

        def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part, rows in _by_part(frames):
                levels, table = load_index(f"{folder}/index-{part:05d}.bin")
                low, high = _unsigned(rows, "low"), _unsigned(rows, "high")
                found = table[find_slots(levels, low, high)] if len(table) else np.zeros(len(rows), SLOT)
                known = (found["fingerprint"] == (high >> np.uint64(32)).astype(np.uint32)) & bool(len(table))
                yield pd.DataFrame({"doc_id": rows["doc_id"], **{c: found[c].astype(np.int64) for c in SLOT.names[1:]}})[known]

        kind = keys.schema["doc_id"].dataType.simpleString()
        return (keys.select("doc_id").where("doc_id is not null").withColumns(_keys(self.parts))
                .repartition("part").sortWithinPartitions("part")
                .mapInPandas(look_up, f"doc_id {kind}, shard int, offset long, n_tokens long"))

    def read(self, keys: DataFrame) -> DataFrame:
        """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian
        unsigned 32-bit integers) of the given ``doc_id``s, read from the shards."""
        folder, dtype, before = self.folder, self.dtype, self.before

        def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for at in range(0, len(frame), 1000):
                    for shard, rows in frame.iloc[at:at + 1000].groupby("shard"):
                        ids = []
                        with files.open_file(f"{folder}/tokens-{shard:05d}.bin") as file:
                            for offset, count in zip(rows["offset"], rows["n_tokens"]):
                                file.seek(offset * dtype.itemsize)
                                ids.append(np.frombuffer(file.read(count * dtype.itemsize), dtype).astype("<u4").tobytes())
                        yield pd.DataFrame({"doc_id": rows["doc_id"], "start": rows["offset"] + before[shard],
                                            "n_tokens": rows["n_tokens"], "ids": ids})

        kind = keys.schema["doc_id"].dataType.simpleString()
        return (self.locate(keys).repartition("shard", F.floor(F.col("offset") / (1 << 20)))
                .sortWithinPartitions("shard", "offset")
                .mapInPandas(fetch, f"doc_id {kind}, start long, n_tokens long, ids binary"))


def write_token_shards(docs: DataFrame, folder: str, end_id: int, path: str | None = None) -> TokenShards:
    """Encode every text with the ``tokenizers`` library, add ``end_id``, and write shards and index to ``folder``.

    Null and empty texts hold the end id only.  Rows without ``doc_id`` have no
    key and are not written.  Where a ``doc_id`` repeats, all rows are in the
    shards and the index leads to the first.
    """
    path, folder = path or vocabulary_path(), files.as_uri(folder)
    dtype = load_encoder(path).dtype
    end = np.array([end_id], dtype)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, offset = load_encoder(path), TaskContext.get().partitionId(), 0
        with files.new_file(f"{folder}/tokens-{shard:05d}.bin") as out:
            for frame in tx.blocks(frames):
                payloads = [np.append(ids, end) for ids in encoder.encode(frame["raw"].tolist())]
                sizes = np.array([len(ids) for ids in payloads])
                out.write(np.concatenate(payloads).astype(dtype).tobytes())
                yield pd.DataFrame({"doc_id": frame["doc_id"], "shard": shard, "offset": offset + np.cumsum(sizes) - sizes,
                                    "n_tokens": sizes})
                offset += int(sizes.sum())

    kind = docs.schema["doc_id"].dataType.simpleString()
    placed = Stored(tx.with_bytes(docs.where("doc_id is not null")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                    .mapInPandas(write, f"doc_id {kind}, shard int, offset long, n_tokens long"), "placed")
    sizes = placed.df.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).orderBy("shard").collect()
    before = dict(zip((r[0] for r in sizes), np.cumsum([0, *(r[1] for r in sizes)]).tolist()))
    parts = sum(r[2] for r in sizes) // KEYS_PER_PART + 1

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, rows in _by_part(frames):
            rows = rows.sort_values(["shard", "offset"]).drop_duplicates(["low", "high"])
            low, high = _unsigned(rows, "low"), _unsigned(rows, "high")
            levels, slots = build_index(low, high)
            table = np.zeros(len(rows), SLOT)
            table["fingerprint"][slots] = high >> np.uint64(32)
            for column in SLOT.names[1:]:
                table[column][slots] = rows[column]
            save_index(f"{folder}/index-{part:05d}.bin", levels, table)
            yield pd.DataFrame({"part": [part], "n_keys": [len(rows)]})

    written = (placed.df.withColumns(_keys(parts)).repartition("part").sortWithinPartitions("part")
               .mapInPandas(index, "part int, n_keys long").select("part").collect())
    for part in {*range(parts)}.difference(r[0] for r in written):
        save_index(f"{folder}/index-{part:05d}.bin", [], np.zeros(0, SLOT))
    placed.remove()
    return TokenShards(folder, dtype, parts, before)
