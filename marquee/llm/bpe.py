"""Byte-pair encoding and decoding with a given word vocabulary, in numpy.

The vocabulary file (the JSON format of the ``tokenizers`` library) names the
tokens and the ranked merges.  Symbols of many words lie in one flat array.  A
round looks up every neighbouring pair by binary search over the sorted pair
keys, finds each word's pair of lowest rank, and merges it; words without a
known pair are done.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from marquee.llm import text as tx

# Distinct words a worker remembers before it starts afresh.
CACHE_WORDS = 300_000
NO_RANK = np.iinfo(np.int64).max


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters for themselves, all others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class PieceCache:
    """Encodes texts piece by piece and remembers the ids of the pieces seen.

    Pieces are what stands between white space, which no token of a word
    vocabulary spans.
    """

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, one after the other, and the number of ids of each."""
        raise NotImplementedError

    def encode(self, raws: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > CACHE_WORDS:
            self.forget()
        cut = tx.cut_words(raws)
        codes = cut.hashes.tolist()
        place = np.array([self.known.get(code, -1) for code in codes], np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            ids, lengths = self.encode_pieces(cut.spell(new))
            place[new] = len(self.known) + np.arange(len(new))
            self.known.update((codes[i], n) for i, n in zip(new.tolist(), place[new].tolist()))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths, self.ids = np.append(self.lengths, lengths), np.append(self.ids, ids.astype(np.int32))
        which = place[cut.which]
        lengths = self.lengths[which]
        flat = self.ids[tx.gather(self.starts[which], lengths)]
        return np.split(flat, np.append(0, np.cumsum(lengths))[cut.bounds[1:-1]])


class WordBpe(PieceCache):
    """Encoder and decoder for the vocabulary in the file ``path``."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.size = max([*vocab.values(), *added.values()]) + 1
        self.tokens = [""] * self.size
        for token, number in [*vocab.items(), *added.items()]:
            self.tokens[number] = token
        self.added = added
        self.specials = regex.compile("|".join(map(regex.escape, added))) if added else None
        # Chunks hold no white space, so line breaks and tabs are free to mark their ends and special tokens.
        self.pieces = regex.compile(r"\n|\t\d+\t|" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + suffix] for c in letters])
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]])
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = np.append(keys[order], NO_RANK), order, pairs[:, 2]
        # A merge may be done at all places at once unless its product takes part in a merge of lower rank.
        earliest = np.full(self.size, NO_RANK)
        np.minimum.at(earliest, pairs[:, :2].ravel(), np.repeat(np.arange(len(pairs)), 2))
        self.one_by_one = earliest[self.merged] < np.arange(len(pairs))

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge symbols, numbered by word in rising order, until no known pair is left."""
        done_symbols, done_word = [], []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            place = np.searchsorted(self.keys, key)
            found = (self.keys[place] == key) & (word[:-1] == word[1:])
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1][found] = self.ranks[place[found]]
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(heads, len(symbols)))
            lowest = np.minimum.reduceat(rank, heads)
            going = np.repeat(lowest < NO_RANK, sizes)
            done_symbols.append(symbols[~going])
            done_word.append(word[~going])
            chosen = (rank == np.repeat(lowest, sizes)) & going
            at = np.flatnonzero(chosen)
            if len(at):
                # In a run of overlapping pairs every second one is merged, from the left.
                new_run = np.append(True, np.diff(at) != 1)
                run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
                take = (np.arange(len(at)) - run_start) % 2 == 0
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                at = at[take & (first | ~self.one_by_one[rank[at]])]
                symbols = symbols.copy()
                symbols[at] = self.merged[rank[at]]
                going[at + 1] = False
            symbols, word = symbols[going], word[going]
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_word, word])
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def pieces_of(self, chunks: list[bytes]) -> list[str]:
        """Words of the normalised chunks, a line break between chunks, special tokens as their id between tabs."""
        plain = b"\n".join(chunks).decode("utf-8", "replace")
        if self.specials:
            plain = self.specials.sub(lambda found: f"\t{self.added[found[0]]}\t", plain)
        # Each letter is lower-cased by itself, so a sigma at the end of a word is no exception.
        return self.pieces.findall(unicodedata.normalize("NFC", plain).replace("Σ", "σ").lower())

    def encode_pieces(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces = self.pieces_of(chunks)
        special = np.array([[i, int(p)] for i, p in enumerate(pieces) if p[0] == "\t"], np.int64).reshape(-1, 2)
        for i in special[:, 0]:
            pieces[i] = "\t"
        flat = np.frombuffer(("\r".join(pieces) + "\r").encode(), np.uint8)
        ends = flat == 13
        symbols = np.where(np.append(ends[1:], True), self.final[flat], self.inner[flat])
        symbols[np.flatnonzero(flat == 9)] = special[:, 1]
        word, owner = np.cumsum(ends), np.cumsum(flat == 10)
        kept = ~ends & (flat != 10)
        owner_of = np.zeros(len(pieces) + 1, np.int64)
        owner_of[word[kept]] = owner[kept]
        symbols, word = self.merge(symbols[kept], word[kept])
        return symbols, np.bincount(owner_of[word], minlength=len(chunks))

    def decode(self, ids: np.ndarray) -> str:
        """Token texts joined by spaces, as the library does for a vocabulary without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load_bpe(path: str) -> WordBpe:
    """One encoder per worker and vocabulary."""
    return WordBpe(path)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) for every row of ``docs``.

    Null and empty texts get an empty list.  Special tokens written out in a
    text become their ids; none are added.
    """
    path = path or vocabulary_path()

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(path)
        for frame in tx.blocks(frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"], "ids": bpe.encode(frame["raw"].tolist())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tx.with_bytes(docs).mapInPandas(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; a null list counts as empty."""
    path = path or vocabulary_path()

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(path)
        for frame in frames:
            yield frame.assign(decoded=[bpe.decode(ids) if ids is not None else "" for ids in frame["ids"]])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(decode, f"doc_id {kind}, ids array<int>, decoded string")
