"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram binds its three
letters' vectors, each rolled by its place, into one product; a text bundles
the vectors of its trigrams into a sum.  Language prototypes are the bundles of
all training texts of a language, and a text gets the language whose prototype
has the largest cosine with its own bundle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import text as tx

DIMENSIONS = 1024
# Language codes number a few thousand; more labels mean that the column holds something else.
MAX_LANGUAGES = 10_000
UNKNOWN = "und"
BLOCK_BYTES = 1 << 18
# Bytes that a text counts for at least, so that a block holds some hundred texts, and the trigrams bundled at once.
# A task's arrays grow with the product of the two, not with the letters of the block.
TEXT_BYTES, GRAMS = 512, 1 << 13


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def letter_vector(code: int, dimensions: int) -> np.ndarray:
    """The letter's random signs; code 0 stands for the edge of a word."""
    return np.random.default_rng(code).integers(0, 2, dimensions, np.int8) * 2 - 1


def number(codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes below ``limit``, and the place of each code among them."""
    if limit > 1 << 24:
        return np.unique(codes, return_inverse=True)
    present = np.zeros(limit, bool)
    present[codes] = True
    found = np.flatnonzero(present)
    place = np.empty(limit, np.int32)
    place[found] = np.arange(len(found))
    return found, place[codes].astype(np.int64)


def trigram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams of the texts (three code points each), and for each letter its text and its trigram.

    Trigrams are centred on letters; a neighbour that is no letter counts as an edge.
    """
    flat = np.frombuffer(("\n" + "\n".join(texts) + "\n").lower().encode("utf-32-le", "replace"), np.uint32)
    breaks = np.cumsum([len(t.lower()) + 1 for t in texts])
    letters = np.where(_letters()[flat], flat, 0)
    at = np.flatnonzero(letters)
    alphabet, small = number(letters, len(_letters()))
    base = len(alphabet)
    found, which = number((small[at - 1] * base + small[at]) * base + small[at + 1], base ** 3)
    grams = alphabet[np.stack([found // base ** 2, found // base % base, found % base], 1)]
    return grams, np.searchsorted(breaks, at), which


def trigram_vectors(grams: np.ndarray, dimensions: int) -> np.ndarray:
    """One bound vector per trigram."""
    letters, index = np.unique(grams, return_inverse=True)
    index = index.reshape(-1, 3)
    signs = np.stack([letter_vector(int(c), dimensions) for c in letters]) if len(letters) else np.zeros((0, dimensions), np.int8)
    bound = np.roll(signs, 2, 1)[index[:, 0]]
    bound *= np.roll(signs, 1, 1)[index[:, 1]]
    bound *= signs[index[:, 2]]
    return bound.astype(np.float32)


def bundle(texts: list[str], groups: np.ndarray, n_groups: int, dimensions: int) -> np.ndarray:
    """Sum of trigram vectors for each group of texts."""
    grams, text_of, which = trigram_counts(texts)
    group_of, sums = groups[text_of], np.zeros((n_groups, dimensions), np.float32)
    for at in range(0, len(grams), GRAMS):
        part = grams[at:at + GRAMS]
        inside = which // GRAMS == at // GRAMS
        counts = np.bincount(group_of[inside] * len(part) + which[inside] - at, minlength=n_groups * len(part))
        sums += counts.reshape(n_groups, len(part)).astype(np.float32) @ trigram_vectors(part, dimensions)
    return sums


def _texts(frame: pd.DataFrame) -> list[str]:
    return [r.decode("utf-8", "replace") for r in frame["raw"]]


def language_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Bundle the texts of each non-null ``lang`` into a unit vector.

    Each task sends one partial sum per language, which Spark adds up by
    language and dimension; the result has one vector per language.
    """
    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in tx.blocks(frames, least=TEXT_BYTES):
            langs, groups = np.unique(frame["lang"].to_numpy(str), return_inverse=True)
            for lang, vector in zip(langs.tolist(), bundle(_texts(frame), groups, len(langs), dimensions)):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(dimensions), "value": vector})

    labelled = docs.where(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: lang must hold language codes")
    sums = (tx.with_bytes(labelled, "lang").mapInPandas(learn, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("vector")))
    found = {r["lang"]: np.array([v["value"] for v in r["vector"]]) for r in sums.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 at least) for every row of ``docs``.

    Texts that are null or without letters get ``und`` and 0, as do all texts
    when there are no prototypes.  Equal cosines go to the first language in
    alphabetical order.
    """
    langs = np.array([*prototypes, UNKNOWN], object)
    profile = np.stack([*prototypes.values()]).astype(np.float32) if prototypes else None
    dimensions = profile.shape[1] if prototypes else 0

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in tx.blocks(frames, BLOCK_BYTES, TEXT_BYTES):
            best, score = np.full(len(frame), len(langs) - 1), np.zeros(len(frame))
            if profile is not None:
                bundles = bundle(_texts(frame), np.arange(len(frame)), len(frame), dimensions)
                norms = np.linalg.norm(bundles, axis=1)
                cosines = bundles @ profile.T / np.maximum(norms, 1e-9)[:, None]
                best = np.where(norms > 0, cosines.argmax(1), best)
                score = np.where(norms > 0, cosines.max(1).clip(0, 1), 0.0)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": langs[best], "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tx.with_bytes(docs).mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")
