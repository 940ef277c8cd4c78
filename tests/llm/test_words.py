"""Encoders, index and word tables against plain re-implementations, on invented odd texts."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from marquee.llm import bpe, decontaminate, language_id, repetition, token_shards
from marquee.llm import text as tx

# Made up for the test: special tokens written out, combining marks, other scripts, long runs.
ODD = ["", "  ", "a<|endoftext|>b <|startoftext|>", "Σίσυφος ΑΣ İstanbul ẞ", "T̈ H̱x é", "don't they'LL 'S x'll123 ½ ²",
       "日本語 текст\x1c\x85a\xa0b", "😀👍🏽 x", "\x00\x01 tab\tnew\nline", "a" * 3000 + "th" * 900, "!" * 50 + " " + "ab" * 40]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.vocabulary_path())


@pytest.mark.parametrize("encoder", [bpe.WordBpe, token_shards.LibraryEncoder])
def test_ids_equal_the_librarys(library, encoder):
    rng = random.Random(3)
    letters = [*map(chr, range(32, 0x250)), *" aeiouthn'.,"] + [" "] * 60
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(300)]
    ours = encoder(bpe.vocabulary_path())
    for _ in range(2):
        for text, ids in zip(texts, ours.encode([t.encode() for t in texts])):
            expected = library.encode(text, add_special_tokens=False).ids
            assert ids.tolist() == expected, text
            assert ours.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_every_key_has_a_slot_of_its_own():
    low, high = np.random.default_rng(5).integers(0, 2 ** 63, (2, 5000), np.uint64)
    levels, slots = token_shards.build_index(low, high)
    assert sorted(slots) == list(range(5000))
    assert (token_shards.find_slots(levels, low, high) == slots).all()


def test_repeated_windows_and_lines():
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(60))) + rng.choice(["", "\nx y\nx y\n \n "]) for _ in range(200)]
    found = repetition.measure_block([t.encode() for t in texts])
    for i, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        counts = Counter(windows)
        inside = {k for j, w in enumerate(windows) if counts[w] > 1 for k in range(j, j + 8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        assert (found["n_words"][i], found["n_repeat_words"][i]) == (len(words), len(inside))
        assert found["n_dup_lines"][i] == len(lines) - len(set(lines))


def test_ranges_are_gathered_in_order():
    assert tx.gather(np.array([5, 0, 9]), np.array([2, 0, 3])).tolist() == [5, 6, 9, 10, 11]


def test_bundles_equal_sums_of_bound_letters(monkeypatch):
    monkeypatch.setattr(language_id, "GRAMS", 3)
    texts, groups = ["Ab, ba ÜX", "", "baab", "x"], np.array([1, 0, 1, 2])
    expected = np.zeros((3, 64))
    for text, group in zip(texts, groups):
        codes = [0, *(ord(c) if c.isalpha() else 0 for c in text.lower()), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            if b:
                signs = [np.roll(language_id.letter_vector(code, 64), turn) for code, turn in ((a, 2), (b, 1), (c, 0))]
                expected[group] += np.prod(signs, axis=0)
    assert (language_id.bundle(texts, groups, 3, 64) == expected).all()


def peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 2 ** 20
    finally:
        tracemalloc.stop()


def test_many_short_texts_need_little_memory():
    """Short texts of a large alphabet hold nearly as many trigrams as letters."""
    rng = np.random.default_rng(8)
    raws = ["".join(map(chr, row)).encode() for row in rng.integers(0x4E00, 0x9FA0, (3000, 8))]

    def run():
        for block in tx.blocks(iter([pd.DataFrame({"raw": raws})]), language_id.BLOCK_BYTES, language_id.TEXT_BYTES):
            language_id.bundle([r.decode() for r in block["raw"]], np.arange(len(block)), len(block), 1024)

    assert peak_mb(run) < 200


def test_a_text_of_one_repeated_word_needs_little_memory():
    item = b"la " * 100
    tests = decontaminate.item_suffixes([("i", item)], 10)
    flat = np.append(np.ones(300_000, np.int64), 0)
    at, _, lengths = decontaminate.match_shard(flat, tests[0])
    assert set(at) == set(range(300_000 - 9)) and lengths.max() == 100
    assert peak_mb(lambda: decontaminate.match_shard(flat, tests[0])) < 300
