"""Corpus operators on small rows the tests build, odd ones included."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import queries
from marquee.llm.bpe import decode_ids, encode_texts
from marquee.llm.components import connected_components
from marquee.llm.decontaminate import find_items, remove_contaminated
from marquee.llm.language_id import identify_language, language_prototypes
from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.minhash import group_near_duplicates
from marquee.llm.pitman_yor import score_texts
from marquee.llm.repetition import judge_repetition
from marquee.llm.text import remainder
from marquee.llm.token_shards import write_token_shards
from marquee.llm.toxicity import fit_chain, score_toxicity

SCHEMA = "doc_id long, text string, lang string, n_words long, ids string"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(rng, n):
    return ["".join(rng.choices(LETTERS, k=rng.randrange(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, empty and very long texts, repeated rows, and columns named like results."""
    rng = random.Random(1)
    long = " ".join(words(rng, 40_000))
    rows = [(1, None, None, 7, "x"), (2, "", "en", None, None), (3, " \n\t ", "en", 1, ""), (4, long, "en", 2, "y"), (5, long, "de", 2, "y"),
            (6, "One", None, 0, None), (6, "One", None, 0, None), (None, "no id here at all", "en", 3, None), (7, "ünï 日本 \x00", "fr", 1, "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_odd_rows_and_empty_tables(spark, odd, scratch_dir):
    items = spark.createDataFrame([("a", "one"), (None, "two"), ("c", None), ("d", "")], "item_id string, text string")
    labels = spark.createDataFrame([(4, 1, 0), (5, 0, 1), (6, None, 1)], "doc_id long, bad long, worse long")
    none = labels.limit(0)
    for docs, n, keyed in ((odd, 9, 8), (odd.limit(0), 0, 0)):
        chain = fit_chain(docs, labels, ["bad", "worse"])
        results = [identify_language(docs, language_prototypes(docs)), identify_language(docs, {}), find_items(docs, items),
                   decode_ids(encode_texts(docs)), score_texts(docs), group_near_duplicates(docs), judge_repetition(docs),
                   remove_repeated_lines(docs), score_toxicity(docs, chain), score_toxicity(docs, fit_chain(docs, none, ["bad"]))]
        assert [r.count() for r in results] == [n] * len(results)
        shards = write_token_shards(docs, f"{scratch_dir}/shards-{n}", 2)
        assert shards.read(docs).count() == keyed
        assert shards.read(spark.createDataFrame([(99,)], "doc_id long")).count() == 0
    groups = {r["doc_id"]: r["component_id"] for r in group_near_duplicates(odd).collect()}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, None: None, 7: 7}
    assert {r["doc_id"]: r["lang_pred"] for r in identify_language(odd, language_prototypes(odd)).collect()}[1] == "und"


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for family in range(12):
        base = words(rng, 60)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(60)] = words(rng, 1)[0]
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.5 else base
    texts += ["a", "A", "a b", "a  B"]
    sets = []
    for text in texts:
        cut = text.lower().split()
        sets.append({*zip(cut, cut[1:])} or {tuple(cut)})
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in group_near_duplicates(docs, shingle_words=2).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == component
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(20)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(20)}, 200: 200, 201: 200}


def test_matches_equal_brute_force(spark):
    rng = random.Random(3)
    draw = lambda n: rng.choices(["the", "of", "a1", "ñu", "Be"], k=n)
    items = {f"i{k}": " ".join(draw(n)) for k, n in enumerate([12, 15, 30, 6, 10])}
    texts = [", ".join(draw(rng.randrange(40))) for _ in range(60)] + ["x " + t.upper() + " y" for t in items.values()]
    windows = {}
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    for item, text in items.items():
        w = cut(text)
        n = min(4, len(w))
        for j in range(len(w) - n + 1):
            windows.setdefault(tuple(w[j:j + n]), set()).add(item)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for row in find_items(docs, bench, window=4).collect():
        w = cut(texts[row["doc_id"]])
        hits = [(j, windows[tuple(w[j:j + 4])]) for j in range(len(w) - 3) if tuple(w[j:j + 4]) in windows]
        assert {k for m in row["matches"] for k in range(m["doc_word"], m["doc_word"] + m["n_words"])} == {k for j, _ in hits for k in range(j, j + 4)}
        assert {m["item_id"] for m in row["matches"]} == {i for _, found in hits for i in found}
    assert remove_contaminated(docs, bench, window=6).count() < len(texts)


def test_repeated_lines_leave_with_their_offsets(spark):
    rows = [(1, "first line of five words\nown words here"), (2, "é own\nFirst  line of FIVE words\nlast"), (3, "first line of five words"),
            (4, "short line\nshort line"), (5, None), (6, "one two three four five\none two three four five")]
    found = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_run=0).collect()}
    assert found[1]["text"] == rows[0][1] and found[4]["text"] == rows[3][1] and found[5]["text"] is None
    assert found[2]["text"] == "é own\nlast" and found[3]["text"] == "" and found[6]["text"] == "one two three four five\n"
    for doc in (2, 3):
        for start, stop in found[doc]["removed"]:
            assert rows[doc - 1][1].encode()[start:stop].decode().lower().split() == "first line of five words".split()


def test_repeated_sentences_leave_lines_that_differ(spark):
    rows = [(1, "One two three four five. Own words of the first text."), (2, "Here is a new start. One two three four five.\nnext line"),
            (3, "one two  three four five. Here is a new start.\nlast"), (4, "One two three four five. Yes.\nHe said é. One two three four five. So it ends here now.")]
    found = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_run=0).collect()}
    assert [found[i]["text"] for i in range(1, 5)] == [rows[0][1], "Here is a new start. \nnext line", "last",
                                                       "Yes.\nHe said é. So it ends here now."]
    assert [tuple(s) for s in found[3]["removed"]] == [(0, 25), (26, 46)]


def test_long_repeated_runs_leave_as_a_plain_search_finds(spark):
    """Texts mix sentences of a common stock; a lone repeated one stays, a run of 25 words goes."""
    rng = random.Random(4)
    stock = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randrange(6, 12))) + "." for _ in range(60)]
    texts = {i: [[stock[(at + k) % 60] for k in range(n)] for at, n in zip(rng.choices(range(60), k=4), rng.choices([1, 1, 2, 4, 7], k=4))]
             for i in range(40)}
    seen, expected = set(), {}
    for i, lines in texts.items():
        kept, run = [], []
        for sentence in [s for line in lines for s in line] + [None]:
            if sentence in seen:
                run.append(sentence)
                continue
            kept += run if sum(len(s.split()) for s in run) < 25 else []
            run = []
            if sentence:
                kept.append(sentence)
                seen.add(sentence)
        expected[i] = " ".join(kept).split()
    rows = [(i, "\n".join(" ".join(line) for line in lines)) for i, lines in texts.items()]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert {i: r.text.split() for i, r in found.items()} == expected
    assert 0 < sum(len(r.removed) > 0 for r in found.values()) < 40


def test_likelihoods(spark, small_dir):
    """Held-out texts score better than under smoothed word counts."""
    found = queries.document_likelihoods(spark, small_dir).toPandas()
    assert np.isfinite(found["score"]).all() and (found["score"] < 0).all()
    held = found[found["held_out"]]
    assert held["score"].sum() > held["base_score"].sum()


def test_chances_of_all_words_sum_to_one_at_most(spark):
    """Every word of the training texts is scored after the start of a text and after a common word."""
    rng = random.Random(5)
    vocabulary = sorted(set(words(rng, 300)))
    rows = [(i, " ".join(rng.choices(vocabulary[:100], k=50))) for i in range(40)]
    rows += [(1000 + i, w) for i, w in enumerate(vocabulary)] + [(2000 + i, f"{vocabulary[0]} {w}") for i, w in enumerate(vocabulary)]
    rows += [(5000, ""), (5001, vocabulary[0])]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), each_token=True).collect()}
    for first, end, place in ((1000, 5000, 0), (2000, 5001, 1)):
        chances = [10 ** found[i]["token_scores"][place] for i in [*range(first, first + len(vocabulary)), end]]
        assert 0.8 < sum(chances) < 1.02
    assert all(r["score"] == pytest.approx(sum(r["token_scores"])) and r["n_tokens"] == len(r["token_scores"]) for r in found.values())


def test_likelihoods_depend_on_the_order_of_words(spark):
    """Counts and base scores equal a plain count; a known order of words scores above a new one."""
    texts = ["The cat sat on the mat", "the cat sat on a chair"] * 5 + ["the cat sat", "sat cat the", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_texts(docs).collect()}
    cut = [(t or "").lower().split() + [""] for t in texts]
    counts = Counter(w for i, t in enumerate(cut) if zlib.crc32(str(i).encode()) % 10 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(cut):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert found[i]["base_score"] == pytest.approx(base, rel=1e-6)
    assert found[10]["score"] > found[11]["score"] + 1


def test_held_out_languages(spark, sf_dir):
    found = queries.document_languages(spark, sf_dir).where("held_out").join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    assert found.where("lang_pred = lang").count() > 0.95 * found.count()


def test_toxic_words_are_learned(spark):
    """Insults stand in for toxic text here."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 8 == 0
        rows.append((i, " ".join(words(rng, 30) + ["moron"] * toxic + ["spam"] * (i % 3 == 0))))
        labels.append((i, int(i % 3 == 0), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    chain = fit_chain(docs, spark.createDataFrame(labels[:400], "doc_id long, low long, toxic long"), ["low", "toxic"])
    scored = {r["doc_id"]: r["p_toxic"] for r in score_toxicity(docs, chain).collect()}
    assert all((scored[i] >= 0.5) == (i % 8 == 0) for i in range(400, 600))


def test_toxic_texts_are_found_in_every_language(spark, data_root):
    """Half of the labelled documents train the chain, the others are scored."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    half = remainder(2) == 0
    chain = fit_chain(docs, queries.toxicity_labels(labels.where(half)), ["low_quality", "toxic"])
    scored = score_toxicity(docs.join(labels.where(~half), "doc_id", "left_semi"), chain)
    found = scored.join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    hit, toxic = found["p_toxic"] >= 0.5, found["toxic"] == 1
    recall = hit[toxic].groupby(found["lang"]).mean()
    assert set(recall.index) == {"de", "en", "es", "fr"} and (recall > [0.5, 0.8, 0.1, 0.7]).all()
    assert hit[~toxic].mean() < 0.01
