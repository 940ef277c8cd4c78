"""Resampling, sharding and clustering against plain versions of the same rules."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Regex, pre_tokenizers

from marquee.llm import queries, resampling
from marquee.llm.clustering import cluster_vectors, nearest
from marquee.llm.resampling import resample, word_runs
from marquee.llm.sharding import assign_shards, write_shards


def cut(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_draw_equals_plain_version(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    bench = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    bucket = lambda word: zlib.crc32(word.encode()) % 10_000
    corpus, target = [0] * 10_000, [0] * 10_000
    for rows, counts in ((docs, corpus), (bench, target)):
        for row in rows:
            for word in cut(row["text"]):
                counts[bucket(word)] += 1
    n, m = sum(corpus), sum(target)
    gain = [math.floor(1000 * math.log((t + 1) * (n + 10_000) / ((s + 1) * (m + 10_000)))) for s, t in zip(corpus, target)]
    expected, eligible = {}, []
    for row in docs:
        found, key = cut(row["text"]), row["doc_id"]
        weight = sum(gain[bucket(w)] for w in found)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[key] = [len(found), weight, score, None]
        if len(found) >= 20:
            eligible.append((-score, key))
    for rank, (_, key) in enumerate(sorted(eligible)[:10 * len(eligible) // 100], 1):
        expected[key][3] = rank
    found = queries.target_like_documents(spark, small_dir).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == expected
    assert len(found) == len(docs)


@pytest.mark.parametrize("longest", [1, 3])
def test_runs_of_long_texts_equal_plain_version(monkeypatch, longest):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 7)
    text = "One Ünï-two, three\x00four 日本語 x1 " * 9 + "a" * 50
    splitter = pre_tokenizers.Split(Regex(resampling.WORD), "removed", invert=True)
    words = cut(text)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    count, codes = word_runs(text.encode(), splitter, longest)
    assert count == len(words) and sorted(codes.tolist()) == sorted(zlib.crc32(r.encode()) for r in runs)
    assert word_runs(b"", splitter, longest)[0] == 0


def test_shards_are_balanced_whole_and_gapless(spark, sf_dir):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    found = queries.document_shards(spark, sf_dir).toPandas()
    assert sorted(found["doc_id"]) == sorted(texts)
    assert all(size == len(texts[i]) + 16 and crc == zlib.crc32(texts[i]) for i, size, crc in zip(found["doc_id"], found["size"], found["text_crc32"]))
    largest, target = found["size"].max(), found["size"].sum() / 40
    assert found["shard"].between(0, 39).all()
    assert (found.groupby("shard")["size"].sum() - target).abs().max() <= largest + 0.02 * target + 40
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_copies_share_a_shard_where_room_allows(spark, scratch_dir):
    rng = random.Random(4)
    rows = [(i, f"text {i // 3} " * 5, "x", i) for i in range(3000)] + [(None, None, "x", 1), (7, "", None, 2), (7, "", None, 2)]
    rows += [(10_000 + i, "a hot text", "x", 0) for i in range(1500)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string, shard int").repartition(5)
    found = assign_shards(docs, 10, keep=["text"]).toPandas()
    assert len(found) == len(rows)
    found["text"] = found["document"].map(lambda d: d["text"])
    spread = found[found["text"].fillna("").str.startswith("text")].groupby("text")["shard"].nunique()
    assert (spread == 1).all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 10 and sizes.max() < 1.05 * sizes.min()
    write_shards(docs, f"{scratch_dir}/shards", 10)
    stored = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted(map(str, stored.select("document.*").collect())) == sorted(map(str, docs.collect()))
    assert assign_shards(docs.limit(0), 10).count() == 0
    one = assign_shards(spark.createDataFrame([(1, "x" * 1000), (2, "y")], "doc_id long, text string"), 4).collect()
    assert sorted(r["slot"] for r in one) in ([0, 0], [0, 1])


def plain_clusters(rows, clusters, rounds):
    """Lloyd's rounds that measure every centroid."""
    points = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]
    for turn in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids)) for i, p in points.items()}
        if turn < rounds:
            for k in range(len(centroids)):
                members = [points[i] for i, (_, own) in found.items() if own == k]
                if members:
                    centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return found, centroids


def test_clusters_equal_plain_version(spark, small_dir):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    expected, centroids = plain_clusters(rows, 40, 5)
    found = queries.vector_clusters(spark, small_dir).toPandas()
    assert {i: (d, k) for i, d, k in zip(found["vec_id"], found["distance"], found["cluster"])} == expected
    assert set(found["inertia"]) == {sum(d for d, _ in expected.values())}
    for k, part in found.groupby("cluster"):
        assert set(part["cluster_inertia"]) == {part["distance"].sum()}
        assert set(part["centroid_sha256"]) == {hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()}


def test_search_keeps_ties_and_repeated_centroids():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-3, 3, (30, 2))
    points = rng.integers(-4, 4, (500, 2))
    all_of_them = ((points[:, None] - centroids) ** 2).sum(2)
    best, least = nearest(points, centroids)
    assert (best == all_of_them.argmin(1)).all() and (least == all_of_them.min(1)).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [1.0]), (6, [float("inf"), 0.0]), (None, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = cluster_vectors(vectors, clusters=3, rounds=2, width=2).collect()
    assert sorted(str(r["vec_id"]) for r in found) == ["1", "1", "None"] and {r["distance"] for r in found} == {0}
    assert cluster_vectors(vectors.limit(0)).count() == 0


def test_odd_documents_are_weighed(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "word " * 30), (3, "word " * 30)], "doc_id long, text string")
    target = spark.createDataFrame([("word",), (None,)], "text string")
    found = resample(docs, target, percent=50).collect()
    assert len(found) == 5 and sorted(r["rank"] or 0 for r in found) == [0, 0, 0, 0, 1]
    assert resample(docs.limit(0), target).count() == 0 and resample(docs, target.limit(0)).count() == 5
