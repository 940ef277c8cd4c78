import numpy as np
import pytest

from marquee.operators import embeddings


def test_pool_and_reduce_against_numpy(spark):
    rng = np.random.default_rng(11)
    vecs = rng.normal(size=(30, 5))
    films = [f"f{i}" for i in range(12)]
    rows = [(films[i % 10], i, [float(x) for x in vecs[i]]) for i in range(30)]
    vdf = spark.createDataFrame(rows, "tconst string, position int, embedding array<double>")
    fdf = spark.createDataFrame([(f,) for f in films], "tconst string")
    pooled = {r.tconst: r for r in embeddings.pool_embeddings(vdf, fdf).collect()}
    for j, f in enumerate(films):
        mine = vecs[[i for i in range(30) if i % 10 == j]] if j < 10 else np.zeros((0, 5))
        want_mean = mine.mean(0) if len(mine) else np.zeros(5)
        assert np.allclose(pooled[f].mean_embedding, want_mean)
        assert np.allclose(pooled[f].sum_embedding, mine.sum(0) if len(mine) else np.zeros(5))
    pdf = spark.createDataFrame([(f, [float(x) for x in pooled[f].mean_embedding]) for f in films],
                                "tconst string, mean_embedding array<double>")
    red = {r.tconst: r for r in embeddings.reduce_embeddings(pdf, k=8).collect()}
    X = np.array([pooled[f].mean_embedding for f in films])
    Xc = X - X.mean(0)
    _, _, vt = np.linalg.svd(Xc, full_matrices=False)
    comps = vt[:5].T
    for j in range(5):
        if comps[np.abs(comps[:, j]).argmax(), j] < 0:
            comps[:, j] *= -1
    proj = Xc @ comps
    for i, f in enumerate(films):
        got = [red[f][f"pc_{j + 1}"] for j in range(8)]
        assert np.allclose(got[:5], proj[i], atol=1e-8)
        assert got[5:] == [0.0, 0.0, 0.0]  # padding beyond the vector width


def test_reduce_pads_when_rows_are_few(spark):
    df = spark.createDataFrame([("a", [1.0, 0.0, 2.0]), ("b", [0.0, 1.0, 0.0]), ("c", [0.0, 0.0, 0.0])],
                               "tconst string, mean_embedding array<double>")
    out = embeddings.reduce_embeddings(df, k=32).collect()
    assert len(out[0]) == 33
    for r in out:
        assert all(r[f"pc_{j}"] == 0.0 for j in range(4, 33))


def test_vectors_are_made_once(spark):
    from pyspark.sql import functions as F
    made = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def vector(i):
        made.add(1)
        return [float(i % 7), float(i % 5), 1.0]

    vectors = spark.range(40).select(F.concat(F.lit("f"), F.col("id") % 8).alias("tconst"), vector("id").alias("embedding"))
    pooled = embeddings.pool_embeddings(vectors, vectors.select("tconst"))
    assert len(embeddings.reduce_embeddings(pooled, k=2).collect()) == 8
    assert made.value == 40
