import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from marquee.operators import models, text_vectors
from marquee.plans import models as mp


def test_classifier_learns_planted_signal_and_round_trips(spark, scratch_dir):
    rng = np.random.default_rng(3)
    n = 600
    x = rng.normal(size=(n, 6))
    y = (x[:, 4] + 0.5 * x[:, 0] > 0).astype(int)
    rows = [tuple(float(v) for v in x[i]) + (int(y[i]), i) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in models.HIT_FEATURES)
                               + ", success_class int, id int")
    train, test = df.filter("id % 4 != 0"), df.filter("id % 4 = 0")
    for kind in mp.MODEL_KINDS:
        m = models.fit_classifier(train, kind)
        p = models.hit_probability(m, test)
        acc = p.select(F.avg((F.col("predicted_class") == F.col("success_class")).cast("double"))).first()[0]
        assert acc > 0.8, kind
        imp = models.importances(m, models.HIT_FEATURES)
        assert sum(v for _, v in imp) == pytest.approx(1.0)
        assert max(imp, key=lambda t: t[1])[0] == "log_budget"
    path = f"{scratch_dir}/model"
    models.save_model(spark, m, path, models.HIT_FEATURES)
    loaded, feats = models.load_model(spark, path)
    assert feats == list(models.HIT_FEATURES)
    a = [r.hit_probability for r in models.hit_probability(m, test).orderBy("id").collect()]
    b = [r.hit_probability for r in models.hit_probability(loaded, test).orderBy("id").collect()]
    assert a == b


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(5)
    n, k, alpha = 40, 3, 1.0
    X = rng.normal(size=(n, k))
    y = X @ np.array([2.0, -1.0, 0.5]) + 3.0 + rng.normal(scale=0.1, size=n)
    df = spark.createDataFrame([tuple(map(float, X[i])) + (float(y[i]),) for i in range(n)],
                               "a double, b double, c double, y double")
    df = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    fit = models.fit_ridge(df, "features", "y", alpha)
    # Closed form with a free intercept: centre, then solve (Xc'Xc + alpha I) w = Xc'yc.
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(k), Xc.T @ yc)
    b = y.mean() - X.mean(0) @ w
    assert np.allclose(fit.coefficients.toArray(), w, atol=1e-3)
    assert fit.intercept == pytest.approx(b, abs=1e-3)


def test_tfidf_matches_hand_computation(spark):
    df = spark.createDataFrame([(1, "Drama Crime", "train"), (2, "drama", "train"), (3, "Crime x", "test"),
                                (4, None, "train")], "id int, t string, split string")
    df = df.withColumn("tok", text_vectors.tokens("t", []))
    vocab, idf = text_vectors.fit_vocabulary(df.filter("split = 'train'"), "tok", 5000)
    assert vocab == ["drama", "crime"]  # most frequent first, single letters dropped
    n = 3
    assert idf == pytest.approx([np.log((1 + n) / (1 + 2)) + 1, np.log((1 + n) / (1 + 1)) + 1])
    out = {r.id: r.v.toArray() for r in text_vectors.tfidf_block(df, "tok", vocab, idf, "v").collect()}
    e = np.array(idf) / np.linalg.norm(idf)
    assert np.allclose(out[1], e)
    assert np.allclose(out[3], [0.0, 1.0])
    assert np.allclose(out[4], [0.0, 0.0])


def test_train_hit_classifiers_laws(spark, sf_dir, scratch_dir):
    metrics = mp.train_hit_classifiers(spark, sf_dir, scratch_dir)
    rows = metrics.collect()
    assert {(r.model, r.split) for r in rows} == {(m, s) for m in mp.MODEL_KINDS for s in ("train", "test")}
    for r in rows:
        assert r.recall == pytest.approx(r.accuracy)
        assert 0 <= r.f1 <= 1
    scored = mp.score_films_batch(spark, sf_dir, scratch_dir).collect()
    assert len(scored) == spark.read.parquet(f"{sf_dir}/film_listings.parquet").count()
    for r in scored:
        assert 0 <= r.hit_probability <= 1
        assert r.predicted_class == int(r.hit_probability >= 0.5)
        assert r.expected_roi == pytest.approx(150 * r.hit_probability - 30 * (1 - r.hit_probability))
