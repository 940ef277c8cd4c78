"""Metric operators checked against SQL and brute force on fixed scores."""

import random

import duckdb
import pytest

from marquee.operators import evaluation, scoring
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def preds(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        split = "train" if i % 5 else "test"
        actual = int(rng.random() < 0.45)
        p = round(min(max(rng.gauss(0.4 + 0.2 * actual, 0.2), 0.0), 1.0), 2)  # ties on purpose
        rows.append((i, split, actual, int(p >= 0.5), p))
    rows.append((999, "test", 1, 1, 1.0))
    return spark.createDataFrame(rows, "id int, split string, actual int, predicted int, score double")


@pytest.fixture(scope="module")
def pduck(preds):
    con = duckdb.connect()
    con.register("p_df", preds.toPandas())
    con.execute("CREATE TABLE p AS SELECT * FROM p_df")
    return con


def test_confusion(preds, pduck):
    sql = """
      WITH g AS (SELECT * FROM (VALUES ('train'), ('test')) s(split), (VALUES (0), (1)) a(actual),
                                (VALUES (0), (1)) q(predicted))
      SELECT g.split, g.actual, g.predicted, count(p.id) AS row_count
      FROM g LEFT JOIN p USING (split, actual, predicted) GROUP BY 1, 2, 3"""
    assert_same_rows(evaluation.confusion_matrix(preds), pduck, sql)


def test_metrics_weighted_and_recall_is_accuracy(preds):
    got = {r.split: r for r in evaluation.classification_metrics(preds).collect()}
    for split, r in got.items():
        rows = [x for x in preds.collect() if x.split == split]
        n = len(rows)
        acc = sum(x.actual == x.predicted for x in rows) / n
        prec = rec = f1 = 0.0
        for c in (0, 1):
            tp = sum(x.actual == c and x.predicted == c for x in rows)
            pc = sum(x.predicted == c for x in rows)
            nc = sum(x.actual == c for x in rows)
            pr = tp / pc if pc else 0.0
            rc = tp / nc if nc else 0.0
            fc = 2 * pr * rc / (pr + rc) if pr + rc else 0.0
            prec, rec, f1 = prec + nc / n * pr, rec + nc / n * rc, f1 + nc / n * fc
        assert (r.accuracy, r.precision, r.recall, r.f1) == pytest.approx((acc, prec, rec, f1))
        assert r.recall == pytest.approx(r.accuracy)


def test_roc_and_pr_against_brute_force(preds):
    roc = {(r.split, r.threshold): r for r in evaluation.roc_curve(preds).collect()}
    pr = {(r.split, r.threshold): r for r in evaluation.precision_recall_curve(preds).collect()}
    data = preds.collect()
    for split in ("train", "test"):
        rows = [x for x in data if x.split == split]
        P = sum(x.actual for x in rows)
        N = len(rows) - P
        points = [(0.0, 0.0)]
        for t in sorted({x.score for x in rows}, reverse=True):
            tp = sum(x.actual == 1 and x.score >= t for x in rows)
            fp = sum(x.actual == 0 and x.score >= t for x in rows)
            r = roc[(split, t)]
            assert (r.tpr, r.fpr) == pytest.approx((tp / P, fp / N))
            assert pr[(split, t)].precision == pytest.approx(tp / (tp + fp))
            assert pr[(split, t)].recall == pytest.approx(tp / P)
            points.append((fp / N, tp / P))
        auc = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
        assert all(v.auc == pytest.approx(auc) for k, v in roc.items() if k[0] == split)


def test_error_breakdown(preds, pduck):
    sql = """
      SELECT split, 'false_hit' AS error_type, count(*) FILTER (WHERE predicted = 1 AND actual = 0) AS error_count,
             count(*) FILTER (WHERE predicted = 1 AND actual = 0) / count(*) AS share FROM p GROUP BY split
      UNION ALL
      SELECT split, 'false_flop', count(*) FILTER (WHERE predicted = 0 AND actual = 1),
             count(*) FILTER (WHERE predicted = 0 AND actual = 1) / count(*) FROM p GROUP BY split"""
    assert_same_rows(evaluation.error_breakdown(preds), pduck, sql)


def test_heuristic_formula(spark):
    df = spark.createDataFrame([(1, 50_000_000, 100e6, 75e6, 0, 1, 0, 0, 50.0),
                                (2, None, None, None, None, None, None, None, None)],
                               "id int, budget bigint, director_avg_gross double, writer_avg_gross double, "
                               "is_franchise int, is_summer int, is_holiday int, genre_action int, "
                               "interest_avg double")
    got = {r.id: r for r in scoring.heuristic_score(df).collect()}
    assert got[1].score == pytest.approx(4.55)
    assert got[1].predicted_class == 0 and got[1].hit_probability == pytest.approx(0.455)
    assert got[2].score == 0.0 and got[2].hit_probability == pytest.approx(0.05)
    roi = spark.createDataFrame([(0.5,)], "p double").select(scoring.expected_roi("p").alias("x"))
    assert roi.first().x == pytest.approx(60.0)
