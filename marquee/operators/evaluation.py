"""Evaluation of predictions: confusion counts, support-weighted metrics,
ROC and precision-recall curves, error types and regression errors.

Curves need running totals over thresholds.  Thresholds are grouped into
score buckets; bucket totals give each bucket's offset (a window over at
most ``buckets`` rows per group), and a window inside each bucket adds the
rest, so no task ever holds all thresholds of a split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("train", "test")


def confusion_matrix(pred: DataFrame, by: str = "split", actual: str = "actual",
                     predicted: str = "predicted", groups: Sequence[str] = SPLITS) -> DataFrame:
    """Rows per (group, actual, predicted) for every cell of a binary problem; 0 when empty."""
    counts = pred.groupBy(by, actual, predicted).agg(F.count(F.lit(1)).alias("row_count"))
    spark = pred.sparkSession
    grid = spark.createDataFrame([(g, a, p) for g in groups for a in (0, 1) for p in (0, 1)],
                                 f"{by} string, {actual} int, {predicted} int")
    return (grid.join(counts, [by, actual, predicted], "left")
            .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint")))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def classification_metrics(pred: DataFrame, by: str = "split", actual: str = "actual",
                           predicted: str = "predicted") -> DataFrame:
    """Per group: rows, accuracy, and support-weighted precision, recall and F1."""
    a, p = F.col(actual), F.col(predicted)
    c = pred.groupBy(by).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if((a == k) & (p == k)).alias(f"tp{k}") for k in (0, 1)],
        *[F.count_if(a == k).alias(f"n{k}") for k in (0, 1)],
        *[F.count_if(p == k).alias(f"p{k}") for k in (0, 1)])
    n = F.col("row_count")
    prec = {k: _safe_div(F.col(f"tp{k}"), F.col(f"p{k}")) for k in (0, 1)}
    rec = {k: _safe_div(F.col(f"tp{k}"), F.col(f"n{k}")) for k in (0, 1)}
    f1 = {k: _safe_div(2 * prec[k] * rec[k], prec[k] + rec[k]) for k in (0, 1)}

    def weighted(v):
        return (F.col("n0") * v[0] + F.col("n1") * v[1]) / n

    return c.select(by, "row_count", ((F.col("tp0") + F.col("tp1")) / n).alias("accuracy"),
                    weighted(prec).alias("precision"), weighted(rec).alias("recall"),
                    weighted(f1).alias("f1"))


def error_breakdown(pred: DataFrame, by: str = "split", actual: str = "actual",
                    predicted: str = "predicted") -> DataFrame:
    """Per group: false hits (predicted 1, actual 0) and false flops, with their share."""
    a, p = F.col(actual), F.col(predicted)
    c = pred.groupBy(by).agg(F.count(F.lit(1)).alias("_n"),
                             F.count_if((p == 1) & (a == 0)).alias("false_hit"),
                             F.count_if((p == 0) & (a == 1)).alias("false_flop"))
    long = c.select(by, "_n", F.explode(F.array(
        F.struct(F.lit("false_hit").alias("error_type"), F.col("false_hit").alias("error_count")),
        F.struct(F.lit("false_flop").alias("error_type"), F.col("false_flop").alias("error_count")),
    )).alias("e"))
    return long.select(by, "e.error_type", "e.error_count",
                       (F.col("e.error_count") / F.col("_n")).alias("share"))


def threshold_counts(scores: DataFrame, by: str, actual: str, score: str, buckets: int = 1024
                     ) -> DataFrame:
    """Per group and distinct score: positives and negatives at that score, and the
    running totals of both over all scores at or above it.

    Scores are assumed to lie in [0, 1] for bucketing; any value works, only
    the spread over buckets depends on it.
    """
    per = scores.groupBy(by, score).agg(F.count_if(F.col(actual) == 1).alias("pos"),
                                        F.count_if(F.col(actual) != 1).alias("neg"))
    per = per.withColumn("_b", F.floor(F.col(score) * buckets).cast("long"))
    totals = per.groupBy(by, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(by, "_b", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"))
    inner = Window.partitionBy(by, "_b").orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    run = per.select(by, score, "pos", "neg", "_b", F.sum("pos").over(inner).alias("_rp"),
                     F.sum("neg").over(inner).alias("_rn"))
    grand = per.groupBy(by).agg(F.sum("pos").alias("total_pos"), F.sum("neg").alias("total_neg"))
    out = run.join(offsets, [by, "_b"]).join(grand, by)
    return out.select(by, score, "pos", "neg", (F.col("_op") + F.col("_rp")).alias("cum_pos"),
                      (F.col("_on") + F.col("_rn")).alias("cum_neg"), "total_pos", "total_neg")


def roc_curve(scores: DataFrame, by: str = "split", actual: str = "actual", score: str = "score"
              ) -> DataFrame:
    """Per group and threshold: true and false positive rates of ``score >= threshold``,
    and the trapezoid AUC of the group on every row."""
    t = threshold_counts(scores, by, actual, score)
    P, N = F.col("total_pos"), F.col("total_neg")
    tpr = F.when(P > 0, F.col("cum_pos") / P)
    fpr = F.when(N > 0, F.col("cum_neg") / N)
    prev_tpr = F.when(P > 0, (F.col("cum_pos") - F.col("pos")) / P)
    prev_fpr = F.when(N > 0, (F.col("cum_neg") - F.col("neg")) / N)
    t = t.select(by, F.col(score).alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"),
                 ((fpr - prev_fpr) * (tpr + prev_tpr) / 2).alias("_area"))
    auc = t.groupBy(by).agg(F.when(F.count("_area") == F.count(F.lit(1)), F.sum("_area")).alias("auc"))
    return t.join(auc, by).select(by, "threshold", "tpr", "fpr", "auc")


def precision_recall_curve(scores: DataFrame, by: str = "split", actual: str = "actual",
                           score: str = "score") -> DataFrame:
    """Per group and threshold: precision and recall of ``score >= threshold``."""
    t = threshold_counts(scores, by, actual, score)
    called = F.col("cum_pos") + F.col("cum_neg")
    return t.select(by, F.col(score).alias("threshold"),
                    F.when(called > 0, F.col("cum_pos") / called).alias("precision"),
                    F.when(F.col("total_pos") > 0, F.col("cum_pos") / F.col("total_pos")).alias("recall"))


def regression_metrics(pred: DataFrame, by: str = "split", label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Per group: rows, MSE, RMSE, MAE and R^2 against the group's own mean."""
    err = F.col(label) - F.col(prediction)
    stats = pred.groupBy(by).agg(
        F.count(F.lit(1)).alias("row_count"), F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"))
    return stats.select(by, "row_count", "mse", F.sqrt("mse").alias("rmse"), "mae",
                        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))
