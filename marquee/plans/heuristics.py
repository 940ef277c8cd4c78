"""Fallback scoring of listing films (no model needed) and its evaluation per split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import evaluation, features, scoring
from marquee.plans.features import film_rows
from marquee.session import output_dir
from marquee.sources import io


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with the Action flag, split and the fallback score."""
    rows = film_rows(spark, data_dir).withColumn("genre_action", features.has_genre("genre", "Action"))
    rows = features.split_train_test(rows, "listing_id")
    return scoring.heuristic_score(rows)


def heuristic_hit_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fallback score, Hit/Flop and clamped probability of every listing film.

    Writes ``heuristic_scores``.
    """
    result = scored_rows(spark, data_dir).select("listing_id", "score", "predicted_class",
                                                 "hit_probability")
    return io.stage(spark, result, output_dir(spark, out_dir), "heuristic_scores")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with a label; curves read them several times, so the lineage is cut."""
    rows = scored_rows(spark, data_dir).filter(F.col("success_class").isNotNull())
    return io.cut_lineage(rows.select("listing_id", "split", F.col("success_class").alias("actual"),
                                      F.col("predicted_class").alias("predicted"), "hit_probability"))


def heuristic_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class of the fallback score, per split (all 8 cells)."""
    return evaluation.confusion_matrix(labelled(spark, data_dir))


def heuristic_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per split."""
    return evaluation.classification_metrics(labelled(spark, data_dir))


def heuristic_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates per probability threshold, with AUC, per split."""
    return evaluation.roc_curve(labelled(spark, data_dir), score="hit_probability")


def heuristic_precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per probability threshold, per split."""
    return evaluation.precision_recall_curve(labelled(spark, data_dir), score="hit_probability")


def heuristic_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """False hits and false flops of the fallback score, per split."""
    return evaluation.error_breakdown(labelled(spark, data_dir))
