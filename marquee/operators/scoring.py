"""Scoring without and with a model: the fixed fallback formula and expected ROI."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights of the fallback score (money in millions of dollars).
HEURISTIC_WEIGHTS = {
    "budget_m": 0.02, "director_m": 0.015, "writer_m": 0.01, "is_franchise": 1.5,
    "is_summer": 0.8, "is_holiday": 0.6, "genre_action": 0.5, "interest_avg": 0.01,
}
HEURISTIC_THRESHOLD = 5.0


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def heuristic_score(films: DataFrame) -> DataFrame:
    """Fallback score, Hit (1) when above 5, and a probability clamped to [0.05, 0.95].

    Null inputs count as 0.
    """
    inputs = {
        "budget_m": _zero("budget") / 1e6,
        "director_m": _zero("director_avg_gross") / 1e6,
        "writer_m": _zero("writer_avg_gross") / 1e6,
        "is_franchise": _zero("is_franchise"), "is_summer": _zero("is_summer"),
        "is_holiday": _zero("is_holiday"), "genre_action": _zero("genre_action"),
        "interest_avg": _zero("interest_avg"),
    }
    score = sum((HEURISTIC_WEIGHTS[k] * v for k, v in inputs.items()), F.lit(0.0))
    prob = F.least(F.greatest(0.5 + 0.1 * (F.col("score") - HEURISTIC_THRESHOLD), F.lit(0.05)),
                   F.lit(0.95))
    return (films.withColumn("score", score)
            .withColumn("predicted_class", (F.col("score") > HEURISTIC_THRESHOLD).cast("int"))
            .withColumn("hit_probability", prob))


def expected_roi(prob: str | Column = "hit_probability") -> Column:
    """150 p - 30 (1 - p), in percent."""
    p = F.col(prob) if isinstance(prob, str) else prob
    return 150.0 * p - 30.0 * (1.0 - p)
