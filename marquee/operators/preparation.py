"""Encodings fitted on training films, saved, and applied to any film later.

A preparation holds genre levels, category codes, runtime medians and outlier
fences.  All are small: one entry per category.  Applying it reads nothing but
the row at hand, so new films are encoded as the training films were.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import comma_items
from marquee.operators import features
from marquee.operators.quantiles import distributions
from marquee.sources.versions import Manifests

UNKNOWN = "Unknown"


def genre_items() -> Column:
    """Genres of a film; ``Unknown`` alone without any."""
    items = comma_items("genre")
    return F.when(F.size(items) > 0, items).otherwise(F.array(F.lit(UNKNOWN)))


def _creative_type() -> Column:
    return F.coalesce(F.col("creative_type"), F.lit(UNKNOWN))


def _values(rows: DataFrame, value: Column) -> list[str]:
    """Distinct values by code point."""
    return sorted(row[0] for row in rows.select(value).distinct().collect())


@dataclass(frozen=True)
class Preparation:
    """Fitted encodings of ``genre``, ``creative_type`` and ``runtime_minutes``."""

    genres: list[str]
    primary_genres: list[str]
    creative_types: list[str]
    medians: dict[str, float]
    median: float | None
    fences: list[float] | None

    @classmethod
    def fit(cls, train: DataFrame) -> Preparation:
        """Fit on the stored rows ``train``; it is read several times."""
        primary = train.withColumn("primary_genre", features.primary_genre("genre")).select("primary_genre", "runtime_minutes")
        overall = distributions(train.select(F.lit(0).alias("all"), "runtime_minutes"), "all", "runtime_minutes", [0.25, 0.5, 0.75]).get(0)
        fences = None
        if overall:
            q1, median, q3 = overall.quantiles
            fences = [q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)]
        return cls(_values(train, F.explode(genre_items())), _values(primary, F.col("primary_genre")), _values(train, _creative_type()),
                   {g: d.quantiles[0] for g, d in distributions(primary, "primary_genre", "runtime_minutes", [0.5]).items()},
                   median if overall else None, fences)

    def apply(self, rows: DataFrame) -> DataFrame:
        """``rows`` with codes, genre flags and cleaned runtime.

        A category unseen in training gets the number of codes; a genre unseen
        in training sets no flag.  Missing runtime is the median of the primary
        genre, else of all, and runtime is limited to the fences.
        """
        primary = features.primary_genre("genre")
        medians = F.map_from_arrays(F.lit(list(self.medians)).cast("array<string>"), F.lit(list(self.medians.values())).cast("array<double>"))
        runtime = F.coalesce(F.col("runtime_minutes").cast("double"), F.try_element_at(medians, primary), F.lit(self.median).cast("double"))
        if self.fences:
            runtime = F.greatest(F.lit(self.fences[0]), F.least(F.lit(self.fences[1]), runtime))
        items = genre_items()
        return rows.withColumns({
            "primary_genre_code": _code(primary, self.primary_genres), "creative_type_code": _code(_creative_type(), self.creative_types),
            "genre_flags": F.transform(F.lit(self.genres).cast("array<string>"), lambda level: F.array_contains(items, level).cast("int")),
            "runtime_minutes": runtime})

    def save(self, spark: SparkSession, path: str) -> None:
        Manifests(spark, path).publish(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        """The preparation saved last."""
        return cls(**Manifests(spark, path).read())


def _code(value: Column, known: list[str]) -> Column:
    place = F.array_position(F.lit(known).cast("array<string>"), value).cast("int")
    return F.when(place > 0, place - 1).otherwise(F.lit(len(known)))
