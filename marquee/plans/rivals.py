"""How crowded the weeks around each film's release are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import features
from marquee.plans.details import listing_details
from marquee.sources import io

FILM = ("title_key", "release_date")


def _near(dates: DataFrame, days: int) -> DataFrame:
    """Each date (``release_date``) with every ``day`` up to ``days`` from it."""
    window = F.sequence(F.date_sub("release_date", days), F.date_add("release_date", days))
    return dates.withColumn("day", F.explode(window))


def window_rivals(listing: DataFrame, days: int = 14) -> DataFrame:
    """Films released within ``days`` of each listing row's film.

    ``listing`` has ``listing_id``, ``title_key``, ``release_date``, ``budget``
    and ``primary_genre``; rows without a date are left out.  Rows equal in title
    and date are one film with their largest budget.  Films are counted per day
    first, and bigger ones by their place among that day's budgets, so rivals
    are never listed pair by pair.
    """
    listing = listing.where("release_date is not null")
    films = listing.groupBy(*FILM).agg(F.max("budget").alias("own"))
    dates = _near(films.select("release_date").distinct(), days)
    daily = films.groupBy(F.col("release_date").alias("day")).agg(F.count("*").alias("n"), F.sum("own").alias("money"))
    around = dates.join(daily, "day").groupBy("release_date").agg(F.sum("n").alias("n"), F.sum("money").alias("money"))

    genres = listing.where("primary_genre <> 'Unknown'").select(*FILM, "primary_genre").distinct()
    of_genre = genres.groupBy(F.col("release_date").alias("day"), "primary_genre").agg(F.count("*").alias("same"))
    alike = _near(genres.select("release_date", "primary_genre").distinct(), days).join(of_genre, ["day", "primary_genre"]).groupBy(
        "release_date", "primary_genre").agg(F.sum("same").alias("same"))

    priced = films.where("own is not null")
    asked = _near(priced, days).select(*FILM, "day", "own", F.lit(0).alias("rival"))
    rivals = priced.select(*FILM, F.col("release_date").alias("day"), "own", F.lit(1).alias("rival"))
    # A film asks before the rivals of its own budget come, so it counts the bigger ones only.
    bigger_first = Window.partitionBy("day").orderBy(F.desc("own"), "rival").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bigger = asked.unionByName(rivals).withColumn("bigger", F.sum("rival").over(bigger_first)).where("rival = 0").groupBy(*FILM).agg(
        F.sum("bigger").alias("bigger"))

    return (listing.join(films, [*FILM]).join(around, "release_date").join(alike, ["release_date", "primary_genre"], "left")
            .join(bigger, [*FILM], "left").select(
        "listing_id", "release_date", (F.col("n") - 1).alias("rival_count"),
        (F.coalesce("money", F.lit(0)) - F.coalesce("own", F.lit(0))).alias("rival_budget"), F.col("bigger").alias("bigger_rivals"),
        F.coalesce(F.col("same") - 1, F.lit(0)).alias("genre_rivals")))


def release_window_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, budgets and genre of the films released within two weeks of each listing film."""
    listing = listing_details(spark, data_dir).select(
        "listing_id", "title_key", "release_date", "budget", features.primary_genre("genre").alias("primary_genre"))
    return window_rivals(io.cut_lineage(listing))
