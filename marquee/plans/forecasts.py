"""Expected gross of each film from comparable earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import features
from marquee.operators.nearest import nearest_earlier
from marquee.plans.details import listing_details
from marquee.session import output_dir
from marquee.sources import io


def forecast_gross(listing: DataFrame, size: int = 10) -> DataFrame:
    """Comparable films of each listing row, their hit rate and median ROI, and the gross these suggest.

    ``listing`` has ``listing_id``, ``title_key``, ``release_date``, ``budget``,
    ``worldwide_gross``, ``primary_genre`` and ``is_franchise``.  Comparables are
    the ``size`` films nearest in budget among those of the same genre and
    franchise status released before; a film listed twice counts once.  Rows
    without a date or a positive budget have none.
    """
    labelled = features.label_success(listing)
    listed_first = (labelled.where("success_class is not null and release_date is not null")
                    .groupBy("title_key", "release_date").agg(F.min("listing_id").alias("listing_id")))
    rows = (labelled.where("release_date is not null and budget > 0")
            .join(listed_first.select("listing_id", F.lit(True).alias("first")), "listing_id", "left")
            .select(F.col("listing_id").alias("id"), F.concat_ws("/", "is_franchise", "primary_genre").alias("group"), F.col("release_date").alias("day"),
                    F.col("budget").alias("amount"), F.lit(True).alias("asks"), F.coalesce("first", F.lit(False)).alias("offers"),
                    "success_class", "roi"))
    found = nearest_earlier(io.cut_lineage(rows), size).withColumnRenamed("id", "listing_id")

    n, rois = F.size("nearest"), F.array_sort("nearest.roi")
    hits = F.aggregate("nearest.success_class", F.lit(0), lambda total, hit: total + hit)
    middle = (F.get(rois, F.floor((n - 1) / 2).cast("int")) + F.get(rois, F.floor(n / 2).cast("int"))) / 2
    return (listing.select("listing_id", "budget").join(found, "listing_id", "left").withColumn("median_roi", middle).select(
        "listing_id", F.coalesce(F.when(n > 0, n), F.lit(0)).alias("comparable_count"),
        F.coalesce("nearest.id", F.array().cast("array<bigint>")).alias("comparables"), (hits / n).alias("hit_rate"), "median_roi",
        (F.col("budget") * (1 + F.col("median_roi") / 100)).alias("forecast_gross")))


def forecast_from_comparables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gross forecast of every listing film from the ten most comparable earlier films.

    Writes ``gross_forecasts``.  A film's own gross and those of later films never change its forecast.
    """
    listing = features.flag_features(listing_details(spark, data_dir)).select(
        "listing_id", "title_key", "release_date", "budget", "worldwide_gross", features.primary_genre("genre").alias("primary_genre"), "is_franchise")
    return io.stage(spark, forecast_gross(io.cut_lineage(listing)), output_dir(spark, out_dir), "gross_forecasts")
