"""Search interest jobs: mean interest in the thirty days up to release (filling
only missing values, resumable) and the coverage of each film's window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import linkage, payloads, signals
from marquee.plans.catalog import matched_films
from marquee.session import output_dir
from marquee.sources import io, tables

AS_OF = dt.date(2026, 7, 1)
WINDOW_DAYS = 30
MIN_YEAR = 1990


def interest_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated listing films released after 1990 with their catalog id."""
    films = matched_films(spark, data_dir).filter(F.col("release_year") > MIN_YEAR)
    return films.select("listing_id", "tconst", "release_date")


def pre_release_interest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean daily search interest in the thirty days up to each film's release.

    With an output folder, a saved ``pre_release_interest`` table is read
    instead of starting from the raw films, only its missing values are
    computed and filled (never overwritten), and the table is written back.
    """
    films = interest_films(spark, data_dir)
    series = tables.load(spark, data_dir, "search_interest")
    out = output_dir(spark, out_dir)
    path, staged = f"{out}/pre_release_interest", f"{out}/_staging/pre_release_interest"
    if out and not io.is_complete(spark, path) and io.is_complete(spark, staged):
        # A former run stopped while it replaced the saved table.
        io.write_table(spark.read.parquet(staged), path)
    if out and io.is_complete(spark, path):
        saved = spark.read.parquet(path)
        todo = saved.filter(F.col("interest_avg").isNull()).select("listing_id", "tconst", "release_date")
        fresh = signals.pre_release_interest(todo, series, AS_OF, WINDOW_DAYS)
        filled = linkage.fill_missing(saved, fresh.select("listing_id", "interest_avg"),
                                      "listing_id", "interest_avg")
        result = io.materialize(spark, filled.select("listing_id", "tconst", "release_date", "interest_avg"),
                                staged)
    else:
        result = signals.pre_release_interest(films, series, AS_OF, WINDOW_DAYS)
    result = result.select("listing_id", "tconst", "release_date", "interest_avg")
    if out:
        io.write_table(result, path)
        return spark.read.parquet(path)
    return result


def interest_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film with an interest mean: days of its window present, missing, and peak."""
    films = signals.pre_release_interest(interest_films(spark, data_dir),
                                         tables.load(spark, data_dir, "search_interest"),
                                         AS_OF, WINDOW_DAYS).filter(F.col("interest_avg").isNotNull())
    cov = signals.interest_coverage(films, tables.load(spark, data_dir, "search_interest"), WINDOW_DAYS)
    return cov.select("listing_id", "days_present", "days_missing", "peak_interest")


def pageview_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean and peak daily article views of each film over the 31 days before the reporting date.

    Films whose article had no views then have zeros.
    """
    views = tables.load(spark, data_dir, "pageviews")
    daily = views.distinct().select(F.col("tconst").alias("article"), F.col("day").alias("date"), "views")
    return payloads.pageview_summary(views.select("tconst").distinct(), daily, AS_OF, title="tconst")


PAGEVIEW_SUMMARY_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM pageviews WHERE day BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'),
s AS (SELECT tconst, sum(views) AS total, avg(views) AS mean, max(views) AS peak FROM v GROUP BY tconst)
SELECT f.tconst, coalesce(total, 0)::BIGINT AS total_views, coalesce(mean, 0.0) AS mean_daily_views,
       coalesce(peak, 0)::BIGINT AS peak_views
FROM (SELECT DISTINCT tconst FROM pageviews) f LEFT JOIN s USING (tconst)
"""


def _films_sql() -> str:
    from marquee.plans.catalog import MATCH_FILMS_TO_CATALOG_SQL
    from marquee.plans.listing import TYPED_LISTING_SQL
    return f"""
SELECT m.listing_id, m.tconst, t.release_date
FROM ({MATCH_FILMS_TO_CATALOG_SQL}) m JOIN ({TYPED_LISTING_SQL}) t USING (listing_id)
WHERE t.release_year > 1990
"""


PRE_RELEASE_INTEREST_SQL = f"""
WITH f AS ({_films_sql()}),
s AS (SELECT DISTINCT * FROM search_interest),
a AS (
  SELECT f.listing_id, avg(s.interest) AS m
  FROM f JOIN s ON s.tconst = f.tconst
   AND s.day BETWEEN f.release_date - INTERVAL 30 DAY AND f.release_date
  WHERE f.release_date <= DATE '2026-07-01'
  GROUP BY f.listing_id)
SELECT f.listing_id, f.tconst, f.release_date,
  CASE WHEN f.tconst IS NULL OR f.release_date > DATE '2026-07-01' THEN NULL
       ELSE coalesce(a.m, 0.0) END AS interest_avg
FROM f LEFT JOIN a USING (listing_id)
"""

INTEREST_SERIES_COVERAGE_SQL = f"""
WITH f AS ({_films_sql()}),
s AS (SELECT DISTINCT * FROM search_interest),
a AS (
  SELECT f.listing_id, count(DISTINCT s.day) FILTER (WHERE s.interest IS NOT NULL) AS present,
         max(s.interest) AS peak
  FROM f JOIN s ON s.tconst = f.tconst
   AND s.day BETWEEN f.release_date - INTERVAL 30 DAY AND f.release_date
  GROUP BY f.listing_id)
SELECT f.listing_id, coalesce(a.present, 0)::INTEGER AS days_present,
       (31 - coalesce(a.present, 0))::INTEGER AS days_missing, a.peak AS peak_interest
FROM f LEFT JOIN a USING (listing_id)
WHERE f.tconst IS NOT NULL AND f.release_date <= DATE '2026-07-01'
"""
