"""Jobs over the budget listing: typing, labels, yearly counts and quantiles,
coverage, slugs, date filters and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import ascii_slug, word_slug
from marquee.operators import cleaning, features, profiling
from marquee.session import output_dir
from marquee.sources import io, tables


def typed_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.type_listing(tables.load(spark, data_dir, "film_listings"))


def ingest_budget_listing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed film table, one row per listing row (films listed twice stay twice).

    Writes ``budget_listing`` under the output folder, replacing earlier output.
    """
    out = output_dir(spark, out_dir)
    return io.stage(spark, typed_listing(spark, data_dir), out, "budget_listing")


def label_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit/Flop label (gross at least twice the budget) and ROI per listing row."""
    films = features.label_success(typed_listing(spark, data_dir))
    return films.select("listing_id", "success_class", "roi")


def released_after_1990(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing films released after 1990 with the date as ISO text."""
    films = cleaning.released_after(typed_listing(spark, data_dir), 1990)
    return films.select("listing_id", "title", "release_iso")


def films_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct films (by title key) per release year, for the timeline view."""
    films = typed_listing(spark, data_dir).filter(F.col("release_year").isNotNull())
    return (films.groupBy("release_year")
            .agg(F.count_distinct("title_key").alias("film_count")))


def budget_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget count, minimum, exact quartiles and maximum per release year."""
    films = typed_listing(spark, data_dir).filter(
        F.col("release_year").isNotNull() & F.col("budget").isNotNull())
    s = profiling.quartile_summary(io.cut_lineage(films.select("release_year", "budget")), "release_year", "budget")
    return s.select("release_year", F.col("n").alias("film_count"), F.col("min").alias("min_budget"),
                    "q1", "median", "q3", F.col("max").alias("max_budget"))


def approx_budget_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget quartiles per year from a bounded-memory sketch, for very large listings."""
    films = typed_listing(spark, data_dir).filter(
        F.col("release_year").isNotNull() & F.col("budget").isNotNull())
    s = profiling.approx_quartiles(films, "release_year", "budget")
    return s.select("release_year", F.col("n").alias("film_count"), "q1", "median", "q3")


def listing_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with each money value present, and the share missing."""
    films = typed_listing(spark, data_dir)
    return profiling.column_coverage(films, ["budget", "domestic_gross", "worldwide_gross"])


def film_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII address slug and accent-keeping word slug of each listing title."""
    films = typed_listing(spark, data_dir)
    return films.select("listing_id", "title", ascii_slug("title").alias("ascii_slug"),
                        word_slug("title").alias("word_slug"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible train/test assignment of every listing row by key hash."""
    ids = tables.load(spark, data_dir, "film_listings").select("listing_id")
    return features.split_train_test(ids, "listing_id")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return.

TYPED_LISTING_SQL = r"""
SELECT listing_id, page_start,
  CASE WHEN regexp_full_match(replace(rank, ',', ''), '[0-9]+')
       THEN TRY_CAST(replace(rank, ',', '') AS INTEGER) END AS rank,
  COALESCE(TRY_STRPTIME(release_date, '%b %d, %Y'), TRY_STRPTIME(release_date, '%Y-%m-%d'))::DATE AS release_date,
  year(COALESCE(TRY_STRPTIME(release_date, '%b %d, %Y'), TRY_STRPTIME(release_date, '%Y-%m-%d')))::INTEGER AS release_year,
  regexp_replace(title, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS title,
  lower(regexp_replace(title, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS title_key,
  CASE WHEN regexp_full_match(replace(replace(production_budget, '$', ''), ',', ''), '[0-9]+')
       THEN TRY_CAST(replace(replace(production_budget, '$', ''), ',', '') AS BIGINT) END AS budget,
  CASE WHEN regexp_full_match(replace(replace(domestic_gross, '$', ''), ',', ''), '[0-9]+')
       THEN TRY_CAST(replace(replace(domestic_gross, '$', ''), ',', '') AS BIGINT) END AS domestic_gross,
  CASE WHEN regexp_full_match(replace(replace(worldwide_gross, '$', ''), ',', ''), '[0-9]+')
       THEN TRY_CAST(replace(replace(worldwide_gross, '$', ''), ',', '') AS BIGINT) END AS worldwide_gross,
  scraped_at
FROM film_listings
"""

INGEST_BUDGET_LISTING_SQL = TYPED_LISTING_SQL

LABEL_SUCCESS_SQL = f"""
WITH f AS ({TYPED_LISTING_SQL})
SELECT listing_id,
  CASE WHEN budget > 0 AND worldwide_gross IS NOT NULL
       THEN CAST(worldwide_gross >= 2 * budget AS INTEGER) END AS success_class,
  CASE WHEN budget > 0 AND worldwide_gross IS NOT NULL
       THEN 100.0 * (worldwide_gross - budget) / budget END AS roi
FROM f
"""

RELEASED_AFTER_1990_SQL = f"""
WITH f AS ({TYPED_LISTING_SQL})
SELECT listing_id, title, strftime(release_date, '%Y-%m-%d') AS release_iso
FROM f WHERE release_year > 1990
"""

FILMS_BY_YEAR_SQL = f"""
WITH f AS ({TYPED_LISTING_SQL})
SELECT release_year, count(DISTINCT title_key) AS film_count
FROM f WHERE release_year IS NOT NULL GROUP BY release_year
"""

BUDGET_BY_YEAR_SQL = f"""
WITH f AS ({TYPED_LISTING_SQL})
SELECT release_year, count(*) AS film_count, min(budget) AS min_budget,
  quantile_cont(budget, 0.25) AS q1, quantile_cont(budget, 0.5) AS median,
  quantile_cont(budget, 0.75) AS q3, max(budget) AS max_budget
FROM f WHERE release_year IS NOT NULL AND budget IS NOT NULL GROUP BY release_year
"""

LISTING_COVERAGE_REPORT_SQL = f"""
WITH f AS ({TYPED_LISTING_SQL}),
c AS (SELECT count(*) AS total_rows, count(budget) AS b, count(domestic_gross) AS d,
             count(worldwide_gross) AS w FROM f)
SELECT 'budget' AS column_name, total_rows, b AS present, total_rows - b AS missing,
       100.0 * (total_rows - b) / total_rows AS pct_missing FROM c
UNION ALL
SELECT 'domestic_gross', total_rows, d, total_rows - d, 100.0 * (total_rows - d) / total_rows FROM c
UNION ALL
SELECT 'worldwide_gross', total_rows, w, total_rows - w, 100.0 * (total_rows - w) / total_rows FROM c
"""

SPLIT_TRAIN_TEST_SQL = r"""
SELECT listing_id,
  CASE WHEN ('0x' || substr(md5(CAST(listing_id AS VARCHAR)), 1, 8))::UBIGINT % 100 < 20
       THEN 'test' ELSE 'train' END AS split
FROM film_listings
"""
