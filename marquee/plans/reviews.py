"""Review jobs: current version per review, the embedding text line, and the
pre-release review table of each listing film (resumable)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import review_sentence
from marquee.operators import signals
from marquee.plans.catalog import matched_films
from marquee.session import output_dir
from marquee.sources import io, tables
from marquee.sources.versions import VersionedTable

REVIEW_COLUMNS = ("tconst", "position", "review_date", "title", "body", "rating", "fetched_at")


def latest_reviews(reviews: DataFrame) -> DataFrame:
    return signals.latest_versions(reviews).select(*REVIEW_COLUMNS)


def latest_review_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per film and page position; the newest fetch wins.

    With an output folder, the fetches are merged into its table ``reviews``.
    """
    fetched = tables.load(spark, data_dir, "reviews")
    out = output_dir(spark, out_dir)
    return merge_review_table(spark, fetched, f"{out}/reviews") if out else latest_reviews(fetched)


def review_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored current reviews: a newer fetch replaces a row, an older or equal one never does."""
    return VersionedTable(spark, path, tables.schema_of("reviews"), ["tconst", "position"], ["fetched_at"])


def merge_review_table(spark: SparkSession, fetched: DataFrame, path: str) -> DataFrame:
    """Merge ``fetched`` into the review table stored at ``path`` and return it.

    The merge becomes visible as a whole once complete, and rewrites only parts
    of about its own size.
    """
    table = review_table(spark, path)
    table.append(fetched)
    return table.read()


HISTORY_SCHEMA = ("tconst string, position int, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                  "fetch_count bigint, review_date string, title string, body string, rating int")


def review_versions(fetches: DataFrame) -> DataFrame:
    """One row per version of each review, numbered from 1 in the order of fetching.

    A version starts where a fetch differs from the one just before it, and
    holds until the next starts.  Copies of a fetch count once.
    """
    text = F.struct("review_date", "title", "body", "rating")
    fetched = fetches.dropDuplicates(["tconst", "position", "fetched_at"]).select("tconst", "position", "fetched_at", text.alias("text"))
    in_time = Window.partitionBy("tconst", "position").orderBy("fetched_at")
    # Before the first fetch there is nothing, which differs from any text.
    starts = (~F.lag("text").over(in_time).eqNullSafe(F.col("text"))).cast("int")
    numbered = fetched.withColumn("starts", starts).withColumn("version", F.sum("starts").over(in_time).cast("int"))
    versions = numbered.groupBy("tconst", "position", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetch_count"), F.min_by("text", "fetched_at").alias("text"))
    following = F.lead("valid_from").over(Window.partitionBy("tconst", "position").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "tconst", "position", "version", "valid_from", "valid_to", "fetch_count", "text.*")


def merge_review_history(spark: SparkSession, fetched: DataFrame, path: str) -> DataFrame:
    """Add a batch of fetches to the history stored at ``path`` and return it.

    Batches may come in any order.  Only reviews in the batch are worked out
    again; the result appears as a whole.  A batch that was stopped on its way
    can be merged again.
    """
    keys = ["tconst", "position", "fetched_at"]
    arrived = VersionedTable(spark, f"{path}/fetches", tables.schema_of("reviews"), keys)
    history = VersionedTable(spark, f"{path}/versions", HISTORY_SCHEMA, ["tconst", "position", "version"])
    arrived.append(fetched.dropDuplicates(keys))
    touched = fetched.select("tconst", "position").distinct()
    # More fetches never make fewer versions, so every stored row of these reviews is replaced.
    history.append(review_versions(arrived.read().join(touched, ["tconst", "position"], "left_semi")))
    return history.read()


def reviews_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The review table as it was at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "tconst", "position", "review_date", "title", "body", "rating")


def review_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each review with the time it was current.

    With an output folder, the fetches are merged into its ``review_history``.
    """
    fetched = tables.load(spark, data_dir, "reviews")
    out = output_dir(spark, out_dir)
    return merge_review_history(spark, fetched, f"{out}/review_history") if out else review_versions(fetched)


REVIEW_VERSION_HISTORY_SQL = """
WITH f AS (SELECT DISTINCT * FROM reviews),
d AS (
  SELECT *, (review_date, title, body, rating) IS DISTINCT FROM lag((review_date, title, body, rating)) OVER w
            OR row_number() OVER w = 1 AS starts
  FROM f WINDOW w AS (PARTITION BY tconst, position ORDER BY fetched_at)),
n AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY tconst, position ORDER BY fetched_at)::INTEGER AS version FROM d),
v AS (
  SELECT tconst, position, version, min(fetched_at) AS valid_from, count(*) AS fetch_count,
         any_value(review_date) AS review_date, any_value(title) AS title, any_value(body) AS body, any_value(rating) AS rating
  FROM n GROUP BY ALL)
SELECT tconst, position, version, valid_from,
       lead(valid_from) OVER (PARTITION BY tconst, position ORDER BY version) AS valid_to,
       fetch_count, review_date, title, body, rating
FROM v
"""


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current review the single text line its embedding is computed from."""
    latest = latest_reviews(tables.load(spark, data_dir, "reviews"))
    return latest.select("tconst", "position", review_sentence("title", "body").alias("text"))


PRE_RELEASE_COLUMNS = ("listing_id", "tconst", "release_date", "review_count", "reviews",
                       "review_text")


def pre_release_reviews(spark: SparkSession, data_dir: str, films: DataFrame) -> DataFrame:
    lists = signals.reviews_until_release(films, latest_reviews(tables.load(spark, data_dir, "reviews")))
    return signals.attach_reviews(films, lists).select(*PRE_RELEASE_COLUMNS)


def collect_pre_release_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None
                                ) -> DataFrame:
    """Each listing film's reviews up to the first one dated after release, with text.

    Writes ``pre_release_reviews``; a rerun after a stop only adds films that
    are not yet written.
    """
    films = matched_films(spark, data_dir).select("listing_id", "tconst", "release_date")
    out = output_dir(spark, out_dir)
    if not out:
        return pre_release_reviews(spark, data_dir, films)
    path = f"{out}/pre_release_reviews"
    # A write that was stopped early leaves a folder without data files, from which no schema can be read.
    stored = spark.read.schema(pre_release_reviews(spark, data_dir, films).schema)
    if io.path_exists(spark, path):
        films = io.pending(films, stored.parquet(path), "listing_id")
    io.append_new(spark, pre_release_reviews(spark, data_dir, films), path, "listing_id")
    return stored.parquet(path)


LATEST_REVIEW_VERSIONS_SQL = """
SELECT tconst, position, review_date, title, body, rating, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst, position ORDER BY fetched_at DESC) AS rn
  FROM reviews) WHERE rn = 1
"""

REVIEW_SENTENCES_SQL = f"""
SELECT tconst, position, title || '. ' || body AS text FROM ({LATEST_REVIEW_VERSIONS_SQL})
"""

COLLECT_PRE_RELEASE_REVIEWS_SQL_TEMPLATE = """
WITH m AS ({match}),
t AS ({typed}),
f AS (SELECT m.listing_id, m.tconst, t.release_date FROM m JOIN t USING (listing_id)),
lr AS ({latest}),
r AS (
  SELECT f.listing_id, lr.position, lr.title, lr.body, f.release_date,
         TRY_STRPTIME(lr.review_date, '%b %d, %Y')::DATE AS d
  FROM f JOIN lr ON lr.tconst = f.tconst WHERE f.release_date IS NOT NULL),
s AS (SELECT listing_id, min(position) FILTER (WHERE d > release_date) AS stop FROM r GROUP BY listing_id),
k AS (SELECT r.* FROM r JOIN s USING (listing_id) WHERE s.stop IS NULL OR r.position < s.stop),
a AS (
  SELECT listing_id, list({{'title': title, 'body': body}} ORDER BY position) AS reviews,
         string_agg(concat_ws(' ', nullif(title, ''), nullif(body, '')), chr(10) ORDER BY position) AS txt
  FROM k GROUP BY listing_id)
SELECT f.listing_id, f.tconst, f.release_date, coalesce(len(a.reviews), 0)::INTEGER AS review_count,
       coalesce(a.reviews, []) AS reviews, coalesce(a.txt, '') AS review_text
FROM f LEFT JOIN a USING (listing_id)
"""


def _collect_sql() -> str:
    from marquee.plans.catalog import MATCH_FILMS_TO_CATALOG_SQL
    from marquee.plans.listing import TYPED_LISTING_SQL
    return COLLECT_PRE_RELEASE_REVIEWS_SQL_TEMPLATE.format(
        match=MATCH_FILMS_TO_CATALOG_SQL, typed=TYPED_LISTING_SQL, latest=LATEST_REVIEW_VERSIONS_SQL)


COLLECT_PRE_RELEASE_REVIEWS_SQL = _collect_sql()
