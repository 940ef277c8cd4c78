"""Streaming jobs as registered queries.

With a stream folder (the output folder, else the session's checkpoint
folder) the job runs as a Structured Streaming query that saves its progress
there and returns the maintained table.  Without one it returns the same
result computed as a single batch over the whole table, which the streaming
rules define to be equal.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.catalog import MATCH_FILMS_TO_CATALOG_SQL, matched_films
from marquee.plans.listing import TYPED_LISTING_SQL
from marquee.plans.reviews import REVIEW_COLUMNS, latest_reviews
from marquee.session import checkpoint_dir, output_dir
from marquee.sources import io, tables
from marquee.streaming import buzz
from marquee.streaming import edits as edit_streams
from marquee.streaming import epochs
from marquee.streaming import reviews as review_streams


def _stream_root(spark: SparkSession, data_dir: str, out_dir: str | None, name: str) -> str | None:
    """Folder of a stream's progress and state, a separate one for each source folder."""
    base = output_dir(spark, out_dir) or checkpoint_dir(spark)
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/streams/{name}-{source}" if base else None


DEDUP_COLUMNS = ("rev_id", "article", "ts", "logged_at", "user", "size", "minor", "client")


def edits_stream_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Revision feed with redelivered revisions removed (earliest delivery kept)."""
    schema = edit_streams.edits_schema()
    root = _stream_root(spark, data_dir, out_dir, "edits_dedup")
    if root is None:
        edits = tables.load(spark, data_dir, "page_edits")
        return edit_streams.dedup_step(edits, edits.limit(0)).select(*DEDUP_COLUMNS)
    out = edit_streams.run_dedup(spark, epochs.stream_path(data_dir, "page_edits"), root, schema, max_files)
    return out.select(*DEDUP_COLUMNS)


def edits_stream_daily_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Edits per article and day with deliveries over a day late dropped."""
    schema = edit_streams.edits_schema()
    root = _stream_root(spark, data_dir, out_dir, "edits_daily_counts")
    if root is None:
        edits = tables.load(spark, data_dir, "page_edits")
        kept = edit_streams.daily_step(edits, None, edits.select("rev_id").limit(0))
        return edit_streams.day_counts(kept)
    return edit_streams.run_daily_counts(spark, epochs.stream_path(data_dir, "page_edits"), root, schema,
                                         max_files)


def review_changes_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Current review table kept up to date from a stream of review fetches."""
    root = _stream_root(spark, data_dir, out_dir, "review_changes")
    if root is None:
        return latest_reviews(tables.load(spark, data_dir, "reviews"))
    out = review_streams.run_review_upserts(spark, epochs.stream_path(data_dir, "reviews"), root,
                                            tables.schema_of("reviews"), max_files)
    return out.select(*REVIEW_COLUMNS)





def release_buzz_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Daily article views and search interest of each listing film in the thirty days up to release.

    Both feeds are read as streams into one stored table.  A local session
    without an output or checkpoint folder keeps it in a temporary one.
    """
    root = _stream_root(spark, data_dir, out_dir, "release_buzz")
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir or an output folder, where the streams keep their progress")
        root = tempfile.mkdtemp(prefix="marquee-buzz-")
    films = io.cut_lineage(matched_films(spark, data_dir).select("listing_id", "tconst", "release_date"))
    sources = {name: epochs.stream_path(data_dir, name) for name in ("pageviews", "search_interest")}
    return buzz.run_release_buzz(spark, sources, films, root, max_files)


RELEASE_BUZZ_SQL = f"""
WITH f AS (
  SELECT m.listing_id, m.tconst, t.release_date
  FROM ({MATCH_FILMS_TO_CATALOG_SQL}) m JOIN ({TYPED_LISTING_SQL}) t USING (listing_id)
  WHERE m.tconst IS NOT NULL AND t.release_date IS NOT NULL),
points AS (
  SELECT tconst, day, views, NULL AS interest FROM (SELECT DISTINCT * FROM pageviews)
  UNION ALL
  SELECT tconst, day, NULL, interest FROM (SELECT DISTINCT * FROM search_interest) WHERE interest IS NOT NULL)
SELECT f.listing_id, p.day, date_diff('day', p.day, f.release_date)::INTEGER AS days_to_release,
       max(p.views) AS views, avg(p.interest) AS interest
FROM f JOIN points p ON p.tconst = f.tconst AND p.day BETWEEN f.release_date - INTERVAL 30 DAY AND f.release_date
GROUP BY ALL
"""
