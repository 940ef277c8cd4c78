"""Jobs over article revisions: daily counts, window summaries, top editors,
approximate editor counts and arrival delays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import signals
from marquee.sources import tables

# Thirty-day activity window of the summary.
SUMMARY_START = dt.datetime(2026, 6, 1)
SUMMARY_END = dt.datetime(2026, 7, 1)
SUMMARY_DAYS = 30


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "page_edits")


def edits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct revisions per article and calendar day."""
    return signals.edits_by_day(_edits(spark, data_dir))


def edit_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article: revisions, distinct editors and revisions per day over thirty days."""
    return signals.edit_summary(_edits(spark, data_dir), SUMMARY_START, SUMMARY_END, SUMMARY_DAYS)


def top_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active editors of each article."""
    return signals.top_editors(_edits(spark, data_dir), 10)


def approx_distinct_editors_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct editors and exact revisions per article and month."""
    return signals.approx_editors_by_month(_edits(spark, data_dir))


def late_edit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, how many revisions arrived late and how late."""
    return signals.late_edit_report(_edits(spark, data_dir))


EDITS_BY_DAY_SQL = """
SELECT article, CAST(ts AS DATE) AS day, count(DISTINCT rev_id) AS edit_count
FROM page_edits GROUP BY article, CAST(ts AS DATE)
"""

EDIT_ACTIVITY_SUMMARY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (rev_id) rev_id, article, "user" FROM page_edits
  WHERE ts >= TIMESTAMP '2026-06-01 00:00:00' AND ts < TIMESTAMP '2026-07-01 00:00:00'
  ORDER BY rev_id, logged_at, "user" IS NULL, "user", article)
SELECT article, count(*) AS edit_count,
       count(DISTINCT coalesce("user", 'Unknown')) AS distinct_editors,
       count(*) / 30.0 AS edits_per_day
FROM d GROUP BY article
"""

TOP_EDITORS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (rev_id) rev_id, article, "user" FROM page_edits
  ORDER BY rev_id, logged_at, "user" IS NULL, "user", article),
c AS (
  SELECT article, coalesce("user", 'Unknown') AS "user", count(*) AS edit_count
  FROM d GROUP BY 1, 2),
r AS (
  SELECT article, CAST(row_number() OVER (PARTITION BY article ORDER BY edit_count DESC,
         "user" COLLATE "C") AS INTEGER) AS rank, "user", edit_count FROM c)
SELECT * FROM r WHERE rank <= 10
"""

LATE_EDIT_REPORT_SQL = """
WITH f AS (
  SELECT rev_id, min(logged_at) AS logged_at, arg_min(ts, logged_at) AS ts,
         arg_min(client, logged_at) AS client
  FROM page_edits GROUP BY rev_id),
d AS (SELECT client, (epoch_us(logged_at) - epoch_us(ts)) / 1e6 AS delay FROM f)
SELECT client, count(*) AS revisions, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d, max(delay) AS max_delay_seconds
FROM d GROUP BY client
"""
