import datetime as dt
import os

import pytest

from marquee.operators import signals
from marquee.plans import edits, interest, reviews
from tests.compare import assert_same_rows

CASES = [
    (edits.edits_by_day, edits.EDITS_BY_DAY_SQL),
    (edits.edit_activity_summary, edits.EDIT_ACTIVITY_SUMMARY_SQL),
    (edits.top_editors, edits.TOP_EDITORS_SQL),
    (edits.late_edit_report, edits.LATE_EDIT_REPORT_SQL),
    (reviews.latest_review_versions, reviews.LATEST_REVIEW_VERSIONS_SQL),
    (reviews.review_sentences, reviews.REVIEW_SENTENCES_SQL),
    (reviews.collect_pre_release_reviews, reviews.COLLECT_PRE_RELEASE_REVIEWS_SQL),
    (interest.pre_release_interest, interest.PRE_RELEASE_INTEREST_SQL),
    (interest.interest_series_coverage, interest.INTEREST_SERIES_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_redelivered_revision_counts_for_one_editor(spark):
    rows = [(1, "A", None, 2), (1, "A", "Kim", 1), (2, "A", None, 3), (2, "A", "Kim", 3), (3, "A", None, 1)]
    edits_ = spark.createDataFrame(rows, "rev_id long, article string, user string, logged_at long")
    assert [tuple(r) for r in signals.top_editors(edits_).orderBy("rank").collect()] == [
        ("A", 1, "Kim", 2), ("A", 2, "Unknown", 1)]


def test_approx_editors_within_error(spark, sf_dir, duck):
    got = {(r.article, r.month): r for r in edits.approx_distinct_editors_by_month(spark, sf_dir).collect()}
    exact = duck.execute("""
        SELECT article, date_trunc('month', ts)::DATE AS month, count(DISTINCT "user") AS e,
               count(DISTINCT rev_id) AS n FROM page_edits GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    bad = 0
    for article, month, e, n in exact:
        g = got[(article, month)]
        assert g.edit_count == n
        if e > 0:
            assert g.approx_editors >= 1
        if abs(g.approx_editors - e) > 0.05 * e:
            bad += 1
    assert bad <= 0.05 * len(exact)


def test_pre_release_reviews_resume(spark, sf_dir, scratch_dir):
    full = reviews.collect_pre_release_reviews(spark, sf_dir)
    want = sorted(map(str, full.collect()))
    # A stopped run left only some films written.
    path = os.path.join(scratch_dir, "pre_release_reviews")
    full.filter("listing_id % 3 = 0").write.parquet(path)
    resumed = reviews.collect_pre_release_reviews(spark, sf_dir, scratch_dir)
    assert sorted(map(str, resumed.collect())) == want


def test_pre_release_reviews_start_from_stopped_write(spark, small_dir, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "pre_release_reviews", "_temporary"))
    found = reviews.collect_pre_release_reviews(spark, small_dir, scratch_dir)
    assert found.count() == reviews.collect_pre_release_reviews(spark, small_dir).count()


def test_interest_fills_only_missing(spark, sf_dir, scratch_dir):
    from pyspark.sql import functions as F
    full = interest.pre_release_interest(spark, sf_dir)
    path = os.path.join(scratch_dir, "pre_release_interest")
    # Saved progress: some values still missing, one value already set by hand.
    (full.withColumn("interest_avg", F.when(F.col("listing_id") % 2 == 0, F.col("interest_avg")))
     .withColumn("interest_avg", F.when(F.col("listing_id") == 2, F.lit(-1.0))
                 .otherwise(F.col("interest_avg")))
     .write.parquet(path))
    got = {r.listing_id: r.interest_avg for r in interest.pre_release_interest(spark, sf_dir, scratch_dir)
           .collect()}
    want = {r.listing_id: r.interest_avg for r in full.collect()}
    assert got.pop(2) == -1.0
    want.pop(2)
    assert got == pytest.approx(want)


def test_review_upsert_newer_wins(spark, scratch_dir):
    t = dt.datetime(2025, 1, 1)
    cols = "tconst string, position int, review_date string, title string, body string, rating int, " \
           "fetched_at timestamp_ntz"
    first = spark.createDataFrame([("tt1", 1, "", "a", "old", 1, t), ("tt1", 2, "", "b", "keep", 2, t)], cols)
    path = os.path.join(scratch_dir, "reviews_current")
    reviews.merge_review_table(spark, first, path)
    later = spark.createDataFrame([
        ("tt1", 1, "", "a", "new", 1, t + dt.timedelta(days=1)),
        ("tt1", 2, "", "b", "stale", 2, t - dt.timedelta(days=1)),
        ("tt1", 2, "", "b", "same time", 2, t),
        ("tt2", 1, "", "c", "added", 3, t)], cols)
    merged = {(r.tconst, r.position): r.body for r in reviews.merge_review_table(spark, later, path).collect()}
    assert merged == {("tt1", 1): "new", ("tt1", 2): "keep", ("tt2", 1): "added"}


def test_pageview_summary_equals_sql(spark, sf_dir, duck):
    assert_same_rows(interest.pageview_summary(spark, sf_dir), duck, interest.PAGEVIEW_SUMMARY_SQL)
