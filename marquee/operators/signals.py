"""Pre-release signals: article edit activity, reviews up to release and
search interest around release."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import review_entry

UNKNOWN_EDITOR = "Unknown"


def editor(user: str = "user") -> Column:
    """Editor name; a hidden (null) user counts as ``Unknown``."""
    return F.coalesce(F.col(user), F.lit(UNKNOWN_EDITOR))


def edits_by_day(edits: DataFrame) -> DataFrame:
    """Distinct revisions per article and calendar day of the edit time."""
    return edits.groupBy("article", F.to_date("ts").alias("day")).agg(
        F.count_distinct("rev_id").alias("edit_count"))


def one_delivery(edits: DataFrame) -> DataFrame:
    """Article and editor of each revision by its earliest delivery; at a tie, one that names the user."""
    order = F.struct("logged_at", F.col("user").isNull().alias("hidden"), "user", "article")
    first = edits.where("rev_id is not null").groupBy("rev_id").agg(F.min_by(F.struct("article", "user"), order).alias("d"))
    return first.select("rev_id", "d.article", "d.user")


def edit_summary(edits: DataFrame, start: dt.datetime, end: dt.datetime, days: int = 30) -> DataFrame:
    """Per article: revisions, distinct editors and revisions per day in [start, end)."""
    window = edits.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    return one_delivery(window).groupBy("article").agg(
        F.count(F.lit(1)).alias("edit_count"),
        F.count_distinct(editor()).alias("distinct_editors"),
    ).withColumn("edits_per_day", F.col("edit_count") / float(days))


def top_editors(edits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` editors with most revisions per article, ties by name (code point order).

    Counts are aggregated per (article, editor) first; the ranking window then
    holds one row per editor and keeps at most ``k`` rows per article.
    """
    counts = one_delivery(edits).groupBy("article", editor().alias("user")).agg(
        F.count(F.lit(1)).alias("edit_count"))
    w = Window.partitionBy("article").orderBy(F.col("edit_count").desc(), F.col("user"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("article", F.col("rank").cast("int"), "user", "edit_count"))


def approx_editors_by_month(edits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per article and month: HyperLogLog++ estimate of distinct non-null editors and the
    exact number of revisions.

    Two aggregates, joined: next to an exact distinct count, Spark would shuffle one sketch per revision.
    """
    dated = edits.select("article", F.trunc(F.to_date("ts"), "month").alias("month"), "user", "rev_id")
    editors = dated.groupBy("article", "month").agg(F.approx_count_distinct("user", rsd).alias("approx_editors"))
    revisions = dated.groupBy(F.col("article").alias("a"), F.col("month").alias("m")).agg(
        F.count_distinct("rev_id").alias("edit_count"))
    same = F.col("article").eqNullSafe(F.col("a")) & F.col("month").eqNullSafe(F.col("m"))
    return editors.join(revisions, same).select("article", "month", "approx_editors", "edit_count")


def first_deliveries(edits: DataFrame) -> DataFrame:
    """One row per revision: the delivery with the earliest arrival time."""
    cols = [c for c in edits.columns if c != "rev_id"]
    first = edits.groupBy("rev_id").agg(
        F.min_by(F.struct(*cols), F.col("logged_at")).alias("d"))
    return first.select("rev_id", *[F.col("d")[c].alias(c) for c in cols])


def delay_seconds(arrived: str = "logged_at", happened: str = "ts") -> Column:
    """Arrival minus event time in seconds (microsecond precision, no zone shift)."""
    return F.timestamp_diff("MICROSECOND", F.col(happened), F.col(arrived)) / 1e6


def late_edit_report(edits: DataFrame) -> DataFrame:
    """Per client: revisions, revisions over one hour and one day late, largest delay."""
    first = edits.groupBy("rev_id").agg(
        F.min("logged_at").alias("logged_at"),
        F.min_by(F.struct("ts", "client"), F.col("logged_at")).alias("d"))
    delays = first.select("rev_id", F.col("d.client").alias("client"),
                          delay_seconds("logged_at", "d.ts").alias("delay"))
    return delays.groupBy("client").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_if(F.col("delay") > 3600).alias("late_1h"),
        F.count_if(F.col("delay") > 86400).alias("late_1d"),
        F.max("delay").alias("max_delay_seconds"))


def latest_versions(reviews: DataFrame, keys=("tconst", "position"), order: str = "fetched_at"
                    ) -> DataFrame:
    """One row per key: the row with the latest ``order`` value (ties are copies)."""
    keys = list(keys)
    cols = [c for c in reviews.columns if c not in keys]
    latest = reviews.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("r"))
    return latest.select(*keys, *[F.col("r")[c].alias(c) for c in cols])


REVIEW_DATE_FORMAT = "MMM d, yyyy"


def reviews_until_release(films: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (tconst, release_date): reviews in page order up to the first one dated
    after release (release day counts; undated reviews before the stop stay).

    The stop position is a grouped minimum joined back, so no window has to
    hold a whole film's reviews in one task.
    """
    pairs = films.select("tconst", "release_date").filter(
        F.col("tconst").isNotNull() & F.col("release_date").isNotNull()).distinct()
    rv = reviews.select("tconst", "position", "review_date", "title", "body").join(pairs, "tconst")
    late = F.try_to_date(F.col("review_date"), REVIEW_DATE_FORMAT) > F.col("release_date")
    stops = rv.groupBy("tconst", "release_date").agg(
        F.min(F.when(late, F.col("position"))).alias("_stop"))
    kept = (rv.join(stops, ["tconst", "release_date"])
            .filter(F.col("_stop").isNull() | (F.col("position") < F.col("_stop"))))
    lists = kept.groupBy("tconst", "release_date").agg(
        F.array_sort(F.collect_list(F.struct("position", "title", "body"))).alias("_r"))
    return lists.select("tconst", "release_date", F.transform(
        "_r", lambda r: F.struct(r["title"].alias("title"), r["body"].alias("body"))).alias("reviews"))


def attach_reviews(films: DataFrame, lists: DataFrame) -> DataFrame:
    """Films with their review list (empty when none), count and joined review text."""
    empty = F.array().cast("array<struct<title:string,body:string>>")
    joined = films.join(lists, ["tconst", "release_date"], "left")
    reviews = F.coalesce(F.col("reviews"), empty)
    return joined.withColumns({
        "reviews": reviews,
        "review_count": F.size(reviews).cast("int"),
        "review_text": F.array_join(F.transform(reviews, lambda r: review_entry(r["title"], r["body"])),
                                    "\n"),
    })


def interest_window(films: DataFrame, series: DataFrame, days: int = 30) -> DataFrame:
    """Series rows of each (tconst, release_date) from ``days`` before release to release
    day, both ends included; exactly repeated series rows count once."""
    pairs = films.select("tconst", "release_date").filter(
        F.col("tconst").isNotNull() & F.col("release_date").isNotNull()).distinct()
    inside = F.col("day").between(F.date_sub("release_date", days), F.col("release_date"))
    # Only rows inside some window are shuffled to find repeats.
    return series.join(pairs, "tconst").filter(inside).dropDuplicates()


def pre_release_interest(films: DataFrame, series: DataFrame, as_of: dt.date, days: int = 30
                         ) -> DataFrame:
    """Mean non-null interest over the window; 0 with no points; null when the film
    has no catalog id or is released after ``as_of``."""
    eligible = films.filter(F.col("release_date") <= F.lit(as_of))
    means = interest_window(eligible, series, days).groupBy("tconst", "release_date").agg(
        F.avg("interest").alias("_mean"))
    joined = films.join(means, ["tconst", "release_date"], "left")
    value = F.when(F.col("tconst").isNull() | (F.col("release_date") > F.lit(as_of)), F.lit(None)
                   ).otherwise(F.coalesce(F.col("_mean"), F.lit(0.0)))
    return joined.withColumn("interest_avg", value.cast("double")).drop("_mean")


def interest_coverage(films: DataFrame, series: DataFrame, days: int = 30) -> DataFrame:
    """Days of the window with a value, days missing and peak interest per film."""
    stats = interest_window(films, series, days).groupBy("tconst", "release_date").agg(
        F.count_distinct(F.when(F.col("interest").isNotNull(), F.col("day"))).alias("_present"),
        F.max("interest").alias("peak_interest"))
    joined = films.join(stats, ["tconst", "release_date"], "left")
    present = F.coalesce(F.col("_present"), F.lit(0)).cast("int")
    return joined.withColumns({"days_present": present,
                               "days_missing": (F.lit(days + 1) - present).cast("int")}).drop("_present")
