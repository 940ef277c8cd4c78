"""Stored API responses to rows: film search and detail responses, review
pages, knowledge-graph bindings and encyclopedia activity.  All parsing is
``from_json`` with explicit schemas; a malformed response yields nulls or no
rows, never a failed job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parse import iso_date, to_number

FIND_SCHEMA = ("movie_results array<struct<id:bigint,release_date:string>>, "
               "tv_results array<struct<id:bigint,first_air_date:string>>")
DETAIL_SCHEMA = "id bigint, title string, budget double, revenue double, vote_count bigint"
REVIEW_PAGE_SCHEMA = ("page int, results array<struct<author:string,author_details:struct<rating:double>,"
                      "created_at:string,content:string>>")
BINDINGS_SCHEMA = "results struct<bindings:array<map<string,struct<type:string,value:string>>>>"
PAGEVIEW_SCHEMA = "items array<struct<article:string,timestamp:string,views:bigint>>"
REVISION_SCHEMA = ("query struct<pages:map<string,struct<title:string,"
                   "revisions:array<struct<timestamp:string,user:string,size:int>>>>>")


def _positive(c: Column) -> Column:
    return F.when(c > 0, c)


def flatten_catalog_responses(find: DataFrame, details: DataFrame, key: str = "key",
                              tv_fallback: bool = False) -> DataFrame:
    """First film result's id and date of each search response, then its budget,
    revenue, title and votes from the detail responses; amounts <= 0 are null.

    Of several detail responses for a film, the one with most votes counts, then
    the one with the larger revenue, budget and title."""
    j = F.from_json("body", FIND_SCHEMA)
    first = F.try_element_at(j["movie_results"], F.lit(1))
    film_id, date = first["id"], first["release_date"]
    if tv_fallback:
        tv = F.try_element_at(j["tv_results"], F.lit(1))
        film_id, date = F.coalesce(film_id, tv["id"]), F.coalesce(date, tv["first_air_date"])
    found = find.select(key, film_id.alias("film_id"), iso_date(date).alias("release_date"))
    d = details.select(F.from_json("body", DETAIL_SCHEMA).alias("d")).select(
        F.col("d.id").alias("film_id"), F.col("d.title").alias("title"),
        _positive(F.col("d.budget")).alias("budget"), _positive(F.col("d.revenue")).alias("revenue"),
        F.col("d.vote_count").alias("vote_count")).groupBy("film_id").agg(
        F.max(F.struct("vote_count", "revenue", "budget", "title")).alias("d")).select("film_id", "d.*")
    return found.join(d, "film_id", "left").select(key, "film_id", "release_date", "title", "budget",
                                                   "revenue", "vote_count")


def flatten_review_responses(responses: DataFrame, key: str = "key") -> DataFrame:
    """Review pages concatenated in page order: author (default ``Anonymous``),
    rating, date and content per review."""
    j = responses.select(key, F.from_json("body", REVIEW_PAGE_SCHEMA).alias("j"))
    rows = j.select(key, F.col("j.page").alias("page"), F.posexplode("j.results").alias("pos", "r"))
    return rows.select(
        key, "page", "pos", F.coalesce(F.col("r.author"), F.lit("Anonymous")).alias("author"),
        F.col("r.author_details.rating").alias("rating"), iso_date("r.created_at").alias("date"),
        F.coalesce(F.col("r.content"), F.lit("")).alias("content"))


def flatten_bindings(responses: DataFrame, key: str = "key") -> DataFrame:
    """One row per query-result binding: (key, position, variable -> value map)."""
    j = responses.select(key, F.from_json("body", BINDINGS_SCHEMA).alias("j"))
    rows = j.select(key, F.posexplode("j.results.bindings").alias("position", "b"))
    return rows.select(key, "position", F.transform_values("b", lambda k, v: v["value"]).alias("binding"))


# Property names of the knowledge-graph claims that the pivot reads.
LIST_PROPERTIES = {"actors": "cast member", "directors": "director", "companies": "production company",
                   "genres": "genre", "age_ratings": "age rating"}


def pivot_properties(claims: DataFrame, key: str = "key", place: str = "United States") -> DataFrame:
    """Per film: ordered lists of people, companies, genres and age ratings; the first
    budget, date (10 characters) and runtime (whole minutes); the largest parseable
    budget and revenue; and the preferred release date (the last date in ``place``,
    else the first date seen)."""
    prop, val, pos = F.col("property"), F.col("value"), F.col("position")

    def ordered(name: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.when(prop == name, F.struct(pos.alias("p"), val.alias("v"))))),
                           lambda x: x["v"])

    def first(name: str) -> Column:
        return F.min_by(F.when(prop == name, val), F.when(prop == name, pos))

    date_prop = prop == "publication date"
    aggs = [ordered(name).alias(col) for col, name in LIST_PROPERTIES.items()]
    aggs += [
        first("budget").alias("first_budget"),
        F.substring(first("publication date"), 1, 10).alias("first_date"),
        to_number(first("duration")).cast("int").alias("runtime_minutes"),
        F.max(F.when(prop == "budget", to_number(val))).alias("largest_budget"),
        F.max(F.when(prop == "box office", to_number(val))).alias("largest_revenue"),
        F.coalesce(
            F.max_by(F.when(date_prop & (F.col("place") == place), val),
                     F.when(date_prop & (F.col("place") == place), pos)),
            F.min_by(F.when(date_prop, val), F.when(date_prop, pos))).alias("_preferred"),
    ]
    out = claims.groupBy(key).agg(*aggs)
    return out.withColumn("release_date", iso_date("_preferred")).drop("_preferred")


def flatten_pageviews(responses: DataFrame, key: str = "key") -> DataFrame:
    """Daily view items to (key, article, date, views)."""
    j = responses.select(key, F.explode(F.from_json("body", PAGEVIEW_SCHEMA)["items"]).alias("i"))
    return j.select(key, F.col("i.article").alias("article"),
                    F.try_to_date(F.substring("i.timestamp", 1, 8), "yyyyMMdd").alias("date"),
                    F.col("i.views").alias("views"))


def flatten_revisions(responses: DataFrame, key: str = "key") -> DataFrame:
    """Revision lists to (key, article, date, timestamp, user, size); a hidden user is
    ``Unknown`` and a hidden size 0."""
    pages = responses.select(key, F.explode(F.map_values(F.from_json("body", REVISION_SCHEMA)["query"]["pages"]))
                             .alias("p"))
    revs = pages.select(key, F.col("p.title").alias("article"), F.explode("p.revisions").alias("r"))
    ts = F.try_to_timestamp(F.substring("r.timestamp", 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast(
        "timestamp_ntz")
    return revs.select(key, "article", F.to_date(ts).alias("date"), ts.alias("timestamp"),
                       F.coalesce(F.col("r.user"), F.lit("Unknown")).alias("user"),
                       F.coalesce(F.col("r.size"), F.lit(0)).alias("size"))


def pageview_summary(films: DataFrame, views: DataFrame, anchor: dt.date, days: int = 31,
                     title: str = "title") -> DataFrame:
    """Per film: total, mean and peak daily views over the ``days`` days ending the day
    before ``anchor``; all 0 without data."""
    start, end = anchor - dt.timedelta(days=days), anchor - dt.timedelta(days=1)
    window = views.filter(F.col("date").between(F.lit(start), F.lit(end)))
    stats = window.groupBy(F.col("article").alias(title)).agg(
        F.sum("views").alias("total_views"), F.avg("views").alias("mean_daily_views"),
        F.max("views").alias("peak_views"))
    return films.join(stats, title, "left").select(
        title, F.coalesce("total_views", F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce("mean_daily_views", F.lit(0.0)).alias("mean_daily_views"),
        F.coalesce("peak_views", F.lit(0)).cast("bigint").alias("peak_views"))
