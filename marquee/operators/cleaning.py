"""Typing and filtering of raw rows: listings, history, catalog titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parse import iso_date, money_digits, parse_date, to_integer, to_number
from marquee.functions.text import strip_space, title_key
from marquee.sources.tables import DUMP_NULL

TYPED_LISTING_COLUMNS = (
    "listing_id", "page_start", "rank", "release_date", "release_year", "title", "title_key",
    "budget", "domestic_gross", "worldwide_gross", "scraped_at",
)


def type_listing(raw: DataFrame) -> DataFrame:
    """Budget listing rows as a typed film table, one row per listing row.

    Rank loses its commas, dates read as ``May 20, 2011`` or ISO, titles lose
    outer white space, money text becomes whole dollars (``n/a`` and negative
    amounts are null, ``$0`` is 0).
    """
    rank_text = F.translate("rank", ",", "")
    release = parse_date("release_date")
    title = strip_space("title")
    return raw.select(
        "listing_id",
        "page_start",
        F.when(rank_text.rlike("^[0-9]+$"), rank_text.try_cast("int")).alias("rank"),
        release.alias("release_date"),
        F.year(release).alias("release_year"),
        title.alias("title"),
        F.lower(title).alias("title_key"),
        money_digits("production_budget").alias("budget"),
        money_digits("domestic_gross").alias("domestic_gross"),
        money_digits("worldwide_gross").alias("worldwide_gross"),
        "scraped_at",
    )


def released_after(films: DataFrame, year: int = 1990) -> DataFrame:
    """Films released strictly after ``year``; undated rows drop; ISO date text added."""
    return (films.filter(F.col("release_year") > year)
            .withColumn("release_iso", F.date_format("release_date", "yyyy-MM-dd")))


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``cols``."""
    return df.dropna(subset=list(cols))


def rated_history(history: DataFrame, cutoff: int = 2020, hit: float = 7.0) -> DataFrame:
    """Typed film history before ``cutoff`` with a rating-based hit flag.

    Rows missing id, revenue, rating, votes or year drop; zero revenue stays;
    repeated rows stay.
    """
    typed = history.select(
        to_integer("id").alias("movie_id"),
        to_number("revenue").alias("revenue"),
        to_number("vote_average").alias("vote_average"),
        to_number("vote_count").alias("vote_count"),
        F.year(iso_date("release_date")).alias("release_year"),
    )
    return (typed.dropna()
            .filter(F.col("release_year") < cutoff)
            .withColumn("is_hit", (F.col("vote_average") >= hit).cast("int")))


def dump_int(c) -> Column:
    """Catalog dump text as INT: digits only, ``\\N`` or other text gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike("^[0-9]+$"), col.try_cast("int"))


def dump_text(c) -> Column:
    """Catalog dump text with the ``\\N`` marker as null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != F.lit(DUMP_NULL), col)


def select_titles(titles: DataFrame, kind: str = "movie", years: tuple[int, int] | None = None,
                  require_runtime: bool = False) -> DataFrame:
    """Catalog titles of one type; optionally a start-year range (inclusive) and a
    required numeric runtime.  Adds typed ``start_year_int`` and ``runtime_int``."""
    df = (titles.filter(F.col("title_type") == kind)
          .withColumn("start_year_int", dump_int("start_year"))
          .withColumn("runtime_int", dump_int("runtime_minutes")))
    if years is not None:
        df = df.filter(F.col("start_year_int").between(years[0], years[1]))
    if require_runtime:
        df = df.filter(F.col("start_year_int").isNotNull() & F.col("runtime_int").isNotNull())
    return df


def history_title_year(history: DataFrame) -> DataFrame:
    """History rows keyed for a title-and-year join; rows lacking id or year drop."""
    return (history.select(
        to_integer("id").alias("movie_id"),
        title_key("title").alias("title_key"),
        F.year(iso_date("release_date")).alias("release_year"),
    ).dropna(subset=["movie_id", "release_year"]))
