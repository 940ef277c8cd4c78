"""Budget and revenue of catalog films, put together from several sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parse import money_signed, to_number
from marquee.operators import linkage
from marquee.plans.catalog import matched_films
from marquee.plans.details import extract_financial_rows, gross_summary, resolve_detail_page
from marquee.sources import io, tables


def _source(rows: DataFrame, rank: int, budget, revenue) -> DataFrame:
    return rows.select("tconst", F.lit(rank).alias("source_rank"), budget.cast("double").alias("budget"),
                       revenue.cast("double").alias("revenue"))


def coalesce_financial_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget and revenue of each matched film, each from the first source with a usable value.

    The budget listing comes first, then the film's detail page, then the film
    history.  Null and zero are not usable; the largest value of a source wins.
    """
    films = matched_films(spark, data_dir).where("tconst is not null").select(
        "tconst", "listing_id", "budget", "worldwide_gross")
    fetched = resolve_detail_page(spark, data_dir).where("fetch_id is not null").select("listing_id", "fetch_id")
    pages = (films.select("tconst", "listing_id").join(fetched, "listing_id")
             .join(extract_financial_rows(spark, data_dir), "fetch_id"))
    history = io.restrict_to(
        tables.load(spark, data_dir, "film_history").withColumnRenamed("imdb_id", "tconst"), films, "tconst")
    sources = (_source(films, 1, F.col("budget"), F.col("worldwide_gross"))
               .unionByName(_source(pages, 2, F.col("production_budget"), F.col("worldwide_gross")))
               .unionByName(_source(history, 3, to_number("budget"), to_number("revenue"))))
    return linkage.coalesce_sources(sources, "tconst", ["budget", "revenue"])


MEASURES = {"budget": "production_budget", "domestic_gross": "domestic_gross", "worldwide_gross": "worldwide_gross"}


def compare_amounts(amounts: DataFrame, sources: Sequence[str]) -> DataFrame:
    """How many of the amounts in the columns ``sources`` are usable, how far they lie apart, and whether they agree.

    Null and zero are not usable; negative amounts are.
    """
    usable = F.filter(F.array(*sources), lambda amount: amount.isNotNull() & (amount != 0))
    compared = amounts.withColumn("usable", F.size(usable)).withColumn(
        "spread", F.when(F.col("usable") > 1, F.array_max(usable) - F.array_min(usable)))
    return compared.withColumn("status", F.when(F.col("usable") < 2, "unchecked").when(F.col("spread") == 0, "agree").otherwise("differ"))


def compare_financial_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget and grosses of each listing film as the listing, its page and the film history have them."""
    listed = tables.load(spark, data_dir, "film_listings").select(
        "listing_id", *[money_signed(column).cast("double").alias(f"listing_{measure}") for measure, column in MEASURES.items()])
    pages = resolve_detail_page(spark, data_dir).where("fetch_id is not null").select("listing_id", "fetch_id").join(
        gross_summary(spark, data_dir), "fetch_id").select(
        "listing_id", *[F.col(measure).cast("double").alias(f"page_{measure}") for measure in MEASURES])
    history = tables.load(spark, data_dir, "film_history").where("imdb_id is not null").groupBy(F.col("imdb_id").alias("tconst")).agg(
        F.max(to_number("budget")).alias("history_budget"), F.max(to_number("revenue")).alias("history_worldwide_gross"))
    matched = matched_films(spark, data_dir).where("tconst is not null").select("listing_id", "tconst").join(history, "tconst")
    films = listed.join(pages, "listing_id", "left").join(matched, "listing_id", "left").withColumn(
        "history_domestic_gross", F.lit(None).cast("double"))
    sources = ("listing_amount", "page_amount", "history_amount")
    amounts = films.select("listing_id", F.inline(F.array(*[
        F.struct(F.lit(measure).alias("measure"), *[F.col(f"{source.removesuffix('_amount')}_{measure}").alias(source) for source in sources])
        for measure in MEASURES])))
    return compare_amounts(amounts, sources)
