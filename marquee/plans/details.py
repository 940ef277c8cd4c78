"""Jobs over stored film detail pages: field extraction, cast, directors,
money rows, page resolution for listing films and the enriched film table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import ascii_slug, name_tokens
from marquee.operators import extract
from marquee.plans.listing import typed_listing
from marquee.session import output_dir
from marquee.sources import html, io, tables

# Address prefix of the stored detail pages.
DETAIL_BASE_URL = "https://www.boxnumbers.example/movie/"


def ok_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "detail_pages").filter(F.col("status") == 200)


def page_facts(spark: SparkSession, data_dir: str, rules, keys=("fetch_id", "url")) -> DataFrame:
    """Parse every successfully fetched page once and apply the requested rules."""
    elements = html.parse_pages(ok_pages(spark, data_dir), keys)
    return extract.summarize_pages(elements, list(keys), rules)


def extract_film_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail fields of each stored page; a malformed page yields nulls."""
    facts = page_facts(spark, data_dir, ["details"])
    return facts.select("fetch_id", "url", "genre", "franchise", "runtime_minutes", "creative_type",
                        "production_budget", "production_companies", "production_countries",
                        "languages")


def extract_lead_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading cast names of each stored page, billing order, at most fifteen."""
    return page_facts(spark, data_dir, ["lead_cast"], ["fetch_id"]).select("fetch_id", "lead_cast")


def extract_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director names from the technical credit rows of each stored page."""
    return page_facts(spark, data_dir, ["directors"], ["fetch_id"]).select("fetch_id", "directors")


def extract_financial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production budget and worldwide box office of pages where either is non-zero."""
    facts = page_facts(spark, data_dir, ["financial"])
    usable = ((F.col("production_budget").isNotNull() & (F.col("production_budget") != 0))
              | (F.col("worldwide_gross").isNotNull() & (F.col("worldwide_gross") != 0)))
    return facts.filter(usable).select("fetch_id", "url", "production_budget", "worldwide_gross")


def gross_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic and worldwide gross and budget; revenue is worldwide, else domestic."""
    facts = page_facts(spark, data_dir, ["gross"], ["fetch_id"])
    return facts.select("fetch_id", "domestic_gross", "worldwide_gross", "budget", "revenue")


def cast_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's lead cast as one space-separated token string, a name per token."""
    cast = extract_lead_cast(spark, data_dir)
    return cast.select("fetch_id", name_tokens("lead_cast").alias("cast_tokens"))


def resolve_pages(films: DataFrame, pages: DataFrame, base_url: str = DETAIL_BASE_URL) -> DataFrame:
    """Stored page of each film: its slug address, else the slug with its year.

    ``pages`` are successful fetches; the latest fetch of an address wins (ties
    to the larger id).  Only addresses and ids are shuffled, never bodies.
    """
    slug = ascii_slug("title")
    cands = films.select("listing_id", slug.alias("slug"), "release_year")
    urls = F.filter(F.array(
        F.struct(F.lit(1).alias("rank"), F.concat(F.lit(base_url), F.col("slug")).alias("url")),
        F.when(F.col("release_year").isNotNull(), F.struct(
            F.lit(2).alias("rank"),
            F.concat(F.lit(base_url), F.col("slug"), F.lit("-("), F.col("release_year").cast("string"),
                     F.lit(")")).alias("url")))), lambda x: x.isNotNull())
    cands = cands.select("listing_id", "slug", F.explode(urls).alias("c")).select(
        "listing_id", "slug", "c.rank", "c.url")
    latest = pages.groupBy("url").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    joined = cands.join(latest, "url", "left")
    found = F.when(F.col("fetch_id").isNotNull(), F.col("rank"))
    best = joined.groupBy("listing_id", "slug").agg(
        F.min_by(F.struct(F.col("url").alias("page_url"), "fetch_id"), found).alias("b"))
    return best.select("listing_id", "slug", "b.page_url", "b.fetch_id")


def resolve_detail_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page address and chosen fetch of each listing film."""
    pages = ok_pages(spark, data_dir).select("url", "fetch_id", "fetched_at")
    return resolve_pages(typed_listing(spark, data_dir), pages)


def listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row with its resolved page's details, lead cast and directors."""
    films = typed_listing(spark, data_dir)
    resolved = resolve_detail_page(spark, data_dir)
    facts = page_facts(spark, data_dir, ["details", "lead_cast", "directors"], ["fetch_id"])
    return (films.join(resolved.select("listing_id", "page_url", "fetch_id"), "listing_id", "left")
            .join(facts, "fetch_id", "left"))


ENRICHED_COLUMNS = ("listing_id", "title", "release_date", "budget", "worldwide_gross", "page_url",
                    "genre", "franchise", "runtime_minutes", "creative_type", "production_budget",
                    "production_companies", "production_countries", "languages", "lead_cast",
                    "directors")


def enrich_listing_with_details(spark: SparkSession, data_dir: str, out_dir: str | None = None
                                ) -> DataFrame:
    """Every listing film with its stored page's details, lead cast and directors.

    Writes ``listing_details``.  Films without a page keep their row.
    """
    result = listing_details(spark, data_dir).select(*ENRICHED_COLUMNS)
    return io.stage(spark, result, output_dir(spark, out_dir), "listing_details")
