"""Jobs over the title catalog dumps: selection, tiers, crew people, and the
link from listing films to catalog movies with crew names and track records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import catalog, cleaning, linkage
from marquee.plans.listing import TYPED_LISTING_SQL, typed_listing
from marquee.session import output_dir
from marquee.sources import io, tables


def _dump(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A catalog dump with its ``\\N`` markers read as null."""
    return io.dump_nulls(tables.load(spark, data_dir, name))


def recent_catalog_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies that started between 2015 and 2025 inclusive."""
    movies = cleaning.select_titles(tables.load(spark, data_dir, "titles"), "movie", (2015, 2025))
    return movies.select("tconst", "primary_title", F.col("start_year_int").alias("start_year"),
                         F.col("runtime_int").alias("runtime_minutes"))


def catalog_movie_tiers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rated movies with year and runtime, a Hit/Average/Flop tier from votes and
    rating, their directors and first three billed actors.  Writes ``catalog_tiers``."""
    movies = cleaning.select_titles(_dump(spark, data_dir, "titles"), "movie",
                                    require_runtime=True)
    rated = catalog.with_ratings(movies, tables.load(spark, data_dir, "title_ratings"))
    crew = _dump(spark, data_dir, "title_crew").select("tconst", "directors")
    actors = linkage.top_billed(_dump(spark, data_dir, "title_principals"), 3)
    result = (rated.join(crew, "tconst", "left").join(actors, "tconst", "left")
              .select("tconst", "primary_title", F.col("start_year_int").alias("start_year"),
                      F.col("runtime_int").alias("runtime_minutes"), "genres", "average_rating",
                      "num_votes", catalog.rating_tier().alias("tier"), "directors", "actors"))
    return io.stage(spark, result, output_dir(spark, out_dir), "catalog_tiers")


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of labelled catalog movies per tier."""
    return catalog_movie_tiers(spark, data_dir).groupBy("tier").agg(
        F.count(F.lit(1)).alias("title_count"))


def distinct_crew_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct person id named as director or writer, with where it appears."""
    crew = tables.load(spark, data_dir, "title_crew")
    people = linkage.distinct_people(crew, ["directors", "writers"])
    return people.select("nconst", F.col("is_directors").alias("is_director"),
                         F.col("is_writers").alias("is_writer"))


def matched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing rows with their catalog match (``tconst``, ``start_year``, ``year_gap``)."""
    films = typed_listing(spark, data_dir)
    summary = linkage.catalog_year_summary(
        linkage.title_candidates(tables.load(spark, data_dir, "titles")))
    return linkage.match_nearest_year(films, summary)


def match_films_to_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One catalog movie per listing row by normalised title and nearest start year.

    Writes ``matched_films`` and, next to it, ``matched_films_report``.
    """
    matched = matched_films(spark, data_dir).select(
        "listing_id", "title_key", "release_year", "tconst", "start_year", "year_gap")
    out = output_dir(spark, out_dir)
    stored = io.stage(spark, matched, out, "matched_films")
    if out:
        io.write_table(linkage.match_report(stored), f"{out}/matched_films_report")
    return stored


def catalog_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows, matched, unmatched and match rate."""
    return linkage.match_report(matched_films(spark, data_dir))


def crew_names(spark: SparkSession, data_dir: str, tconsts: DataFrame) -> DataFrame:
    """Director and writer id lists of the given titles with ids replaced by names."""
    crew = io.restrict_to(_dump(spark, data_dir, "title_crew"), tconsts, "tconst")
    people = _dump(spark, data_dir, "people").select("nconst", "primary_name")
    names = linkage.resolve_id_lists(crew, "tconst", ["directors", "writers"], people)
    return crew.join(names, "tconst", "left").select(
        "tconst", "directors", "writers", F.col("directors_names").alias("director_names"),
        F.col("writers_names").alias("writer_names"))


def films_with_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = matched_films(spark, data_dir)
    names = crew_names(spark, data_dir, matched.select("tconst").filter(F.col("tconst").isNotNull()))
    return linkage.attach(matched, names, "tconst")


def enrich_films_with_crew_names(spark: SparkSession, data_dir: str, out_dir: str | None = None
                                 ) -> DataFrame:
    """Listing films matched to the catalog with director and writer ids and names.

    Writes ``films_with_crew``.
    """
    result = films_with_crew(spark, data_dir).select(
        "listing_id", "tconst", "directors", "writers", "director_names", "writer_names")
    return io.stage(spark, result, output_dir(spark, out_dir), "films_with_crew")


def prior_gross(films: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Average earlier worldwide gross of each film's people, per role.

    For each role column (a comma list of person ids) the result column is the
    mean, over the film's distinct people with a history, of that person's mean
    gross on films dated strictly before this film; 0 when none has one.

    Scale: the running totals are taken over one row per (person, date) --
    a person's window is bounded by the number of distinct release dates, not
    by the number of their films -- and joined back on (person, date).
    """
    parts = []
    for role, col in roles.items():
        parts.append(films.select(
            "listing_id", "release_date", "worldwide_gross", F.lit(role).alias("role"),
            F.explode(F.array_distinct(F.split(F.col(col), ","))).alias("person")))
    credits = parts[0]
    for p in parts[1:]:
        credits = credits.unionByName(p)
    credits = credits.filter(F.col("person") != "")
    daily = (credits.filter(F.col("release_date").isNotNull())
             .groupBy("role", "person", "release_date")
             .agg(F.sum("worldwide_gross").alias("_s"), F.count("worldwide_gross").alias("_c")))
    w = Window.partitionBy("role", "person").orderBy("release_date").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = daily.select("role", "person", "release_date",
                         F.sum("_s").over(w).alias("_ps"), F.sum("_c").over(w).alias("_pc"))
    prior = prior.withColumn("_prior", F.when(F.col("_pc") > 0, F.col("_ps") / F.col("_pc")))
    per_film = (credits.join(prior, ["role", "person", "release_date"], "left")
                .groupBy("listing_id").agg(*[
                    F.avg(F.when(F.col("role") == role, F.col("_prior"))).alias(role)
                    for role in roles]))
    joined = films.join(per_film, "listing_id", "left")
    return joined.withColumns({role: F.coalesce(F.col(role), F.lit(0.0)) for role in roles})


def prior_average_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing film, the mean earlier worldwide gross of its directors and writers."""
    films = films_with_crew(spark, data_dir)
    out = prior_gross(films, {"director_avg_gross": "directors", "writer_avg_gross": "writers"})
    return out.select("listing_id", "director_avg_gross", "writer_avg_gross")


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return.

_DUMP_INT = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"

RECENT_CATALOG_MOVIES_SQL = f"""
SELECT tconst, primary_title, {_DUMP_INT.format(c='start_year')} AS start_year,
       {_DUMP_INT.format(c='runtime_minutes')} AS runtime_minutes
FROM titles
WHERE title_type = 'movie' AND {_DUMP_INT.format(c='start_year')} BETWEEN 2015 AND 2025
"""

CATALOG_MOVIE_TIERS_SQL = f"""
WITH m AS (
  SELECT t.tconst, t.primary_title, {_DUMP_INT.format(c='t.start_year')} AS start_year,
         {_DUMP_INT.format(c='t.runtime_minutes')} AS runtime_minutes, nullif(t.genres, chr(92) || 'N') AS genres,
         r.average_rating, r.num_votes
  FROM titles t JOIN title_ratings r ON t.tconst = r.tconst
  WHERE t.title_type = 'movie' AND {_DUMP_INT.format(c='t.start_year')} IS NOT NULL
    AND {_DUMP_INT.format(c='t.runtime_minutes')} IS NOT NULL),
a AS (
  SELECT tconst, string_agg(nconst, ',' ORDER BY ordering, nconst) AS actors FROM (
    SELECT tconst, nconst, ordering,
           row_number() OVER (PARTITION BY tconst ORDER BY ordering, nconst) AS rn
    FROM title_principals WHERE category IN ('actor', 'actress')) WHERE rn <= 3 GROUP BY tconst)
SELECT m.tconst, m.primary_title, m.start_year, m.runtime_minutes, m.genres, m.average_rating,
  m.num_votes,
  CASE WHEN m.num_votes > 10000 AND m.average_rating >= 7.0 THEN 'Hit'
       WHEN m.num_votes < 1000 OR m.average_rating < 5.0 THEN 'Flop' ELSE 'Average' END AS tier,
  CASE WHEN c.directors <> '\\N' THEN c.directors END AS directors, a.actors
FROM m LEFT JOIN title_crew c ON m.tconst = c.tconst LEFT JOIN a ON m.tconst = a.tconst
"""

TIER_DISTRIBUTION_SQL = f"""
SELECT tier, count(*) AS title_count FROM ({CATALOG_MOVIE_TIERS_SQL}) GROUP BY tier
"""

DISTINCT_CREW_PEOPLE_SQL = r"""
WITH l AS (
  SELECT unnest(string_split(directors, ',')) AS nconst, 'd' AS k FROM title_crew
  UNION ALL
  SELECT unnest(string_split(writers, ',')) AS nconst, 'w' AS k FROM title_crew)
SELECT nconst, bool_or(k = 'd') AS is_director, bool_or(k = 'w') AS is_writer
FROM l WHERE nconst <> '' AND nconst <> '\N' GROUP BY nconst
"""

MATCH_FILMS_TO_CATALOG_SQL = f"""
WITH f AS ({TYPED_LISTING_SQL}),
c AS (
  SELECT tconst, lower(regexp_replace(primary_title, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS title_key,
         {_DUMP_INT.format(c='start_year')} AS start_year
  FROM titles WHERE title_type = 'movie'),
j AS (
  SELECT f.listing_id, f.title_key, f.release_year, c.tconst, c.start_year,
         abs(c.start_year - f.release_year) AS gap,
         count(c.tconst) OVER (PARTITION BY f.listing_id) AS n
  FROM f LEFT JOIN c ON f.title_key = c.title_key),
r AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY gap ASC NULLS LAST, tconst) AS rn
  FROM j)
SELECT listing_id, title_key, release_year,
  CASE WHEN n = 1 OR gap IS NOT NULL THEN tconst END AS tconst,
  CASE WHEN n = 1 OR gap IS NOT NULL THEN start_year END AS start_year,
  CASE WHEN n = 1 OR gap IS NOT NULL THEN gap END::INTEGER AS year_gap
FROM r WHERE rn = 1
"""

CATALOG_MATCH_REPORT_SQL = f"""
SELECT count(*) AS total_rows, count(tconst) AS matched, count(*) - count(tconst) AS unmatched,
       count(tconst) / count(*) AS match_rate
FROM ({MATCH_FILMS_TO_CATALOG_SQL})
"""

_NAMES_SQL = r"""
  SELECT tconst, string_agg(coalesce(p.primary_name, x.id), ',' ORDER BY x.pos) AS names
  FROM (SELECT c.tconst, unnest(string_split(c.{col}, ',')) AS id,
               generate_subscripts(string_split(c.{col}, ','), 1) AS pos
        FROM title_crew c WHERE c.{col} <> '\N') x
  LEFT JOIN (SELECT nconst, CASE WHEN primary_name <> '\N' THEN primary_name END AS primary_name
             FROM people) p ON p.nconst = x.id
  GROUP BY tconst
"""

ENRICH_FILMS_WITH_CREW_NAMES_SQL = f"""
WITH m AS ({MATCH_FILMS_TO_CATALOG_SQL}),
dn AS ({_NAMES_SQL.format(col='directors')}),
wn AS ({_NAMES_SQL.format(col='writers')})
SELECT m.listing_id, m.tconst,
  CASE WHEN c.directors <> '\\N' THEN c.directors END AS directors,
  CASE WHEN c.writers <> '\\N' THEN c.writers END AS writers,
  dn.names AS director_names, wn.names AS writer_names
FROM m LEFT JOIN title_crew c ON m.tconst = c.tconst
LEFT JOIN dn ON dn.tconst = m.tconst LEFT JOIN wn ON wn.tconst = m.tconst
"""

PRIOR_AVERAGE_GROSS_SQL = f"""
WITH e AS ({ENRICH_FILMS_WITH_CREW_NAMES_SQL}),
f AS (SELECT e.listing_id, e.directors, e.writers, t.release_date, t.worldwide_gross
      FROM e JOIN ({TYPED_LISTING_SQL}) t USING (listing_id)),
cr AS (
  SELECT DISTINCT listing_id, 'd' AS role, unnest(string_split(directors, ',')) AS person,
         release_date, worldwide_gross FROM f WHERE directors IS NOT NULL
  UNION ALL
  SELECT DISTINCT listing_id, 'w' AS role, unnest(string_split(writers, ',')) AS person,
         release_date, worldwide_gross FROM f WHERE writers IS NOT NULL),
c AS (SELECT * FROM cr WHERE person <> ''),
p AS (
  SELECT a.listing_id, a.role, a.person, avg(b.worldwide_gross) AS prior
  FROM c a JOIN c b ON a.role = b.role AND a.person = b.person AND b.release_date < a.release_date
  GROUP BY a.listing_id, a.role, a.person)
SELECT f.listing_id,
  coalesce((SELECT avg(prior) FROM p WHERE p.listing_id = f.listing_id AND p.role = 'd'), 0.0)
    AS director_avg_gross,
  coalesce((SELECT avg(prior) FROM p WHERE p.listing_id = f.listing_id AND p.role = 'w'), 0.0)
    AS writer_avg_gross
FROM f
"""


def regional_catalog(titles: DataFrame, aliases: DataFrame, crew: DataFrame, people: DataFrame,
                     values: DataFrame, region: str = "US", years: tuple[int, int] = (2015, 2025)
                     ) -> DataFrame:
    """Recent catalog movies released in ``region``: the first regional alias as title,
    budget, revenue and release date by id (0 budgets are missing), and director and
    writer names as space-separated name tokens.

    ``aliases``: (titleId, ordering, title, region); ``values``: (tconst, budget,
    revenue, release_date).
    """
    from marquee.functions.text import name_tokens
    movies = cleaning.select_titles(titles, "movie", years).select(
        "tconst", "primary_title", F.col("start_year_int").alias("start_year"))
    regional = linkage.keep_first(
        aliases.filter(F.col("region") == region).select(
            F.col("titleId").alias("tconst"), "ordering", F.col("title").alias("regional_title")),
        ["tconst"], [F.col("ordering"), F.col("regional_title")])
    films = movies.join(regional.drop("ordering"), "tconst", "inner")
    names = linkage.resolve_id_lists(io.dump_nulls(crew), "tconst", ["directors", "writers"],
                                     io.dump_nulls(people).select("nconst", "primary_name"))
    vals = values.select("tconst", F.when(F.col("budget") != 0, F.col("budget")).alias("budget"),
                         "revenue", "release_date")
    out = films.join(vals, "tconst", "left").join(names, "tconst", "left")
    return out.select("tconst", "primary_title", "regional_title", "start_year", "budget", "revenue",
                      "release_date",
                      name_tokens(F.split("directors_names", ",")).alias("director_tokens"),
                      name_tokens(F.split("writers_names", ",")).alias("writer_tokens"))
