"""Track record of people who keep making films together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.finances import coalesce_financial_sources
from marquee.session import output_dir
from marquee.sources import io, tables


def film_teams(crew: DataFrame, principals: DataFrame) -> DataFrame:
    """Distinct directors, writers and actors (``nconst``) of each title."""
    listed = crew.select("tconst", F.explode(F.concat(F.split("directors", ","), F.split("writers", ","))).alias("nconst"))
    billed = principals.where("category in ('actor', 'actress')").select("tconst", "nconst")
    people = listed.unionByName(billed).withColumn("nconst", F.trim("nconst"))
    return people.where(F.col("nconst").isNotNull() & ~F.col("nconst").isin("", tables.DUMP_NULL)).distinct()


def shared_records(teams: DataFrame, films: DataFrame, min_films: int = 3) -> DataFrame:
    """Pairs of people with ``min_films`` common films or more, their mean revenue and hit rate.

    ``films`` has one row per ``tconst`` with ``revenue`` and ``budget``.  People
    with fewer films are left out before pairs are formed, and pairs are formed
    within a film's team only, which billing keeps small.
    """
    members = teams.join(films.select("tconst"), "tconst", "left_semi")
    busy = members.groupBy("nconst").agg(F.count("*").alias("n")).where(F.col("n") >= min_films).select("nconst")
    team = members.join(busy, "nconst", "left_semi").groupBy("tconst").agg(F.array_sort(F.collect_list("nconst")).alias("team"))
    first = team.select("tconst", "team", F.posexplode("team").alias("place", "person_a"))
    pairs = first.select("tconst", "person_a", F.explode(F.expr("slice(team, place + 2, size(team))")).alias("person_b"))
    hit = F.when(F.col("budget").isNotNull(), (F.col("revenue") >= 2 * F.col("budget")).cast("int"))
    return pairs.join(films, "tconst").groupBy("person_a", "person_b").agg(
        F.count("*").alias("film_count"), F.avg("revenue").alias("avg_revenue"), F.avg(hit).alias("hit_rate")).where(F.col("film_count") >= min_films)


def team_track_record(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shared box office and hit rate of every two people with three or more common films.

    Writes ``team_records``.
    """
    films = io.cut_lineage(coalesce_financial_sources(spark, data_dir).where("revenue is not null").select("tconst", "budget", "revenue"))
    pairs = shared_records(film_teams(tables.load(spark, data_dir, "title_crew"), tables.load(spark, data_dir, "title_principals")), films)
    people = tables.load(spark, data_dir, "people")
    for side in ("a", "b"):
        names = people.select(F.col("nconst").alias(f"person_{side}"), F.col("primary_name").alias(f"name_{side}"))
        pairs = pairs.join(names, f"person_{side}", "left").withColumn(f"name_{side}", F.coalesce(f"name_{side}", f"person_{side}"))
    result = pairs.select("person_a", "person_b", "name_a", "name_b", "film_count", "avg_revenue", "hit_rate")
    return io.stage(spark, result, output_dir(spark, out_dir), "team_records")
