"""Joins that link films across sources.

Title matching works on a catalog summary with one row per title key, so a
title shared by thousands of catalog rows costs one row on the build side.
Id lists are resolved by exploding to one row per (row, position), one left
join to the name table and an ordered re-collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import title_key


def catalog_year_summary(catalog: DataFrame, key: str = "title_key", year: str = "start_year",
                         id_col: str = "tconst") -> DataFrame:
    """One row per title key: candidate count, the lone candidate, and per start year
    the smallest id.

    Two-level aggregation: first per (key, year), so the list kept per key is
    bounded by the number of distinct years, not by the number of candidates.
    """
    per_year = (catalog.groupBy(key, year)
                .agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_id")))
    return per_year.groupBy(key).agg(
        F.sum("_n").alias("candidates"),
        F.min_by(F.struct(F.col("_id").alias("id"), F.col(year).alias("year")), F.col("_id"))
        .alias("lone"),
        F.collect_list(F.when(F.col(year).isNotNull(),
                              F.struct(F.col(year).alias("year"), F.col("_id").alias("id"))))
        .alias("years"),
    )


def match_nearest_year(films: DataFrame, summary: DataFrame, key: str = "title_key",
                       year: str = "release_year") -> DataFrame:
    """Left-join each film to the catalog candidate with the nearest start year.

    A lone candidate always matches.  Among several, the smallest non-null gap
    wins, ties to the smallest id; no gap limit; every gap null means no match.
    Adds ``tconst``, ``start_year`` and ``year_gap``; exactly one row per film.
    """
    joined = films.join(summary.withColumnRenamed(key, "_key"),
                        F.col(key) == F.col("_key"), "left")
    ry = F.col(year)
    gaps = F.transform(F.col("years"), lambda y: F.struct(
        F.abs(y["year"] - ry).alias("gap"), y["id"].alias("id"), y["year"].alias("year")))
    best = F.when(ry.isNotNull(), F.array_min(gaps))
    lone = F.struct(F.abs(F.col("lone.year") - ry).alias("gap"), F.col("lone.id").alias("id"),
                    F.col("lone.year").alias("year"))
    chosen = F.when(F.col("candidates") == 1, lone).when(F.col("candidates") > 1, best)
    return (joined.withColumn("_m", chosen)
            .withColumns({"tconst": F.col("_m.id"), "start_year": F.col("_m.year").cast("int"),
                          "year_gap": F.col("_m.gap").cast("int")})
            .drop("_key", "candidates", "lone", "years", "_m"))


def attach(df: DataFrame, lookup: DataFrame, key: str, row_id: str = "listing_id") -> DataFrame:
    """Left join of ``lookup`` on the text ``key``, whose null may be a large part of ``df``.

    Rows without a key never match.  They are spread by ``row_id``, which would
    otherwise all meet in the task of the null key.
    """
    nowhere = F.concat(F.lit("\0"), F.pmod(F.xxhash64(row_id), F.lit(1 << 16)).cast("string"))
    found = lookup.withColumnRenamed(key, "_found")
    return (df.withColumn("_place", F.coalesce(F.col(key), nowhere)).join(found, F.col("_place") == F.col("_found"), "left")
            .drop("_place", "_found"))


def match_report(matched: DataFrame, id_col: str = "tconst") -> DataFrame:
    """Rows, matched rows, unmatched rows and the match rate in one aggregate."""
    return matched.agg(F.count(F.lit(1)).alias("total_rows"), F.count(id_col).alias("matched")).select(
        "total_rows", "matched", (F.col("total_rows") - F.col("matched")).alias("unmatched"),
        F.try_divide(F.col("matched").cast("double"), F.col("total_rows")).alias("match_rate"))


def match_title_year(films: DataFrame, catalog: DataFrame, keys: Sequence[str] = ("title_key", "release_year")
                     ) -> DataFrame:
    """Left join on title key and exact year; several matches give several rows."""
    return films.join(catalog, list(keys), "left")


def resolve_id_lists(df: DataFrame, key: str, cols: Sequence[str], names: DataFrame,
                     id_col: str = "nconst", name_col: str = "primary_name", sep: str = ",",
                     suffix: str = "_names") -> DataFrame:
    """Replace each id of comma lists ``cols`` by its name.

    Order and repeats are kept, an unknown id (or a null name) stays as the id,
    and a null list stays null.  One explode of all lists, one left join to the
    name table and one ordered re-collect per key.
    """
    parts = []
    for c in cols:
        parts.append(df.select(key, F.lit(c).alias("_list"),
                               F.posexplode_outer(F.split(F.col(c), sep, -1)).alias("_pos", "_id")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    lookup = names.select(F.col(id_col).alias("_id"), F.col(name_col).alias("_name"))
    resolved = attach(long, lookup, "_id", key).withColumn("_name", F.coalesce("_name", "_id"))
    aggs = []
    for c in cols:
        item = F.when((F.col("_list") == c) & F.col("_pos").isNotNull(),
                      F.struct(F.col("_pos").alias("p"), F.col("_name").alias("n")))
        aggs.append(F.array_sort(F.collect_list(item)).alias(c + suffix))
    out = resolved.groupBy(key).agg(*aggs)
    return out.withColumns({
        c + suffix: F.when(F.size(c + suffix) > 0, F.array_join(F.col(c + suffix).getField("n"), sep))
        for c in cols
    })


def distinct_people(df: DataFrame, cols: Sequence[str], sep: str = ",", id_col: str = "nconst",
                    null_marker: str | None = "\\N") -> DataFrame:
    """Distinct ids across comma lists, with a flag per list saying where each appears."""
    parts = []
    for c in cols:
        parts.append(df.select(F.explode(F.split(F.col(c), sep)).alias(id_col), F.lit(c).alias("_list")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.filter(F.col(id_col) != "")
    if null_marker is not None:
        long = long.filter(F.col(id_col) != null_marker)
    return long.groupBy(id_col).agg(*[
        F.max(F.col("_list") == c).alias(f"is_{c}") for c in cols])


def top_billed(principals: DataFrame, n: int = 3, categories: Sequence[str] = ("actor", "actress"),
               key: str = "tconst", order: str = "ordering", id_col: str = "nconst") -> DataFrame:
    """First ``n`` billed people of the given categories per title, ids joined by ``,``.

    A ranking window with a group limit: Spark keeps at most ``n`` rows per
    title before and after the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(order), F.col(id_col))
    ranked = (principals.filter(F.col("category").isin(*categories))
              .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n))
    return ranked.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("_rn", id_col))).getField(id_col), ",")
        .alias("actors"))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key under an explicit order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def fill_missing(df: DataFrame, updates: DataFrame, key: str | Sequence[str], col: str) -> DataFrame:
    """Fill only null cells of ``col`` from ``updates``; never overwrite; create it if absent."""
    keys = [key] if isinstance(key, str) else list(key)
    upd = updates.select(*keys, F.col(col).alias("_new"))
    if col not in df.columns:
        return df.join(upd, keys, "left").withColumnRenamed("_new", col)
    return df.join(upd, keys, "left").withColumn(col, F.coalesce(F.col(col), F.col("_new"))).drop("_new")


def coalesce_sources(sources: DataFrame, key: str, fields: Sequence[str], rank: str = "source_rank"
                     ) -> DataFrame:
    """Per key and field, the largest usable (non-null, non-zero) value of the best rank.

    ``sources`` is a long table of (key, rank, field values).  One aggregation:
    per key, the minimum rank with a usable value, then the largest value at
    that rank, for each field independently.
    """
    ranked = sources.groupBy(key, rank).agg(*[
        F.max(F.when(F.col(f) != 0, F.col(f))).alias(f) for f in fields])
    return ranked.groupBy(key).agg(*[
        agg for f in fields for agg in (
            F.min_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(rank))).alias(f),
            F.min(F.when(F.col(f).isNotNull(), F.col(rank))).cast("int").alias(f + "_rank"),
        )])


def title_candidates(titles: DataFrame, kind: str = "movie") -> DataFrame:
    """Catalog titles of one type keyed by normalised primary title, start year as INT."""
    from marquee.operators.cleaning import dump_int
    return (titles.filter(F.col("title_type") == kind)
            .select("tconst", title_key("primary_title").alias("title_key"),
                    dump_int("start_year").alias("start_year")))
