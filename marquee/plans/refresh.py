"""Entry point: every stage from the raw tables to the feature table and the
fallback scores, each writing its table, resumable after a stop.

A stage whose table is complete (Spark's commit marker is present) is skipped
on a rerun.  Later stages read the stored tables of earlier ones, so a rerun
after a stop recomputes nothing that is already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from marquee.operators import features as feature_ops
from marquee.operators import scoring
from marquee.plans import catalog, credibility, details, features, interest, listing, reviews
from marquee.session import output_dir
from marquee.sources import io, tables

RESULT_COLUMNS = ("listing_id", "success_class", "roi", "log_budget", "interest_avg", "director_avg_gross",
                  "writer_avg_gross", "is_franchise", "release_year", "score", "predicted_class",
                  "hit_probability")

# Stage tables in dependency order, with the job that writes each.
STAGES = (
    ("budget_listing", listing.ingest_budget_listing),
    ("listing_details", details.enrich_listing_with_details),
    ("films_with_crew", catalog.enrich_films_with_crew_names),
    ("actor_scores", credibility.actor_credibility),
    ("director_scores", credibility.director_credibility),
    ("credibility_films", credibility.film_credibility_merge),
    ("pre_release_reviews", reviews.collect_pre_release_reviews),
    ("pre_release_interest", interest.pre_release_interest),
)


def validate_raw(spark: SparkSession, data_dir: str) -> None:
    """Check every raw table's stored schema before any stage runs."""
    for name in tables.RAW_SCHEMAS:
        tables.validate(spark.read.parquet(tables.table_path(data_dir, name)).schema,
                        tables.schema_of(name), name)


def score_table(feature_rows: DataFrame) -> DataFrame:
    rows = feature_rows.withColumn("genre_action", feature_ops.has_genre("genre", "Action"))
    return scoring.heuristic_score(rows).select("listing_id", "score", "predicted_class", "hit_probability")


def _result(feature_rows: DataFrame, scores: DataFrame) -> DataFrame:
    return feature_rows.join(scores, "listing_id").select(*RESULT_COLUMNS)


def refresh_film_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stage; return the feature rows with their fallback scores."""
    validate_raw(spark, data_dir)
    out = output_dir(spark, out_dir)
    if not out:
        rows = features.film_rows(spark, data_dir)
        return _result(rows, score_table(rows))
    for name, job in STAGES:
        if not io.is_complete(spark, f"{out}/{name}"):
            job(spark, data_dir, out)
    stored = {name: spark.read.parquet(f"{out}/{name}") for name, _ in STAGES}
    rows = features.assemble_features(stored["budget_listing"], stored["listing_details"],
                                      stored["films_with_crew"], stored["pre_release_interest"])
    if not io.is_complete(spark, f"{out}/film_features"):
        io.write_table(rows.select(*features.FEATURE_COLUMNS), f"{out}/film_features")
    if not io.is_complete(spark, f"{out}/heuristic_scores"):
        io.write_table(score_table(rows), f"{out}/heuristic_scores")
    feature_table = spark.read.parquet(f"{out}/film_features")
    scores = spark.read.parquet(f"{out}/heuristic_scores")
    result = _result(feature_table, scores)
    if not io.is_complete(spark, f"{out}/scored_films_table"):
        io.write_table(result, f"{out}/scored_films_table")
    return spark.read.parquet(f"{out}/scored_films_table")



