"""The modelling table of listing films and the jobs fitted on its training rows:
encodings, imputation, scaling, outlier capping, and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import features, linkage, profiling, signals
from marquee.operators.preparation import Preparation
from marquee.operators.quantiles import distributions
from marquee.plans import catalog, details, interest
from marquee.plans.listing import typed_listing
from marquee.session import output_dir
from marquee.sources import io, tables

FEATURE_COLUMNS = (
    "listing_id", "success_class", "roi", "log_budget", "log_worldwide_gross", "interest_avg",
    "log_interest", "director_avg_gross", "writer_avg_gross", "log_director_avg_gross",
    "log_writer_avg_gross", "release_year", "release_month", "is_summer", "is_holiday",
    "is_franchise", "is_english", "genre_count", "company_count", "country_count", "language_count",
    "runtime_minutes",
)
# Extra columns kept next to the features for jobs that need raw inputs.
SIDE_COLUMNS = ("budget", "worldwide_gross", "genre", "creative_type")


PAGE_COLUMNS = ("genre", "franchise", "runtime_minutes", "creative_type", "production_companies",
                "production_countries", "languages")


def assemble_features(listing: DataFrame, pages: DataFrame, crew: DataFrame, interest_rows: DataFrame
                      ) -> DataFrame:
    """Feature rows from their inputs, all keyed by ``listing_id``.

    ``listing``: typed listing rows; ``pages``: page fields per listing row;
    ``crew``: director and writer id lists; ``interest_rows``: interest means.
    Every join is on ``listing_id``, so the inputs can be stored stage tables.
    """
    prior = catalog.prior_gross(
        listing.select("listing_id", "release_date", "worldwide_gross")
        .join(crew.select("listing_id", "directors", "writers"), "listing_id", "left"),
        {"director_avg_gross": "directors", "writer_avg_gross": "writers"},
    ).select("listing_id", "director_avg_gross", "writer_avg_gross")
    rows = (listing.join(pages.select("listing_id", *PAGE_COLUMNS), "listing_id", "left")
            .join(prior, "listing_id", "left")
            .join(interest_rows.select("listing_id", "interest_avg"), "listing_id", "left"))
    rows = features.label_success(rows)
    rows = features.log_features(rows)
    rows = features.calendar_features(rows)
    rows = features.flag_features(rows)
    rows = features.count_features(rows)
    return rows.select(*FEATURE_COLUMNS, *SIDE_COLUMNS)


def film_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing film with every feature and the raw inputs beside them.

    The catalog match is computed once and shared by the crew-history and
    interest branches; page facts come from one parse of the stored pages.
    """
    films = typed_listing(spark, data_dir)
    summary = linkage.catalog_year_summary(
        linkage.title_candidates(tables.load(spark, data_dir, "titles")))
    matched = linkage.match_nearest_year(films, summary)
    crew_ids = catalog.crew_names(spark, data_dir,
                                  matched.select("tconst").filter(F.col("tconst").isNotNull()))
    crew = linkage.attach(matched.select("listing_id", "tconst"), crew_ids, "tconst")
    interest_rows = signals.pre_release_interest(
        matched.filter(F.col("release_year") > interest.MIN_YEAR).select("listing_id", "tconst", "release_date"),
        tables.load(spark, data_dir, "search_interest"), interest.AS_OF, interest.WINDOW_DAYS)
    resolved = details.resolve_pages(films, details.ok_pages(spark, data_dir).select(
        "url", "fetch_id", "fetched_at"))
    facts = details.page_facts(spark, data_dir, ["details"], ["fetch_id"])
    pages = resolved.select("listing_id", "fetch_id").join(facts, "fetch_id", "left")
    return assemble_features(films, pages, crew, interest_rows)


def film_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One modelling row per listing film.  Writes ``film_features``."""
    table = film_rows(spark, data_dir).select(*FEATURE_COLUMNS)
    return io.stage(spark, table, output_dir(spark, out_dir), "film_features")


def _with_split(df: DataFrame) -> DataFrame:
    return features.split_train_test(df, "listing_id")


def is_train():
    return F.col("split") == "train"


def genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched listing rows with split, primary genre and the Action flag.

    Fitting reads these rows several times, so the lineage is cut once here
    and the stored pages are parsed a single time.
    """
    rows = _with_split(details.listing_details(spark, data_dir))
    return io.cut_lineage(rows.select("listing_id", "split", "genre", "creative_type", "runtime_minutes")
                          .withColumns({"primary_genre": features.primary_genre("genre"),
                                        "genre_action": features.has_genre("genre", "Action")}))


def encode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary genre, Action flag and alphabetical codes fitted on training rows."""
    rows = genre_rows(spark, data_dir).withColumn(
        "creative_type_value", F.coalesce(F.col("creative_type"), F.lit("Unknown")))
    train = rows.filter(is_train())
    rows = features.apply_label_codes(rows, "primary_genre",
                                      features.fit_label_codes(train, "primary_genre"), "primary_genre_code")
    rows = features.apply_label_codes(rows, "creative_type_value",
                                      features.fit_label_codes(train, "creative_type_value"),
                                      "creative_type_code")
    return rows.select("listing_id", "primary_genre", "genre_action", "primary_genre_code",
                       "creative_type_code")


def cap_runtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime capped at interquartile fences fitted on training rows."""
    rows = io.cut_lineage(_with_split(film_rows(spark, data_dir).select("listing_id", "runtime_minutes")))
    capped = features.cap_outliers(rows, "runtime_minutes", "runtime_capped", is_train())
    return capped.select("listing_id", "runtime_minutes", "runtime_capped")


def impute_runtime_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing runtime from the training median of the genre, else the overall median."""
    rows = genre_rows(spark, data_dir)
    filled = features.impute_by_group(rows, "runtime_minutes", "primary_genre", "runtime_filled", is_train())
    return filled.select("listing_id", "runtime_filled", "filled_from")


def imputed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_split(details.listing_details(spark, data_dir)).withColumn(
        "release_year", F.year("release_date"))
    rows = io.cut_lineage(rows.select("listing_id", "split", "budget", "runtime_minutes", "release_year"))
    rows = features.impute_median(rows, ["budget", "runtime_minutes", "release_year"],
                                  zero_is_missing=True, train_filter=is_train())
    return rows.select("listing_id", "split", "budget", "runtime_minutes", "release_year")


def impute_median_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero or missing budget, runtime and year filled with the training median."""
    return imputed_rows(spark, data_dir)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed budget, runtime and year as z-scores of the training rows."""
    rows = features.standardize(io.cut_lineage(imputed_rows(spark, data_dir)),
                                ["budget", "runtime_minutes", "release_year"], is_train())
    return rows.select("listing_id", "budget_z", "runtime_minutes_z", "release_year_z")


def _feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_rows(spark, data_dir).select(*FEATURE_COLUMNS)


PROFILE_COLUMNS = [c for c in FEATURE_COLUMNS if c != "listing_id"]
OUTLIER_COLUMNS = ["log_budget", "log_worldwide_gross", "roi", "interest_avg", "director_avg_gross",
                   "writer_avg_gross", "runtime_minutes"]


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of missing values per feature column."""
    return profiling.missing_profile(_feature_table(spark, data_dir), PROFILE_COLUMNS)


def completeness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and feature column, 1 when present else 0."""
    return profiling.completeness_matrix(_feature_table(spark, data_dir), "listing_id", PROFILE_COLUMNS)


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and counts beyond them per numeric feature."""
    rows = io.cut_lineage(_feature_table(spark, data_dir).select(*OUTLIER_COLUMNS))
    return profiling.outlier_profile(rows, OUTLIER_COLUMNS)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric feature with the Hit/Flop label."""
    cols = [c for c in PROFILE_COLUMNS if c not in ("roi", "success_class")]
    return profiling.target_correlation(io.cut_lineage(_feature_table(spark, data_dir)), "success_class", cols)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric features."""
    return profiling.correlation_matrix(io.cut_lineage(_feature_table(spark, data_dir)), PROFILE_COLUMNS)


def roi_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film count, hit rate and median ROI per franchise status and budget band."""
    rows = film_rows(spark, data_dir).filter(F.col("success_class").isNotNull())
    band = (F.when(F.col("budget") < 10_000_000, "<10M").when(F.col("budget") < 50_000_000, "10-50M")
            .when(F.col("budget") < 100_000_000, "50-100M").otherwise(">=100M"))
    seg = io.cut_lineage(rows.select("success_class", "roi", F.explode(F.array(
        F.concat(F.lit("franchise:"), F.when(F.col("is_franchise") == 1, "yes").otherwise("no")),
        F.concat(F.lit("budget_band:"), band))).alias("segment")))
    medians = [(segment, found.quantiles[0]) for segment, found in distributions(seg, "segment", "roi", [0.5]).items()]
    totals = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("film_count"), F.avg("success_class").alias("hit_rate"))
    name = F.split("segment", ":")
    return totals.join(spark.createDataFrame(medians, "segment string, median_roi double"), "segment", "left").select(
        name[0].alias("dimension"), name[1].alias("value"), "film_count", "hit_rate", "median_roi")


MODEL_COLUMNS = ("listing_id", "split", "success_class", "log_budget", "log_interest", "log_director_avg_gross",
                 "log_writer_avg_gross", "release_year", "release_month", "is_summer", "is_holiday", "is_franchise",
                 "is_english", "genre_count", "company_count", "country_count", "language_count", "runtime_minutes",
                 "primary_genre_code", "creative_type_code", "genre_flags")


def model_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One encoded row per labelled film, split into training and test rows.

    Encodings are fitted on all training films, labelled or not.  With an output
    folder, writes ``model_dataset/train``, ``model_dataset/test`` and the fitted
    preparation, with which ``Preparation.load`` encodes new films alike.
    """
    rows = io.cut_lineage(_with_split(film_rows(spark, data_dir)))
    fitted = Preparation.fit(rows.filter(is_train()))
    encoded = fitted.apply(rows.filter(F.col("success_class").isNotNull())).select(*MODEL_COLUMNS)
    out = output_dir(spark, out_dir)
    if not out:
        return encoded
    fitted.save(spark, f"{out}/model_dataset/preparation")
    parts = [io.stage(spark, encoded.filter(F.col("split") == part), out, f"model_dataset/{part}") for part in ("train", "test")]
    return parts[0].unionByName(parts[1])
