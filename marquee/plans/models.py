"""Model jobs: Hit/Flop classifiers (fit, compare, save, score), their feature
importances, TF-IDF credit text blocks and the ridge revenue model."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import name_tokens
from marquee.operators import evaluation, features, linkage, models, scoring, text_vectors
from marquee.plans import catalog, details
from marquee.plans.features import film_rows, imputed_rows
from marquee.plans.listing import typed_listing
from marquee.session import output_dir
from marquee.sources import io, tables

MODEL_KINDS = ("tree", "forest", "boosted")
MODEL_DIR = "hit_classifier"


def hit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with the Action flag and split."""
    rows = film_rows(spark, data_dir).withColumn("genre_action", features.has_genre("genre", "Action"))
    return features.split_train_test(rows, "listing_id")


def _metrics(model, rows: DataFrame, kind: str) -> DataFrame:
    pred = models.hit_probability(model, rows).select(
        "split", F.col("success_class").alias("actual"), F.col("predicted_class").alias("predicted"))
    return evaluation.classification_metrics(pred).withColumn("model", F.lit(kind))


def fit_hit_models(spark: SparkSession, data_dir: str, choose: bool = True):
    """Fit every model kind on training rows and pick one on held-back training rows.

    To choose, each kind is fitted without a validation slice (an independent
    key hash, a fifth of the training rows), and the best validation F1 wins.
    The returned models are fitted on all training rows.  Returns (models by
    kind, labelled rows, chosen kind or None).
    """
    rows = hit_rows(spark, data_dir).filter(F.col("success_class").isNotNull())
    rows = io.cut_lineage(rows.select("listing_id", "split", "success_class", *models.HIT_FEATURES))
    in_valid = F.abs(F.xxhash64("listing_id")) % 5 == 0
    train = rows.filter(F.col("split") == "train")
    fitting, valid = train.filter(~in_valid), train.filter(in_valid)
    fitted = {kind: models.fit_classifier(train, kind) for kind in MODEL_KINDS}
    best = None
    if choose:
        scores = {}
        for kind in MODEL_KINDS:
            r = _metrics(models.fit_classifier(fitting, kind), valid.withColumn("split", F.lit("valid")), kind).first()
            scores[kind] = r["f1"] if r is not None else -1.0
        best = max(MODEL_KINDS, key=lambda k: (scores[k], -MODEL_KINDS.index(k)))
    return fitted, rows, best


METRIC_COLUMNS = ("model", "split", "row_count", "accuracy", "precision", "recall", "f1")


def _importance_rows(spark: SparkSession, fitted) -> DataFrame:
    data = [(kind, feat, float(v)) for kind, m in fitted.items()
            for feat, v in models.importances(m, models.HIT_FEATURES)]
    df = spark.createDataFrame(data, "model string, feature string, importance double")
    from pyspark.sql import Window
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= 15)


def train_hit_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tree, forest and boosted-tree Hit/Flop models on six pre-release features.

    Returns accuracy and weighted precision, recall and F1 per model and split.
    With an output folder the chosen model is saved with its feature list,
    metrics and importances under ``hit_classifier``.
    """
    fitted, rows, best = fit_hit_models(spark, data_dir)
    parts = [_metrics(m, rows, kind) for kind, m in fitted.items()]
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    result = spark.createDataFrame(metrics.select(*METRIC_COLUMNS).collect(),
                                   metrics.select(*METRIC_COLUMNS).schema)
    out = output_dir(spark, out_dir)
    if out:
        imp = _importance_rows(spark, {best: fitted[best]})
        models.save_model(spark, fitted[best], f"{out}/{MODEL_DIR}", models.HIT_FEATURES,
                          result.filter(F.col("model") == best), imp)
    rows.unpersist()
    return result


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance and rank of each feature in each trained classifier."""
    fitted, rows, _ = fit_hit_models(spark, data_dir, choose=False)
    result = _importance_rows(spark, fitted)
    result = spark.createDataFrame(result.collect(), result.schema)
    rows.unpersist()
    return result


def score_films_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hit/Flop, probability and expected ROI of every film from the saved classifier.

    Loads ``hit_classifier`` from the output folder; when none is saved yet,
    trains and saves it first (or, without an output folder, trains in-run).
    Writes ``scored_films``.
    """
    out = output_dir(spark, out_dir)
    path = f"{out}/{MODEL_DIR}" if out else None
    if path and not models.is_saved(spark, path):
        train_hit_classifiers(spark, data_dir, out)
    if path:
        model, feats = models.load_model(spark, path)
    else:
        fitted, rows, best = fit_hit_models(spark, data_dir)
        model, feats = fitted[best], list(models.HIT_FEATURES)
        rows.unpersist()
    rows = hit_rows(spark, data_dir).select("listing_id", *[c for c in feats])
    scored = models.hit_probability(model, rows, feats)
    result = scored.select("listing_id", "predicted_class", "hit_probability",
                           scoring.expected_roi("hit_probability").alias("expected_roi"))
    return io.stage(spark, result, out, "scored_films")


TEXT_BLOCKS = ("genres", "director_names", "writer_names", "cast_tokens")


def credit_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing film: catalog genres, director and writer name tokens, lead cast tokens."""
    films = typed_listing(spark, data_dir)
    summary = linkage.catalog_year_summary(linkage.title_candidates(tables.load(spark, data_dir, "titles")))
    matched = linkage.match_nearest_year(films, summary).select("listing_id", "tconst")
    titles = io.dump_nulls(tables.load(spark, data_dir, "titles").select("tconst", "genres"))
    crew = catalog.crew_names(spark, data_dir, matched.select("tconst").filter(F.col("tconst").isNotNull()))
    resolved = details.resolve_pages(films, details.ok_pages(spark, data_dir).select(
        "url", "fetch_id", "fetched_at")).select("listing_id", "fetch_id")
    cast = details.page_facts(spark, data_dir, ["lead_cast"], ["fetch_id"])
    rows = (matched.join(titles, "tconst", "left").join(crew, "tconst", "left")
            .join(resolved, "listing_id", "left").join(cast, "fetch_id", "left"))
    return rows.select(
        "listing_id",
        F.coalesce(F.translate("genres", ",", " "), F.lit("")).alias("genres"),
        name_tokens(F.split("director_names", ",")).alias("director_names"),
        name_tokens(F.split("writer_names", ",")).alias("writer_names"),
        name_tokens("lead_cast").alias("cast_tokens"))


def tfidf_blocks(rows: DataFrame, train_filter, max_terms: int = 5000, stop_words=None) -> DataFrame:
    """Add one TF-IDF vector per text block, each with its own training vocabulary."""
    stop = text_vectors.default_stop_words() if stop_words is None else list(stop_words)
    for block in TEXT_BLOCKS:
        rows = rows.withColumn(block + "_tokens", text_vectors.tokens(block, stop))
    train = rows.filter(train_filter)
    fitted = text_vectors.fit_vocabularies(train, [b + "_tokens" for b in TEXT_BLOCKS], max_terms)
    for block in TEXT_BLOCKS:
        vocab, idf = fitted[block + "_tokens"]
        rows = text_vectors.tfidf_block(rows, block + "_tokens", vocab, idf, block + "_tfidf")
    return rows.drop(*[b + "_tokens" for b in TEXT_BLOCKS])


def credit_text_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors of genres, director names, writer names and cast tokens."""
    rows = features.split_train_test(credit_text_rows(spark, data_dir), "listing_id")
    out = tfidf_blocks(rows, F.col("split") == "train")
    return out.select("listing_id", "split", *[b + "_tfidf" for b in TEXT_BLOCKS])


def train_revenue_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of worldwide gross on TF-IDF text blocks and standardised
    budget, runtime and year; error metrics per split."""
    text = features.split_train_test(credit_text_rows(spark, data_dir), "listing_id")
    blocks = tfidf_blocks(text, F.col("split") == "train")
    numeric = features.standardize(imputed_rows(spark, data_dir),
                                   ["budget", "runtime_minutes", "release_year"],
                                   F.col("split") == "train")
    gross = typed_listing(spark, data_dir).select("listing_id", "worldwide_gross")
    rows = (blocks.join(numeric.select("listing_id", "budget_z", "runtime_minutes_z", "release_year_z"),
                        "listing_id")
            .join(gross, "listing_id").filter(F.col("worldwide_gross").isNotNull())
            .withColumn("label", F.col("worldwide_gross").cast("double")))
    inputs = [b + "_tfidf" for b in TEXT_BLOCKS] + ["budget_z", "runtime_minutes_z", "release_year_z"]
    rows = io.cut_lineage(VectorAssembler(inputCols=inputs, outputCol="features").transform(rows).select(
        "listing_id", "split", "label", "features"))
    model = models.fit_ridge(rows.filter(F.col("split") == "train"), "features", "label", alpha=1.0)
    pred = model.transform(rows)
    metrics = evaluation.regression_metrics(pred, "split", "label", "prediction")
    result = spark.createDataFrame(metrics.collect(), metrics.schema)
    rows.unpersist()
    return result
