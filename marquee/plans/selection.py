"""Model selection over the Hit/Flop training rows: learning curve, forward
feature selection and randomized plus grid search, all with key-hash folds.

Fits of one step are independent, so they run as concurrent Spark jobs
through ``CrossValidator(parallelism=...)``; the Spark driver only loops over the
handful of steps.  Only metrics reach the Spark driver.
"""

from __future__ import annotations

import random
import statistics
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import evaluation, features, models
from marquee.plans.models import hit_rows
from marquee.session import output_dir
from marquee.sources import io

FOLDS = 3
PARALLELISM = 4
# Pre-release candidates for forward selection (label-derived columns excluded).
CANDIDATES = ("is_franchise", "release_year", "release_month", "is_summer", "is_holiday", "is_english",
              "genre_count", "company_count", "country_count", "language_count", "runtime_minutes",
              "log_budget", "log_interest", "log_director_avg_gross", "log_writer_avg_gross",
              "genre_action")


def training_rows(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    """Labelled training rows with zero-filled inputs, a label and a key-hash fold."""
    rows = hit_rows(spark, data_dir).filter(F.col("success_class").isNotNull() & (F.col("split") == "train"))
    rows = models.zero_filled(rows, cols).withColumn("label", F.col("success_class").cast("double"))
    return rows.select("listing_id", "label", *cols).withColumn(
        "fold", (F.abs(F.xxhash64("listing_id", F.lit("fold"))) % FOLDS).cast("int"))


def _f1() -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(metricName="f1")


def _cv(estimator, grid, parallelism: int = PARALLELISM, sub_models: bool = False) -> CrossValidator:
    return CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=_f1(), foldCol="fold",
                          parallelism=parallelism, collectSubModels=sub_models, seed=models.SEED)


def learning_curve(spark: SparkSession, data_dir: str, kind: str = "forest") -> DataFrame:
    """Training and cross-validated F1 (mean and spread over folds) at ten training sizes.

    Each size is a key-hash subsample of the training rows (a larger size holds
    every smaller one); within it, each fold is scored by a model fitted on the
    other folds.
    """
    feats = list(models.HIT_FEATURES)
    rows = io.cut_lineage(training_rows(spark, data_dir, feats).withColumn(
        "_size", F.abs(F.xxhash64("listing_id", F.lit("size"))) % 100))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"), models.classifier(kind)])

    def one_size(step: int) -> tuple:
        sample = rows.filter(F.col("_size") < step * 10)
        cv = _cv(pipe, ParamGridBuilder().build(), sub_models=True).fit(sample)
        train_f1, n_train = [], []
        for k in range(FOLDS):
            part = sample.filter(F.col("fold") != k)
            n_train.append(part.count())
            train_f1.append(_f1().evaluate(cv.subModels[k][0].transform(part)))
        return (step / 10, float(statistics.mean(n_train)), float(statistics.mean(train_f1)),
                float(statistics.pstdev(train_f1)), float(cv.avgMetrics[0]), float(cv.stdMetrics[0]))

    # Sizes are independent; their fits run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        out = list(pool.map(one_size, range(1, 11)))
    rows.unpersist()
    return spark.createDataFrame(out, "train_fraction double, train_rows double, train_f1 double, "
                                      "train_f1_std double, cv_f1 double, cv_f1_std double")


def _validation_f1(train: DataFrame, valid: DataFrame, feats: list[str], kind: str) -> float:
    model = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                             models.classifier(kind)]).fit(train)
    return _f1().evaluate(model.transform(valid))


def forward_feature_selection(spark: SparkSession, data_dir: str, kind: str = "tree") -> DataFrame:
    """Add the candidate that most improves validation F1, one at a time, until no
    candidate improves it.  One row per step with the chosen set so far.

    Validation rows are one key-hash fold of the training rows; the candidates
    of a step are fitted as concurrent Spark jobs.
    """
    cands = list(CANDIDATES)
    rows = io.cut_lineage(training_rows(spark, data_dir, cands))
    train, valid = rows.filter(F.col("fold") != 0), rows.filter(F.col("fold") == 0)
    chosen: list[str] = []
    best_f1 = -1.0
    path = []
    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        while len(chosen) < len(cands):
            remaining = [c for c in cands if c not in chosen]
            f1s = list(pool.map(lambda c: _validation_f1(train, valid, chosen + [c], kind), remaining))
            feat, f1 = max(zip(remaining, f1s), key=lambda t: (t[1], -cands.index(t[0])))
            if f1 <= best_f1:
                break
            chosen.append(feat)
            best_f1 = f1
            path.append((len(chosen), feat, float(f1), list(chosen)))
    rows.unpersist()
    return spark.createDataFrame(path, "step int, added_feature string, validation_f1 double, "
                                       "selected_features array<string>")


def tune_hit_classifier(spark: SparkSession, data_dir: str, n_random: int = 3) -> DataFrame:
    """Grid search over forest settings and randomized search over boosted-tree settings,
    each scored by cross-validated F1; one row per setting, ranked within its search."""
    from pyspark.ml.classification import RandomForestClassifier
    feats = list(models.HIT_FEATURES)
    rows = io.cut_lineage(training_rows(spark, data_dir, feats))
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    forest = RandomForestClassifier(seed=models.SEED)
    grid = (ParamGridBuilder().addGrid(forest.numTrees, [20, 60])
            .addGrid(forest.maxDepth, [3, 6]).build())
    out = []
    cv = _cv(Pipeline(stages=[assembler, forest]), grid).fit(rows)
    for pm, mean, std in zip(grid, cv.avgMetrics, cv.stdMetrics):
        out.append(("grid", "forest", pm[forest.numTrees], pm[forest.maxDepth], None, float(mean), float(std)))
    boosted = GBTClassifier(seed=models.SEED)
    rng = random.Random(models.SEED)
    settings = [(rng.choice([5, 10, 20]), rng.choice([2, 3, 4]), rng.choice([0.05, 0.1, 0.2]))
                for _ in range(n_random)]
    rgrid = [{boosted.maxIter: it, boosted.maxDepth: d, boosted.stepSize: s} for it, d, s in settings]
    rcv = _cv(Pipeline(stages=[assembler, boosted]), rgrid).fit(rows)
    for pm, mean, std in zip(rgrid, rcv.avgMetrics, rcv.stdMetrics):
        out.append(("random", "boosted", pm[boosted.maxIter], pm[boosted.maxDepth], pm[boosted.stepSize],
                    float(mean), float(std)))
    rows.unpersist()
    table = spark.createDataFrame(out, "search string, model string, trees_or_iterations int, "
                                       "max_depth int, step_size double, cv_f1 double, cv_f1_std double")
    from pyspark.sql import Window
    w = Window.partitionBy("search").orderBy(F.col("cv_f1").desc(), "trees_or_iterations", "max_depth")
    return table.withColumn("rank", F.row_number().over(w).cast("int"))


def validation_score_grid(spark: SparkSession, data_dir: str, tree_counts: Sequence[int] = (10, 20, 40),
                          depths: Sequence[int] = (2, 4, 6), folds: int = 5) -> DataFrame:
    """Cross-validated F1 of the boosted classifier for every pair of tree count and depth.

    Trees are added one after the other, so the first trees of the longest fit
    are the shorter model: each depth and fold is fitted once.  Folds follow
    from the listing id alone.  Test rows take no part.
    """
    feats = list(models.HIT_FEATURES)
    rows = training_rows(spark, data_dir, feats).withColumn("fold", F.pmod(F.xxhash64("listing_id", F.lit("grid")), F.lit(folds)).cast("int"))
    rows = io.cut_lineage(VectorAssembler(inputCols=feats, outputCol="features").transform(rows).select("fold", "label", "features"))
    sizes = {row["fold"]: row["n"] for row in rows.groupBy("fold").agg(F.count("*").alias("n")).collect()}

    def scores(task: tuple[int, int]) -> list[tuple[int, int, float]]:
        depth, fold = task
        longest = GBTClassifier(maxIter=max(tree_counts), maxDepth=depth, stepSize=0.1, seed=models.SEED).fit(rows.filter(F.col("fold") != fold))
        held = rows.filter(F.col("fold") == fold)
        return [(count, depth, _f1().evaluate(models.first_trees(longest, count).transform(held))) for count in tree_counts]

    # A fold needs rows of its own, and others to learn from.
    tasks = [(depth, fold) for depth in depths for fold in sizes if len(sizes) > 1]
    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        found = [score for part in pool.map(scores, tasks) for score in part]
    grid = []
    for count, depth in product(tree_counts, depths):
        f1 = [score for c, d, score in found if (c, d) == (count, depth)] or [0.0]
        grid.append((count, depth, sum(sizes.values()), statistics.mean(f1), statistics.pstdev(f1)))
    grid.sort(key=lambda row: (-row[3], row[0], row[1]))
    return spark.createDataFrame([(*row, rank) for rank, row in enumerate(grid, 1)],
                                 "tree_count int, max_depth int, row_count bigint, mean_f1 double, std_f1 double, rank int")


def walk_forward_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          years: Sequence[int] = range(2016, 2026)) -> DataFrame:
    """Quality of hit predictions for each year's films by models of earlier years only.

    Reported over all years, by year and by primary genre.  Writes every
    prediction to ``backtest_predictions``.  A year without earlier films is not
    predicted.
    """
    feats = list(models.HIT_FEATURES)
    rows = hit_rows(spark, data_dir).where("success_class is not null and release_year is not null")
    rows = io.cut_lineage(rows.select("listing_id", "success_class", features.primary_genre("genre").alias("primary_genre"), *feats))
    known = {row["release_year"] for row in rows.select("release_year").distinct().collect()}

    def predict(year: int) -> DataFrame:
        model = models.fit_classifier(rows.filter(F.col("release_year") < year), "boosted")
        return models.hit_probability(model, rows.filter(F.col("release_year") == year))

    tested = [year for year in years if year in known and min(known) < year]
    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        parts = list(pool.map(predict, tested))
    none = rows.limit(0).withColumns({"hit_probability": F.lit(0.0), "predicted_class": F.lit(0)})
    found = io.cut_lineage(reduce(DataFrame.unionByName, parts, none).select(
        "listing_id", F.col("release_year").cast("int").alias("test_year"), "primary_genre", "success_class", "predicted_class", "hit_probability"))
    out = output_dir(spark, out_dir)
    if out:
        io.write_table(found, f"{out}/backtest_predictions")
    groups = F.array(F.lit("all:all"), F.concat(F.lit("year:"), F.col("test_year").cast("string")), F.concat(F.lit("genre:"), F.col("primary_genre")))
    grouped = found.select(F.explode(groups).alias("split"), F.col("success_class").alias("actual"), F.col("predicted_class").alias("predicted"))
    shares = grouped.groupBy("split").agg(F.avg("actual").alias("hit_share"))
    dimension = F.substring_index("split", ":", 1)
    return evaluation.classification_metrics(grouped).join(shares, "split").select(
        dimension.alias("dimension"), F.substring("split", F.length(dimension) + 2, F.length("split")).alias("value"),
        "row_count", "hit_share", "accuracy", "precision", "recall", "f1")
