"""Model fitting, persistence and batch scoring with MLlib.

Only fitted parameters and small per-model tables reach the Spark driver;
every fit and every prediction is a distributed Spark job.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassificationModel, GBTClassifier,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.versions import Manifests

# Pre-release inputs of the Hit/Flop classifiers, in model order.
HIT_FEATURES = ("is_franchise", "release_year", "writer_avg_gross", "log_interest", "log_budget",
                "genre_action")
SEED = 42


def zero_filled(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inputs as doubles with absent or null features set to 0."""
    present = set(df.columns)
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in present else F.lit(0.0)
        for c in cols})


def classifier(kind: str, label: str = "label"):
    """The estimator of one model kind: ``tree``, ``forest`` or ``boosted``."""
    if kind == "tree":
        return DecisionTreeClassifier(labelCol=label, maxDepth=5, minInstancesPerNode=5, seed=SEED)
    if kind == "forest":
        return RandomForestClassifier(labelCol=label, numTrees=100, maxDepth=6, minInstancesPerNode=3,
                                      seed=SEED)
    if kind == "boosted":
        return GBTClassifier(labelCol=label, maxIter=40, maxDepth=3, stepSize=0.1, seed=SEED)
    raise ValueError(f"unknown model kind {kind!r}")


def fit_classifier(train: DataFrame, kind: str, features: Sequence[str] = HIT_FEATURES,
                   label: str = "success_class") -> PipelineModel:
    """Assemble ``features`` and fit one classifier on ``train``."""
    rows = zero_filled(train, features).withColumn("label", F.col(label).cast("double"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"),
                            classifier(kind)])
    return pipe.fit(rows)


def first_trees(model: GBTClassificationModel, count: int) -> GBTClassificationModel:
    """The boosted model as it was after ``count`` trees."""
    gateway = SparkContext._gateway
    trees = model._java_obj.trees()
    kind = gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    kept, weights = gateway.new_array(kind, count), gateway.new_array(gateway.jvm.double, count)
    for i in range(count):
        kept[i], weights[i] = trees[i], model.treeWeights[i]
    return GBTClassificationModel(gateway.jvm.org.apache.spark.ml.classification.GBTClassificationModel(model.uid, kept, weights))


def hit_probability(model: PipelineModel, rows: DataFrame, features: Sequence[str] = HIT_FEATURES
                    ) -> DataFrame:
    """Rows with ``hit_probability`` (class-1 probability) and ``predicted_class`` (p >= 0.5)."""
    scored = model.transform(zero_filled(rows, features))
    p = vector_to_array("probability")[1]
    keep = [c for c in rows.columns]
    return (scored.select(*keep, p.alias("hit_probability"))
            .withColumn("predicted_class", (F.col("hit_probability") >= 0.5).cast("int")))


def importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """Feature importances of the fitted tree model, normalised to sum to 1."""
    raw = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(raw)
    vals = [v / total for v in raw] if total > 0 else [1.0 / len(raw)] * len(raw)
    return list(zip(features, vals))


def save_model(spark: SparkSession, model: PipelineModel, path: str, features: Sequence[str],
               metrics: DataFrame | None = None, importance: DataFrame | None = None) -> None:
    """Save a model with its ordered feature list, metrics and importances.

    Each save has a folder of its own; a manifest names it once it is complete,
    so a stopped save leaves the former model in use.
    """
    name = f"fit-{uuid.uuid4().hex}"
    model.write().save(f"{path}/{name}/model")
    for table, rows in (("metrics", metrics), ("importances", importance)):
        if rows is not None:
            rows.write.parquet(f"{path}/{name}/{table}")
    Manifests(spark, path).publish({"folder": name, "features": list(features)})


def is_saved(spark: SparkSession, path: str) -> bool:
    return bool(Manifests(spark, path).numbers())


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    """The model saved last and its ordered feature list."""
    saved = Manifests(spark, path).read()
    return PipelineModel.load(f"{path}/{saved['folder']}/model"), saved["features"]


def fit_ridge(train: DataFrame, features_col: str, label: str, alpha: float = 1.0) -> object:
    """Least squares plus ``alpha`` times the squared coefficient norm, intercept free.

    MLlib minimises (1/2n)·SSE + (λ/2)·‖w‖² on a label it scales by its
    population deviation σ, so λ = α·σ/n gives the unscaled ridge objective.
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
    n, sd = stats["n"], stats["sd"] or 1.0
    reg = alpha * sd / n if n else 0.0
    lr = LinearRegression(featuresCol=features_col, labelCol=label, regParam=reg, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True, maxIter=500, tol=1e-9)
    return lr.fit(train)
