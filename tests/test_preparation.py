"""Saved feature preparation, the modelling dataset, and scores of shortened boosted models."""

from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from marquee.operators import models
from marquee.operators.preparation import Preparation
from marquee.plans import features, selection
from marquee.plans.models import hit_rows

FILMS = "listing_id int, genre string, creative_type string, runtime_minutes int"


def test_dataset_equals_plain_version(spark, sf_dir, scratch_dir):
    raw = features.film_rows(spark, sf_dir).withColumn("split", features.features.hash_split("listing_id")).collect()
    train = [r for r in raw if r.split == "train"]
    items = lambda r: [g.strip() for g in (r.genre or "").split(",") if g.strip()] or ["Unknown"]
    first = lambda r: (r.genre or "").split(",")[0].strip() if (r.genre or "").strip() else "Unknown"
    levels = sorted({g for r in train for g in items(r)})
    codes = [sorted({f(r) for r in train}) for f in (first, lambda r: r.creative_type or "Unknown")]
    known = [r.runtime_minutes for r in train if r.runtime_minutes is not None]
    q1, q3 = np.percentile(known, [25, 75])
    by_genre = defaultdict(list)
    for r in train:
        if r.runtime_minutes is not None:
            by_genre[first(r)].append(r.runtime_minutes)
    code = lambda value, values: values.index(value) if value in values else len(values)
    found = {r.listing_id: r for r in features.model_dataset(spark, sf_dir, scratch_dir).collect()}
    assert set(found) == {r.listing_id for r in raw if r.success_class is not None}
    for r in raw:
        if r.success_class is not None:
            own = found[r.listing_id]
            runtime = r.runtime_minutes if r.runtime_minutes is not None else median(by_genre.get(first(r)) or known)
            assert own.runtime_minutes == pytest.approx(min(max(runtime, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)))
            assert own.genre_flags == [int(level in items(r)) for level in levels]
            assert (own.primary_genre_code, own.creative_type_code) == (code(first(r), codes[0]), code(r.creative_type or "Unknown", codes[1]))
            assert all(own[c] == r[c] for c in ("split", "success_class", "log_budget", "release_year", "genre_count"))
    stored = {part: spark.read.parquet(f"{scratch_dir}/model_dataset/{part}") for part in ("train", "test")}
    assert sum(table.count() for table in stored.values()) == len(found)
    assert {r[0] for r in stored["test"].select("split").distinct().collect()} == {"test"}


def test_reloaded_preparation_encodes_new_films_alike(spark, scratch_dir):
    train = spark.createDataFrame([(1, "Comedy, Action", "Fiction", 100), (2, None, None, 90), (3, "Action", "Fiction", None), (4, "Comedy", "X", 120)], FILMS)
    fitted = Preparation.fit(train)
    fitted.save(spark, f"{scratch_dir}/saved")
    loaded = Preparation.load(spark, f"{scratch_dir}/saved")
    assert loaded == fitted and loaded.genres == ["Action", "Comedy", "Unknown"]
    new = spark.createDataFrame([(5, "Comedy, Western", "Y", None), (6, "Western", None, 1000), (7, " , ", "Fiction", 5)], FILMS)
    rows = {r.listing_id: r for r in loaded.apply(new).collect()}
    assert [rows[i].genre_flags for i in (5, 6, 7)] == [[0, 1, 0], [0, 0, 0], [0, 0, 1]]
    assert [rows[i].runtime_minutes for i in (5, 6, 7)] == [110.0, 132.5, 72.5]
    assert [rows[i].creative_type_code for i in (5, 6, 7)] == [3, 1, 0]
    empty = Preparation.fit(train.limit(0))
    assert [r.genre_flags for r in empty.apply(new).collect()] == [[], [], []]


def test_first_trees_equal_a_shorter_fit(spark, sf_dir):
    feats = list(models.HIT_FEATURES)
    rows = models.zero_filled(hit_rows(spark, sf_dir).where("success_class is not null"), feats)
    rows = VectorAssembler(inputCols=feats, outputCol="features").transform(rows).selectExpr(
        "listing_id", "cast(success_class as double) label", "features").cache()
    fit = lambda count: GBTClassifier(maxIter=count, maxDepth=3, stepSize=0.1, seed=1).fit(rows)
    chances = lambda model: [r.probability[1] for r in model.transform(rows).orderBy("listing_id").collect()]
    longest = fit(6)
    for count in (2, 6):
        assert chances(models.first_trees(longest, count)) == pytest.approx(chances(fit(count)))


def test_validation_grid(spark, sf_dir):
    grid = selection.validation_score_grid(spark, sf_dir, tree_counts=(2, 4), depths=(1, 2), folds=3).collect()
    assert sorted((r.tree_count, r.max_depth) for r in grid) == [(2, 1), (2, 2), (4, 1), (4, 2)]
    assert sorted(r["rank"] for r in grid) == [1, 2, 3, 4]
    assert all(0 <= r.mean_f1 <= 1 and r.std_f1 >= 0 for r in grid) and len({r.row_count for r in grid}) == 1
    ordered = sorted(grid, key=lambda r: r["rank"])
    assert [r.mean_f1 for r in ordered] == sorted((r.mean_f1 for r in grid), reverse=True)
