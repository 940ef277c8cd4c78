"""Feature jobs checked against DuckDB SQL over the same feature rows."""

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee.operators import features as fo
from marquee.plans import features as fp
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark, sf_dir):
    return fp.film_rows(spark, sf_dir).withColumn("split", fo.hash_split("listing_id")).cache()


@pytest.fixture(scope="module")
def fduck(rows):
    con = duckdb.connect()
    con.register("rows_df", rows.toPandas())
    con.execute("CREATE TABLE f AS SELECT * FROM rows_df")
    return con


def test_one_row_per_listing(rows, spark, sf_dir):
    n = spark.read.parquet(f"{sf_dir}/film_listings.parquet").count()
    assert rows.count() == n == rows.select("listing_id").distinct().count()


def test_roi_by_segment(spark, sf_dir, rows, fduck):
    sql = """
      WITH r AS (SELECT * FROM f WHERE success_class IS NOT NULL),
      s AS (
        SELECT 'franchise' AS dimension, CASE WHEN is_franchise = 1 THEN 'yes' ELSE 'no' END AS value,
               success_class, roi FROM r
        UNION ALL
        SELECT 'budget_band', CASE WHEN budget < 10000000 THEN '<10M' WHEN budget < 50000000 THEN '10-50M'
               WHEN budget < 100000000 THEN '50-100M' ELSE '>=100M' END, success_class, roi FROM r)
      SELECT dimension, value, count(*) AS film_count, avg(success_class) AS hit_rate,
             median(roi) AS median_roi FROM s GROUP BY 1, 2"""
    assert_same_rows(fp.roi_by_segment(spark, sf_dir), fduck, sql)


def test_fitted_on_training_rows_only(rows, fduck):
    med = fduck.execute("SELECT median(runtime_minutes) FROM f WHERE split = 'train'").fetchone()[0]
    filled = fo.impute_median(rows, ["runtime_minutes"], train_filter=F.col("split") == "train")
    vals = {r.listing_id: r.runtime_minutes for r in filled.collect()}
    raw = {r.listing_id: r.runtime_minutes for r in rows.collect()}
    for k, v in raw.items():
        assert vals[k] == (med if v in (None, 0) else v)
    # Changing test rows leaves the fitted value unchanged.
    changed = rows.withColumn("runtime_minutes", F.when(F.col("split") == "test", F.lit(9999))
                              .otherwise(F.col("runtime_minutes")))
    refit = fo.impute_median(changed, ["runtime_minutes"], train_filter=F.col("split") == "train")
    assert refit.filter("split = 'test'").select(F.max("runtime_minutes")).first()[0] == 9999
    lo, hi = fo.iqr_fences(rows.filter("split = 'train' AND runtime_minutes IS NOT NULL"), "runtime_minutes")
    lo2, hi2 = fo.iqr_fences(changed.filter("split = 'train' AND runtime_minutes IS NOT NULL"),
                             "runtime_minutes")
    r = rows.sparkSession.range(1).select(lo.alias("a"), hi.alias("b"), lo2.alias("c"), hi2.alias("d")).first()
    assert (r.a, r.b) == (r.c, r.d)


def test_standardize_and_cap(spark):
    df = spark.createDataFrame([(1, "train", 1.0), (2, "train", 3.0), (3, "test", 10.0), (4, "train", 5.0),
                                (5, "train", None)], "id int, split string, x double")
    z = {r.id: r.x_z for r in fo.standardize(df, ["x"], F.col("split") == "train").collect()}
    sd = (8 / 3) ** 0.5
    assert z[1] == pytest.approx(-2 / sd) and z[3] == pytest.approx(7 / sd) and z[5] is None
    const = spark.createDataFrame([(1, "train", 2.0), (2, "test", 4.0)], "id int, split string, x double")
    z2 = {r.id: r.x_z for r in fo.standardize(const, ["x"], F.col("split") == "train").collect()}
    assert z2 == {1: 0.0, 2: 2.0}
    capped = {r.id: r.c for r in fo.cap_outliers(df, "x", "c", F.col("split") == "train").collect()}
    # Training quartiles of 1, 3, 5 are 2 and 4; fences -1 and 7.
    assert capped == {1: 1.0, 2: 3.0, 3: 7.0, 4: 5.0, 5: None}


def test_label_codes_alphabetical_with_unseen(spark):
    df = spark.createDataFrame([(1, "train", "b"), (2, "train", "a"), (3, "test", "z"), (4, "train", "b")],
                               "id int, split string, g string")
    codes = fo.fit_label_codes(df.filter("split = 'train'"), "g")
    got = {r.id: r.code for r in fo.apply_label_codes(df, "g", codes, "code").collect()}
    assert got == {1: 1, 2: 0, 3: 2, 4: 1}


def test_label_success_edges(spark):
    df = spark.createDataFrame([(1, 50, 100), (2, 50, 99), (3, 0, 10), (4, None, 5), (5, 10, 0)],
                               "id int, budget bigint, worldwide_gross bigint")
    got = {r.id: (r.success_class, r.roi) for r in fo.label_success(df).collect()}
    assert got == {1: (1, 100.0), 2: (0, 98.0), 3: (None, None), 4: (None, None), 5: (0, -100.0)}
