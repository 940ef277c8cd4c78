"""Review history in any batching, and joins whose keys are mostly null."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import linkage
from marquee.plans import reviews
from marquee.plans.selection import walk_forward_backtest
from tests.compare import assert_same_rows


def test_history_equals_sql(spark, sf_dir, duck):
    assert_same_rows(reviews.review_version_history(spark, sf_dir), duck, reviews.REVIEW_VERSION_HISTORY_SQL)


def test_batches_in_any_order_give_one_history(spark, scratch_dir):
    """Reviews made up for the test: changed, changed back, unchanged, with nulls and copies."""
    t = lambda day: dt.datetime(2025, 1, day)
    rows = [("a", 1, "", "x", "one", 1, t(1)), ("a", 1, "", "x", "two", 1, t(2)), ("a", 1, "", "x", "one", 1, t(3)), ("a", 1, "", "x", "one", 1, t(4)),
            ("a", 1, "", "x", "one", None, t(5)), ("a", 1, "", "x", "one", None, t(6)), ("b", 1, "", "x", "one", 1, t(2))]
    schema = reviews.tables.schema_of("reviews")
    order = [3, 0, 5, 6, 1, 4, 2, 0]
    for at in range(0, len(order), 2):
        batch = spark.createDataFrame([rows[i] for i in order[at:at + 2]] + [rows[order[at]]], schema)
        found = reviews.merge_review_history(spark, batch, f"{scratch_dir}/history")
    versions = sorted((r.tconst, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.fetch_count, r.body, r.rating) for r in found.collect())
    assert versions == [("a", 1, 1, 2, 1, "one", 1), ("a", 2, 2, 3, 1, "two", 1), ("a", 3, 3, 5, 2, "one", 1), ("a", 4, 5, None, 2, "one", None),
                        ("b", 1, 2, None, 1, "one", 1)]
    as_of = lambda day: sorted((r.tconst, r.body) for r in reviews.reviews_as_of(found, t(day)).collect())
    assert as_of(1) == [("a", "one")] and as_of(2) == [("a", "two"), ("b", "one")]


def test_null_keys_do_not_meet_in_one_task(spark):
    films = spark.range(20_000).select(F.col("id").alias("listing_id"), F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).alias("tconst"))
    lookup = spark.range(0, 20_000, 20).select(F.col("id").cast("string").alias("tconst"), F.lit(1).alias("found"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = linkage.attach(films, lookup, "tconst")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert joined.columns == ["listing_id", "tconst", "found"]
        assert (joined.count(), joined.where("found = 1").count(), joined.where("tconst is null").count()) == (20_000, 1_000, 18_000)
        assert max(sizes) < 0.2 * sum(sizes)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_backtest_covers_each_predicted_film_once_per_dimension(spark, sf_dir, scratch_dir):
    found = walk_forward_backtest(spark, sf_dir, scratch_dir, years=(1800, 2019, 2020)).collect()
    predictions = spark.read.parquet(f"{scratch_dir}/backtest_predictions")
    assert {r[0] for r in predictions.select("test_year").distinct().collect()} == {2019, 2020}
    for dimension in ("all", "year", "genre"):
        assert sum(r.row_count for r in found if r.dimension == dimension) == predictions.count() == predictions.select("listing_id").distinct().count()
    assert {r.value for r in found if r.dimension == "year"} == {"2019", "2020"}
    total = next(r for r in found if r.dimension == "all")
    right = predictions.where("success_class = predicted_class").count() / predictions.count()
    assert abs(total.accuracy - right) < 1e-9 and 0 <= total.hit_share <= 1
