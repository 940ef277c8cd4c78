"""Forecasts compared with a search through all earlier films."""

import datetime as dt
import math
import random
import statistics

import pytest

from marquee.operators.features import flag_features, primary_genre
from marquee.plans.details import listing_details
from marquee.plans.forecasts import forecast_from_comparables, forecast_gross

COLUMNS = ("listing_id", "title_key", "release_date", "budget", "worldwide_gross", "primary_genre", "is_franchise")
SCHEMA = "listing_id bigint, title_key string, release_date date, budget bigint, worldwide_gross bigint, primary_genre string, is_franchise int"


def _expected(rows):
    films = {}
    for row in sorted(rows):
        if row[2] and row[3] and row[3] > 0 and row[4] is not None:
            films.setdefault((row[1], row[2]), row)
    out = {}
    for listing, _, date, budget, _, genre, franchise in rows:
        near = []
        if date and budget and budget > 0:
            near = sorted((f for f in films.values() if f[2] < date and (f[5], f[6]) == (genre, franchise)),
                          key=lambda f: (abs(f[3] - budget), -f[2].toordinal(), f[0]))[:10]
        roi = statistics.median(100 * (f[4] - f[3]) / f[3] for f in near) if near else None
        out[listing] = ([f[0] for f in near], sum(f[4] >= 2 * f[3] for f in near) / len(near) if near else None, roi,
                        budget * (1 + roi / 100) if near else None)
    return out


def _check(found, rows):
    expected = _expected(rows)
    found = found.collect()
    assert len(found) == len(rows)
    for r in found:
        ids, *numbers = expected[r.listing_id]
        assert r.comparables == ids and r.comparable_count == len(ids)
        for got, want in zip((r.hit_rate, r.median_roi, r.forecast_gross), numbers):
            assert got is want is None or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture()
def many_small_tasks(spark):
    """Keeps small partitions and batches apart, so that groups cross their borders."""
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("genres", [["Drama"], ["Unknown", "Drama", "Action"]])
def test_forecasts_equal_a_full_search(spark, many_small_tasks, genres):
    rng = random.Random(5)
    rows = [(i, rng.choice("abcdefgh"), rng.choice([None] + [dt.date(1960, 1, 1) + dt.timedelta(rng.randrange(300)) for _ in range(9)]),
             rng.choice([None, 0, 5, 5, 5, rng.randrange(1, 40)]), rng.choice([None, 0, rng.randrange(90)]), rng.choice(genres), rng.randrange(2))
            for i in range(400)]
    _check(forecast_gross(spark.createDataFrame(rows, SCHEMA)), rows)


def test_tables_without_earlier_films(spark):
    row = (1, "a", dt.date(2020, 1, 1), 5, 9, "Drama", 0)
    _check(forecast_gross(spark.createDataFrame([row], SCHEMA)), [row])
    _check(forecast_gross(spark.createDataFrame([], SCHEMA)), [])


def test_forecasts_of_the_listing(spark, small_dir, scratch_dir):
    listing = flag_features(listing_details(spark, small_dir)).withColumn("primary_genre", primary_genre("genre")).select(*COLUMNS)
    _check(forecast_from_comparables(spark, small_dir, scratch_dir), [tuple(r) for r in listing.collect()])
    assert spark.read.parquet(f"{scratch_dir}/gross_forecasts").count() == listing.count()
