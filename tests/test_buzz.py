"""The buzz table after any order of arrival, restarts and stops; versioned tables on their own."""

import datetime as dt
import os
import random

import pytest

from marquee.plans import streams
from marquee.sources.versions import Manifests, VersionedTable, _recent
from marquee.streaming.buzz import run_release_buzz
from tests.compare import assert_same_rows


def test_query_equals_sql(spark, duck, sf_dir, scratch_dir):
    assert_same_rows(streams.release_buzz_stream(spark, sf_dir, scratch_dir), duck, streams.RELEASE_BUZZ_SQL)
    assert_same_rows(streams.release_buzz_stream(spark, sf_dir, scratch_dir), duck, streams.RELEASE_BUZZ_SQL)


FILMS = [(1, "a", dt.date(2020, 2, 1)), (2, "a", dt.date(2020, 2, 1)), (3, "a", dt.date(2020, 2, 20)),
         (4, "b", dt.date(2021, 1, 1)), (5, None, dt.date(2020, 2, 1)), (6, "c", None)]


def _points(seed):
    """Made-up views and interest with repeated rows, days outside every run-up, and nulls."""
    rng, views, interest = random.Random(seed), {}, []
    for _ in range(300):
        film, day = rng.choice("abc"), dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(60))
        views[film, day] = (film, "article", day, rng.randrange(100))
        interest.append((film, rng.choice(["x", "X"]), day, rng.choice([None, rng.randrange(100)]), False))
    return list(views.values()) * 2, interest + interest[:80]


def _expected(views, interest):
    out = {}
    for listing, film, release in FILMS:
        for ahead in range(31) if film and release else ():
            day = release - dt.timedelta(ahead)
            seen = {v for f, _, d, v in views if (f, d) == (film, day)}
            found = [r[3] for r in set(interest) if (r[0], r[2]) == (film, day) and r[3] is not None]
            if seen or found:
                out[listing, day] = (ahead, max(seen) if seen else None, sum(found) / len(found) if found else None)
    return out


@pytest.mark.parametrize("first", ["pageviews", "search_interest"])
def test_one_stream_runs_ahead_and_a_write_is_stopped(spark, scratch_dir, monkeypatch, first):
    views, interest = _points(3)
    schemas = {"pageviews": "tconst string, article string, day date, views bigint",
               "search_interest": "tconst string, keyword string, day date, interest int, is_partial boolean"}
    rows = {"pageviews": views, "search_interest": interest}
    sources = {name: os.path.join(scratch_dir, name) for name in schemas}
    films = spark.createDataFrame(FILMS, "listing_id bigint, tconst string, release_date date")
    for name, found in rows.items():
        random.Random(1).shuffle(found)

    def arrive(name, part):
        spark.createDataFrame(rows[name][part::3], schemas[name]).coalesce(1).write.mode("append").parquet(sources[name])

    run = lambda names: run_release_buzz(spark, {n: sources[n] for n in names}, films, f"{scratch_dir}/state", max_files=1)
    arrive(first, 0)
    arrive(first, 1)
    run([first])
    other = next(name for name in schemas if name != first)
    for part in range(3):
        arrive(other, part)
    arrive(first, 2)

    publish, calls = Manifests.publish, []

    def stop_once(manifests, content, number):
        calls.append(number)
        if len(calls) == 2:
            raise OSError("stopped on purpose")
        publish(manifests, content, number)

    with monkeypatch.context() as patch:
        patch.setattr(Manifests, "publish", stop_once)
        with pytest.raises(Exception, match="stopped on purpose"):
            run([other])
    found = run(sources).collect()
    assert {(r.listing_id, r.day): (r.days_to_release, r.views, r.interest) for r in found} == _expected(views, interest)
    assert len(found) == len(_expected(views, interest))


def test_versions_keep_newest_rows_and_few_parts(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/table", "k int, t int, v string", ["k"], ["t"])
    assert table.read().count() == 0
    rng, best = random.Random(2), {}
    for step in range(12):
        rows = [(rng.randrange(30), rng.randrange(50), f"{step}") for _ in range(rng.choice([1, 10]))]
        rows = list({(k, t): (k, t, v) for k, t, v in rows}.values())
        for k, t, v in rows:
            if k not in best or t > best[k][0]:
                best[k] = (t, v)
        assert table.append(spark.createDataFrame(rows, table.schema), "test", step)
        assert not table.append(spark.createDataFrame(rows, table.schema), "test", step)
        if step == 5:
            earlier, version = dict(best), table.manifest()["version"]
    assert {r.k: (r.t, r.v) for r in table.read().collect()} == best
    assert {r.k: (r.t, r.v) for r in table.read(version).collect()} == earlier
    assert len(table.manifest()["parts"]) <= 5 and table.versions() == list(range(1, 13))


def test_parts_of_like_size_are_merged():
    sizes = lambda *rows: _recent([{"rows": n} for n in rows])
    assert [sizes(), sizes(5), sizes(100, 5), sizes(10, 5), sizes(100, 10, 5), sizes(30, 10, 5)] == [0, 1, 1, 2, 2, 3]
