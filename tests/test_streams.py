"""Streaming jobs: equal to a row-by-row simulation, whatever the batching, and
after a restart."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marquee.plans import reviews, streams
from marquee.streaming import edits as edit_streams
from marquee.streaming import reviews as review_streams


def _simulate(rows):
    """Row-by-row reading of the delivery rules."""
    seen, best, kept = set(), None, {}
    for r in sorted(rows, key=lambda r: (r["logged_at"], r["rev_id"])):
        late = best is not None and r["ts"] < best - dt.timedelta(hours=24)
        if r["rev_id"] not in seen and not late:
            key = (r["article"], r["ts"].date())
            kept[key] = kept.get(key, 0) + 1
        seen.add(r["rev_id"])
        best = r["ts"] if best is None else max(best, r["ts"])
    return kept


def _first_deliveries(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["logged_at"], r["rev_id"])):
        out.setdefault(r["rev_id"], r)
    return out


@pytest.fixture(scope="module")
def edits_table(sf_dir):
    t = pq.read_table(os.path.join(sf_dir, "page_edits.parquet"))
    return t.take(pc.sort_indices(t, sort_keys=[("logged_at", "ascending"), ("rev_id", "ascending")]))


def _write_chunks(table, folder, parts, start=0, stop=None):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    size = (n + parts - 1) // parts
    for i in range(parts)[start:stop]:
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_daily_counts_batch_equals_simulation(spark, sf_dir, edits_table):
    want = _simulate(edits_table.to_pylist())
    got = {(r.article, r.day): r.edit_count for r in streams.edits_stream_daily_counts(spark, sf_dir).collect()}
    assert got == want


def test_daily_counts_stream_any_batching_and_restart(spark, edits_table, scratch_dir):
    want = _simulate(edits_table.to_pylist())
    src = os.path.join(scratch_dir, "feed")
    root = os.path.join(scratch_dir, "counts")
    schema = edit_streams.edits_schema()
    _write_chunks(edits_table, src, 6, 0, 3)
    edit_streams.run_daily_counts(spark, src, root, schema, max_files=1)
    _write_chunks(edits_table, src, 6, 3, None)
    out = edit_streams.run_daily_counts(spark, src, root, schema, max_files=2)
    got = {(r.article, r.day): r.edit_count for r in out.collect()}
    assert got == want
    # Rerunning with no new input changes nothing.
    again = edit_streams.run_daily_counts(spark, src, root, schema, max_files=2)
    assert {(r.article, r.day): r.edit_count for r in again.collect()} == want


def test_dedup_stream_restart(spark, edits_table, scratch_dir):
    want = _first_deliveries(edits_table.to_pylist())
    src = os.path.join(scratch_dir, "feed")
    root = os.path.join(scratch_dir, "dedup")
    schema = edit_streams.edits_schema()
    _write_chunks(edits_table, src, 5, 0, 2)
    edit_streams.run_dedup(spark, src, root, schema, max_files=1)
    _write_chunks(edits_table, src, 5, 2, None)
    out = edit_streams.run_dedup(spark, src, root, schema, max_files=1).collect()
    assert len(out) == len(want)
    for r in out:
        assert r.asDict() == want[r.rev_id]


def test_dedup_registered_query_without_folder(spark, sf_dir, edits_table):
    want = _first_deliveries(edits_table.to_pylist())
    got = streams.edits_stream_dedup(spark, sf_dir).collect()
    assert len(got) == len(want)
    assert all(r.asDict() == want[r.rev_id] for r in got)


def test_review_stream_equals_latest_versions(spark, sf_dir, scratch_dir):
    t = pq.read_table(os.path.join(sf_dir, "reviews.parquet"))
    # Arrival order differs from fetch order: newest fetches first.
    t = t.take(pc.sort_indices(t, sort_keys=[("fetched_at", "descending")]))
    src = os.path.join(scratch_dir, "fetches")
    root = os.path.join(scratch_dir, "reviews")
    schema = reviews.latest_review_versions(spark, sf_dir).schema
    _write_chunks(t, src, 4, 0, 2)
    review_streams.run_review_upserts(spark, src, root, schema, max_files=1)
    _write_chunks(t, src, 4, 2, None)
    out = review_streams.run_review_upserts(spark, src, root, schema, max_files=1)
    want = sorted(map(tuple, reviews.latest_review_versions(spark, sf_dir).collect()))
    got = sorted(map(tuple, out.select(*reviews.REVIEW_COLUMNS).collect()))
    assert got == want
