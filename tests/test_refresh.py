import os

from marquee.plans import features, heuristics, refresh


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_refresh_resumes_to_same_tables(spark, small_dir, scratch_dir):
    base = os.path.join(scratch_dir, "full")
    full = _rows(refresh.refresh_film_outputs(spark, small_dir, base))
    # A stopped run: the first three stages finished, nothing else.
    part = os.path.join(scratch_dir, "part")
    for name, job in refresh.STAGES[:3]:
        job(spark, small_dir, part)
    resumed = _rows(refresh.refresh_film_outputs(spark, small_dir, part))
    assert resumed == full
    for name in [n for n, _ in refresh.STAGES] + ["film_features", "heuristic_scores"]:
        assert _rows(spark.read.parquet(f"{part}/{name}")) == _rows(spark.read.parquet(f"{base}/{name}")), name


def test_refresh_matches_individual_jobs(spark, small_dir):
    got = _rows(refresh.refresh_film_outputs(spark, small_dir))
    feats = features.film_feature_table(spark, small_dir)
    scores = heuristics.heuristic_hit_score(spark, small_dir)
    want = _rows(feats.join(scores, "listing_id").select(*refresh.RESULT_COLUMNS))
    assert got == want
