import os

from marquee.sources import io


def test_csv_round_trip_with_quoted_commas_and_newlines(spark, scratch_dir):
    # Made-up rows for the test.
    rows = [(1, 'Say "hi", then\nleave', 10), (2, None, None), (3, "plain", 0)]
    df = spark.createDataFrame(rows, "id int, title string, budget bigint")
    path = os.path.join(scratch_dir, "export")
    io.write_table(df, path, fmt="csv", quote_all=True)
    back = io.read_table(spark, path, "id int, title string, budget bigint")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == [
        (1, 'Say "hi", then\nleave', 10), (2, None, None), (3, "plain", 0)]


def test_tsv_dump_nulls_and_no_quoting(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dump.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("tconst\tprimaryTitle\tstartYear\n")
        f.write('tt1\t"Quoted" Title\t2001\n')
        f.write("tt2\tPlain\t\\N\n")
    df = io.read_dump(spark, path, ["tconst", "primaryTitle", "startYear"])
    got = {r.tconst: (r.primaryTitle, r.startYear) for r in df.collect()}
    assert got == {"tt1": ('"Quoted" Title', "2001"), "tt2": ("Plain", None)}


def test_first_available_and_pending(spark, scratch_dir):
    have = os.path.join(scratch_dir, "have")
    spark.createDataFrame([(1,), (2,)], "k int").write.parquet(have)
    missing = os.path.join(scratch_dir, "missing")
    df = io.read_first_available(spark, [missing, have], "k int")
    assert sorted(r.k for r in df.collect()) == [1, 2]
    assert {r.source_path for r in df.collect()} == {have}
    empty = io.read_first_available(spark, [missing], "k int")
    assert empty.count() == 0
    todo = io.pending(spark.createDataFrame([(1,), (3,)], "k int"), df, "k")
    assert [r.k for r in todo.collect()] == [3]
