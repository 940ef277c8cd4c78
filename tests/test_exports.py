"""Exports written by hand: layouts, quoting, damage and empty files."""

from pyspark.sql import types as T

from marquee.sources.exports import read_exports

SCHEMA = T.StructType().add("id", T.LongType()).add("title", T.StringType()).add("year", T.IntegerType())


def test_layouts_quotes_and_damage(spark, scratch_dir):
    files = {"a.csv": 'id,title,year\n1,"A, ""b""\nc",2001\n2,"",\n3, x ,20x\n4\n5,last,2005\n',
             "b.csv": 'year,name,more,id\n1999,é,z,6\n1999,é,z,6,7\n', "c.csv": "", "d.csv": "id,title,year\n", "e.csv": 'title,id\n"no year",8'}
    for name, text in files.items():
        with open(f"{scratch_dir}/{name}", "w", newline="") as file:
            file.write(text)
    rows = read_exports(spark, scratch_dir, SCHEMA, "id", {"name": "title"}).collect()
    found = sorted((r.id, r.title, r.year, r.reason) for r in rows if r.reason is None)
    assert found == [(1, 'A, "b"\nc', 2001, None), (2, "", None, None), (5, "last", 2005, None), (6, "é", 1999, None), (8, "no year", None, None)]
    damaged = {(r.id, r.title, r.year, r.reason, r.source_file.rpartition("/")[2]) for r in rows if r.reason}
    assert damaged == {(3, None, None, "type", "a.csv"), (4, None, None, "cells", "a.csv"), (6, None, None, "cells", "b.csv")}
    assert all(r.raw_record for r in rows if r.reason)


def test_empty_folder(spark, scratch_dir):
    assert read_exports(spark, scratch_dir, SCHEMA, "id", {}).count() == 0
