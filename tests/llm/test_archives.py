"""Web archives read back as written."""

import base64
import hashlib

from marquee.llm.warc import read_archives, write_archives


def test_round_trip_in_chunks(spark, scratch_dir):
    rows = [(1, "http://a/ b\r\nX: y", "same"), (2, None, "same"), (3, "http://c", "é" * 5000), (4, "http://d", None), (5, "http://e", ""),
            (6, "http://f", "WARC/1.1\r\n\r\n\r\n"), (7, "http://g", "same"), (None, "http://h", "lost")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    chunks = read_archives(write_archives(pages, f"{scratch_dir}/archives"), chunk_bytes=999).toPandas()
    last = chunks[chunks["last"]].set_index("record_id")
    responses = {"1": "7", "2": "7", "4": "5"}
    assert len(last) == 7
    for page, _, html in rows[:7]:
        raw, row = (html or "").encode(), last.loc[str(page)]
        assert row["payload_bytes"] == len(raw)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert row["refers_to"] == responses.get(str(page))
        assert row["record_type"] == ("revisit" if str(page) in responses else "response")
        if str(page) not in responses:
            parts = chunks[chunks["record_id"] == str(page)].sort_values("chunk")["data"]
            assert b"".join(parts) == raw and parts.str.len().max() <= 999


def test_small_payloads_can_stay_whole(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    found = read_archives(write_archives(pages, f"{scratch_dir}/small", min_revisit_bytes=100))
    assert {r["record_type"] for r in found.collect()} == {"response"}
    assert read_archives(write_archives(pages.limit(0), f"{scratch_dir}/none")).count() == 0
