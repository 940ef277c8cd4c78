import datetime as dt

import pyarrow as pa

from marquee.operators import extract
from marquee.sources import html

# Pages below are made up for the test.
FULL = (
    "<html><body><h1>X (2020)</h1>"
    "<table><tr><td><b>Domestic Box Office</b></td><td>$1,000</td></tr>"
    "<tr><td><b>Worldwide Box Office</b></td><td>$3,500</td></tr></table>"
    "<table><tr><td><b>Genre:</b></td><td><a>Drama</a>, <a> Crime </a></td></tr>"
    "<tr><td><b>Running Time:</b></td><td>101 minutes</td></tr>"
    "<tr><td><b>Production Budget:</b></td><td>$2,000 (estimated)</td></tr>"
    "<tr><td><b>Production Countries:</b></td><td>France</td></tr>"
    "<tr><td><b>Genre:</b></td><td>Comedy</td></tr>"
    "<tr><td>only one cell</td></tr></table>"
    "<h2>Cast</h2><table><tr><td>no link</td></tr></table>"
    "<h3> principal CAST </h3><p>x</p>"
    "<table><tr><td><a>Ann Lee</a><a>ignored</a></td><td>as A</td></tr>"
    "<tr><td><a>Bo O'Day</a></td></tr><tr><td></td></tr><tr><td><a>Ann Lee</a></td></tr></table>"
    "<h1>Production and Technical Credits</h1><table>"
    "<tr><td><a>Dee</a></td><td></td><td>Director</td></tr>"
    "<tr><td><a>Cy</a></td><td></td><td>Co-Director</td></tr>"
    "<tr><td><a>Eve</a><a>Fay</a></td><td></td><td> director </td></tr>"
    "<tr><td><a>Gil</a></td><td></td><td>Screenwriter</td></tr></table></body></html>"
)
TRUNCATED = (
    "<html><body><table><tr><td><b>Genre:</b></td><td>Horror</td></tr>"
    "<tr><td><b>Franchise:</b></td><td>Sa"
)
NO_HEADING = "<table><tr><td><a>Solo</a></td></tr></table>"


def _facts(spark, rules):
    pages = spark.createDataFrame(
        [(1, FULL), (2, TRUNCATED), (3, NO_HEADING), (4, None), (5, "<<<>>>&&&")],
        "fetch_id bigint, body string")
    elements = html.parse_pages(pages, ["fetch_id"])
    return {r["fetch_id"]: r for r in extract.summarize_pages(elements, ["fetch_id"], rules).collect()}


def test_page_elements_skip_unfinished_rows():
    kinds = [e[0] for e in html.page_elements(TRUNCATED)]
    assert kinds == ["page", "table", "row"]


def test_elements_of_many_pages_leave_in_small_pieces():
    bodies = [FULL, None, TRUNCATED, ""] * 500
    pages = pa.record_batch({"fetch_id": pa.array(range(len(bodies))), "body": pa.array(bodies)})
    pieces = list(html.element_batches(iter([pages]), piece=10 * len(FULL)))
    assert max(p.num_rows for p in pieces) <= 10 * sum(len(html.page_elements(b)) for b in bodies[:4])
    got = [tuple(row.values()) for p in pieces for row in p.to_pylist()]
    assert got == [(at, *element) for at, body in enumerate(bodies) for element in html.page_elements(body)]


def test_detail_fields(spark):
    f = _facts(spark, ["details"])
    assert f[1]["genre"] == "Comedy"  # last matching row wins
    assert f[1]["runtime_minutes"] == 101
    assert f[1]["production_budget"] == 2000
    assert f[1]["production_countries"] == "France"
    assert f[1]["franchise"] is None
    assert f[2]["genre"] == "Horror" and f[2]["franchise"] is None
    for k in (3, 4, 5):
        assert f[k]["genre"] is None


def test_lead_cast_and_directors(spark):
    f = _facts(spark, ["lead_cast", "directors"])
    # "Lead Ensemble Members" is absent, "Principal Cast" beats "Cast".
    assert f[1]["lead_cast"] == ["Ann Lee", "Bo O'Day", "Ann Lee"]
    assert f[1]["directors"] == ["Dee", "Eve", "Fay"]
    assert f[3]["lead_cast"] is None and f[3]["directors"] == []
    assert f[4]["lead_cast"] is None


def test_money_rules(spark):
    f = _facts(spark, ["gross"])
    assert (f[1]["domestic_gross"], f[1]["worldwide_gross"], f[1]["revenue"]) == (1000, 3500, 3500)
    assert f[1]["budget"] == 2000
    assert f[2]["revenue"] is None
    g = _facts(spark, ["financial"])
    # The last cell of the "Production Budget" row holds the amount.
    assert (g[1]["production_budget"], g[1]["worldwide_gross"]) == (2000, 3500)


def test_resolve_prefers_plain_slug(spark):
    from marquee.plans.details import resolve_pages
    films = spark.createDataFrame(
        [(1, "Amélie: Part 2", 2001), (2, "Gone", 1999), (3, "Nowhere", None)],
        "listing_id bigint, title string, release_year int")
    base = "https://x.example/movie/"
    t = dt.datetime(2025, 1, 1)
    pages = spark.createDataFrame([
        (base + "Amelie-Part-2", 10, t), (base + "Amelie-Part-2", 11, t),
        (base + "Amelie-Part-2-(2001)", 12, t + dt.timedelta(days=1)),
        (base + "Gone-(1999)", 20, t), (base + "Gone-(1999)", 21, t - dt.timedelta(days=1)),
    ], "url string, fetch_id bigint, fetched_at timestamp_ntz")
    got = {r["listing_id"]: r for r in resolve_pages(films, pages, base).collect()}
    assert got[1]["slug"] == "Amelie-Part-2"
    assert (got[1]["page_url"], got[1]["fetch_id"]) == (base + "Amelie-Part-2", 11)
    assert (got[2]["page_url"], got[2]["fetch_id"]) == (base + "Gone-(1999)", 20)
    assert got[3]["page_url"] is None and got[3]["fetch_id"] is None
