import re

from marquee.operators.linkage import coalesce_sources
from marquee.plans.catalog import MATCH_FILMS_TO_CATALOG_SQL
from marquee.plans.details import gross_summary, resolve_detail_page
from marquee.plans.finances import coalesce_financial_sources, compare_amounts, compare_financial_sources


def test_budget_and_revenue_take_their_own_source(spark):
    rows = [("a", 1, 0.0, 90.0), ("a", 2, None, 70.0), ("a", 3, 40.0, None), ("b", 1, None, 0.0), ("c", 2, 5.0, 1.0), ("c", 2, 7.0, None)]
    sources = spark.createDataFrame(rows, "tconst string, source_rank int, budget double, revenue double")
    found = coalesce_sources(sources, "tconst", ["budget", "revenue"]).orderBy("tconst").collect()
    assert [tuple(r) for r in found] == [("a", 40.0, 3, 90.0, 1), ("b", None, None, None, None), ("c", 7.0, 2, 1.0, 2)]


def test_one_row_per_matched_film(spark, sf_dir):
    found = coalesce_financial_sources(spark, sf_dir)
    assert dict(found.dtypes) == {"tconst": "string", "budget": "double", "budget_rank": "int", "revenue": "double", "revenue_rank": "int"}
    rows = found.collect()
    assert len(rows) == len({r.tconst for r in rows}) > 0
    assert {r.budget_rank for r in rows} >= {1, 3}


def test_sources_are_compared(spark):
    rows = [(None, None, None), (0.0, 5.0, None), (-1200.0, None, -1200.0), (1.0, 2.0, 4.0)]
    found = compare_amounts(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()
    assert [tuple(r[3:]) for r in found] == [(0, None, "unchecked"), (1, None, "unchecked"), (2, 0.0, "agree"), (3, 3.0, "differ")]


def test_comparison_takes_amounts_from_each_source(spark, sf_dir, duck):
    found = {(r.listing_id, r.measure): r for r in compare_financial_sources(spark, sf_dir).collect()}
    listed = duck.execute("SELECT listing_id, production_budget, domestic_gross, worldwide_gross FROM film_listings").fetchall()
    assert len(found) == 3 * len(listed)
    for listing, *texts in listed:
        for measure, text in zip(("budget", "domestic_gross", "worldwide_gross"), texts):
            digits = (text or "").replace("$", "").replace(",", "")
            assert found[listing, measure].listing_amount == (float(digits) if re.fullmatch("[+-]?[0-9]+", digits) else None)
    history = dict(duck.execute(f"""
        SELECT listing_id, max(CASE WHEN NOT isnan(TRY_CAST(revenue AS DOUBLE)) THEN TRY_CAST(revenue AS DOUBLE) END)
        FROM ({MATCH_FILMS_TO_CATALOG_SQL}) m JOIN film_history h ON h.imdb_id = m.tconst GROUP BY 1""").fetchall())
    pages = {r.fetch_id: r for r in gross_summary(spark, sf_dir).collect()}
    fetched = {r.listing_id: r.fetch_id for r in resolve_detail_page(spark, sf_dir).collect()}
    for (listing, measure), r in found.items():
        page = pages.get(fetched.get(listing))
        assert r.page_amount == (page and page[measure])
        if measure == "worldwide_gross":
            assert r.history_amount == history.get(listing)
    assert {r.status for r in found.values()} == {"unchecked", "agree", "differ"}
