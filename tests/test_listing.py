import pytest

from marquee.plans import listing
from tests.compare import assert_same_rows

CASES = [
    (listing.ingest_budget_listing, listing.INGEST_BUDGET_LISTING_SQL),
    (listing.label_success, listing.LABEL_SUCCESS_SQL),
    (listing.released_after_1990, listing.RELEASED_AFTER_1990_SQL),
    (listing.films_by_year, listing.FILMS_BY_YEAR_SQL),
    (listing.budget_by_year, listing.BUDGET_BY_YEAR_SQL),
    (listing.listing_coverage_report, listing.LISTING_COVERAGE_REPORT_SQL),
    (listing.split_train_test, listing.SPLIT_TRAIN_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
