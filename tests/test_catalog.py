import pytest

from marquee.plans import catalog
from tests.compare import assert_same_rows

CASES = [
    (catalog.recent_catalog_movies, catalog.RECENT_CATALOG_MOVIES_SQL),
    (catalog.catalog_movie_tiers, catalog.CATALOG_MOVIE_TIERS_SQL),
    (catalog.tier_distribution, catalog.TIER_DISTRIBUTION_SQL),
    (catalog.distinct_crew_people, catalog.DISTINCT_CREW_PEOPLE_SQL),
    (catalog.match_films_to_catalog, catalog.MATCH_FILMS_TO_CATALOG_SQL),
    (catalog.catalog_match_report, catalog.CATALOG_MATCH_REPORT_SQL),
    (catalog.enrich_films_with_crew_names, catalog.ENRICH_FILMS_WITH_CREW_NAMES_SQL),
    (catalog.prior_average_gross, catalog.PRIOR_AVERAGE_GROSS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
