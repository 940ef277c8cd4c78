"""Pairs of people counted film by film."""

from collections import defaultdict
from itertools import combinations
from statistics import mean

import pytest

from marquee.plans.finances import coalesce_financial_sources
from marquee.plans.teams import team_track_record


def test_pairs_equal_plain_count(spark, sf_dir, duck):
    films = {r.tconst: r for r in coalesce_financial_sources(spark, sf_dir).where("revenue is not null").collect()}
    teams = defaultdict(set)
    for tconst, directors, writers in duck.execute("SELECT tconst, directors, writers FROM title_crew").fetchall():
        teams[tconst] |= {*directors.split(","), *writers.split(",")} - {"", "\\N"}
    for tconst, nconst in duck.execute("SELECT tconst, nconst FROM title_principals WHERE category IN ('actor', 'actress')").fetchall():
        teams[tconst].add(nconst)
    shared = defaultdict(list)
    for tconst, film in films.items():
        for pair in combinations(sorted(teams[tconst]), 2):
            shared[pair].append(film)
    expected = {pair: made for pair, made in shared.items() if len(made) >= 3}
    names = dict(duck.execute("SELECT nconst, primary_name FROM people").fetchall())
    found = {(r.person_a, r.person_b): r for r in team_track_record(spark, sf_dir).collect()}
    assert set(found) == set(expected) and found
    for pair, r in found.items():
        hits = [f.revenue >= 2 * f.budget for f in expected[pair] if f.budget is not None]
        assert (r.film_count, r.avg_revenue) == (len(expected[pair]), pytest.approx(mean(f.revenue for f in expected[pair])))
        assert r.hit_rate == (pytest.approx(mean(hits)) if hits else None)
        assert (r.name_a, r.name_b) == tuple(names.get(person) or person for person in pair)
