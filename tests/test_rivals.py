"""Rivals counted pair by pair."""

import datetime as dt
import random

from marquee.operators.features import primary_genre
from marquee.plans.details import listing_details
from marquee.plans.rivals import release_window_rivals, window_rivals


def _expected(rows):
    films = {}
    for _, title, date, budget, genre in rows:
        if date:
            film = films.setdefault((title, date), [None, set()])
            film[0] = budget if film[0] is None else max(film[0], budget if budget is not None else film[0])
            film[1].add(genre)
    out = {}
    for listing, title, date, _, genre in rows:
        if date:
            near = [f for key, f in films.items() if key != (title, date) and abs((key[1] - date).days) <= 14]
            own = films[title, date][0]
            out[listing] = (len(near), sum(b or 0 for b, _ in near), None if own is None else sum(b is not None and b > own for b, _ in near),
                            0 if genre == "Unknown" else sum(genre in genres for _, genres in near))
    return out


def _found(df):
    return {r.listing_id: (r.rival_count, r.rival_budget, r.bigger_rivals, r.genre_rivals) for r in df.collect()}


def test_rivals_equal_pairs(spark, small_dir):
    rng = random.Random(7)
    rows = [(i, rng.choice("abcdefgh"), rng.choice([None, dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(60))]), rng.choice([None, 1, 2, 3, 9]),
             rng.choice(["Unknown", "Drama", "Action"])) for i in range(150)]
    listing = spark.createDataFrame(rows, "listing_id bigint, title_key string, release_date date, budget bigint, primary_genre string")
    assert _found(window_rivals(listing)) == _expected(rows)
    real = listing_details(spark, small_dir).select("listing_id", "title_key", "release_date", "budget", primary_genre("genre"))
    assert _found(release_window_rivals(spark, small_dir)) == _expected([tuple(r) for r in real.collect()])
