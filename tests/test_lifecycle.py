"""Jobs on the life of ratings, models and users, against brute force on the tables and on small made-up rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from math import sqrt

import numpy as np
import pytest

from marquee.operators.mailing import assign_offers
from marquee.operators.trending import trending_movies
from marquee.plans import recommend, storage
from marquee.session import read_table, scratch_path
from marquee.sources import store


def _events(messages):
    """Valid (user, movie, stars, ts) of raw messages, decoded with the json module."""
    for row in messages.select("value").collect():
        try:
            event = json.loads(bytes(row["value"] or b"").decode())
            found = int(event["userId"]), int(event["movie"]["movieId"]), float(event["rating"]), int(event["timestamp"])
        except (ValueError, KeyError, TypeError):
            continue
        if 1 <= found[2] <= 5 and 0 <= found[3] < 4102444800:
            yield found


def _greedy(offers, most):
    users, movies, chosen = set(), Counter(), set()
    for user, movie, score in sorted(offers, key=lambda o: (-o[2], o[0], o[1])):
        if user not in users and movies[movie] < most:
            users.add(user)
            movies[movie] += 1
            chosen.add((user, movie, score))
    return chosen


@pytest.mark.parametrize("most", [1, 3, 50])
def test_offers_are_chosen_as_one_after_another(spark, most):
    gen = np.random.default_rng(most)
    # Everyone is offered movie 0, and few different scores make many ties.
    offers = {(u, int(m)): float(gen.integers(1, 9)) for u in range(40) for m in [0, *gen.integers(1, 15, 5)]}
    rows = [(u, m, s) for (u, m), s in offers.items()]
    got = assign_offers(spark.createDataFrame(rows, "user_id long, movie_id long, score float"), most).collect()
    assert len(got) == len({r["user_id"] for r in got}) and {tuple(r) for r in got} == _greedy(rows, most)


def test_no_offers_make_no_mailing(spark):
    assert assign_offers(spark.createDataFrame([], "user_id long, movie_id long, score float"), 2).collect() == []


def test_mailing_covers_the_catalog(spark, sf01):
    offers = [(r["user_id"], r["movie_id"], r["score"]) for r in recommend.recommend_top_k(spark, sf01).collect()]
    for most in (5, 100):
        assert {tuple(r) for r in recommend.plan_mailing(spark, sf01, most).collect()} == _greedy(offers, most)


def _trending(active, k):
    """Lists of (day, rank, movie, recent, before, growth), counted anew for every day."""
    raters = defaultdict(lambda: defaultdict(set))
    for movie, user, day in active:
        raters[movie][day].add(user)
    for day in {d for *_, d in active}:
        rising = []
        for movie, days in raters.items():
            recent, before = (len(set().union(*[days.get(day - i, set()) for i in back])) for back in (range(7), range(7, 14)))
            if recent > before:
                rising.append((-round((recent - before) / sqrt(recent + before), 6), movie, recent, before))
        for rank, (growth, movie, recent, before) in enumerate(sorted(rising)[:k], 1):
            yield day, rank, movie, recent, before, pytest.approx(-growth, abs=2e-6)


def _by_place(rows):
    return {tuple(r)[:2]: tuple(r)[2:] for r in rows}


def test_trends_on_crowded_days(spark):
    gen = np.random.default_rng(1)
    active = {(int(m), int(u), int(d)) for m, u, d in zip(gen.integers(0, 6, 900), gen.integers(0, 30, 900), gen.integers(0, 60, 900))}
    active |= {(9, u, 30) for u in range(200)}
    frame = spark.createDataFrame(sorted(active), "movie_id long, user_id long, day int")
    got = trending_movies(frame, 3).selectExpr("unix_date(day)", "rank", "movie_id", "recent", "before", "growth").collect()
    assert _by_place(got) == _by_place(_trending(active, 3))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_erased_users_are_gone_and_nobody_else(spark, data_root, scale):
    tables, root = f"{data_root}/{scale}", scratch_path(spark, "store")
    erased = set(range(1, 101))

    def named(row):
        text = bytes(row["value"] or b"").decode(errors="replace")
        try:
            return int(json.loads(text)["userId"]) if text else None
        except (ValueError, KeyError, TypeError):
            return 1  # unreadable, so erased

    user_of = {"users": lambda r: r["user_id"], "ratings": lambda r: r["user_id"], "user_factors": lambda r: r["id"], "rating_messages": named}
    want = {name: [r for r in read_table(spark, tables, name).collect() if user_of[name](r) not in erased] for name in user_of}
    first = {r["store"]: (r["erased"], r["kept"]) for r in storage.erase_users(spark, tables, root).collect()}
    for name, rows in want.items():
        assert first[name] == (read_table(spark, tables, name).count() - len(rows), len(rows))
        assert Counter(map(repr, store.read(spark, root, name).collect())) == Counter(map(repr, rows))
    again = {r["store"]: (r["erased"], r["kept"]) for r in storage.erase_users(spark, tables, root).collect()}
    assert again == {name: (0, len(rows)) for name, rows in want.items()}


def test_erasure_goes_on_after_a_crash(spark, sf001):
    root = scratch_path(spark, "store")
    storage.erase_users(spark, sf001, root, users=[1])
    kept = store.read(spark, root, "ratings").count()
    # As if the run had ended while it replaced the ratings: some rows are there, the marker isn't.
    lost = store.read(spark, root, "ratings").limit(3).collect()
    part = spark.createDataFrame(lost, store.read(spark, root, "ratings").schema)
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode("overwrite").parquet(f"{root}/ratings")
    assert not store.is_complete(spark, root, "ratings")
    got = {r["store"]: (r["erased"], r["kept"]) for r in storage.erase_users(spark, sf001, root, users=[1]).collect()}
    assert got["ratings"] == (0, kept)
