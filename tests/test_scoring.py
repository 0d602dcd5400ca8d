"""Scoring and top-k against brute force on small made-up factor tables with many ties."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from marquee.operators.scoring import _best_candidates, _reach, recommend_top_k, score_unrated, score_unrated_for_user

FACTORS = "id bigint, features array<float>"
RATINGS = "user_id bigint, movie_id bigint, rating int, timestamp bigint"


@pytest.fixture()
def model(spark):
    rng = np.random.default_rng(5)
    # Multiples of 1/8 in [-1, 1] make many exact ties, as in a quantised deployed model.
    users = [(u, [float(x) for x in rng.integers(-8, 9, 3) / 8]) for u in range(1, 41)]
    items = [(i, [float(x) for x in rng.integers(-8, 9, 3) / 8]) for i in range(100, 160)]
    ratings = []
    for u, i in itertools.product(range(1, 45), range(100, 165)):
        if (u * 7 + i) % 5 == 0 or u == 1:  # user 1 rated everything, users 41..44 have no factors
            ratings.append((u, i, 1 + (u + i) % 5, 1_500_000_000))
    ratings += [(2, None, 3, 1), (None, 101, 3, 1), (3, 100, None, None)]
    return (spark.createDataFrame(users, FACTORS), spark.createDataFrame(items, FACTORS),
            spark.createDataFrame(ratings, RATINGS), dict(users), dict(items), ratings)


def brute_top_k(users, items, ratings, k):
    rated = {(u, m) for u, m, *_ in ratings if u is not None and m is not None}
    out = []
    for u, uf in users.items():
        cands = [(float(np.float32(np.dot(uf, f))), m) for m, f in items.items() if (u, m) not in rated]
        cands.sort(key=lambda t: (-t[0], t[1]))
        out += [(u, r + 1, m, s) for r, (s, m) in enumerate(cands[:k])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(2048, 4096), (7, 11)])
def test_top_k_matches_brute_force(model, blocks):
    uf, itf, ratings, users, items, raw = model
    got = recommend_top_k(uf, itf, ratings, 5, user_block=blocks[0], item_block=blocks[1]).collect()
    got = sorted((r["user_id"], r["rank"], r["movie_id"], float(r["score"])) for r in got)
    assert got == brute_top_k(users, items, raw, 5)
    assert not any(u == 1 for u, *_ in got)  # the power rater has no unseen movie left


def test_short_movies_that_cannot_reach_a_list_give_no_candidates(spark):
    # Made-up factors: 5 long movies and 95 short ones, in bands of 5.
    users = spark.createDataFrame([(u, [1.0, 0.1 * u]) for u in range(3)], "user_id bigint, features array<float>")
    items = spark.createDataFrame([(i, [5.0 if i >= 95 else 0.1, 0.0]) for i in range(100)], FACTORS)
    rated = spark.createDataFrame([(0, 95), (0, 96)], "user_id bigint, movie_id bigint")
    got = _best_candidates(users, rated, items, 3, 4, 2, 5).groupBy("user_id").count().collect()
    # Users 1 and 2 fill their list of 4 from the first band; user 0 has rated two of its movies and goes on.
    assert {r["user_id"]: r["count"] for r in got} == {0: 3 + 19 * 4, 1: 4, 2: 4}


def test_users_of_similar_taste_rule_out_movies_of_equal_length_together():
    # Made-up factors: all movies are equally long, so their length alone rules none out.
    rng = np.random.default_rng(8)
    users, movies = rng.normal(size=(50, 8)) * 0.1 + np.eye(8)[0], rng.normal(size=(8, 3000))
    users, movies = ((x / np.linalg.norm(x, axis=a, keepdims=True)).astype(np.float32) for x, a in ((users, 1), (movies, 0)))
    scores, reach = users @ movies, _reach(users, movies, (movies**2).sum(axis=0))
    assert (reach >= scores.max(axis=0) - 1e-5).all()
    assert (reach >= np.sort(scores, axis=1)[:, -10].min()).mean() < 0.2


def test_score_unrated_batch(spark, model):
    uf, itf, ratings, users, items, raw = model
    batch = spark.createDataFrame([(2,), (2,), (3,), (41,), (999,)], "user_id bigint")
    got = sorted((r["user_id"], r["movie_id"], float(r["als_prediction"]))
                 for r in score_unrated(uf, itf, ratings, batch, user_block=3, item_block=13).collect())
    rated = {(u, m) for u, m, *_ in raw if u is not None and m is not None}
    want = sorted((u, m, float(np.float32(np.dot(users[u], f)))) for u in (2, 3) for m, f in items.items()
                  if (u, m) not in rated)
    assert got == want


def test_single_user_scoring(model):
    uf, itf, ratings, users, items, raw = model
    got = {r["movie_id"]: r["als_prediction"] for r in score_unrated_for_user(uf, itf, ratings, 3).collect()}
    rated = {m for u, m, *_ in raw if u == 3 and m is not None}
    assert set(got) == set(items) - rated
    assert score_unrated_for_user(uf, itf, ratings, 41).count() == 0


def test_new_users_get_folded_in_recommendations(spark, sf001):
    from marquee.operators.scoring import recommend_new_users
    from marquee.session import read_table

    ratings = read_table(spark, sf001, "ratings")
    uf = read_table(spark, sf001, "user_factors")
    itf = read_table(spark, sf001, "item_factors")
    got = recommend_new_users(ratings, uf, itf, k=5).toPandas()
    known = {r["id"] for r in uf.collect()}
    items = {r["id"]: np.asarray(r["features"], dtype=np.float64) for r in itf.collect()}
    raw = ratings.toPandas()
    valid = raw.dropna()
    valid = valid[valid.rating.between(1, 5) & ~valid.user_id.isin(known)]
    want = []
    for u, sub in valid.groupby("user_id"):
        sub = sub[sub.movie_id.isin(list(items))]
        if sub.empty:
            continue
        y = np.stack([items[m] for m in sub.movie_id])
        x = np.linalg.solve(y.T @ y + 0.15 * len(sub) * np.eye(8), y.T @ sub.rating.to_numpy(dtype=np.float64))
        x = x.astype(np.float32).astype(np.float64)
        rated = set(raw[(raw.user_id == u) & raw.movie_id.notna()].movie_id)
        cands = sorted(((float(np.float32(x @ f)), m) for m, f in items.items() if m not in rated),
                       key=lambda t: (-t[0], t[1]))[:5]
        want += [(int(u), i + 1, int(m)) for i, (s, m) in enumerate(cands)]
    assert sorted(zip(got.user_id, got["rank"], got.movie_id)) == sorted(want)
