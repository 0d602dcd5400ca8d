"""Jobs about what audiences like, against brute force on small made-up rows and on the tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from marquee.operators import affinity, duplicates, migration, search, segments
from marquee.operators.evaluation import evaluate_recommendations, popular_unrated
from marquee.plans import recommend
from marquee.session import read_table, scratch_path

RATINGS = "user_id long, movie_id long, rating int, timestamp long"


def test_shared_likes_of_a_very_active_user_are_split_and_complete(spark):
    likes = {(u, m) for u in range(1, 30) for m in range(u % 7, 40, 1 + u % 5)} | {(0, m) for m in range(200)}
    rows = affinity.shared_likes(spark.createDataFrame(sorted(likes), "user_id long, movie_id long"), chunk=7).collect()
    want = defaultdict(int)
    for user in {u for u, _ in likes}:
        for pair in combinations(sorted(m for u, m in likes if u == user), 2):
            want[pair] += 1
    assert len(rows) == len(want)
    assert {(r["a"], r["b"]): r["both"] for r in rows} == want


def test_liked_together_ignores_repeated_lines_and_old_opinions(spark):
    rows = [(u, m, 5, 1) for u in range(6) for m in (1, 2)] + [(0, 2, 1, 2), (None, 1, 5, 1), (7, 1, 9, 1)]
    once = affinity.liked_together(spark.createDataFrame(rows, RATINGS)).collect()
    twice = affinity.liked_together(spark.createDataFrame(rows * 2, RATINGS)).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice)) == [(1, 1, 2, 5, 5 / 6), (2, 1, 1, 5, 5 / 6)]
    assert affinity.liked_together(spark.createDataFrame([], RATINGS)).collect() == []


def test_the_most_active_users_form_no_pairs_but_count(spark, monkeypatch):
    likes = {u: set(range(30)) for u in range(3)} | {u: set(range(u % 3, 8)) for u in range(10, 16)}
    fans = {m: {u for u in likes if m in likes[u]} for m in range(30)}
    want = {(a, b): (len(fans[a] & fans[b]), len(fans[a] & fans[b]) / len(fans[a] | fans[b]))
            for a in fans for b in fans if a != b and len(fans[a] & fans[b]) >= 5}
    paired, shared = set(), affinity.shared_likes

    def watched(liked):
        paired.update(r["user_id"] for r in liked.collect())
        return shared(liked)

    monkeypatch.setattr(affinity, "shared_likes", watched)
    got = affinity.liked_together(spark.createDataFrame([(u, m, 5, 1) for u in likes for m in likes[u]], RATINGS), k=30).collect()
    assert paired == {10, 11, 13, 14, 15}
    assert {(r["movie_id"], r["other_id"]): (r["both"], r["similarity"]) for r in got} == want


def test_popular_lists_skip_rated_movies(spark):
    places = spark.createDataFrame([(100 + p, p) for p in range(1, 31)], "movie_id long, place long")
    rated = {1: [], 2: [1, 2, 3, 7, 30], 3: list(range(1, 27)), 4: list(range(1, 31)), 5: [5, 5, 11]}
    ratings = spark.createDataFrame([(u, 100 + p, 3, 1) for u, ps in rated.items() for p in ps], RATINGS)
    users = spark.createDataFrame([(u,) for u in rated], "user_id long")
    got = {(r["user_id"], r["rank"]): r["movie_id"] for r in popular_unrated(users, ratings, places, 10).collect()}
    want = {(u, i): 100 + p for u, ps in rated.items() for i, p in enumerate([p for p in range(1, 31) if p not in ps][:10], 1)}
    assert got == want


def _live_events(messages):
    """Valid (user, movie, stars) of the raw messages, decoded with the json module."""
    for row in messages.select("value").collect():
        try:
            event = json.loads(bytes(row["value"] or b"").decode())
            user, movie = int(event["userId"]), int(event["movie"]["movieId"])
            stars, ts = float(event["rating"]), int(event["timestamp"])
        except (ValueError, KeyError, TypeError):
            continue
        if 1 <= stars <= 5 and 0 <= ts < 4102444800:
            yield user, movie, stars


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_evaluation_matches_brute_force(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    ratings, messages, uf, itf = (read_table(spark, tables, n) for n in ("ratings", "rating_messages", "user_factors", "item_factors"))
    log = [tuple(r) for r in ratings.collect()]
    rated, raters = defaultdict(set), defaultdict(set)
    for user, movie, stars, ts in log:
        rated[user].add(movie)
        if None not in (user, movie, stars, ts) and 1 <= stars <= 5:
            raters[movie].add(user)
    users, items = ({r["id"]: np.array(r["features"], float) for r in t.collect()} for t in (uf, itf))
    liked = defaultdict(set)
    for user, movie, stars in _live_events(messages):
        if stars >= 4 and user in users and movie not in rated[user]:
            liked[user].add(movie)
    want = {}
    for method in ("model", "popular"):
        scores = []
        for user, movies in liked.items():
            score = (lambda m: -float(users[user] @ items[m])) if method == "model" else (lambda m: -len(raters[m]))
            top = sorted((m for m in items if m not in rated[user]), key=lambda m: (score(m), m))[:10]
            gained = sum(1 / math.log2(i + 2) for i, m in enumerate(top) if m in movies)
            ideal = sum(1 / math.log2(i + 2) for i in range(min(10, len(movies))))
            hits = len(movies & set(top))
            scores.append((hits / 10, hits / len(movies), gained / ideal))
        want[method] = (len(scores), *np.mean(scores, axis=0)) if scores else (0, None, None, None)
    got = {r["method"]: tuple(r)[1:] for r in evaluate_recommendations(ratings, messages.union(messages), uf, itf).collect()}
    assert got.keys() == want.keys()
    for method, row in want.items():
        assert got[method] == (pytest.approx(row) if row[0] else row)


def test_segments_keep_their_laws(spark, sf01):
    path = scratch_path(spark, "centres")
    segment = {r["user_id"]: r["segment"] for r in recommend.audience_segments(spark, sf01, path=path).collect()}
    features = {r["id"]: tuple(r["features"]) for r in read_table(spark, sf01, "user_factors").collect()}
    assert segment.keys() == features.keys() and set(segment.values()) == set(range(1, 9))
    assert len({(f, segment[u]) for u, f in features.items()}) == len(set(features.values()))
    points, of = np.array([features[u] for u in segment]), np.array([*segment.values()])
    means = np.array([points[of == s].mean(axis=0) for s in range(1, 9)])
    stored = {r["segment"]: r["centre"] for r in spark.read.parquet(path).collect()}
    assert np.allclose([stored[s] for s in range(1, 9)], means, atol=1e-9)
    away = np.linalg.norm(points[:, None] - means, axis=2)
    assert (away[np.arange(len(of)), of - 1] <= away.min(axis=1) + 0.05).all()


def test_all_starts_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, [float(v) for v in rng.normal(size=3) + 9 * (i % 4)]) for i in range(400)]
    passes, sums = [], segments._sums
    monkeypatch.setattr(segments, "_sums", lambda points, centres: passes.append(len(centres)) or sums(points, centres))
    users, centres = segments.fit_segments(spark.createDataFrame(rows, "id long, features array<float>"), k=4)
    assert len({(r["user_id"] % 4, r["segment"]) for r in users.collect()}) == centres.count() == 4
    assert passes[0] == passes[-1] == 6 and len(passes) < 30


@pytest.mark.parametrize("lists", [[], [[0.0, 1.0]] * 3, [[0.0, 1.0], [1.0, 0.0], [0.0, 1.0]]])
def test_few_different_tastes_are_segments_of_their_own(spark, lists):
    users, centres = segments.fit_segments(spark.createDataFrame(list(enumerate(lists)), "id long, features array<float>"), 4)
    segment = {r["user_id"]: r["segment"] for r in users.collect()}
    assert len(segment) == len(lists) and len({(tuple(f), segment[i]) for i, f in enumerate(lists)}) == len(set(segment.values()))
    assert centres.count() == len(set(segment.values()))


def test_suggestions_with_one_very_common_word(spark):
    words = spark.createDataFrame([("the", 5000), ("then", 2), ("théâtre", 2), ("t", 1), ("zoo", 1)], "word string, titles long")
    got = defaultdict(list)
    for r in sorted(search.suggest_words(words, k=2).collect(), key=lambda r: r["rank"]):
        got[r["prefix"]].append(r["suggestion"])
    assert got["t"] == ["the", "then"] and got["th"] == ["the", "then"] and got["thé"] == ["théâtre"] and got["the"] == ["the", "then"]
    assert got["zo"] == ["zoo"] and len(got) == 4 + 5 + 3


def test_titles_chain_ids_into_one_movie(spark):
    movies = spark.createDataFrame(
        [(5, "Night  River (1999)"), (3, " night river (1999) "), (3, "The Long Night"), (9, "the long NIGHT"), (7, None), (8, "  "),
         (7, ""), (None, "the long night"), (4, "Night-River (1999)")] + [(i, "Remake") for i in range(100, 160)], "movie_id long, title string")
    same = duplicates.same_movies(movies)
    ratings = spark.createDataFrame([(1, 9, 5, 1), (1, 5, 4, 2), (2, 3, 0, 1), (2, 77, 3, 1), (3, None, 3, 1), (4, 130, 2, 2)], RATINGS)
    merged = duplicates.with_merged_ids(ratings, same)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(
        [(1, 3, 5, 1), (1, 3, 4, 2), (2, 3, 0, 1), (2, 77, 3, 1), (3, None, 3, 1), (4, 100, 2, 2)], key=repr)
    got = {r["movie_id"]: tuple(r)[1:] for r in duplicates.merged_movies(same, merged).collect()}
    assert got == {3: ([3, 5, 9], 2, 1), 4: ([4], 0, 0), 7: ([7], 0, 0), 8: ([8], 0, 0), 100: (list(range(100, 160)), 1, 1)}


def test_a_format_that_loses_values_is_found_out(spark):
    rows = [(1, ""), (1, ""), (2, None), (3, " a "), (3, " a "), (4, "line\nbreak")]
    frame = spark.createDataFrame(rows, "id long, name string")
    root = scratch_path(spark, "migrated")
    for _ in range(2):  # the second run replaces the copy
        assert tuple(migration.migrate({"names": frame}, root, "json").first()) == ("names", 6, 0, 0)
    lost = migration.migrate({"names": frame}, root + "-csv", "csv", nullValue="", emptyValue="").first()
    assert lost["rows"] == 6 and lost["missing"] >= 2 and lost["extra"] >= 2
    assert tuple(migration.row_differences(frame, frame.distinct()).first()) == (6, 2, 0)
