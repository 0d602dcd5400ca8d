"""What was known before a rating, on made-up rows."""

from __future__ import annotations

from marquee.operators import history

RATINGS = "user_id long, movie_id long, rating int, timestamp long"


def test_ratings_are_shuffled_once_per_side_with_busy_movies_and_without(spark, monkeypatch):
    day = 86400
    rows = {(u, m, 1 + (u + m) % 5, day * (1 + u % 7) + u // 3) for u in range(60) for m in range(1 + u % 4)}
    ratings = spark.createDataFrame([*rows, *list(rows)[:20]], RATINGS)

    def known(row, side):
        before = [r for r in rows if r[side] == row[side] and r[3] < row[3]]
        if not before:
            return 0, None, None
        return len(before), sum(r[2] for r in before) / len(before), row[3] - max(r[3] for r in before)

    want = sorted((*row, *known(row, 0), *known(row, 1)) for row in rows)
    for share in (0.1, 0.9):
        monkeypatch.setattr(history, "BUSY_SHARE", share)
        got = history.history_features(ratings)
        assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert sorted(map(tuple, got.collect())) == want
    assert history.history_features(ratings.limit(0)).collect() == []
