"""Topic jobs and rating sketches against plain-Python computations over the whole tables.

Each job runs end to end on the sf0.01 tables and on the small copy with nulls and repeats
(streams until caught up, stores written under the test checkpoint folder) and is compared with a
direct computation from the Parquet rows, using the plain JSON decoder of
``test_events_bruteforce``.
"""

from __future__ import annotations

import collections
import datetime
import math
import os

import pyarrow.parquet as pq
import pytest
from marquee.plans import reports, storage
from tests.test_events_bruteforce import decode, reason, records, typed


def rows(tables, name, columns=None):
    return pq.read_table(os.path.join(tables, f"{name}.parquet"), columns=columns).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """A folder of tables: the sf0.01 scale and the small copy with nulls and repeats."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def typed_events(tables):
    """{(partition, offset): (user_id, movie_id, rating, ts, valid)} of every topic record."""
    return {key: typed(decode(value)) for key, value in records(tables).items()}


def utc_day(ts: int) -> datetime.date:
    return datetime.datetime.fromtimestamp(ts, datetime.timezone.utc).date()


def factors(tables, name):
    return {r["id"]: r["features"] for r in rows(tables, name)}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_quarantine_reasons(spark, tables):
    raw = records(tables)
    want = {}
    for key, value in raw.items():
        fields = decode(value)
        why = reason(value, fields, typed(fields))
        if why is not None:
            want[key] = (why, None if value is None else value.decode("utf-8"))
    got = {(r["partition"], r["offset"]): (r["reason"], r["value"])
           for r in storage.quarantine_bad_messages(spark, tables).collect()}
    assert got == want


def test_merge_events_into_ratings(spark, tables, typed_events):
    best = {}

    def offer(u, m, rating, ts):
        key = (u, m)
        if key not in best or (ts, rating) > best[key]:
            best[key] = (ts, rating)

    for r in rows(tables, "ratings"):
        u, m, rating, ts = r["user_id"], r["movie_id"], r["rating"], r["timestamp"]
        if None not in (u, m, rating, ts) and 1 <= rating <= 5:
            offer(u, m, float(rating), ts)
    for u, m, rating, ts, valid in typed_events.values():
        if valid:
            offer(u, m, rating, ts)
    got = {(r["user_id"], r["movie_id"]): (r["ts"], r["rating"])
           for r in storage.merge_events_into_ratings(spark, tables).collect()}
    assert got == best


def valid_rating_rows(tables):
    for r in rows(tables, "ratings"):
        if None not in r.values() and 1 <= r["rating"] <= 5:
            yield r


def test_approx_distinct_raters_within_five_percent(spark, tables):
    raters = collections.defaultdict(set)
    for r in valid_rating_rows(tables):
        raters[r["movie_id"]].add(r["user_id"])
        raters[None].add(r["user_id"])
    got = {r["movie_id"]: r["raters"] for r in reports.approx_distinct_raters(spark, tables).collect()}
    assert set(got) == set(raters)
    for movie, users in raters.items():
        assert abs(got[movie] - len(users)) <= 0.05 * len(users), movie


def test_rating_quantiles_within_rank_error(spark, tables):
    stars = collections.defaultdict(list)
    for r in valid_rating_rows(tables):
        stars[r["movie_id"]].append(r["rating"])
    got = {r["movie_id"]: r for r in reports.rating_quantiles(spark, tables).collect()}
    assert set(got) == set(stars)
    for movie, values in stars.items():
        values.sort()
        n = len(values)
        assert got[movie]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = max(0, math.floor((q - 0.01) * n) - 1), min(n - 1, math.ceil((q + 0.01) * n))
            assert got[movie][col] in values[lo:hi + 1], (movie, col)
