"""Decoding, typing and screening of the whole topic table against a plain-Python decoder.

The Spark plans use ``from_json`` and casts; this module re-derives every record's fields with
the standard ``json`` module, one record at a time, and compares all rows of the sf0.01 and
odd tables (nulls, repeats, truncated and mistyped payloads included).
"""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from marquee.operators.events import decode_messages, decode_messages_with_corrupt, screen_messages, type_events

MAX_EPOCH = 4102444800
_INT = re.compile(r"[+-]?\d+")
_NUM = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def as_text(x):
    """A JSON value as the text a string field holds: strings as is, numbers as written."""
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (int, float)):
        return repr(x)
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def decode(value: bytes | None):
    """(userId, movie, rating, timestamp, corrupt) of one record."""
    text = None if value is None else value.decode("utf-8")
    if not text:
        return None, None, None, None, None
    try:
        obj = json.loads(text)
    except ValueError:
        return None, None, None, None, text
    if not isinstance(obj, dict):
        return None, None, None, None, text
    corrupt = None
    movie = obj.get("movie")
    if movie is not None and not isinstance(movie, dict):
        movie, corrupt = None, text
    if isinstance(movie, dict):
        genres = movie.get("genres")
        if genres is not None and not isinstance(genres, list):
            genres, corrupt = None, text
        movie = (as_text(movie.get("movieId")), as_text(movie.get("title")),
                 None if genres is None else tuple(as_text(g) for g in genres))
    return as_text(obj.get("userId")), movie, as_text(obj.get("rating")), as_text(obj.get("timestamp")), corrupt


def to_int(text):
    if text is None or not _INT.fullmatch(text.strip()):
        return None
    v = int(text.strip())
    return v if -(2**63) <= v < 2**63 else None


def to_double(text):
    if text is None or not _NUM.fullmatch(text.strip()):
        return None
    return float(text.strip())


def typed(fields):
    user, movie, rating, ts, _ = fields
    u, m = to_int(user), to_int(None if movie is None else movie[0])
    r, t = to_double(rating), to_int(ts)
    valid = None not in (u, m, r, t) and 1 <= r <= 5 and 0 <= t < MAX_EPOCH
    return u, m, r, t, valid


def reason(value, fields, types):
    text = None if value is None else value.decode("utf-8")
    if not text:
        return "empty"
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    known = isinstance(obj, dict) and any(k in obj for k in ("userId", "movie", "rating", "timestamp"))
    u, m, r, t, valid = types
    if fields[4] is not None or not known:
        return "malformed"
    if u is None:
        return "bad_user"
    if m is None:
        return "bad_movie"
    if r is None or not 1 <= r <= 5:
        return "bad_rating"
    if not valid:
        return "bad_timestamp"
    return None


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def records(tables):
    rows = pq.read_table(os.path.join(tables, "rating_messages.parquet"),
                         columns=["partition", "offset", "value"]).to_pylist()
    return {(r["partition"], r["offset"]): r["value"] for r in rows}


def movie_tuple(m):
    if m is None:
        return None
    return (m["movieId"], m["title"], None if m["genres"] is None else tuple(m["genres"]))


def test_decode_matches_python_json(spark, tables):
    raw = records(tables)
    messages = spark.read.parquet(os.path.join(tables, "rating_messages.parquet"))
    got = {
        (r["partition"], r["offset"]): (r["userId"], movie_tuple(r["movie"]), r["rating"], r["timestamp"], r["corrupt"])
        for r in decode_messages_with_corrupt(messages).collect()
    }
    plain = {(r["partition"], r["offset"]) for r in decode_messages(messages).select("partition", "offset").collect()}
    assert plain == set(got) == set(raw)
    want = {key: decode(value) for key, value in raw.items()}
    assert got == want


def test_typing_and_reasons_match_python(spark, tables):
    raw = records(tables)
    messages = spark.read.parquet(os.path.join(tables, "rating_messages.parquet"))
    typed_rows = {(r["partition"], r["offset"]): (r["user_id"], r["movie_id"], r["rating"], r["ts"], r["valid"])
                  for r in type_events(decode_messages(messages)).collect()}
    screened = {(r["partition"], r["offset"]): (r["reason"], r["value"]) for r in screen_messages(messages).collect()}
    for key, value in raw.items():
        fields = decode(value)
        types = typed(fields)
        assert typed_rows[key] == types, key
        assert screened[key] == (reason(value, fields, types), None if value is None else value.decode("utf-8")), key
    assert len(typed_rows) == len(screened) == len(raw)
