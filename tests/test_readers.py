"""File readers on small made-up files with bad fields, short lines and Latin-1 text."""

from __future__ import annotations

import datetime as dt
import os

from marquee.functions.genres import genre_dictionary
from marquee.operators.catalog import item_catalog
from marquee.sources.delimited import (
    read_genre_dictionary,
    read_items_wide,
    read_ratings_tsv,
    read_users_psv,
)
from marquee.sources.jsonl import read_event_feed


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)
    return path


def test_ratings_tsv_bad_fields_become_null(spark, tmp_path):
    # Made-up lines: a bad id, a half star with an epoch beyond 32 bits, a short line.
    path = _write(f"{tmp_path}/ratings/part-0.tsv",
                  "1\t10\t5\t883612799\n1\t11\t3\t883612800\n2\tx\t4\t0\n2\t10\t3.5\t2147483648\n3\t12\n")
    rows = [tuple(r) for r in read_ratings_tsv(spark, os.path.dirname(path)).collect()]
    assert sorted(rows, key=repr) == sorted([
        (1, 10, 5, 883612799), (1, 11, 3, 883612800), (2, None, 4, 0), (2, 10, None, 2147483648), (3, 12, None, None),
    ], key=repr)


def test_users_keep_zip_text_and_blanks(spark, tmp_path):
    # Made-up profiles with zip codes that are not numbers.
    path = _write(f"{tmp_path}/users/u.user", "1|31|F|Other|02139\n2|45|M| other |K1A0B1\n4||M||00501\n")
    rows = sorted(tuple(r) for r in read_users_psv(spark, path).collect())
    assert rows == [(1, 31, "F", "Other", "02139"), (2, 45, "M", " other ", "K1A0B1"), (4, None, "M", None, "00501")]


def test_genres_and_latin1_items(spark, tmp_path):
    # Made-up dictionary with ids out of line order, and an ISO-8859-1 item file.
    gpath = _write(f"{tmp_path}/genre/u.genre", "unknown|0\nChildren's|2\nSci-Fi|1\n")
    genres = read_genre_dictionary(spark, gpath)
    assert [tuple(r) for r in genres.orderBy("line_no").collect()] == [(0, "unknown", 0), (1, "Children's", 2), (2, "Sci-Fi", 1)]
    ipath = _write(f"{tmp_path}/item/u.item", (
        "10|Café Orbit (1983)|07-Mar-1983||http://example.org/10|0|1|1\n"
        "11|Orbit Orbit (1990)|7-Mar-1990||http://example.org/11|0|0|1\n"
        "12|The Long Quiet Harbour (1990)|31-Feb-1990||http://example.org/12|0|2|\n"
        "13|untitled||||1|0|0\n"), encoding="latin-1")
    names = [g for _, g in genre_dictionary(genres)]
    catalog = item_catalog(read_items_wide(spark, ipath, names), genres)
    got = {r["movie_id"]: (r["title"], r["release_date"], r["genre"]) for r in catalog.collect()}
    assert got == {
        10: ("Café Orbit (1983)", dt.date(1983, 3, 7), ["Children's", "Sci-Fi"]),
        11: ("Orbit Orbit (1990)", dt.date(1990, 3, 7), ["Sci-Fi"]),
        12: ("The Long Quiet Harbour (1990)", None, []),
        13: ("untitled", None, ["unknown"]),
    }


def test_event_feed_arrays(spark, tmp_path):
    # Made-up feed files, each one JSON array.
    _write(f"{tmp_path}/feed/a.json", '[{"userId":"1","movie":{"movieId":"10","title":"T","genres":["Sci-Fi"]},'
                                      '"rating":"4.0","timestamp":"883612800"},{"userId":7}]')
    _write(f"{tmp_path}/feed/b.json", '[{"userId":"2","movie":{"movieId":"3","genres":"Drama"}}]')
    rows = sorted((r["userId"], r["movie"]) for r in read_event_feed(spark, f"{tmp_path}/feed").collect())
    assert rows[0][0] == "1" and rows[0][1]["genres"] == ["Sci-Fi"]
    assert rows[1][0] == "2" and rows[1][1]["movieId"] == "3" and rows[1][1]["genres"] is None
    assert rows[2] == ("7", None)


def test_event_feed_repeated_keys_take_the_last_value(spark, tmp_path):
    # Made-up feed file whose events repeat keys inside the movie object and at the top level.
    _write(f"{tmp_path}/feed/a.json",
           '[{"userId":"1","movie":{"movieId":"10","genres":["Sci-Fi"],"genres":"a|b"}},'
           '{"userId":"2","movie":{"movieId":"11","genres":"a|b","genres":["Drama"]}},'
           '{"userId":"3","userId":"4","movie":{"movieId":"12"},"movie":"none"}]')
    rows = {r["userId"]: r["movie"] for r in read_event_feed(spark, f"{tmp_path}/feed").collect()}
    assert rows["1"]["movieId"] == "10" and rows["1"]["genres"] is None
    assert rows["2"]["genres"] == ["Drama"]
    assert rows["4"] is None and "3" not in rows


def test_rating_lines_of_only_tabs_are_rows(spark, tmp_path):
    path = tmp_path / "ratings.tsv"
    path.write_text("1\t2\t3\t4\n\t\t\t\n5\tx\t3.5\t 7\n")
    got = [tuple(r) for r in read_ratings_tsv(spark, str(path)).collect()]
    assert got == [(1, 2, 3, 4), (None, None, None, None), (5, None, None, None)]


def test_event_feed_reads_each_file_once(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"userId": "1", "movie": {"movieId": 7}}, {"userId": "2"}]')
    (tmp_path / "b.json").write_text("[]")
    (tmp_path / "c.json").write_text('[{"userId": ')  # cut off on purpose for the test: gives a row of nulls
    feed = read_event_feed(spark, str(tmp_path))
    assert sorted(r["userId"] or "" for r in feed.collect()) == ["", "1", "2"]
    assert "FileScan text" in feed._jdf.queryExecution().toString()
