"""Column expressions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from marquee.functions.dates import epoch_day_text, iso_date_text, parse_release_date
from marquee.functions.genres import flags_to_labels
from marquee.functions.text import tokens
from marquee.operators.users import recode_occupation


def test_parse_release_date_edge_cases(spark):
    cases = {
        "07-Mar-1983": dt.date(1983, 3, 7),
        "7-Mar-1990": dt.date(1990, 3, 7),
        "31-Feb-1990": None,
        "30-Feb-1990": None,
        "05-January-1964": None,
        "02-Aug-1937 (limited)": None,
        " 07-Mar-1983": None,
        "07-MAR-1983": None,
        "7-Mar-19830": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_release_date(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_iso_text_round_trips(spark):
    df = spark.createDataFrame([(dt.date(1951, 1, 5),), (dt.date(2015, 12, 31),), (None,)], "d date")
    rows = df.select("d", iso_date_text(F.col("d")).alias("iso")).collect()
    for r in rows:
        assert r["iso"] == (r["d"].isoformat() if r["d"] else None)


def test_epoch_day_is_utc_and_bounded(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        cases = {
            883612799: "1997-12-31",  # last second of a day
            883612800: "1998-01-01",  # first second of the next
            0: "1970-01-01",
            2147483648: "2038-01-19",  # beyond 32 bits
            -1: None,
            253402300799: "9999-12-31",
            253402300800: None,
            None: None,
        }
        df = spark.createDataFrame([(k,) for k in cases], "ts bigint")
        got = {r["ts"]: r["day"] for r in df.select("ts", epoch_day_text(F.col("ts")).alias("day")).collect()}
        assert got == cases
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flags_follow_line_order_not_genre_id(spark):
    # Made-up dictionary whose genre ids are out of line order on purpose.
    dictionary = [(0, "unknown"), (1, "Children's"), (2, "Sci-Fi")]
    rows = [("0", "1", "1"), ("0", "0", "1"), ("0", "2", None), ("1", "0", "0"), (" 1", None, "1")]
    df = spark.createDataFrame(rows, "g00 string, g01 string, g02 string")
    got = [r["g"] for r in df.select(flags_to_labels(dictionary).alias("g")).collect()]
    assert got == [["Children's", "Sci-Fi"], ["Sci-Fi"], [], ["unknown"], ["Sci-Fi"]]


def test_recode_occupation_only_exact_other(spark):
    values = ["Other", "other", "OTHER", " Other", None, "writer"]
    df = spark.createDataFrame([(v,) for v in values], "o string")
    got = [r["r"] for r in df.select(recode_occupation(F.col("o")).alias("r")).collect()]
    assert got == ["other", "other", "OTHER", " Other", None, "writer"]


def test_tokens_keep_accents_and_apostrophes(spark):
    df = spark.createDataFrame([("Café Orbit (1983)",), ("Director's Cut",), (None,), ("ŻÓŁTY  x2",)], "t string")
    got = [r["k"] for r in df.select(tokens(F.col("t")).alias("k")).collect()]
    assert got == [["café", "orbit", "1983"], ["director's", "cut"], [], ["żółty", "x2"]]
