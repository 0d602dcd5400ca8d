"""Streams over a topic dump split into several files: equal to batch, restartable, exactly once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from marquee.operators.events import valid_typed_events
from marquee.session import read_table, scratch_path


@pytest.fixture(scope="module")
def topic(spark, sf01):
    """The sf0.01 topic dump rewritten as six files, each holding a slice of offsets."""
    messages = read_table(spark, sf01, "rating_messages")
    base = scratch_path(spark, "topic-files")
    slices = messages.withColumn("slice", F.pmod(F.col("offset"), F.lit(6)))
    for i in range(6):
        slices.where(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(f"{base}/all/part{i}")
    return messages, base


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _stage(base: str, upto: int, target: str) -> None:
    """Make files 0..upto-1 visible in ``target`` (a topic folder that grows between runs)."""
    base, target = _local(base), _local(target)
    os.makedirs(target, exist_ok=True)
    for i in range(upto):
        src = f"{base}/all/part{i}"
        for name in os.listdir(src):
            if name.endswith(".parquet") and not os.path.exists(f"{target}/{i}-{name}"):
                os.link(f"{src}/{name}", f"{target}/{i}-{name}")


def test_replay_round_trip_equals_built_events(spark, sf001):
    from marquee.operators.events import build_events
    from marquee.operators.ratings import export_side
    from marquee.plans.catalog import load_catalog
    from marquee.plans.storage import replay_rating_feed

    got = replay_rating_feed(spark, sf001)
    built = build_events(export_side(read_table(spark, sf001, "ratings")), load_catalog(spark, sf001)).select(
        "userId", F.col("movie.movieId").alias("movieId"), F.col("movie.title").alias("title"),
        F.col("movie.genres").alias("genres"), "rating", "timestamp")
    assert got.count() == built.count()
    assert got.exceptAll(built).count() == 0 and built.exceptAll(got).count() == 0
