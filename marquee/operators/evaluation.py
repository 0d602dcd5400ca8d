"""Ranking quality of recommendation lists, judged by what users went on to like."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.affinity import LIKED_STARS
from marquee.operators.events import valid_typed_events
from marquee.operators.ranking import global_row_number
from marquee.operators.ratings import rated_pairs, valid_ratings
from marquee.operators.scoring import recommend_top_k, sized_broadcast
from marquee.session import checkpoint_root


def newly_liked(messages: DataFrame, ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id) of valid live events with four stars or more on movies the log has no rating for."""
    liked = valid_typed_events(messages).where(F.col("rating") >= LIKED_STARS).select("user_id", "movie_id").distinct()
    return liked.join(rated_pairs(ratings), ["user_id", "movie_id"], "left_anti")


def popularity(item_factors: DataFrame, ratings: DataFrame) -> DataFrame:
    """(movie_id, place): the model's movies numbered from 1, most distinct raters first, then smaller id."""
    pairs = valid_ratings(ratings).select("user_id", "movie_id").distinct()
    raters = pairs.groupBy("movie_id").agg(F.count("*").alias("raters"))
    counted = item_factors.select(F.col("id").alias("movie_id")).join(raters, "movie_id", "left").fillna(0, "raters")
    return global_row_number(counted, [F.col("raters").desc(), F.col("movie_id")], "place").select("movie_id", "place")


def popular_unrated(users: DataFrame, ratings: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, movie_id): each user's ``k`` most popular movies that they have not rated.

    The places between a user's rated movies are the unrated ones, so the list is read off the gaps: a user
    costs their own ratings and ``k`` rows, never the whole catalog.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    last = places.agg(F.coalesce(F.max("place"), F.lit(0)).alias("n")).first()["n"]
    by_place = sized_broadcast(places)
    rated = rated_pairs(ratings).join(users.select("user_id"), "user_id", "left_semi").join(by_place, "movie_id")
    # Place 0 stands before the first movie, so that the places up to the first rated one are a gap as well.
    marks = rated.select("user_id", "place").unionByName(users.select("user_id", F.lit(0).cast("long").alias("place")))
    order = Window.partitionBy("user_id").orderBy("place")
    gaps = marks.select("user_id", "place", F.lead("place", 1, last + 1).over(order).alias("next"),
                        (F.col("place") - F.dense_rank().over(order) + 1).alias("before"))
    gaps = gaps.where((F.col("before") < k) & (F.col("next") > F.col("place") + 1))
    end = F.least(F.col("next") - 1, F.col("place") + k - F.col("before"))
    listed = gaps.select("user_id", "before", F.posexplode(F.sequence(F.col("place") + 1, end)).alias("at", "place"))
    return listed.join(by_place, "place").select("user_id", (F.col("before") + F.col("at") + 1).cast("int").alias("rank"), "movie_id")


def list_quality(lists: DataFrame, liked: DataFrame, methods: list[str], k: int) -> DataFrame:
    """A row per method: users, and their mean precision, recall and ndcg at ``k``.

    ``lists`` has (method, user_id, rank, movie_id) and ``liked`` distinct (user_id, movie_id); every user of
    ``liked`` counts, with zeros if their list has no hit or is missing. Without users the means are null.
    """
    gain = 1 / F.log2(F.col("rank") + 1.0)
    hits = lists.join(liked, ["user_id", "movie_id"]).groupBy("method", "user_id").agg(
        F.count("*").alias("hits"), F.sum(gain).alias("gained"))
    best = [math.fsum(1 / math.log2(r + 1) for r in range(1, n + 1)) for n in range(1, k + 1)]
    per_user = liked.groupBy("user_id").agg(F.count("*").alias("liked"))
    per_user = per_user.withColumn("ideal", F.element_at(F.array(*map(F.lit, best)), F.least("liked", F.lit(k)).cast("int")))
    scored = per_user.select("*", F.explode(F.array(*map(F.lit, methods))).alias("method")).join(hits, ["method", "user_id"], "left")
    means = scored.fillna(0, ["hits", "gained"]).groupBy("method").agg(
        F.count("*").alias("users"), F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("liked")).alias("recall"), F.avg(F.col("gained") / F.col("ideal")).alias("ndcg"))
    every = liked.sparkSession.createDataFrame([(m,) for m in methods], "method string")
    return every.join(F.broadcast(means), "method", "left").fillna(0, "users")


def evaluate_recommendations(ratings: DataFrame, messages: DataFrame, user_factors: DataFrame,
                             item_factors: DataFrame, k: int = 10) -> DataFrame:
    """Do users go on to like the model's top ``k``, and would the most popular movies have done as well?

    Only users with factors who liked a new movie on the live topic are judged, so lists are made for
    them alone. Movies rated before are in neither list.
    """
    checkpoint_root(ratings.sparkSession)
    known = user_factors.select(F.col("id").alias("user_id"))
    liked = newly_liked(messages, ratings).join(known, "user_id", "left_semi").checkpoint(eager=True)
    users = liked.select("user_id").distinct()
    model = recommend_top_k(user_factors, item_factors, ratings, k, users)
    popular = popular_unrated(users, ratings, popularity(item_factors, ratings), k)
    lists = model.select(F.lit("model").alias("method"), "user_id", "rank", "movie_id").unionByName(
        popular.select(F.lit("popular").alias("method"), "user_id", "rank", "movie_id"))
    return list_quality(lists, liked, ["model", "popular"], k)
