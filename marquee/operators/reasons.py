"""Why a movie is recommended: the liked movie most similar to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import dot
from marquee.operators.affinity import likes
from marquee.operators.scoring import sized_broadcast


def with_reasons(top: DataFrame, ratings: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``top`` (user_id, rank, movie_id) with the most similar movie that the user likes.

    Similarity is the cosine of the movies' factors. Each like is compared with its user's short list
    in whatever task holds it, and tasks keep only the best per list entry before the shuffle, so a
    user's likes are never gathered. ``because`` and ``similarity`` are null where nothing liked is
    similar. ``top`` is read twice and should be a stored table.
    """
    factors = sized_broadcast(item_factors.select(F.col("id").alias("movie_id"), "features", F.sqrt(dot("features", "features")).alias("length")))
    shown = top.join(factors, "movie_id").select(
        "user_id", "rank", F.col("features").alias("shown"), F.col("length").alias("shown_length"))
    liked = likes(ratings).join(factors, "movie_id")
    lengths = F.col("length") * F.col("shown_length")
    similarity = F.when(lengths > 0, F.round(dot("features", "shown") / lengths, 9)).otherwise(0.0)
    best = (
        liked.join(shown, "user_id")
        .select("user_id", "rank", similarity.alias("similarity"), (-F.col("movie_id")).alias("last_id"))
        .where(F.col("similarity") > 0)
        .groupBy("user_id", "rank").agg(F.max(F.struct("similarity", "last_id")).alias("best"))
    )
    return top.join(best, ["user_id", "rank"], "left").select(
        "user_id", "rank", "movie_id", (-F.col("best.last_id")).alias("because"), "best.similarity")
