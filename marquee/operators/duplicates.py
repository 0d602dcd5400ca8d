"""Movies catalogued under several ids, brought together by their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.operators.ratings import valid_ratings
from marquee.operators.scoring import sized_broadcast
from marquee.session import stored


def title_key(title: Column) -> Column:
    """Lower-case title with single blanks between words and none at the ends; null when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(title), " +", " ")), F.lit(""))


def same_movies(movies: DataFrame) -> DataFrame:
    """(id, movie_id): every catalogued id with the smallest id of its movie.

    Ids that share a title key are one movie, and so are chains of such ids. Each id is linked to the
    smallest id of its title only, so a title with very many ids costs one link for each.
    """
    spark = movies.sparkSession
    keyed = stored(spark, movies.where("movie_id is not null").select(
        F.col("movie_id").alias("id"), title_key(F.col("title")).alias("key")).distinct(), "title-keys")
    first = keyed.where("key is not null").groupBy("key").agg(F.min("id").alias("first"))
    links = keyed.join(first, "key").select(F.col("id").alias("a"), F.col("first").alias("b"))
    merged = connected_components(spark, links).withColumnRenamed("node", "id")
    return keyed.select("id").distinct().join(merged, "id", "left").select("id", F.coalesce("component", "id").alias("movie_id"))


def with_merged_ids(ratings: DataFrame, same: DataFrame) -> DataFrame:
    """``ratings`` with each movie_id replaced by the smallest id of its movie; all rows and other ids stay."""
    moved = same.where("id <> movie_id").select(F.col("id").alias("movie_id"), F.col("movie_id").alias("_first"))
    joined = ratings.join(sized_broadcast(moved), "movie_id", "left")
    return joined.select(*[F.coalesce("_first", "movie_id").alias(c) if c == "movie_id" else c for c in ratings.columns])


def merged_movies(same: DataFrame, merged_ratings: DataFrame) -> DataFrame:
    """One row per movie: its smallest id, all its ids, and the valid ratings and distinct raters of any of them."""
    groups = same.groupBy("movie_id").agg(F.sort_array(F.collect_list("id")).alias("movie_ids"))
    per_user = valid_ratings(merged_ratings).groupBy("movie_id", "user_id").agg(F.count("*").alias("n"))
    rated = per_user.groupBy("movie_id").agg(F.sum("n").alias("ratings"), F.count("*").alias("raters"))
    return groups.join(rated, "movie_id", "left").fillna(0, ["ratings", "raters"])
