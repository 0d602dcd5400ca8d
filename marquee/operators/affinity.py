"""Movies liked by the same users, counted without a trained model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ratings import latest_rating_per_pair
from marquee.operators.scoring import sized_broadcast
from marquee.session import checkpoint_root

#: Stars from which a user likes a movie.
LIKED_STARS = 4
#: Likes of one user that are paired with each other at a time.
CHUNK = 256
#: Most active users whose likes are kept as the bits of one number per movie.
MAX_ACTIVE = 62


def likes(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id) where the user's latest valid rating of the movie has four or five stars."""
    return latest_rating_per_pair(ratings).where(F.col("rating") >= LIKED_STARS).select("user_id", "movie_id")


def shared_likes(liked: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(a, b, both) for a < b: how many users like both movies; pairs without such users have no row.

    ``liked`` has each (user_id, movie_id) once. A user's likes are dealt into chunks of about ``chunk``
    movies and each pair of chunks is a join key of its own, so the pairs of a very active user are formed
    by many tasks, no key having more than a chunk on either side. Counts are combined in each task before
    the shuffle.
    """
    spark = liked.sparkSession
    per_user = liked.groupBy("user_id").agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks"))
    dealt = liked.join(per_user, "user_id").withColumn("chunk", F.pmod(F.xxhash64("movie_id"), F.col("chunks")).cast("int"))
    low = dealt.select("user_id", F.col("movie_id").alias("x"), F.col("chunk").alias("i"),
                       F.explode(F.sequence(F.col("chunk"), F.col("chunks") - 1)).alias("j"))
    high = dealt.select("user_id", F.col("movie_id").alias("y"), F.col("chunk").alias("j"),
                        F.explode(F.sequence(F.lit(0), F.col("chunk"))).alias("i"))
    # A fixed number of partitions: the keys are few bytes but much work, so packing them by size would
    # leave most cores idle.
    key = ["user_id", "i", "j"]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    pairs = low.repartition(tasks, *key).join(high.repartition(tasks, *key), key)
    once = (F.col("i") != F.col("j")) | (F.col("x") < F.col("y"))
    return pairs.where(once).groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("both"))


def liked_together(ratings: DataFrame, k: int = 10, min_both: int = 5) -> DataFrame:
    """Per movie, the ``k`` movies most similar by their fans: (movie_id, rank, other_id, both, similarity).

    Similarity is the users who like both over the users who like either. Partners need ``min_both``
    common fans; ties go to the smaller id. Movies with fewer fans than that are left out before pairs
    are formed, since they cannot have a partner. Of ``min_both`` common fans at least one is not among the
    ``min_both - 1`` users with the most likes, so these users form no pairs, whose number grows with the
    square of their likes. They are counted for the pairs that the others form.
    """
    checkpoint_root(ratings.sparkSession)
    liked = likes(ratings).checkpoint(eager=True)
    per_movie = liked.groupBy("movie_id").agg(F.count("*").alias("fans")).where(F.col("fans") >= min_both)
    most = liked.groupBy("user_id").agg(F.count("*").alias("n")).orderBy(F.col("n").desc(), "user_id").limit(min(max(min_both - 1, 0), MAX_ACTIVE))
    active = [r["user_id"] for r in most.collect()]
    # Bit i is set where the i-th of the most active users likes the movie.
    bit = reduce(lambda bits, i: F.when(F.col("user_id") == active[i], F.lit(1 << i)).otherwise(bits), range(len(active)), F.lit(0)).cast("long")
    by_active = liked.where(F.col("user_id").isin(active)).groupBy("movie_id").agg(F.bit_or(bit).alias("active"))
    fans = sized_broadcast(per_movie.join(by_active, "movie_id", "left").fillna(0, "active").checkpoint(eager=True))
    found = shared_likes(liked.where(~F.col("user_id").isin(active)).join(fans, "movie_id", "left_semi"))
    a, b = (fans.select(F.col("movie_id").alias(side), F.col("fans").alias(f"fans_{side}"), F.col("active").alias(f"active_{side}")) for side in "ab")
    both = F.col("both") + F.bit_count(F.col("active_a").bitwiseAND(F.col("active_b")))
    pairs = found.where(F.col("both") >= min_both - len(active)).join(a, "a").join(b, "b").withColumn("both", both).where(F.col("both") >= min_both).select(
        "a", "b", "both", (F.col("both") / (F.col("fans_a") + F.col("fans_b") - F.col("both"))).alias("similarity"))
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other_id"), "both", "similarity"),
        F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other_id"), "both", "similarity"))).alias("p")).select("p.*")
    best = Window.partitionBy("movie_id").orderBy(F.col("similarity").desc(), "other_id")
    return sides.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "movie_id", "rank", "other_id", "both", "similarity")
