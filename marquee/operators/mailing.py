"""One featured movie per user, with no movie going to too many users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.scoring import sized_broadcast
from marquee.session import checkpoint_root


def assign_offers(offers: DataFrame, most: int) -> DataFrame:
    """Choose among ``offers`` (user_id, movie_id, score), best score first: one per user, ``most`` per movie.

    An offer is chosen unless its user has a better chosen one or its movie has ``most`` better chosen
    ones; equal scores go to the smaller user_id, then the smaller movie_id. Users and movies rank
    offers alike, so this is their only stable matching, found in rounds: every user asks for their
    best offer still open, and a movie asked for by ``most`` users closes all offers below the last of
    them. Only a cutoff per movie passes from round to round. It ends when no movie is asked for too
    often.
    """
    if most < 1:
        raise ValueError(f"a movie must be allowed at least one user, got {most}")
    checkpoint_root(offers.sparkSession)
    offers = offers.select("user_id", "movie_id", "score").repartition("user_id").persist()
    by_rank = Window.partitionBy("movie_id").orderBy(F.col("score").desc(), "user_id")
    open_offers = offers
    try:
        while True:
            asked = open_offers.groupBy("user_id").agg(F.max(F.struct("score", (-F.col("movie_id")).alias("last_id"))).alias("best")).select(
                "user_id", (-F.col("best.last_id")).alias("movie_id"), "best.score")
            ranked = asked.withColumn("place", F.row_number().over(by_rank)).where(F.col("place") <= most + 1)
            ends = ranked.where(F.col("place") >= most).checkpoint(eager=True)
            if ends.where(F.col("place") > most).isEmpty():
                return asked.checkpoint(eager=True)
            cutoffs = ends.where(F.col("place") == most).select(
                "movie_id", F.col("score").alias("last_score"), F.col("user_id").alias("last_user"))
            still_open = F.col("last_score").isNull() | (F.col("score") > F.col("last_score")) | (
                (F.col("score") == F.col("last_score")) & (F.col("user_id") <= F.col("last_user")))
            open_offers = offers.join(sized_broadcast(cutoffs), "movie_id", "left").where(still_open)
    finally:
        offers.unpersist()
