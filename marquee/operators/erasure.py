"""Erasing users from stored collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.events import typed_id
from marquee.operators.events import decode_messages_with_corrupt, value_text
from marquee.operators.scoring import sized_broadcast
from marquee.sources import store

#: Column that names the user, per collection. Messages name theirs inside the payload.
USER_COLUMNS = {"users": "user_id", "ratings": "user_id", "rating_messages": None, "user_factors": "id"}


def split_by_user(rows: DataFrame, user_column: str | None, ids: DataFrame, erased: bool) -> DataFrame:
    """The rows of the users in ``ids`` (user_id), or all others, unchanged.

    Without a user column the rows are topic records. A record whose payload is not empty but has no
    readable user id goes with the erased ones, since its text may still name one of the users.
    """
    ids = sized_broadcast(ids.select(F.col("user_id").alias("_user")).distinct())
    if user_column:
        return rows.join(ids, rows[user_column] == ids["_user"], "left_semi" if erased else "left_anti")
    decoded = decode_messages_with_corrupt(rows.withColumn("_row", F.struct(*rows.columns)))
    named = decoded.select("_row", typed_id(F.col("userId")).alias("_id"))
    text = F.coalesce(F.length(value_text(F.col("_row.value"))), F.lit(0))
    marked = named.join(ids, F.col("_id") == F.col("_user"), "left")
    gone = F.col("_user").isNotNull() | (F.col("_id").isNull() & (text > 0))
    return marked.where(gone if erased else ~gone).select("_row.*")


def erase_users(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Rewrite every collection under ``root`` without the users in ``ids``: (store, erased, kept).

    The rows to keep are first written beside a collection and then take its place. A run that breaks
    off in between leaves the complete copy, from which the next run goes on, so repeating it always
    ends in the same collections. Fails if a collection still holds one of the users afterwards.
    """
    counts = []
    for name, user_column in USER_COLUMNS.items():
        aside = f"{name}_kept"
        if not store.is_complete(spark, root, name):
            store.overwrite(store.read(spark, root, aside), root, name)
        rows = store.read(spark, root, name)
        before = rows.count()
        store.overwrite(split_by_user(rows, user_column, ids, erased=False), root, aside)
        store.overwrite(store.read(spark, root, aside), root, name)
        kept = store.read(spark, root, name)
        if not split_by_user(kept, user_column, ids, erased=True).isEmpty():
            raise RuntimeError(f"{name} still holds users who were to be erased")
        left = kept.count()
        counts.append((name, before - left, left))
    return spark.createDataFrame(counts, "store string, erased bigint, kept bigint")
