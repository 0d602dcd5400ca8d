"""User profiles: recoding, lookups and duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["user_id", "age", "gender", "occupation", "zip"]


def recode_occupation(occupation: Column) -> Column:
    """'Other' becomes 'other'; every other value, null included, is unchanged."""
    return F.when(occupation == F.lit("Other"), F.lit("other")).otherwise(occupation)


def recoded_users(users: DataFrame) -> DataFrame:
    """Every users row with its occupation recoded."""
    return users.withColumn("occupation", recode_occupation(F.col("occupation")))


def lookup_user(users: DataFrame, user_id: int) -> DataFrame:
    """One profile row for the id, or no row; the id filter is pushed to the scan.

    When rows with the id differ, the smallest (age, gender, occupation, zip) is returned, so
    repeated lookups agree.
    """
    return one_profile_per_user(users.where(F.col("user_id") == F.lit(user_id)))


def one_profile_per_user(users: DataFrame) -> DataFrame:
    """One (deterministic) row per non-null user id."""
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct(*PROFILE_COLUMNS[1:])).alias("p"))
        .select("user_id", "p.*")
    )


def lookup_users_batch(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Profiles of every user id found in the rating log, one per id, in one pass of joins.

    Both sides are reduced to one row per user id before a semi join on that id, so the join
    reuses the aggregation's hash partitioning and no user id is ever hot.
    """
    raters = ratings.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return one_profile_per_user(users).join(raters, "user_id", "left_semi")


def stable_profiles(users: DataFrame) -> DataFrame:
    """Profiles of ids whose users rows all agree; conflicting ids are left out.

    The rows of an id agree exactly when their smallest and largest profile are equal (nulls
    equal to nulls), so one combinable aggregation per id decides it in a single shuffle.
    """
    profile = F.struct(*PROFILE_COLUMNS[1:])
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(profile).alias("lo"), F.max(profile).alias("hi"))
        .where(F.col("lo").eqNullSafe(F.col("hi")))
        .select("user_id", "lo.*")
    )


def profile_conflicts(users: DataFrame) -> DataFrame:
    """User ids (null included) with more than one row: copies and distinct versions."""
    return (
        users.groupBy(*PROFILE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("copies") > 1)
    )
