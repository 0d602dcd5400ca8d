"""User profile jobs: lookups and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import users as usr
from marquee.session import read_table


def lookup_user(spark: SparkSession, tables_dir: str, user_id: int = 123) -> DataFrame:
    """The profile of one user id, or no row."""
    return usr.lookup_user(read_table(spark, tables_dir, "users"), user_id)


def lookup_users_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per user id found in the rating log."""
    return usr.lookup_users_batch(read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "ratings"))


def user_profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids with several profile rows, and how many distinct versions they have."""
    return usr.profile_conflicts(read_table(spark, tables_dir, "users"))


# Reference SQL (DuckDB dialect). Where rows with one id differ, the smallest profile is chosen.
_ONE_PROFILE = """
SELECT user_id, age, gender, occupation, zip FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY age NULLS FIRST, gender NULLS FIRST,
                               occupation NULLS FIRST, zip NULLS FIRST) AS rn
  FROM users WHERE user_id IS NOT NULL) WHERE rn = 1
"""

LOOKUP_USER_SQL = f"SELECT * FROM ({_ONE_PROFILE}) WHERE user_id = 123"

LOOKUP_USERS_BATCH_SQL = f"""
SELECT * FROM ({_ONE_PROFILE}) WHERE user_id IN (SELECT user_id FROM ratings WHERE user_id IS NOT NULL)
"""

USER_PROFILE_CONFLICTS_SQL = """
SELECT user_id, sum(n) AS copies, count(*) AS versions
FROM (SELECT user_id, age, gender, occupation, zip, count(*) AS n FROM users GROUP BY ALL)
GROUP BY user_id HAVING sum(n) > 1
"""
