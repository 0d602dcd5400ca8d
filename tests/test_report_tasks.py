"""Reports group a bounded number of ratings per task, however large the files are."""

from __future__ import annotations

import pytest

from marquee.operators import reports
from marquee.session import read_table
from tests.conftest import as_multiset


@pytest.mark.parametrize("name", ["genre_monthly_ratings", "ratings_by_genre", "ratings_by_day", "ratings_by_movie", "popular_movies_top_k"])
def test_a_large_log_is_grouped_by_many_tasks_with_the_same_result(spark, sf001, monkeypatch, name):
    from marquee.plans import reports as plans

    want = as_multiset(getattr(plans, name)(spark, sf001).collect())
    monkeypatch.setattr(reports, "ROWS_PER_TASK", 1000)
    log = read_table(spark, sf001, "ratings")
    dealt = reports.dealt_ratings(log, "movie_id", "user_id")
    assert dealt.rdd.getNumPartitions() == -(-log.count() // 1000)
    got = getattr(plans, name)(spark, sf001)
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().toString()
    assert as_multiset(got.collect()) == want
