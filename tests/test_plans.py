"""Physical plans: no Python rows in hot paths, filters and columns pushed to the scan."""

from __future__ import annotations

import contextlib
import io
import re

from marquee.plans import catalog, recommend, reports, users


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_catalog_has_no_python_worker(spark, sf01):
    text = plan_text(catalog.item_catalog(spark, sf01))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_user_lookup_pushes_filter_to_scan(spark, sf01):
    text = plan_text(users.lookup_user(spark, sf01, 123))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(user_id,123\)", text)


def test_report_reads_only_needed_columns(spark, sf01):
    text = plan_text(reports.ratings_by_movie(spark, sf01))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:int,timestamp:bigint>" in text
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert all(f"IsNotNull({c})" in pushed for c in ("user_id", "movie_id", "rating", "timestamp"))
    assert "GreaterThanOrEqual(rating,1)" in pushed and "LessThanOrEqual(rating,5)" in pushed


def test_single_user_scoring_broadcasts_one_row(spark, sf01):
    text = plan_text(recommend.recommend_unrated_for_user(spark, sf01, 123))
    assert "BroadcastHashJoin" in text


def rating_log_scans(df) -> int:
    """Scans of the rating log in the plan, counting a reused exchange as no new scan."""
    return len(re.findall(r"Scan parquet [^\n]*\n(?:[^\n]*\n){0,3}?Location: [^\n]*ratings\.parquet", plan_text(df)))


def test_reports_scan_the_rating_log_once(spark, sf01):
    for df in (
        reports.popular_movies_top_k(spark, sf01),
        reports.ratings_by_day(spark, sf01),
        reports.ratings_profile(spark, sf01),
        reports.genre_monthly_ratings(spark, sf01),
        recommend.cold_start_report(spark, sf01),
    ):
        assert rating_log_scans(df) == 1


def test_top_k_has_no_anti_join_over_candidates(spark, sf01):
    text = plan_text(recommend.recommend_top_k(spark, sf01))
    assert "FlatMapCoGroupsInPandas" in text and "LeftAnti" not in text
    assert "WindowGroupLimit" in text
