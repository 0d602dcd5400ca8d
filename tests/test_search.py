"""Ranked title search on a tiny made-up catalog."""

from __future__ import annotations

import pytest

from marquee.operators.search import best_title_match, search_titles

CATALOG = "movie_id bigint, title string, release_date date, url string, genre array<string>"


@pytest.fixture()
def catalog(spark):
    # Made-up titles covering an accent, a repeated word and a title with no query word.
    rows = [
        (10, "Café Orbit (1983)", None, "http://example.org/10", ["Sci-Fi"]),
        (11, "Orbit Orbit (1990)", None, "http://example.org/11", []),
        (12, "The Long Quiet Harbour (1990)", None, "http://example.org/12", []),
        (13, "untitled", None, None, ["unknown"]),
        (13, "untitled", None, None, ["unknown"]),  # exact repeat, counted once
    ]
    return spark.createDataFrame(rows, CATALOG)


def ranked(df):
    return [(r["movie_id"], round(r["score"], 6)) for r in df.orderBy("rank").collect()]


def test_single_term(catalog):
    assert ranked(search_titles(catalog, "orbit")) == [(11, 0.953077), (10, 0.693147)]


def test_any_term_case_insensitive(catalog):
    assert ranked(search_titles(catalog, "CAFÉ 1990")) == [(10, 1.203973), (11, 0.693147), (12, 0.544616)]


def test_accents_are_not_folded(catalog):
    assert search_titles(catalog, "cafe").count() == 0
    assert best_title_match(catalog, "cafe").count() == 0


def test_best_match_has_catalog_columns(catalog):
    row = best_title_match(catalog, "orbit harbour").first()
    assert row["movie_id"] == 11 and row["url"] == "http://example.org/11" and row["genre"] == []


def test_stored_index_gives_the_same_ranking(spark, catalog):
    from marquee.operators.search import rank_matches, read_title_index, score_postings, write_title_index
    from marquee.session import scratch_path

    path = scratch_path(spark, "title-index")
    write_title_index(catalog, path)
    postings, stats = read_title_index(spark, path)
    assert ranked(rank_matches(score_postings(postings, stats, "CAFÉ 1990"))) == [
        (10, 1.203973), (11, 0.693147), (12, 0.544616)]
    plan = score_postings(postings, stats, "orbit")._jdf.queryExecution().executedPlan().toString()
    assert "In(term, [orbit])" in plan or "EqualTo(term,orbit)" in plan
