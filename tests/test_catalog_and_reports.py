"""Laws of paging and of the approximate reports."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import reports as rep
from marquee.operators.ratings import valid_ratings
from marquee.plans.catalog import load_catalog
from marquee.session import read_table


def test_keyset_paging_visits_every_id_once(spark, odd):
    catalog = load_catalog(spark, odd).where(F.col("movie_id").isNotNull())
    pages, after = [], None
    while True:
        page = [r["movie_id"] for r in cat.page_after(catalog, after, 7).collect()]
        if not page:
            break
        pages.append(page)
        after = page[-1]
    visited = [i for page in pages for i in page]
    assert visited == sorted(visited)
    for earlier, later in zip(pages, pages[1:]):
        assert earlier[-1] < later[0]  # no id is split across two pages
    ids = sorted({r["movie_id"] for r in catalog.select("movie_id").collect()})
    assert sorted(set(visited)) == ids


def test_offset_pages_tile_the_catalog(spark, sf01):
    catalog = load_catalog(spark, sf01)
    n = catalog.count()
    positions = []
    for page in range(0, n // 50 + 2):
        rows = cat.paginate(catalog, page, 50).collect()  # page 0 is clamped to the first page
        if page == 0:
            assert [r["pos"] for r in rows] == list(range(1, 51))
            continue
        positions += [r["pos"] for r in rows]
    assert positions == list(range(1, n + 1))


def test_paging_rejects_bad_sizes(spark, sf001):
    catalog = load_catalog(spark, sf001)
    users = read_table(spark, sf001, "users")
    with pytest.raises(ValueError):
        cat.paginate(catalog, 1, 0)
    with pytest.raises(ValueError):
        cat.browse_page(catalog, users, 123, 0, 12)
    with pytest.raises(ValueError):
        cat.page_count(catalog, 0)
    assert cat.browse_page(catalog, users, -5, 1, 12).count() == 0


def test_approx_distinct_within_five_percent(spark, sf01):
    ratings = read_table(spark, sf01, "ratings")
    est = {r["movie_id"]: r["raters"] for r in rep.approx_distinct_raters(ratings).collect()}
    exact = {r["movie_id"]: r["n"] for r in valid_ratings(ratings).groupBy("movie_id").agg(
        F.countDistinct("user_id").alias("n")).collect()}
    exact[None] = valid_ratings(ratings).select("user_id").distinct().count()
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf01):
    ratings = read_table(spark, sf01, "ratings")
    got = {r["movie_id"]: r for r in rep.rating_quantiles(ratings).collect()}
    stars = valid_ratings(ratings).select("movie_id", "rating").toPandas()
    for movie, sub in stars.groupby("movie_id"):
        values = np.sort(sub.rating.to_numpy())
        n = len(values)
        row = got[movie]
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert lo <= hi and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ratings_profile_matches_a_direct_count(spark, data_root, scale):
    import pyarrow.parquet as pq

    from marquee.operators.reports import PROFILE_RANGES
    from marquee.plans import reports

    tables = f"{data_root}/{scale}"
    rows = pq.read_table(f"{tables}/ratings.parquet").to_pylist()
    got = {r["column"]: r for r in reports.ratings_profile(spark, tables).collect()}
    assert set(got) == set(PROFILE_RANGES)
    for column, (lo, hi) in PROFILE_RANGES.items():
        values = [r[column] for r in rows if r[column] is not None]
        p = got[column]
        assert (p["rows"], p["nulls"]) == (len(rows), len(rows) - len(values))
        assert (p["min_value"], p["max_value"]) == (min(values), max(values))
        assert p["out_of_range"] == sum(1 for v in values if not lo <= v <= hi)
        exact = len(set(values))
        assert abs(p["distinct_values"] - exact) <= 0.1 * exact, column


def test_ratings_profile_on_small_odd_rows(spark):
    schema = "user_id bigint, movie_id bigint, rating int, timestamp bigint"
    # Made-up rating rows: stars 0 and 6, a zero and a millisecond epoch, and null ids.
    rows = [(1, 10, 5, 883612800), (1, 10, 0, 0), (None, 11, 6, 1545663557000), (2, None, 3, None)]
    got = {r["column"]: tuple(r)[1:] for r in rep.ratings_profile(spark.createDataFrame(rows, schema)).collect()}
    # (rows, nulls, distinct, min, max, out_of_range)
    assert got["user_id"] == (4, 1, 2, 1, 2, 0)
    assert got["movie_id"] == (4, 1, 2, 10, 11, 0)
    assert got["rating"] == (4, 0, 4, 0, 6, 2)
    assert got["timestamp"] == (4, 1, 3, 0, 1545663557000, 2)
    empty = {r["column"]: tuple(r)[1:] for r in rep.ratings_profile(spark.createDataFrame([], schema)).collect()}
    assert all(v == (0, 0, 0, None, None, 0) for v in empty.values()) and len(empty) == 4
