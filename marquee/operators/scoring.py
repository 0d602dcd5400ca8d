"""Scoring with latent-factor tables: predictions, unrated candidates and top-k recommendations.

Factor tables have one row per id with a ``features`` array; a predicted rating is the dot
product of a user's and a movie's features (no bias, no clipping).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.vectors import dot
from marquee.operators.ranking import global_row_number
from marquee.operators.ratings import rated_pairs, valid_ratings
from marquee.session import stored

# A factor table is broadcast to a join only when its estimated size is within this budget.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Top lists: factor values that a task holds of its users, and of one band of movies (movies are dealt
# into bands by the length of their factors, longest first).
USER_VALUES = 2**20
ITEM_VALUES = 2**21
# Small inputs are spread over the cores in blocks of at least this many users.
LEAST_USERS = 256
# Users of similar taste rule out movies together, first in large groups, then in small ones.
LARGE_GROUP = 2048
SMALL_GROUP = 128
# A task scores one small group against this many movies at a time.
SCORE_STEP = 1024
# Room for rounding in the bound on a score, which is rounded to 32 bits.
BOUND_SLACK = 1 + 1e-6
# Blocks where every pair is returned: a task hands over about four million scored pairs at a time.
ALL_PAIRS_USER_BLOCK = 1024
ALL_PAIRS_ITEM_BLOCK = 4096

CANDIDATE_SCHEMA = "user_id bigint, movie_id bigint, score float"


def _value_bytes(dt: T.DataType) -> int:
    """Bytes of one value: 4 for 32-bit numbers, 8 for 64-bit ones, 16 for anything else."""
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType)):
        return 8
    return 16


def estimated_row_bytes(df: DataFrame) -> int:
    """Bytes per row of ``df``, from its schema and the array lengths of its first row.

    Factor tables hold one fixed-length feature array per row, so one row gives the width of all.
    """
    arrays = [f for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    width = 16 + sum(_value_bytes(f.dataType) for f in df.schema.fields if f not in arrays)
    if not arrays:
        return width
    row = df.select(*[F.size(f.name) for f in arrays]).first()
    if row is None:
        return width
    return width + sum(16 + max(n, 0) * _value_bytes(f.dataType.elementType) for n, f in zip(row, arrays))


def sized_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows fit in ``max_bytes``, else unchanged.

    The row limit follows from the estimated row width, and only that many rows plus one are
    counted. Above the bound the join falls back to a shuffle join, where adaptive execution can
    still split skewed partitions.
    """
    max_rows = max(1, max_bytes // estimated_row_bytes(df))
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def predict(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
            user_col: str = "user_id", movie_col: str = "movie_id", out: str = "prediction") -> DataFrame:
    """Pairs scored by the dot product of their factors; pairs lacking either side are dropped.

    Skew on a hot movie is absorbed by broadcasting the (size-checked) movie factors; the user
    side is joined by hash, where adaptive skew-join handling applies.
    """
    users = user_factors.select(F.col("id").alias(user_col), F.col("features").alias("_uf"))
    items = item_factors.select(F.col("id").alias(movie_col), F.col("features").alias("_if"))
    return (
        pairs.join(users, user_col)
        .join(sized_broadcast(items), movie_col)
        .withColumn(out, dot("_uf", "_if").cast("float"))
        .drop("_uf", "_if")
    )


def als_predict(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Every rating row scored; rows of cold-start users or movies are dropped."""
    scored = predict(ratings.select("user_id", "movie_id", "rating"), user_factors, item_factors)
    return scored.select("user_id", "movie_id", "rating", "prediction")


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: scored rows and the root mean squared error (null with no rows)."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def known_items(item_factors: DataFrame) -> DataFrame:
    """Movie ids known to a model."""
    return item_factors.select("id")


def candidate_pairs(item_factors: DataFrame, user_id: int) -> DataFrame:
    """One user paired with every model-known movie id, named for scoring."""
    return item_factors.select(F.lit(user_id).cast("bigint").alias("user_id"), F.col("id").alias("movie_id"))


def unrated_items(item_factors: DataFrame, ratings: DataFrame, user_id: int) -> DataFrame:
    """Model-known movie ids the user has not rated (any rating counts as rated)."""
    history = ratings.where((F.col("user_id") == F.lit(user_id)) & F.col("movie_id").isNotNull()).select(
        F.col("movie_id").alias("id")
    )
    return known_items(item_factors).join(history, "id", "left_anti")


def score_unrated_for_user(user_factors: DataFrame, item_factors: DataFrame, ratings: DataFrame,
                           user_id: int) -> DataFrame:
    """A prediction for every model-known movie the user has not rated; none without factors.

    The user's factor row (at most one, ids are unique) is broadcast to the item factors.
    """
    user = user_factors.where(F.col("id") == F.lit(user_id)).select(
        F.col("id").alias("user_id"), F.col("features").alias("_uf")
    )
    items = unrated_items(item_factors, ratings, user_id)
    return (
        item_factors.join(items, "id", "left_semi")
        .withColumn("user_id", F.lit(user_id).cast("bigint"))
        .join(F.broadcast(user), "user_id")
        .select("user_id", F.col("id").alias("movie_id"), dot("_uf", "features").cast("float").alias("als_prediction"))
    )


def _block_scores(_key, users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
    """Scores of every unrated pair of one (user block, movie block) cell of the score matrix.

    The user side holds the block's factor rows (``kind`` 0) and the block's rated pairs
    (``kind`` 1), so rated movies are masked out inside the task.
    """
    factors = users[users["kind"] == 0]
    if factors.empty or items.empty:
        return pd.DataFrame({"user_id": [], "movie_id": [], "score": []})
    items = items.sort_values("id", kind="stable")
    ids = items["id"].to_numpy(dtype=np.int64)
    item_mat = np.stack(items["features"].to_numpy()).astype(np.float64)
    uids = factors["user_id"].to_numpy(dtype=np.int64)
    user_mat = np.stack(factors["features"].to_numpy()).astype(np.float64)
    rows, cols = _rated_cells(users[users["kind"] == 1], uids, ids)
    unrated = np.ones((len(uids), len(ids)), dtype=bool)
    unrated[rows, cols] = False
    r, c = np.nonzero(unrated)
    scores = (user_mat @ item_mat.T).astype(np.float32)
    return pd.DataFrame({"user_id": uids[r], "movie_id": ids[c], "score": scores[r, c]})


def _rated_cells(rated: pd.DataFrame, uids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the rated pairs among ``uids`` x ``ids``; pairs outside are left out."""
    rows = pd.Index(uids).get_indexer(rated["user_id"].to_numpy(dtype=np.int64))
    movies, order = rated["movie_id"].to_numpy(dtype=np.int64), np.argsort(ids, kind="stable")
    cols = order[np.searchsorted(ids, movies, sorter=order).clip(0, len(ids) - 1)]
    known = (rows >= 0) & (ids[cols] == movies)
    return rows[known], cols[known]


def _user_blocks(spark: SparkSession, n_users: int, user_block: int) -> int:
    """At least two user blocks per core while blocks keep enough users each, so small inputs spread evenly."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, math.ceil(n_users / user_block), min(2 * cores, math.ceil(n_users / LEAST_USERS)))


def _cell_partitions(spark: SparkSession, cells: int) -> int:
    """Shuffle partitions for ``cells`` groups: four each, so that few share one, up to the session's number (at least two per core).

    The factor rows are small next to the scoring work, so letting adaptive execution coalesce partitions
    by bytes would pack many cells per task.
    """
    return min(4 * cells, max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism))


def _block(c: str, n: int) -> Column:
    return F.pmod(F.xxhash64(F.col(c).cast("bigint")), F.lit(n)).cast("int")


def _all_candidates(user_rows: DataFrame, history: DataFrame, item_factors: DataFrame, n_users: int,
                    user_block: int, item_block: int) -> DataFrame:
    """(user, movie, score) of every unrated pair, from a blocked user x movie matrix.

    Users are hashed into A blocks and movies into B blocks; each user factor row is replicated
    to the B movie blocks and each movie row to the A user blocks, while each rated pair goes to
    the one cell of its user and movie, unreplicated. A cogroup on (user block, movie block)
    hands each task one bounded cell, where scores are computed with BLAS and rated movies masked.
    """
    n_items = item_factors.count()
    spark = user_rows.sparkSession
    if n_users == 0 or n_items == 0:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    a, b = _user_blocks(spark, n_users, user_block), max(1, math.ceil(n_items / item_block))
    features = user_rows.schema["features"].dataType
    factor_rows = user_rows.select(
        F.col("user_id").cast("bigint").alias("user_id"), "features",
        F.lit(None).cast("bigint").alias("movie_id"), F.lit(0).alias("kind"),
        _block("user_id", a).alias("ub"), F.explode(F.sequence(F.lit(0), F.lit(b - 1))).alias("ib"),
    )
    rated = history.select(
        F.col("user_id").cast("bigint").alias("user_id"), F.lit(None).cast(features).alias("features"),
        F.col("movie_id").cast("bigint").alias("movie_id"), F.lit(1).alias("kind"),
        _block("user_id", a).alias("ub"), _block("movie_id", b).alias("ib"),
    )
    items = item_factors.select(
        F.col("id").cast("bigint").alias("id"), "features",
        _block("id", b).alias("ib"), F.explode(F.sequence(F.lit(0), F.lit(a - 1))).alias("ub"),
    )
    partitions = _cell_partitions(spark, a * b)
    left = factor_rows.unionByName(rated).repartition(partitions, "ub", "ib")
    right = items.repartition(partitions, "ub", "ib")
    return left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib")).applyInPandas(_block_scores, CANDIDATE_SCHEMA)


def _matrix(features: pd.Series) -> np.ndarray:
    """A column of equally long arrays as the rows of one matrix."""
    return np.concatenate(features.to_list()).reshape(len(features), -1).astype(np.float64)


def _alike(directions: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers in groups of at most ``size`` rows that point in similar directions."""
    groups, waiting = [], [np.arange(len(directions))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            groups.append(rows)
            continue
        x = directions[rows]
        half = len(rows) // 2
        order = np.argpartition(x[:, np.argmax(np.ptp(x, axis=0))], half)
        waiting += [rows[order[:half]], rows[order[half:]]]
    return groups


def _reach(users: np.ndarray, movies: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """For each column of ``movies``, a bound on its product with any row of ``users`` (of length 1 or 0).

    The users lie in a cone around their mean direction. A movie within the cone can reach its full length;
    one outside reaches most with the nearest edge of the cone. ``squares`` are the movies' squared lengths.
    """
    middle = users.mean(axis=0)
    length = np.linalg.norm(middle)
    if length < 1e-3:
        return np.sqrt(squares)
    middle /= length
    cosine = np.float32(max((users @ middle).min() - 1e-5, -1.0))
    sine = np.sqrt(1 - cosine * cosine)
    along = middle @ movies
    aside = np.sqrt(np.maximum(squares - along * along, 0))
    inside = along * sine >= aside * cosine
    return np.where(inside, np.sqrt(squares), along * cosine + aside * sine)


def _kth_best(users: np.ndarray, movies: np.ndarray, some: np.ndarray, rated: tuple[np.ndarray, np.ndarray], k: int) -> np.ndarray:
    """Each user's ``k``-th best score with ``movies``, whose places are ``some``, without the (row, place) pairs ``rated``."""
    if len(some) < k:
        return np.full(len(users), -2, np.float32)
    scores = users @ movies
    rows, cols = rated
    order = np.argsort(some)
    at = order[np.searchsorted(some, cols, sorter=order).clip(0, len(some) - 1)]
    known = some[at] == cols
    scores[rows[known], at[known]] = -2
    return np.partition(scores, -k, axis=1)[:, -k]


def _best_of_band(k: int):
    """Pandas function giving each user of a (user block, movie band) cell their ``k`` best unrated movies there.

    Users who point in similar directions share a bound on what a movie can score with any of them. Only
    movies that could reach the ``k``-th best score already known for one of the group, or the ``floor`` that
    their row names, are scored. The bounds only rule movies out: scores and order are exact.
    """

    def run(_key, users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        factors = users[users["kind"] == 0]
        out = [pd.DataFrame({"user_id": [], "movie_id": [], "score": []})]
        if factors.empty or items.empty:
            return out[0]
        items = items.sort_values("id", kind="stable")
        ids, item_mat = items["id"].to_numpy(dtype=np.int64), _matrix(items["features"])
        user_mat = _matrix(factors["features"])
        # Bounds are taken in 32 bits between users of length 1 and movies of length 1 at most.
        longest = np.linalg.norm(item_mat, axis=1).max() or 1.0
        lengths = np.linalg.norm(user_mat, axis=1)
        lengths[lengths == 0] = 1.0
        slack = np.float32((user_mat.shape[1] + 8) * 2.0**-22)
        directions = (user_mat / lengths[:, None]).astype(np.float32)
        # A last row of ones takes each user's least useful score off in the same product.
        with_one = np.vstack([(item_mat / longest).T, np.ones(len(ids))]).astype(np.float32)
        movies = with_one[:-1]
        squares = np.einsum("ij,ij->j", movies, movies)
        groups = [[large[small] for small in _alike(directions[large], SMALL_GROUP)] for large in _alike(directions, LARGE_GROUP)]
        order = np.concatenate([small for large in groups for small in large])
        user_mat, directions, scale = user_mat[order], directions[order], lengths[order] * longest
        uids = factors["user_id"].to_numpy(dtype=np.int64)[order]
        floors = factors["floor"].to_numpy(dtype=np.float64, na_value=-np.inf)[order]
        least = np.maximum(floors / scale, -2).astype(np.float32)
        rated, seen = _rated_cells(users[users["kind"] == 1], uids, ids)
        pairs = np.sort(rated * len(ids) + seen)
        rated, seen = np.divmod(pairs, len(ids))

        def seen_by(lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
            a, b = np.searchsorted(rated, [lo, hi])
            return rated[a:b] - lo, seen[a:b]

        def best_of(lo: int, hi: int, near: np.ndarray, near_one: np.ndarray, cols: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, ...]:
            """(user, score, movie) of the best among ``near[cols]`` for users ``lo`` to ``hi``; none that scores below ``cut`` counts."""
            worst, last = floors[lo:hi].astype(np.float32), np.full(hi - lo, len(ids))
            best = np.empty(0, np.int64), np.empty(0, np.float32), np.empty(0, np.int64)
            wanted = near_one[:, cols]
            over, waiting, held = np.empty((hi - lo, SCORE_STEP), np.float32), [], 0
            for at in range(0, len(cols), SCORE_STEP):
                some = wanted[:, at:at + SCORE_STEP]
                useful = np.matmul(np.hstack([directions[lo:hi], -cut[:, None]]), some, out=over[:, :some.shape[1]]).max(axis=0) >= 0
                waiting.append(at + np.flatnonzero(useful))
                held += len(waiting[-1])
                if held < SCORE_STEP and at + SCORE_STEP < len(cols):
                    continue
                some = np.concatenate(waiting)
                waiting, held = [], 0
                pair = np.flatnonzero(np.hstack([directions[lo:hi], -cut[:, None]]) @ wanted[:, some] >= 0)
                user, movie = np.divmod(pair, max(1, len(some)))
                movie = near[cols[some[movie]]]
                score = np.einsum("ij,ij->i", user_mat[lo + user], item_mat[movie]).astype(np.float32)
                keep = (score > worst[user]) | ((score == worst[user]) & (movie < last[user]))
                if len(pairs):
                    pair = (lo + user) * len(ids) + movie
                    keep &= pairs[np.searchsorted(pairs, pair).clip(0, len(pairs) - 1)] != pair
                user, score, movie = (np.concatenate([x, y[keep]]) for x, y in zip(best, (user, score, movie)))
                order = np.lexsort((movie, -score, user))
                user, score, movie = user[order], score[order], movie[order]
                rank = np.arange(len(user)) - np.searchsorted(user, user)
                full = rank == k - 1
                worst[user[full]], last[user[full]] = score[full], movie[full]
                cut = np.maximum(cut, np.maximum(worst / scale[lo:hi], -2).astype(np.float32) - slack)
                best = tuple(x[rank < k] for x in (user, score, movie))
            return best

        def likeliest(reach: np.ndarray, n: int) -> np.ndarray:
            return np.argpartition(reach, -n)[-n:] if n < len(reach) else np.arange(len(reach))

        hi = 0
        for large in groups:
            lo, hi = hi, hi + sum(map(len, large))
            reach = _reach(directions[lo:hi], movies, squares)
            some = likeliest(reach, max(512, 4 * k))
            least[lo:hi] = np.maximum(least[lo:hi], _kth_best(directions[lo:hi], movies[:, some], some, seen_by(lo, hi), k) - slack)
            near = np.flatnonzero(reach >= least[lo:hi].min() - slack)
            near_one, near_squares = with_one[:, near], squares[near]
            end = lo
            for small in large:
                start, end = end, end + len(small)
                mat, floor = directions[start:end], least[start:end]
                reach = _reach(mat, near_one[:-1], near_squares)
                some = likeliest(reach, max(64, 4 * k))
                floor = np.maximum(floor, _kth_best(mat, near_one[:-1, some], near[some], seen_by(start, end), k) - slack)
                user, score, movie = best_of(start, end, near, near_one, np.flatnonzero(reach >= floor.min() - slack), floor - slack)
                out.append(pd.DataFrame({"user_id": uids[start + user], "movie_id": ids[movie], "score": score}))
        return pd.concat(out[1:], ignore_index=True)

    return run


def _best_candidates(user_rows: DataFrame, history: DataFrame, item_factors: DataFrame, n_users: int, k: int,
                     user_block: int, item_block: int) -> DataFrame:
    """(user, movie, score) rows that hold every user's ``k`` best unrated movies.

    All users meet the band of movies with the longest factors first. Only users whose k-th best score a
    shorter movie could still reach go on to further bands, as far as that is so. The result is exact for
    any factors; the more the lengths differ, the fewer pairs are scored.
    """
    n_items = item_factors.count()
    spark = user_rows.sparkSession
    if n_users == 0 or n_items == 0:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    a, b = _user_blocks(spark, n_users, user_block), math.ceil(n_items / item_block)
    features = user_rows.schema["features"].dataType
    users = user_rows.select(F.col("user_id").cast("bigint").alias("user_id"), "features", _block("user_id", a).alias("ub"))
    rated = history.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("movie_id").cast("bigint").alias("movie_id"),
                           _block("user_id", a).alias("ub"))
    items = item_factors.select(F.col("id").cast("bigint").alias("id"), "features")

    def best(users: DataFrame, rated: DataFrame, items: DataFrame, cells: int) -> DataFrame:
        left = users.select("*", F.lit(None).cast("bigint").alias("movie_id"), F.lit(0).alias("kind")).unionByName(
            rated.select("*", F.lit(None).cast(features).alias("features"), F.lit(None).cast("float").alias("floor"), F.lit(1).alias("kind")))
        partitions = _cell_partitions(spark, cells)
        return left.repartition(partitions, "ub", "ib").groupBy("ub", "ib").cogroup(
            items.repartition(partitions, "ub", "ib").groupBy("ub", "ib")).applyInPandas(_best_of_band(k), CANDIDATE_SCHEMA)

    every_block = F.explode(F.sequence(F.lit(0), F.lit(a - 1))).alias("ub")
    if b > 1:
        length = F.sqrt(dot("features", "features"))
        placed = global_row_number(items.withColumn("length", length), [F.col("length").desc(), F.col("id")], "place")
        items = placed.withColumn("ib", F.floor((F.col("place") - 1) / item_block).cast("int"))
    else:
        items = items.withColumn("ib", F.lit(0))
    found = best(users.select("*", F.lit(0).alias("ib"), F.lit(None).cast("float").alias("floor")), rated.withColumn("ib", F.lit(0)),
                 items.where("ib = 0").select("id", "features", "ib", every_block), a)
    if b == 1:
        return found
    found = stored(spark, found, "best-of-longest")
    # One length per band; bands get shorter, so those that a user still needs come first.
    longest = [r["longest"] for r in items.where("ib > 0").groupBy("ib").agg(F.max("length").alias("longest")).orderBy("ib").collect()]
    floors = found.groupBy("user_id").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") == k).drop("n")
    reach = F.sqrt(dot("features", "features")) * BOUND_SLACK
    bands = F.size(F.filter(F.array(*map(F.lit, longest)), lambda x: F.col("floor").isNull() | (x * F.col("reach") >= F.col("floor"))))
    more = stored(spark, users.join(floors, "user_id", "left").withColumn("reach", reach).withColumn("bands", bands).drop("reach").where("bands > 0"), "users-to-go-on")
    cells = more.groupBy("ub").agg(F.max("bands").alias("bands")).select(F.col("ub").alias("ub"), F.explode(F.sequence(F.lit(1), "bands")).alias("ib"))
    n_cells = cells.count()
    if not n_cells:
        return found
    band_of = sized_broadcast(items.where("ib > 0").select(F.col("id").alias("movie_id"), "ib"))
    rated = rated.join(band_of, "movie_id").join(more.select("user_id", "bands"), "user_id").where("ib <= bands").drop("bands")
    further = best(more.select("user_id", "features", "ub", "floor", F.explode(F.sequence(F.lit(1), "bands")).alias("ib")), rated,
                   items.select("id", "features", "ib").join(F.broadcast(cells), "ib"), n_cells)
    return found.unionByName(further)


def _served(user_factors: DataFrame, users: DataFrame | None) -> DataFrame:
    """Factor rows of the served users (all users with factors when ``users`` is None)."""
    rows = user_factors.select(F.col("id").alias("user_id"), "features")
    if users is not None:
        rows = rows.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return rows


def recommend_top_k(user_factors: DataFrame, item_factors: DataFrame, ratings: DataFrame,
                    k: int = 10, users: DataFrame | None = None, user_block: int | None = None,
                    item_block: int | None = None) -> DataFrame:
    """Per user with factors: the k best-scored model-known movies the user has not rated.

    Ties go to the smaller movie id; rank is 1..k. ``users`` (a DataFrame with ``user_id``)
    restricts the users served. A user has at most k candidates from each band of movies that
    could hold one of their best, however many movies the user rated; a per-user ``row_number``
    (planned with a window group limit) keeps the best k. Blocks of users and bands of movies follow
    from the width of the factors unless given.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    history = rated_pairs(ratings)
    if users is not None:
        history = history.join(users.select("user_id").distinct(), "user_id", "left_semi")
    bound = user_factors.count() if users is None else users.count()
    if user_block is None or item_block is None:
        first = item_factors.select(F.size("features").alias("width")).first()
        width = max(1, first["width"]) if first else 1
        user_block, item_block = user_block or max(1, USER_VALUES // width), item_block or max(1, ITEM_VALUES // width)
    candidates = _best_candidates(_served(user_factors, users), history, item_factors, bound, k, user_block, item_block)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "movie_id", "score")
    )


def score_unrated(user_factors: DataFrame, item_factors: DataFrame, ratings: DataFrame,
                  users: DataFrame, user_block: int = ALL_PAIRS_USER_BLOCK,
                  item_block: int = ALL_PAIRS_ITEM_BLOCK) -> DataFrame:
    """For a batch of users: a prediction for every model-known movie each has not rated.

    The batch's distinct ids are checkpointed once (a small table), so a batch derived from a
    costly plan, such as the users active on the topic, is computed once for sizing the blocks
    and for both joins.
    """
    from marquee.session import checkpoint_root

    checkpoint_root(ratings.sparkSession)
    batch = users.select("user_id").distinct().checkpoint(eager=True)
    history = rated_pairs(ratings).join(batch, "user_id", "left_semi")
    candidates = _all_candidates(_served(user_factors, batch), history, item_factors, batch.count(), user_block, item_block)
    return candidates.select("user_id", "movie_id", F.col("score").alias("als_prediction"))


def recommend_with_titles(user_factors: DataFrame, item_factors: DataFrame, ratings: DataFrame,
                          catalog: DataFrame, user_id: int, k: int = 10) -> DataFrame:
    """One user's top-k unseen movies with a title and genre list from the catalog."""
    order = [F.col("score").desc(), F.col("movie_id").asc()]
    scored = score_unrated_for_user(user_factors, item_factors, ratings, user_id).withColumnRenamed("als_prediction", "score")
    top = scored.orderBy(*order).limit(k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)).cast("int"))
    # One title and genre list per catalog movie, so the top list is computed once and joined.
    info = (
        catalog.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.min(F.struct("title", "genre")).alias("info"))
    )
    return top.join(info, "movie_id", "left").select(
        "rank", "movie_id", "score", F.col("info.title").alias("title"), F.col("info.genre").alias("genre")
    )


def cold_start_report(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Users and movies of valid ratings without factors, and the rating rows they affect.

    One scan of the log: each valid row yields its (side, id) pair for both sides, reduced to a
    row count per id map-side before the shuffle, then anti-joined with the factor ids of that
    side. Both sides always get a row, zero when nothing is missing.
    """
    pairs = valid_ratings(ratings).select(
        F.explode(F.array(
            F.struct(F.lit("user").alias("side"), F.col("user_id").alias("id")),
            F.struct(F.lit("item").alias("side"), F.col("movie_id").alias("id")),
        )).alias("p")
    ).select("p.side", "p.id")
    per_id = pairs.groupBy("side", "id").agg(F.count(F.lit(1)).alias("n"))
    known = user_factors.select(F.lit("user").alias("side"), "id").unionByName(
        item_factors.select(F.lit("item").alias("side"), "id")
    )
    missing = per_id.join(known, ["side", "id"], "left_anti")

    def side(name: str):
        on = F.col("side") == F.lit(name)
        return F.struct(
            F.lit(name).alias("side"),
            F.count_if(on).cast("bigint").alias("ids"),
            F.coalesce(F.sum(F.when(on, F.col("n"))), F.lit(0)).cast("bigint").alias("rows"),
        )

    totals = missing.agg(F.array(side("user"), side("item")).alias("sides"))
    return totals.select(F.explode("sides").alias("s")).select("s.side", "s.ids", "s.rows")


def recommend_new_users(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                        k: int = 10, reg: float = 0.15) -> DataFrame:
    """Top-k unseen movies for raters the model has no factors for.

    Their factors are folded in from their valid ratings against the fixed movie factors (one
    regularised least-squares solve per user), then ranked exactly like ``recommend_top_k``.
    The rows of those users are found in one pass over the log and checkpointed (a small share
    of it), so the fold-in and the exclusion of rated movies both read that copy.
    """
    from marquee.operators.model import fold_in_users
    from marquee.session import checkpoint_root

    checkpoint_root(ratings.sparkSession)
    known = user_factors.select(F.col("id").alias("user_id"))
    new_rows = ratings.where(F.col("user_id").isNotNull()).join(known, "user_id", "left_anti").checkpoint(eager=True)
    # The folded-in factors (one small row per new user) are checkpointed too: counting them to
    # size the score blocks would otherwise run the fold-in a second time.
    folded = fold_in_users(new_rows, item_factors, reg).select(
        F.col("user_id").alias("id"), F.col("features").cast("array<float>").alias("features")
    ).checkpoint(eager=True)
    return recommend_top_k(folded, item_factors, new_rows, k)
