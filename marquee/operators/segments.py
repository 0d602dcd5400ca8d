"""Audience segments: users of similar taste, grouped by their factors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

SEGMENT_SEED = 20240601
#: Iterations at most, and how far every centre may still move when a grouping counts as settled.
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def _nearest(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, place of the nearest centre, squared distance to it) of a batch's points."""
    x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    away = (centres**2).sum(axis=1) - 2 * x @ centres.T
    return x, away.argmin(axis=1), np.maximum(away.min(axis=1) + (x**2).sum(axis=1), 0)


def _sums(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Per grouping and segment of ``centres``: its users' summed features, their number and their summed squared distance."""
    groupings, k, rank = centres.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((groupings, k, rank + 2))
        for batch in batches:
            n = batch.column(1).to_numpy().astype(np.float64)
            for sums, grouping in zip(total, centres):
                x, place, distance = _nearest(batch, grouping)
                sums += ((place[:, None] == np.arange(k)) * n[:, None]).T @ np.column_stack([x, np.ones(len(x)), distance])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    parts = points.select("features", "n").mapInArrow(add, "sums array<double>").toArrow()["sums"]
    return sum(part.values.to_numpy() for part in parts).reshape(groupings, k, rank + 2)


def _settled(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centres of the best of several groupings, all improved in the same passes over the points until they settle."""
    going = np.arange(len(centres))
    for _ in range(MAX_ITERATIONS):
        sums = _sums(points, centres[going])
        users = sums[:, :, -2:-1]
        moved = np.where(users > 0, sums[:, :, :-2] / np.maximum(users, 1), centres[going])
        far = np.linalg.norm(moved - centres[going], axis=2).max(axis=1) > TOLERANCE
        centres[going] = moved
        going = going[far]
        if not len(going):
            break
    sums = _sums(points, centres)
    # A grouping with an empty segment counts only if no start fills them all.
    return centres[min(range(len(centres)), key=lambda i: (-(sums[i, :, -2] > 0).sum(), sums[i, :, -1].sum()))]


def fit_segments(user_factors: DataFrame, k: int = 8, seed: int = SEGMENT_SEED, starts: int = 6) -> tuple[DataFrame, DataFrame]:
    """((user_id, segment), (segment, centre)): ``k`` segments, numbered from 1, and the means of their users' features.

    k-means from ``starts`` seeds at the same time, of which the grouping with the least squared distance is kept. Users with
    equal features are one weighted point and so share a segment. With no more than ``k`` different
    feature lists, each is a segment of its own.
    """
    if k < 1:
        raise ValueError(f"the number of segments must be at least 1, got {k}")
    checkpoint_root(user_factors.sparkSession)
    features = F.col("features").cast("array<double>")
    users = user_factors.select(F.col("id").alias("user_id"), features.alias("features"))
    points = users.groupBy("features").agg(F.count("*").alias("n")).checkpoint(eager=True)
    different = points.limit(k + 1).collect()
    if len(different) <= k:
        centres = user_factors.sparkSession.createDataFrame(
            [(i, features) for i, features in enumerate(sorted(r["features"] for r in different), 1)], "segment int, features array<double>")
        assigned = users.join(F.broadcast(centres), "features")
    else:
        points = points.withColumn("vector", array_to_vector("features")).persist()
        try:
            first = [KMeans(k=k, seed=seed + start, featuresCol="vector", weightCol="n", maxIter=1).fit(points).clusterCenters() for start in range(starts)]
            # A start may find fewer centres; a repeated one is an empty segment.
            best = _settled(points, np.array([[*found, *[found[-1]] * (k - len(found))] for found in first]))

            def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_nearest(batch, best)[1] + 1, pa.int32())], ["features", "segment"])

            grouped = points.select("features").mapInArrow(assign, "features array<double>, segment int").checkpoint(eager=True)
        finally:
            points.unpersist()
        assigned = users.join(grouped, "features")
    rank = len(different[0]["features"]) if different else 0
    centres = assigned.groupBy("segment").agg(F.array(*[F.avg(F.get("features", F.lit(i))) for i in range(rank)]).cast("array<double>").alias("centre"))
    return assigned.select("user_id", "segment"), centres
