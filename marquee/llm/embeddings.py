"""Near-duplicate embeddings through a robust-pruned neighbour graph.

Vectors are assigned to their nearest cluster centres, more than one each, so that shards overlap.
Every shard builds a pruned neighbour graph, whose separate parts are joined wherever two vectors are
close enough; the adjacency lists of a vector from all its shards are united; then each vector's range
is expanded over the graph from the vector itself, which reaches all its links in the shard. Links are
verified by cosine in double precision, and counted in one shard only, so no pair of vectors ever
leaves a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.session import stored

#: Rows that a task compares at most; a larger shard is split into blocks, compared two by two.
CELL_ROWS = 2048
#: Vectors wanted per cluster, the most clusters, and the sampled vectors per cluster they are fitted on.
CLUSTER_ROWS, MAX_CLUSTERS, SAMPLE_ROWS = 1000, 4096, 40
_VECTOR = "id long, weight long, unit array<double>, shards array<int>"


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cluster_centres(sample: np.ndarray, k: int, rounds: int = 8, seed: int = 42) -> np.ndarray:
    """Spherical k-means centres of a sample of unit vectors."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), min(k, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def pruned_neighbours(cosine: np.ndarray, threshold: float, degree: int, alpha: float = 1.2, pool: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Edges (row, neighbour) between rows within the threshold: each row's nearest first, skipping whatever
    lies closer, by the factor alpha, to a neighbour already taken."""
    n = len(cosine)
    pool = min(pool, n - 1)
    if pool < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    near = np.where(cosine >= threshold, cosine, -np.inf)
    np.fill_diagonal(near, -np.inf)
    found = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
    distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, found, axis=1), 0))
    alive = np.isfinite(distance)
    out = np.full((n, degree), -1)
    rows = np.arange(n)
    for k in range(degree):
        best = np.where(alive, distance, np.inf).argmin(axis=1)
        has = alive[rows, best]
        if not has.any():
            break
        taken = found[rows, best]
        out[has, k] = taken[has]
        between = np.sqrt(np.maximum(2 - 2 * cosine[taken[:, None], found], 0))
        alive &= alpha * between > distance
        alive[rows, best] = False
    row, k = np.nonzero(out >= 0)
    return row, out[row, k]


def parts(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``n`` rows reaches over the edges a-b, followed either way."""
    root = np.arange(n)
    while True:
        lowest, joined = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(joined, root[a], lowest)
        np.minimum.at(joined, root[b], lowest)
        joined = joined[joined]
        if (joined == root).all():
            return root
        root = joined


def join_parts(cosine: np.ndarray, threshold: float, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edges a-b and the closest edges between parts that they leave separate, until no two rows
    within the threshold lie in different parts.

    The nearest neighbours of a vector in a dense group all belong to that group, so pruned lists alone
    can leave out every edge to another group close by.
    """
    rows = np.arange(len(cosine))
    while True:
        root = parts(len(cosine), a, b)
        across = np.where(root[:, None] != root[None, :], cosine, -np.inf)
        best = across.argmax(axis=1)
        value = across[rows, best]
        ends = np.nonzero(value >= threshold)[0]
        if not len(ends):
            return a, b
        ends = ends[np.lexsort((-value[ends], root[ends]))]
        ends = ends[np.unique(root[ends], return_index=True)[1]]
        a, b = np.concatenate([a, ends]), np.concatenate([b, best[ends]])


def _cells(members: DataFrame) -> DataFrame:
    """Deal each shard's rows to cells of at most ``CELL_ROWS``; in a split shard every two blocks share a cell."""
    sizes = members.groupBy("shard").count()
    half = CELL_ROWS // 2
    blocks = F.when(F.col("count") <= CELL_ROWS * 3 // 4, 1).otherwise(F.ceil(F.col("count") / (half * 3 // 4))).cast("int")
    dealt = members.join(F.broadcast(sizes.select("shard", blocks.alias("blocks"))), "shard")  # at most MAX_CLUSTERS rows
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")


def _build(threshold: float, degree: int):
    def build(cell: pd.DataFrame) -> pd.DataFrame:
        x, ids = np.stack(cell["unit"].to_numpy()), cell["id"].to_numpy()
        cosine = x @ x.T
        a, b = join_parts(cosine, threshold, *pruned_neighbours(cosine, threshold, degree))
        order = np.argsort(a, kind="stable")
        linked, starts = np.unique(a[order], return_index=True)
        lists = np.split(ids[b[order]], starts[1:]) if len(linked) else []
        return pd.DataFrame({"id": ids[linked], "near": pd.Series(lists, dtype=object)})

    return build


def _search(threshold: float):
    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id", ignore_index=True)
        ids, shard, weight = cell["id"].to_numpy(), cell["shard"].iloc[0], cell["weight"].to_numpy()
        linked, row = np.concatenate(cell["near"].to_numpy()).astype(np.int64), np.repeat(np.arange(len(ids)), cell["near"].map(len))
        place = np.minimum(np.searchsorted(ids, linked), len(ids) - 1)
        here = ids[place] == linked
        root = parts(len(ids), row[here], place[here])
        x, shards, block = np.stack(cell["unit"].to_numpy()), np.stack(cell["shards"].to_numpy()), cell["block"].to_numpy()
        split = cell["low"].iloc[0] != cell["high"].iloc[0]
        links = np.zeros(len(ids), np.int64)
        order = np.argsort(root, kind="stable")
        for part in np.split(order, np.nonzero(np.diff(root[order]))[0] + 1):
            found = x[part] @ x[part].T >= threshold
            np.fill_diagonal(found, False)
            # A pair counts in the smallest shard that both share, and there in the cell of their two blocks.
            for a in shards[part].T:
                for b in shards[part].T:
                    found &= ~((a[:, None] == b[None, :]) & (a[:, None] < shard))
            if split:
                found &= block[part][:, None] != block[part][None, :]
            links[part] = found @ weight[part]
        return pd.DataFrame({"id": ids, "links": links, "root": ids[root]})

    return search


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.95, overlap: int = 3, degree: int = 24) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for vectors linked at ``threshold`` cosine or more.

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing, nor do
    vectors of different length. Equal vectors are merged first and counted as often as they occur.
    """
    rows = stored(spark, vectors.select(F.col("vec_id").cast("long"), F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"),
                                        _usable(F.col("embedding")).alias("usable"), "embedding"), "vectors")
    usable = rows.where("usable and vec_id is not null")
    merged = stored(spark, usable.groupBy("h1", "h2").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding"))
                    .withColumn("dims", F.size("embedding")), "distinct-vectors")
    parts = [_shard_links(spark, merged.where(F.col("dims") == d["dims"]), d["dims"], d["count"], threshold, overlap, degree)
             for d in merged.groupBy("dims").count().collect()]  # embeddings of one model have one length
    groups = merged.select("h1", "h2", "id", "weight")
    if parts:
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        components = connected_components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        groups = groups.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
    else:
        groups = groups.withColumn("links", F.lit(0)).withColumn("component", F.lit(None).cast("long"))
    groups = groups.select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "id").alias("component"), F.lit(True).alias("usable"))
    out = rows.select("vec_id", "h1", "h2", "usable").join(groups, ["h1", "h2", "usable"], "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _shard_links(spark: SparkSession, merged: DataFrame, dims: int, count: int, threshold: float, overlap: int, degree: int) -> DataFrame:
    """(id, links, root) per cell for vectors of one length."""
    clusters = min(MAX_CLUSTERS, -(-count // CLUSTER_ROWS))
    share = min(1.0, 2 * clusters * SAMPLE_ROWS / count)
    sample = merged.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 20)) <= int(share * (1 << 20))).select("embedding").limit(2 * clusters * SAMPLE_ROWS)
    centres = cluster_centres(_unit(sample.toPandas()["embedding"]), clusters) if clusters > 1 else np.zeros((1, dims))
    most = min(overlap, len(centres))

    def assign(batches):
        for batch in batches:
            if len(batch):
                x = _unit(batch["embedding"])
                near = np.argpartition(-(x @ centres.T), most - 1, axis=1)[:, :most]
                yield pd.DataFrame({"id": batch["id"], "weight": batch["weight"], "unit": list(x), "shards": list(near.astype(np.int32))})

    members = merged.select("id", "weight", "embedding").mapInPandas(assign, _VECTOR).withColumn("shard", F.explode("shards"))
    cells = stored(spark, _cells(stored(spark, members, "shard-members")), "shard-cells")
    key = ["shard", "low", "high"]
    lists = cells.groupBy(*key).applyInPandas(_build(threshold, degree), "id long, near array<long>")
    united = stored(spark, lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "neighbour-lists")
    return stored(spark, cells.join(united, "id").groupBy(*key).applyInPandas(_search(threshold), "id long, links long, root long"), "vector-links")


def exact_links(vectors: DataFrame, queries: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links) of the ``queries`` vectors against all ``vectors`` by brute force, to audit recall.

    The queries are a stated small set: they are held in memory and sent to every task.
    """
    asked = queries.where(_usable(F.col("embedding"))).select("vec_id", "embedding").toPandas()
    x, ids = _unit(asked["embedding"]), asked["vec_id"].to_numpy()

    def count(batches):
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            if len(batch):
                total += ((x @ _unit(batch["embedding"]).T >= threshold) & (ids[:, None] != batch["vec_id"].to_numpy()[None, :])).sum(axis=1)
        yield pd.DataFrame({"vec_id": ids, "n_links": total})

    found = vectors.where(_usable(F.col("embedding"))).select("vec_id", "embedding").mapInPandas(count, "vec_id long, n_links long")
    return found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
