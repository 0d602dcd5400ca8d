"""Near-duplicate documents by SimHash fingerprints, found through deletion-variant signatures.

A 64-bit fingerprint is cut into so few segments that of two fingerprints within the bit limit one
segment differs by at most one bit. Each segment is indexed once per bit, with that bit deleted, so
close fingerprints always meet under an equal key; every meeting is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.session import stored

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased, words are runs without space or U+0009-U+000D, repeats count. A text
    shorter than one shingle is hashed whole; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    first = np.concatenate(([0], ends))[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first.tolist(), (last - 1).tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """``text_fingerprint`` of a column, in Arrow batches."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(of, "long")(text)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(start, width) of the fewest segments of which one differs by at most one bit."""
    n = max_bits // 2 + 1
    edges = [round(64 * k / n) for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _variants(fingerprint: Column, max_bits: int) -> Column:
    """One key per segment and deleted bit: a hash of the bit's place and the segment's other bits."""
    keys = []
    for start, width in segments(max_bits):
        for bit in range(start, start + width):
            mask = (((1 << width) - 1) << start) & ~(1 << bit)
            signed = mask - (1 << 64) if mask >= 1 << 63 else mask
            keys.append(F.xxhash64(F.lit(bit), fingerprint.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def _bridges(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs that connect whatever is linked inside one large bucket, without all its pairs.

    Leaders absorb everything within the limit. Two leaders' followers can only be linked if the
    leaders differ by at most three limits, so only such groups, still unconnected, are compared.
    """
    out: list[tuple[int, int]] = []
    groups: list[np.ndarray] = []
    left = np.arange(len(prints))
    while left.size:
        near = np.bitwise_count(prints[left] ^ prints[left[0]]) <= max_bits
        groups.append(left[near])
        out += [(int(left[0]), int(i)) for i in left[near][1:]]
        left = left[~near]
    parent = list(range(len(groups)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    leaders = prints[[g[0] for g in groups]]
    for i, group in enumerate(groups):
        for j in np.flatnonzero(np.bitwise_count(leaders[i + 1:] ^ leaders[i]) <= 3 * max_bits) + i + 1:
            if root(i) == root(int(j)):
                continue
            for a in group:
                close = np.flatnonzero(np.bitwise_count(prints[groups[j]] ^ prints[a]) <= max_bits)
                if close.size:
                    out.append((int(a), int(groups[j][close[0]])))
                    parent[root(int(j))] = root(i)
                    break
    return out


def _bucket_links(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Verified links inside runs of equal keys; ``keys`` is sorted."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(keys)])))
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    size_of = np.repeat(sizes, sizes)
    small = np.flatnonzero((size_of > 1) & (size_of <= 32))
    for gap in range(1, 32):
        small = small[small + gap < len(keys)]
        small = small[keys[small] == keys[small + gap]]
        if not small.size:
            break
        close = small[np.bitwise_count(prints[small] ^ prints[small + gap]) <= max_bits]
        a.append(ids[close])
        b.append(ids[close + gap])
    for k in np.flatnonzero(sizes > 32):
        run = slice(starts[k], starts[k] + sizes[k])
        if pairs := _bridges(prints[run], max_bits):
            i, j = np.array(pairs).T
            a.append(ids[run][i])
            b.append(ids[run][j])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct ``fingerprint`` and ``id`` longs. Keys are sorted by Spark (spilling to
    disk), and a task holds one key's rows at a time.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["key"].iloc[-1]
            if held and held[0]["key"].iloc[-1] == last:
                held.append(batch)
                continue
            cut = int(np.searchsorted(batch["key"].to_numpy(), last))
            whole = pd.concat([*held, batch.iloc[:cut]])
            held = [batch.iloc[cut:]]
            if len(whole):
                yield _bucket_links(whole["key"].to_numpy(), whole["fingerprint"].to_numpy().view(np.uint64), whole["id"].to_numpy(), max_bits)
        if held:
            whole = pd.concat(held)
            yield _bucket_links(whole["key"].to_numpy(), whole["fingerprint"].to_numpy().view(np.uint64), whole["id"].to_numpy(), max_bits)

    keyed = prints.select("fingerprint", "id", F.explode(_variants(F.col("fingerprint"), max_bits)).alias("key"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInPandas(link, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document: the smallest id reachable over close fingerprints.

    Equal fingerprints are merged first, so thousands of copies cost one row in the search. Texts
    without words have fingerprint zero and link like any other. Rows without a doc_id link with
    nothing and have a null component; rows that share a doc_id count as one document.
    """
    prints = stored(spark, docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id"))
    distinct = stored(spark, distinct, "distinct-fingerprints")
    components = connected_components(spark, fingerprint_links(distinct, max_bits))
    reached = distinct.join(components, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(reached, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group; rows without an id, and repeated rows of one id, all stay."""
    found = near_duplicates(spark, docs.select("doc_id", "text"), shingle, max_bits)
    others = stored(spark, found.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti")
