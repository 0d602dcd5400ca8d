"""Long byte strings that occur more than once, by sorted suffixes with induced common prefixes.

Sorting every suffix of a large corpus writes many times its size, so only sampled suffixes are
sorted. Every string of ``length`` bytes names one of its positions as its anchor, by its content
alone: the smallest hash of ``GRAM`` bytes inside it. Equal strings therefore meet at equal anchors.
The text after and before the anchors of one kind is sorted and the common prefixes of neighbours are
taken; whether a string that starts d bytes before its anchor occurs again is then induced from those
two orders, for every d, without looking at the text again. Spark's shuffle sorts the anchors on disk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import stored

GRAM = 32
#: Bits for a place inside a stretch of text that is scanned at once.
_PLACE_BITS = 24
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)
_SCAN_BYTES = 1 << 21
#: Anchors of one kind beyond this number are compared string by string in a distributed aggregation.
GROUP_ROWS = 20_000
_TEXT = ["h1", "h2"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place, by doubling."""
    h, size, base = _mixed(np.arange(1, 257, dtype=np.uint64))[data], 1, 0x5851F42D4C957F2D
    while size < GRAM:
        h = h[:-size] * np.uint64(pow(base, size, 1 << 64)) + h[size:]
        size *= 2
    return _mixed(h)


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first start, last start, anchor, hash at the anchor) of each run of strings with one anchor.

    ``data`` is texts end to end and ``ends`` where each ends; no string crosses an end.
    """
    none = tuple(np.empty(0, np.int64) for _ in range(4))
    if len(data) < length:
        return none
    hashes = _gram_hashes(data)
    low = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    window, size = length - GRAM + 1, 1
    while 2 * size <= window:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < window:
        low = np.minimum(low[: len(low) - (window - size)], low[window - size:])
    limits = np.repeat(ends, np.diff(np.concatenate(([0], ends))))
    starts = np.flatnonzero(np.arange(len(low)) + length <= limits[: len(low)])
    if not len(starts):
        return none
    at = (low[starts] & _PLACE).astype(np.int64)
    new = np.concatenate(([True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last], at[first], hashes[at[first]].view(np.int64)


def _stretches(texts: list[bytes], length: int) -> Iterator[tuple[list[tuple[int, int]], bytes, np.ndarray]]:
    """Texts joined to stretches of about ``_SCAN_BYTES``; longer texts are cut with an overlap."""
    step = (1 << _PLACE_BITS) - length
    held, origin, size = [], [], 0
    for i, text in enumerate(texts):
        for base in range(0, max(1, len(text) - length + 1), step):
            part = text[base:base + step + length - 1]
            if held and size + len(part) > _SCAN_BYTES:
                yield origin, b"".join(held), np.cumsum([len(h) for h in held])
                held, origin, size = [], [], 0
            held.append(part)
            origin.append((i, base))
            size += len(part)
    if held:
        yield origin, b"".join(held), np.cumsum([len(h) for h in held])


def _find_anchors(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            h1, h2 = batch["h1"].to_numpy(), batch["h2"].to_numpy()
            for origin, data, ends in _stretches([t.encode("utf-8", "replace") for t in batch["text"]], length):
                lo, hi, at, key = anchors(np.frombuffer(data, np.uint8), ends, length)
                part = np.searchsorted(ends, lo, side="right")
                row, base = np.array(origin, np.int64)[part].T if len(lo) else (part, part)
                shift = base - np.concatenate(([0], ends))[part]
                yield pd.DataFrame({"key": key, "h1": h1[row], "h2": h2[row], "lo": lo + shift, "hi": hi + shift, "at": at + shift})

    return find


def _sorted_classes(rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, common) of byte rows sorted within their groups: ``common`` is the length of the prefix
    a row shares with the one before it, -1 at the start of a group."""
    order = np.lexsort((rows.view(f"S{rows.shape[1]}").ravel(), group))
    placed = rows[order]
    differs = placed[1:] != placed[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    common[group[order][1:] != group[order][:-1]] = -1
    return order, np.concatenate(([-1], common))


def repeated_starts(group: np.ndarray, texts: list[bytes], before: np.ndarray, n_starts: np.ndarray, length: int) -> np.ndarray:
    """Matrix (row, d): whether the string starting d bytes before the row's anchor occurs in another row.

    Row i has the text of its strings, ``before[i]`` bytes of it ahead of the anchor; its strings start
    at the text's first ``n_starts[i]`` bytes. Rows of one group have equal anchors.
    """
    depth = length - GRAM + 1
    right = np.zeros((len(texts), length), np.uint8)
    left = np.zeros((len(texts), depth), np.uint8)
    for i, (text, b) in enumerate(zip(texts, before.tolist())):
        whole = np.frombuffer(text, np.uint8)
        right[i, : len(text) - b] = whole[b:]
        left[i, :b] = whole[:b][::-1]
    (r_order, r_common), (l_order, l_common) = _sorted_classes(right, group), _sorted_classes(left, group)
    again = np.zeros((len(texts), depth), bool)
    r_class, l_class = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    for d in range(int(before.max()) + 1):
        rows = np.flatnonzero((before >= d) & (before - d < n_starts))
        if len(rows) < 2:
            continue
        r_class[r_order] = np.cumsum(r_common < length - d)
        l_class[l_order] = np.cumsum(l_common < d)
        both = r_class[rows] * len(texts) * 2 + l_class[rows]
        order = np.argsort(both)
        same = both[order][1:] == both[order][:-1]
        again[rows[order[1:][same]], d] = True
        again[rows[order[:-1][same]], d] = True
    return again


def _compare(length: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def spans(parts: list[pd.DataFrame]) -> pd.DataFrame:
            rows = pd.concat(parts).drop_duplicates(["key", *_TEXT, "lo"])
            group = np.cumsum(rows["key"].to_numpy() != np.roll(rows["key"].to_numpy(), 1))
            at = rows["at"].to_numpy()
            again = repeated_starts(group, list(rows["context"]), at - rows["lo"].to_numpy(), (rows["hi"] - rows["lo"] + 1).to_numpy(), length)
            edge = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, nearest = np.nonzero(edge == 1)
            farthest = np.nonzero(edge == -1)[1] - 1
            return pd.DataFrame({"h1": rows["h1"].to_numpy()[row], "h2": rows["h2"].to_numpy()[row],
                                 "start": at[row] - farthest, "end": at[row] - nearest + length})

        held, size = [], 0
        for batch in batches:
            if not len(batch):
                continue
            cut = int(np.searchsorted(batch["key"].to_numpy(), batch["key"].iloc[-1]))
            if size + cut >= GROUP_ROWS and (cut or held[-1]["key"].iloc[-1] != batch["key"].iloc[0]):
                yield spans([*held, batch.iloc[:cut]])
                held, size = [], 0
                batch = batch.iloc[cut:]
            held.append(batch)
            size += len(batch)
        if held:
            yield spans(held)

    return compare


def _cut_contexts(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for h1, h2, text, found in zip(batch["h1"], batch["h2"], batch["text"], batch["found"]):
                data = text.encode("utf-8", "replace")
                out = [(a["key"], a["lo"], a["hi"], a["at"], a["often"], data[a["lo"]:a["hi"] + length]) for a in found]
                yield pd.DataFrame(out, columns=["key", "lo", "hi", "at", "often", "context"]).assign(h1=h1, h2=h2)

    return cut


def _digests(length: int):
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for h1, h2, lo, context in zip(batch["h1"], batch["h2"], batch["lo"], batch["context"]):
                starts = range(len(context) - length + 1)
                yield pd.DataFrame({"string": [xxhash.xxh3_128_digest(context[s:s + length]) for s in starts], "h1": h1, "h2": h2,
                                    "start": [lo + s for s in starts]})

    return digest


def repeated_spans(spark: SparkSession, docs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """(h1, h2, start, end): bytes of each distinct text covered by strings that occur again elsewhere.

    ``texts`` names one document (doc_id) per distinct text; spans of one text may overlap.
    """
    long = docs.where(F.octet_length("text") >= length).select("doc_id", *_hashes(), "text")
    found = stored(spark, long.mapInPandas(_find_anchors(length), "key long, h1 long, h2 long, lo long, hi long, at long").distinct(), "anchors")
    # Stored, so that both sides of the join are plain shuffles, of which Spark can split a very common anchor.
    often = stored(spark, found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", (F.col("n") > GROUP_ROWS).alias("often")), "repeated-keys")
    wanted = found.join(often, "key").groupBy(*_TEXT).agg(F.collect_list(F.struct("key", "lo", "hi", "at", "often")).alias("found"))
    chosen = stored(spark, wanted.join(texts.select(*_TEXT, "doc_id"), _TEXT), "repeated-anchors")
    match = (long["doc_id"].eqNullSafe(chosen["doc_id"])) & (long["h1"] == chosen["h1"]) & (long["h2"] == chosen["h2"])
    schema = "key long, lo long, hi long, at long, often boolean, context binary, h1 long, h2 long"
    contexts = long.join(chosen, match).select(long["h1"], long["h2"], "text", "found").mapInPandas(_cut_contexts(length), schema)
    contexts = stored(spark, contexts, "anchor-contexts")
    usual = contexts.where("not often").repartition("key").sortWithinPartitions("key").mapInPandas(
        _compare(length), "h1 long, h2 long, start long, end long")
    strings = contexts.where("often").mapInPandas(_digests(length), "string binary, h1 long, h2 long, start long")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    hot = strings.join(again, "string").select(*_TEXT, "start", (F.col("start") + length).alias("end"))
    return usual.unionByName(hot)


def _hashes() -> list:
    return [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")]


def _remaining(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for h1, h2, text, spans in zip(batch["h1"], batch["h2"], batch["text"], batch["spans"]):
            data, kept, at, n_spans = text.encode("utf-8", "replace"), [], 0, 0
            for s in spans:  # sorted; runs that touch are one
                if s["start"] > at or not n_spans:
                    kept.append(data[at:s["start"]])
                    n_spans += 1
                at = max(at, s["end"])
            rest = b"".join([*kept, data[at:]])
            out.append((h1, h2, len(data) - len(rest), n_spans, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
        yield pd.DataFrame(out, columns=[*_TEXT, "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, text) after removing every byte covered by a
    ``length``-byte string that starts anywhere else as well, in the same document or another.

    Texts are UTF-8 bytes; null counts as empty. ``n_bytes`` is the size before, and ``text`` what is left, without
    the rest of a character that was cut through. Whole copies, repeated rows included, lose everything
    if they are long enough, and only one of them is searched.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.where(F.octet_length("text") >= length).select("doc_id", *_hashes())
    texts = stored(spark, rows.groupBy(*_TEXT).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "distinct-texts")
    spans = repeated_spans(spark, docs, texts, length).groupBy(*_TEXT).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    spans = stored(spark, spans.join(texts.where("n = 1"), _TEXT).select(*_TEXT, "spans"), "repeated-spans")
    single = docs.where(F.octet_length("text") >= length).select(*_hashes(), "text").join(spans, _TEXT)
    changed = single.mapInPandas(_remaining, "h1 long, h2 long, n_removed long, n_spans long, kept_sha256 string, kept string")
    gone = texts.where("n > 1").select(*_TEXT, F.lit(None).cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
                                       F.sha2(F.lit(""), 256).alias("kept_sha256"), F.lit("").alias("kept"))
    changed = stored(spark, changed.unionByName(gone), "shortened-texts")
    n_bytes = F.octet_length("text").cast("long")
    # One kind of join at every size: texts are shuffled once, however many of them are shortened.
    out = docs.select("doc_id", *_hashes(), "text").join(changed.hint("merge"), _TEXT, "left")
    touched = F.col("n_spans").isNotNull()
    return out.select(
        "doc_id", n_bytes.alias("n_bytes"), F.when(touched, F.coalesce("n_removed", n_bytes)).otherwise(0).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", F.sha2("text", 256)).alias("kept_sha256"),
        F.coalesce("kept", "text").alias("text"))
