"""Lexical search, importance resampling and token files against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import lexical, resampling, token_files
from marquee.session import scratch_path

rng = random.Random(11)
WORDS = ["River", "night", "été", "the", "of", "a,", "stone-42", "moon\n", "Ünder", "x_y", "日本", "rare", "e.g."]
WEIGHTS = [3, 5, 2, 40, 30, 20, 2, 4, 1, 1, 1, 1, 3]


def text(n: int) -> str:
    return " ".join(rng.choices(WORDS, WEIGHTS, k=n))


TEXTS = [None, "", " \t\n", "!!", *[text(rng.choice([1, 5, 19, 20, 40, 200])) for _ in range(250)], text(30_000)]
TEXTS += [TEXTS[40]] * 30


@pytest.fixture(scope="module")
def docs(spark):
    """Documents over several partitions, with columns whose names clash with the operators' own."""
    rows = [(i * 7 % 1009, t, 1.5, "r") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, rank string").repartition(5)


def by_id():
    return {i * 7 % 1009: t for i, t in enumerate(TEXTS)}


def terms(t):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))


def search_by_hand(items, k):
    counts = {i: Counter(terms(t)) for i, t in by_id().items()}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, length = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    for item_id, query in items:
        scores = []
        for i, c in counts.items():
            m = 75 + 25 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(query))
            if score > 0:
                scores.append((-score, i))
        yield from ((item_id, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("k", [1, 3, 20])
def test_search_equals_scoring_every_document(spark, docs, k, monkeypatch):
    monkeypatch.setattr(lexical, "QUERIES_A_PASS", 5)
    items = [(1, "rare river of the night"), (2, "the of a"), (3, "unseen"), (4, None), (5, "日本 日本 the"), (6, TEXTS[60]), (7, "ÜNDER Ünder stone"), (8, "x y")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = [tuple(r) for r in lexical.search_documents(spark, docs, table, k).collect()]
    assert sorted(got) == sorted(search_by_hand(items, k))


def test_search_stops_opening_accumulators_without_losing_ties(spark):
    # Made-up rows: one document has the rare term, many tie on the common ones.
    rows = [(i, "common " * (1 + i % 3)) for i in range(300)] + [(1000, "common rare"), (999, "common rare")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = lexical.search_documents(spark, table, spark.createDataFrame([(1, "common rare")], "item_id long, text string"), 2).collect()
    assert [(r["rank"], r["doc_id"]) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 999), (2, 1000)]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_sorting_all_scores(spark, docs, longest):
    target = ["rare river night", None, "日本 night River, the", ""]

    def features(t):
        w = terms(t)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for x in texts for b in features(x)) for texts in (by_id().values(), target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want, enough = {}, []
    for i, x in by_id().items():
        f = features(x)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None)
        if len(terms(x)) >= 20:
            enough.append((-want[i][2], i))
    for rank, (_, i) in enumerate(sorted(enough)[:30 * len(enough) // 100], 1):
        want[i] = (*want[i][:3], rank)
    table = spark.createDataFrame([(x,) for x in target], "text string")
    got = resampling.resample(spark, docs, table, percent=30, longest=longest, buckets=50)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == want


def test_threshold_counts_its_way_to_the_value(spark):
    from pyspark.sql import functions as F

    values = [rng.randint(-50, 10**12) for _ in range(300)] + [7] * 40 + [-(2**63)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 2, 150, 320, 341):
        assert resampling.threshold(rows, F.col("v"), wanted) == sorted(values, reverse=True)[wanted - 1]


def test_equal_rows_at_the_cutoff_are_drawn_only_as_often_as_wanted(spark):
    rows = spark.createDataFrame([(5, text(30))] * 20 + [(None, text(30))] * 3, "doc_id long, text string")
    got = resampling.resample(spark, rows, spark.createDataFrame([], "text string"), percent=50).collect()
    assert len(got) == 23 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 12))


@pytest.mark.parametrize("ids", [[], [7], [5] * 3000, [2**32 - 1, 0] * 600, list(range(70_000)), [1] * 1020 + [2**31, 9, 2**32 - 1, 3] + [4] * 50])
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    data, starts = token_files.pack_ids(ids)
    assert np.array_equal(token_files.unpack_ids(np.frombuffer(data, np.uint8), starts, len(ids)), ids)


def test_rare_tokens_do_not_widen_a_block():
    ids = np.array([i % 16 for i in range(1024)], np.uint32)
    plain = len(token_files.pack_ids(ids)[0])
    ids[::200] = 40_000
    assert len(token_files.pack_ids(ids)[0]) <= plain + 6 * 6


def test_token_files_hold_every_document_in_order(spark, docs, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SEGMENT_IDS", 300)
    monkeypatch.setattr(token_files, "FILE_SEGMENTS", 2)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, start, want = Tokenizer.from_file(tokenizer_path), 0, {}
    for i, t in sorted(by_id().items()):
        ids = [*encoder.encode(t or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        start += len(ids)
    path = scratch_path(spark, "token-files")
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.token_file_round_trip(spark, docs, path, tokenizer_path).collect()}
    assert got == {i: w[:3] for i, w in want.items()}
    assert {r["doc_id"]: r["ids"] for r in token_files.read_token_files(spark, path, with_ids=True).collect()} == {i: w[3] for i, w in want.items()}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "the river")], "item_id long, text string")
    assert lexical.search_documents(spark, none, items).count() == 0
    assert lexical.search_documents(spark, docs, items.limit(0)).count() == 0
    assert resampling.resample(spark, none, items).count() == 0
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_files.token_file_round_trip(spark, none, scratch_path(spark, "token-files"), tokenizer_path).count() == 0
