"""Corpus operators against brute force, on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import embeddings, line_dedup, mixing, packing, ppm, quality, repeats, simhash, token_counts, warc

rng = random.Random(5)


def words(n: int) -> str:
    return " ".join(rng.choice(["River", "night", "été", "the", "of", "a,", "b.", "stone", "42", "moon\n"]) for _ in range(n))


COPY = words(160)
TEXTS = [None, "", " \t\n", "one", "a b c", COPY, COPY, COPY[:-7] + "changed", "x " * 400, words(5000), "#%& | <>\n" * 12,
         COPY + "\n\n" + words(40), "same line here\nand another one\n" * 3, "a\n\n\nb", "İstanbul ſtraße 'S don't <|endoftext|> e.g.. A,B."]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with an extra column whose name clashes with an operator's own, and a repeated row."""
    rows = [(i, t, ["en", None][i % 2], "src", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, kept string")


def blank_split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_statistics_match_a_count_by_hand(spark, docs):
    for row in quality.document_quality(spark, docs).collect():
        text = TEXTS[row["doc_id"]] or ""
        w = blank_split(text)
        seen = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        inside = {i + k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if blank_split(line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert row["base_failed"] == (len(w) < 10 or 100 * len(inside) > 20 * len(w))
        assert not (row["base_failed"] and row["kept"])


def test_robust_outliers_reject_symbol_noise_and_keep_the_rest(spark):
    rows = [(i, " ".join(rng.choice(["ab", "cde", "fghij", "klmnop"]) + str(rng.random()) for _ in range(60)), "en", "s") for i in range(200)]
    rows += [(1000 + i, " ".join(f"w{rng.random()}%%%" for _ in range(60)), "en", "s") for i in range(20)]
    kept = {r["doc_id"]: r["kept"] for r in quality.document_quality(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[i] == (i < 1000) for i in kept)


def test_quality_stage_keeps_columns_and_rows(spark, docs):
    good = quality.keep_good_documents(spark, docs)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()


def test_simhash_groups_match_all_pairs(spark, docs):
    def fingerprint(text):
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        w = blank_split(w)
        shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        h = [simhash.xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: fingerprint(t) for i, t in enumerate(TEXTS)}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    rows = simhash.near_duplicates(spark, docs).collect()
    assert len(rows) == docs.count()
    assert all(int(r["fingerprint"], 16) == prints[r["doc_id"]] and r["component_id"] == component[r["doc_id"]] for r in rows)


def test_large_buckets_stay_connected():
    close = np.array([rng.getrandbits(12) << 20 for _ in range(300)], np.uint64)

    def parts(pairs):
        root = list(range(len(close)))
        for _ in root:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    every = [(i, j) for i in range(300) for j in range(i) if int(close[i] ^ close[j]).bit_count() <= 2]
    assert parts(simhash._bridges(close, 2)) == parts(every)


def test_later_runs_of_lines_go_and_the_first_stays(spark):
    run = "first line of the run\nsecond line of it"
    rows = [(1, f"own a\n{run}\nown b"), (2, f"{run}\nown c"), (3, "second line of it\nown d"), (4, None), (5, f"own e\n\n{run}"), (6, "x\nx\nx\nx")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "own c", 3: rows[2][1], 4: None, 5: "own e\n", 6: "x"}


def test_a_long_line_repeats_on_its_own(spark):
    long, short = " ".join(f"word{i}" for i in range(60)), "a short line"
    rows = [(1, f"own a\n{long}\nown b\n{short}"), (2, f"own c\n{long}\nown d\n{short}\nown e"), (3, long), (4, short), (5, f"{long}\nown f\n{long}")]
    got = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in line_dedup.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"own c\nown d\n{short}\nown e", 1), 3: ("", 1), 4: (short, 0), 5: ("own f", 2)}


def test_packing_holds_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(spark, docs, path, length=512).collect()
    want = collections.Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), 512)):
            part = np.array(ids[at:at + 512], "<u4")
            want[r["doc_id"], k, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert collections.Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == want
    bins = collections.defaultdict(list)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(bins) == packing.least_bins(np.array([r["length"] for r in rows]), 512)


def test_pieces_exchanged_between_partitions_are_all_packed(spark):
    rows = [(i, 0, 0, rng.randint(1, 100), i, i) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long, slot long")
    got = packing.pack_pieces(spark, pieces, 100, group_rows=500).collect()
    fill = collections.Counter()
    for r in got:
        fill[r["sequence_id"]] += r["length"]
    assert sorted(r["doc_id"] for r in got) == list(range(3000)) and max(fill.values()) <= 100
    assert len(fill) <= 1.02 * packing.least_bins(np.array([r[3] for r in rows]), 100)


def test_mixing_meets_reachable_targets(spark):
    rows = [(i, ("good clean prose " if i % 4 else "vile awful words ") * 30) for i in range(400)] + [(1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 100").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "bad").otherwise("good").alias("domain"))
    got = mixing.mix_rates(spark, docs, labels, {"good": 0.9, "bad": 0.1}).toPandas()
    tokens = got["rate"] * got["n_tokens"]
    assert len(got) == 401 and abs((tokens * got["p_bad"]).sum() / tokens.sum() - 0.1) < 0.01
    assert mixing.mix_documents(spark, docs, labels, {"good": 0.9, "bad": 0.1}).columns == docs.columns


def test_mixing_rates_equal_a_direct_solution(spark):
    gen = np.random.default_rng(1)
    share, tokens = gen.dirichlet([4, 2, 1], 200), gen.integers(1, 900, 200)
    goal = np.array([0.55, 0.3, 0.15])
    rows = spark.createDataFrame([(int(n), p) for n, p in zip(tokens, share.tolist())], "n_tokens long, posterior array<double>")
    got = np.array([r["rate"] for r in rows.withColumn("rate", mixing.document_rates(rows, goal.tolist())).collect()])
    gram = (share * tokens[:, None]).T @ share
    assert np.allclose(got, 1 - share @ np.linalg.solve(gram, tokens @ share - goal * tokens.sum()))


def test_a_scarce_domain_may_need_many_copies(spark):
    rows = spark.createDataFrame([(100, [0.999, 0.001])] * 500 + [(100, [0.1, 0.9])], "n_tokens long, posterior array<double>")
    rated = rows.withColumn("rate", mixing.document_rates(rows, [0.97, 0.03])).toPandas()
    mixed = (rated["rate"].to_numpy()[:, None] * np.stack(rated["posterior"])).sum(axis=0)
    assert rated["rate"].min() >= 0 and rated["rate"].max() > 10 and abs(mixed[1] / mixed.sum() - 0.03) < 0.002


def test_archives_of_pages_that_share_an_id(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "a" * 200), (1, "u", "a" * 200), (2, "u", "a" * 200), (1, "v", "b" * 200), (3, "v", "b" * 200)],
                                  "page_id long, url string, html string")
    got = warc.archive_round_trip(spark, pages, str(tmp_path / "shared")).select("page_id", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(1, "response", None)] * 3 + [(2, "revisit", 1), (3, "revisit", 1)], key=repr)


def test_archives_return_every_page_even_with_magic_inside(spark, tmp_path):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, None), (2, ""), (3, "a" * 100), (4, "a" * 100), (5, "b" * 99), (6, "b" * 99), (7, "x" * 9000 + inner + "y"), (8, "WARC/1.0\r\n" * 30), (9, "é" * 70), (10, "end")]
    df = spark.createDataFrame([(i, None if i % 3 else "http://a/", h) for i, h in pages], "page_id long, url string, html string").coalesce(2)
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_round_trip(spark, df, str(tmp_path / uuid.uuid4().hex)).collect()}
    for i, html in pages:
        data = (html or "").encode()
        assert got[i] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if i == 4 else "response", 3 if i == 4 else None)


def test_section_tokens_add_up_to_the_whole_encoding(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder, _ = token_counts._encoding(open(path, "rb").read())
    got = token_counts.tokens_by_section(spark, docs.dropDuplicates(["doc_id"]), path).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n"), F.sum("n_bytes").alias("b"), F.sum("n_shared").alias("s")).collect()
    for r in got:
        text = TEXTS[r["doc_id"]] or ""
        assert (r["n"], r["b"]) == (len(encoder.encode_ordinary(text)), len(text.encode()))
    assert sum(r["s"] for r in got) > 0


def test_repeated_strings_match_brute_force(spark):
    part = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    p = part(300)
    texts = [p, p, part(40) + p[30:220] + part(20), part(9) + p[100:], None, "", "x" * 500, "ab" * 200, part(70) + "ab" * 90, "z" * 79, "z" * 79, p[:110] * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = collections.Counter((t or "").encode()[s:s + 80] for t in texts for s in range(len((t or "").encode()) - 79))
    for r in repeats.remove_repeats(spark, docs, 80).collect():
        data = (texts[r["doc_id"]] or "").encode()
        gone = {k for s in range(len(data) - 79) if seen[data[s:s + 80]] > 1 for k in range(s, s + 80)}
        rest = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (r["n_removed"], r["n_spans"], r["kept_sha256"]) == (len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(rest).hexdigest())
        assert (r["n_bytes"], r["text"]) == (len(data), rest.decode("utf-8", "ignore"))


def test_language_model_equals_a_direct_computation(spark, docs):
    held = docs.dropDuplicates(["doc_id"]).withColumn("held_out", F.col("doc_id") % 3 == 1).withColumn("text", F.substring("text", 1, 300))
    rows = held.collect()
    edge = b"\xff"
    padded = {r["doc_id"]: edge * ppm.ORDER + (r["text"] or "").encode() + edge for r in rows}
    trie = collections.defaultdict(collections.Counter)
    for r in rows:
        x = padded[r["doc_id"]]
        for i in range(ppm.ORDER, len(x) if not r["held_out"] else 0):
            for k in range(ppm.ORDER + 1):
                trie[x[i - k:i]][x[i]] += 1
    for r in ppm.score_documents(spark, held, bucket_bytes=2000).collect():
        x, score = padded[r["doc_id"]], 0.0
        for i in range(ppm.ORDER, len(x)):
            excluded: set = set()
            for k in range(ppm.ORDER, -1, -1):
                left = {b: n for b, n in trie[x[i - k:i]].items() if b not in excluded}
                if x[i] in left:
                    score += math.log10(left[x[i]] / (sum(left.values()) + len(left)))
                    break
                if left:
                    score += math.log10(len(left) / (sum(left.values()) + len(left)))
                excluded |= set(left)
            else:
                score -= math.log10(256 - len(excluded))
        assert r["score"] == pytest.approx(score, rel=1e-5)


def test_vector_links_match_brute_force(spark):
    gen = np.random.default_rng(3)
    base = gen.normal(size=(40, 16))
    vectors = [b + gen.normal(size=16) * 0.05 for b in base for _ in range(5)] + [base[0]] * 3
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [])]
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    assert len(got) == len(rows) and all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 904))
    assert all(got[i]["n_links"] == linked[i].sum() - 1 for i in range(len(vectors)))


def test_dense_groups_close_to_each_other_are_linked(spark):
    gen = np.random.default_rng(8)
    middle = gen.normal(size=32)
    middle /= np.linalg.norm(middle)
    centres = [middle + 0.12 * axis for axis in np.linalg.qr(np.column_stack([middle, gen.normal(size=(32, 3))]))[0].T[1:]]
    x = np.array([c + gen.normal(size=32) * 0.002 for c in centres for _ in range(100)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert linked.all()
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = embeddings.near_duplicate_vectors(spark, rows).collect()
    assert {(r["n_links"], r["component_id"], r["kept"]) for r in got} == {(299, 0, True), (299, 0, False)} and len(got) == 300


def test_links_across_many_shards_pass_the_recall_audit(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CLUSTER_ROWS", 100)  # more shards than a vector belongs to
    gen = np.random.default_rng(4)
    sizes = [70, 70, 210, *[3] * 300]
    x = np.concatenate([gen.normal(size=32) + gen.normal(size=(n, 32)) * 0.1 for n in sizes])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    exact = {r["vec_id"]: r["n_links"] for r in embeddings.exact_links(vectors, vectors).collect()}
    found = {r["vec_id"]: r["n_links"] for r in embeddings.near_duplicate_vectors(spark, vectors).collect()}
    assert all(found[i] <= exact[i] for i in exact) and sum(exact.values()) > 50_000
    assert sum(found.values()) >= 0.9 * sum(exact.values()) and sum(found[i] for i in range(350, len(x))) >= 0.9 * sum(exact[i] for i in range(350, len(x)))


def test_vectors_far_apart_link_with_nothing(spark):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.eye(8))], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, embeddings.near_duplicate_vectors(spark, rows).collect())) == [(i, 0, i, True) for i in range(8)]


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = none.select("doc_id", F.lit("good").alias("domain"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (quality.document_quality(spark, none), quality.keep_good_documents(spark, none), line_dedup.without_repeated_lines(spark, none),
                   simhash.near_duplicates(spark, none), packing.pack_documents(spark, none, path), mixing.mix_documents(spark, none, labels, {"good": 1.0}),
                   repeats.remove_repeats(spark, none), ppm.score_documents(spark, none.withColumn("held_out", F.lit(False))),
                   embeddings.near_duplicate_vectors(spark, vectors), warc.archive_round_trip(spark, pages, str(tmp_path / "none"))):
        assert result.count() == 0
