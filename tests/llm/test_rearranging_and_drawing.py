"""Filling in the middle, drawing towards a target and exact product search, against brute force."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import fill_in_middle, inner_products, target_resampling
from shoplake.llm.positions import numbered
from shoplake.session import new_run_dir


def rearranged(doc_id, text):
    """Lines, form, cut lengths and output, worked out without a list."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    key = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(key[i: i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middles_are_cut_and_texts_restored(docs_of):
    # made-up texts: blank lines, marks cut short at the seams, wide characters, one very long text
    texts = [None, "", "\n", "a", "a\n", "a\nb", "\n\n\n", "x<P>y\nz", "<S\n<\n<P", "é\n日本\n🎈🎈\n", "a\r\nb\rc\n",
             "\n".join(f"zeile {i} ü" for i in range(20_000))] + [f"{'line\n' * n}<{'end' * n}" for n in range(60)]
    rows = list(enumerate(texts)) + [(None, "no\nid\n"), (5, "an\nid\nagain")]
    out = fill_in_middle.fill_in_middle(docs_of(rows, "form string"))
    out = out.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    expected = [(i, *rearranged(i, t), t or "") for i, t in rows]
    assert collections.Counter(map(tuple, out)) == collections.Counter(expected)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs_of([])).collect() == []
    assert {r.form for r in fill_in_middle.fill_in_middle(docs_of(rows), rate=0).collect()} == {"plain"}


def test_skip_lists_reach_every_unit():
    rng = np.random.default_rng(3)
    counts = np.append(rng.integers(0, 40, 50), 5000)
    chars, offsets = rng.integers(1, 9, counts.sum()), np.append(0, np.cumsum(counts))
    lists = fill_in_middle.SkipLists(chars, offsets)
    assert len(lists.lanes) > 3
    for _ in range(50):
        ranks = rng.integers(0, counts + 1)
        assert lists.seek(ranks).tolist() == [chars[a: a + r].sum() for a, r in zip(offsets, ranks)]
    assert lists.seek(counts).tolist() == [chars[a:b].sum() for a, b in zip(offsets[:-1], offsets[1:])]


def runs_of(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return len(words), [" ".join(words[i: i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_match_brute_force(spark, docs_of, longest):
    rng = np.random.default_rng(5)
    words = ["ab", "Ab", "café", "x1", "ÉTÉ", "日本", "longer", "z", "a_b", " q"]
    texts = [None, "", " .,! ", "one", "w" * 30_000 + " end"] + [
        " ".join(words[int(w)] for w in rng.integers(0, rng.integers(2, 11), int(rng.integers(5, 60)))) for _ in range(120)]
    rows, goal = list(enumerate(texts)) + [(None, "no id " * 20)], ["AB ab x1 z", None, "", "longer longer 日本"]
    found = target_resampling.resampled(docs_of(rows, "rank string"), docs_of([(None, t) for t in goal]), longest=longest)
    buckets = [[zlib.crc32(r.encode()) % 10_000 for r in runs_of(t, longest)[1]] for _, t in rows]
    s = collections.Counter(b for d in buckets for b in d)
    t = collections.Counter(zlib.crc32(r.encode()) % 10_000 for g in goal for r in runs_of(g, longest)[1])
    big_s, big_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    expected = {}
    for (i, text), own in zip(rows, buckets):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * big_s / ((s[b] + 1) * big_t))) for b in own)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = [i for i, text in rows if runs_of(text, 1)[0] >= 20]
    order = sorted(fit, key=lambda i: (-expected[i][2], math.inf if i is None else i))
    for place, i in enumerate(order[: 10 * len(fit) // 100], start=1):
        expected[i][3] = place
    assert {r[0]: list(r[1:]) for r in found.collect()} == expected
    assert target_resampling.resampled(docs_of([]), docs_of([])).collect() == []


def test_crcs_of_joined_strings():
    parts = [b"", b"a", b"word", b"\xff" * 1000, b"x" * 70_001]
    first, second = zip(*((a, b) for a in parts for b in parts))
    crc = [np.array([zlib.crc32(x) for x in side], np.uint32) for side in (first, second)]
    got = target_resampling.joined_crc(*crc, np.array([len(b) for b in second]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second)]


def test_rows_are_numbered_in_order(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000 % 300).alias("x"))   # repeated values
    out = numbered(df, [F.desc("x")], "place", f"{new_run_dir(spark, 'numbered')}/rows").collect()
    assert [r.x for r in sorted(out, key=lambda r: r.place)] == sorted((r.x for r in out), reverse=True)
    assert sorted(r.place for r in out) == list(range(1, 1001))


def products(rows, k=10):
    """(query id, rank, id, score) of all queries by comparing every row with every other."""
    good = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (i, v) in enumerate(good):
        if i is not None and i % 100 == 0:
            scores = [(-sum(x * y for x, y in zip(v, w)), math.inf if j is None else j, j)
                      for b, (j, w) in enumerate(good) if a != b]
            out += [(i, rank, j, -s) for rank, (s, _, j) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(out, key=str)


def test_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "VECTORS", 70)
    monkeypatch.setattr(inner_products, "QUERIES", 5)
    rng = np.random.default_rng(7)
    odd = [(100, None), (200, []), (1, [math.nan] * 4), (300, [math.inf, 0.0, 0.0, 0.0]), (2, [None, 1.0, 1.0, 1.0]),
           (400, [0.0] * 4), (500, [1.0, 2.0]), (None, [0.5] * 4), (600, [1.0] * 4), (600, [1.0] * 4), (700, [-3.0, 0.1, 0.0, 0.0])]
    unit = rng.normal(size=(3, 4))[rng.integers(0, 3, 900)] + rng.normal(size=(900, 4)) * 0.1
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for lengths in (np.ones(900), rng.exponential(2, 900), np.full(900, 50_000.0)):
        rows = odd + [(1000 + i, (v * n).tolist()) for i, (v, n) in enumerate(zip(unit, lengths))]
        rows += [(5000 + i, rows[-1][1]) for i in range(300)]   # copies of one vector
        df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
        got = inner_products.top_products(df, F.col("vec_id") % 100 == 0).collect()
        assert sorted(map(tuple, got), key=str) == products(rows)
    assert inner_products.top_products(df.limit(0), F.lit(True)).collect() == []
    assert len(inner_products.top_products(df.where("vec_id in (600, 700)"), F.lit(True)).collect()) == 6


def test_candidates_hold_all_vectors_above_the_least_score():
    rng = np.random.default_rng(9)
    vectors = np.floor(rng.normal(size=(2000, 8)) * rng.exponential(300, (2000, 1)))
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    lengths, queries = np.linalg.norm(vectors, axis=1), vectors[::20]
    scores = queries @ vectors.T
    least = np.sort(scores, axis=1)[:, -5]
    seen = np.zeros(scores.shape, bool)
    for mine, near in inner_products.candidates(vectors, lengths, queries, lengths[::20], least):
        seen[np.ix_(mine, near)] = True
    assert seen[scores >= least[:, None]].all() and seen.mean() < 0.7


def test_registered_jobs_read_whole_tables(spark, data_small):
    docs = spark.read.parquet(f"{data_small}/documents.parquet").collect()
    out = {r.doc_id: r for r in fill_in_middle.rearranged_documents(spark, data_small).collect()}
    for d in docs:
        n, form, prefix, middle, text = rearranged(d.doc_id, d.text)
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in (text, d.text or "")]
        assert tuple(out[d.doc_id]) == (d.doc_id, n, form, prefix, middle, *sha)
    drawn = target_resampling.documents_like_benchmark(spark, data_small).collect()
    assert len(drawn) == len(docs)
    n = sum(r.rank is not None for r in drawn)
    assert n == 10 * sum(runs_of(d.text, 1)[0] >= 20 for d in docs) // 100
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_small}/embeddings.parquet").collect()]
    got = inner_products.embedding_neighbours(spark, data_small).collect()
    assert sorted(map(tuple, got), key=str) == products(vectors)
