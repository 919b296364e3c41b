"""Corpus operators compared with brute force on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from shoplake.llm import (components, license_scan, mixing, near_duplicates, near_vectors, quality_rules, ranks,
                          repeated_passages, resampling, secret_scan)
from shoplake.llm.line_crf import Weights, fit, line_labels, viterbi


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def test_near_duplicates_link_all_pairs_above_the_limit(docs_of):
    rng = random.Random(1)
    texts: list[str | None] = [None, "", "  ", "two words", "two words", "two  words", "other words"]
    for _ in range(12):
        base = prose(rng, 80)
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(80)] = "edit"
            texts.append(" ".join(copy))
    runs = []
    for t in texts:
        w = (t or "").split()
        runs.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    expected = [sum(i != j and bool(a & b) and 5 * len(a & b) >= 4 * len(a | b) for j, b in enumerate(runs))
                for i, a in enumerate(runs)]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs_of(list(enumerate(texts)), "group_id long")).collect()}
    assert [rows[i].n_links for i in range(len(texts))] == expected
    assert rows[3].group_id == rows[4].group_id == rows[5].group_id == 3
    kept = near_duplicates.keep_first(docs_of(list(enumerate(texts)))).collect()
    assert sorted(r.doc_id for r in kept) == sorted({r.group_id for r in rows.values()})
    assert near_duplicates.near_duplicates(docs_of([])).collect() == []


def test_components_of_a_path_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, k) for k in range(101, 160)] + [(7, 7), (500, 500), (None, 3)]
    found = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 31)} | {k: 100 for k in range(100, 160)}


@pytest.mark.parametrize("shard_rows", [2, 2000])
def test_repeated_passages_equal_brute_force(docs_of, monkeypatch, shard_rows):
    monkeypatch.setattr(repeated_passages, "SHARD_ROWS", shard_rows)
    rng, length = random.Random(4), 24
    passages = ["".join(rng.choice("abcd é") for _ in range(rng.randint(15, 60))) for _ in range(6)]
    texts = [None, "", "a" * 200, "ab" * 60] + ["".join(rng.choice(passages) if rng.random() < 0.6 else " ".join(prose(rng, 3))
                                                for _ in range(rng.randint(0, 6))) for _ in range(120)]
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    for row in repeated_passages.without_repeats(docs_of(list(enumerate(texts)), "kept string"), length).collect():
        text, gone = raw[row.doc_id], set()
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone |= set(range(i, i + length))
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert {i for s in row.removed for i in range(s.start, s.end)} == gone
    assert repeated_passages.without_repeats(docs_of([])).collect() == []


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(300)]
    rows += [rows[0], rows[0], None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0] * 3]
    x = np.array(rows[:302])
    x /= np.linalg.norm(x, axis=1)[:, None]
    link = x @ x.T >= 0.9
    np.fill_diagonal(link, False)
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors.near_vectors(df, cell_rows=10, recall=1.0).collect()}
    assert [found[i].n_links for i in range(302)] == link.sum(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(302, len(rows)))
    assert all(found[i].component_id == found[j].component_id for i, j in zip(*np.nonzero(link)))
    assert near_vectors.near_vectors(df.limit(0)).collect() == []
    partly = {r.vec_id: r for r in near_vectors.near_vectors(df, cell_rows=10).collect()}
    links = np.array([partly[i].n_links for i in range(302)])
    assert (links <= link.sum(axis=1)).all() and links.sum() % 2 == 0 and links.sum() >= 0.98 * link.sum()


@pytest.mark.parametrize("factors", [4, 10])
def test_near_vectors_with_few_hidden_factors_keep_their_links(spark, factors):
    rng = np.random.default_rng(factors)
    x = rng.normal(size=(3000, factors)) @ rng.normal(size=(factors, 64)) + 0.1 * factors**0.5 * rng.normal(size=(3000, 64))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.9).sum() - 3000
    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = near_vectors.near_vectors(df, cell_rows=30).agg({"n_links": "sum"}).first()[0]
    assert 0.98 * expected <= found <= expected


def test_secrets_are_found_and_masked(docs_of):
    # All credentials here are made up for the test.
    texts = {1: 'x PassWord = "abcdef123456" é', 2: "token=secret: abcdefghijklmno", 3: "AKIA" + "B" * 14 + " AKIAX",
             4: "0123456789abcdef0 0123", 5: None, 6: "", 7: "api_key:" + "k" * 12 + " apikey=short"}
    df = docs_of(list(texts.items()) + [(None, texts[1])], "secrets string")
    rows = {r[0]: [(s.start, secret_scan.RULES[s.rule].kind, s.end) for s in r[-1]]
            for r in secret_scan.find_secrets(df).collect()}
    assert rows == {1: [(2, "assign", 26)], 2: [], 3: [(0, "access", 18)], 4: [(0, "hex", 17)], 5: [], 6: [],
                    7: [(0, "assign", 20)], None: [(2, "assign", 26)]}
    masked = {r.doc_id: r.text for r in secret_scan.without_secrets(df).collect()}
    assert masked[1] == 'x <secret>" é' and masked[3] == "<secret> AKIAX" and masked[5] is None


def test_masking_leaves_nothing_of_a_private_key(docs_of):
    # The keys are random characters made up for the test.
    rng = random.Random(9)
    lines = ["".join(rng.choices("ABCDabcdwxyz0189+/", k=64)) for _ in range(3000)] + ["q7Zk+w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]
    texts = ["\n".join(["Before", begin, *lines, end, "After it."]), "\r\n".join(["Before", begin, *fields, *lines[-9:], end, "After it."]),
             "\n".join(["Before", begin, *fields, *lines, "After it."]), "\n".join(["Before", "  " + begin, "  aB3+", "  " + lines[-1]]),
             "Before " + "\\n".join([begin, *lines[-9:], end]) + " After it.", "Before " + "\\n".join([begin, *lines[-9:]]) + '" After it.',
             f"Before {begin} is the heading.\n\nAfter it.", "\n".join(["Before", begin, *lines[-3:], begin, *lines[-5:], end])]
    masked = {r.doc_id: r.text.split() for r in secret_scan.without_secrets(docs_of(list(enumerate(texts)))).collect()}
    whole = ["Before", "<secret>", "After", "it."]
    assert [masked[i] for i in (0, 1, 2, 4)] == [whole] * 4 and masked[3] == whole[:2]
    assert masked[5] == ["Before", '<secret>"', "After", "it."]
    assert masked[6] == ["Before", "<secret>", "is", "the", "heading.", "After", "it."]
    assert " ".join(masked[7]).replace("<secret>", "").split() == ["Before"]


def test_prose_between_two_headings_stays(docs_of):
    text = "It opens with -----BEGIN PRIVATE KEY----- and, after the key itself, closes with -----END PRIVATE KEY----- as always."
    masked = secret_scan.without_secrets(docs_of([(1, text)])).first().text
    assert masked == text.replace("-----BEGIN PRIVATE KEY-----", "<secret>")


def test_very_many_secrets_in_one_text(docs_of):
    # made-up tokens between words, some with wide characters, and spans that overlap
    rng = random.Random(3)
    parts = [(f"wört{i} ", f"{rng.getrandbits(80):020x}") for i in range(100_000)]
    text = " ".join(a + b for a, b in parts) + ' token="' + "0123456789abcdef" * 400 + '" end'
    started = time.monotonic()
    row = secret_scan.without_secrets(docs_of([(1, text)])).first()
    assert row.text == " ".join(f"{a}<secret>" for a, _ in parts) + ' <secret>" end'
    assert time.monotonic() - started < 60


def test_figures_of_texts_equal_brute_force(docs_of):
    rng = random.Random(8)
    texts = [None, "", " \n ", "a b c a b c", "x\n\nx\r\nx"] + ["".join(
        rng.choice(["a", "b ", "#", "\n", " ", "é\xa0", "a b c\n"]) for _ in range(rng.randint(0, 80))) for _ in range(100)]
    weights = Weights(np.zeros((9, 2)), np.zeros((2, 2)))
    for row in quality_rules.judge(docs_of(list(enumerate(texts)), "verdict string"), weights).collect():
        text, got = row.text or "", row[-1]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        threes = collections.Counter(zip(words, words[1:], words[2:]))
        twice = {i + k for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert tuple(got)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(twice))
        assert got.base_failed == (len(words) < 50 or 2 * len(twice) > len(words))


def test_likeliest_labels_equal_brute_force():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 8, 60)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    features = rng.normal(size=(offsets[-1], 3))
    weights = Weights(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    found, scores = viterbi(features, offsets, weights), features @ weights.emit

    def score(labels, first):
        return (sum(scores[first + i, k] for i, k in enumerate(labels))
                + sum(weights.move[j, k] for j, k in zip(labels, labels[1:])))

    for a, b in zip(offsets[:-1], offsets[1:]):
        best = max(itertools.product((0, 1), repeat=b - a), key=lambda labels: score(labels, a))
        assert tuple(found[a:b]) == best


def test_fitted_lines_beat_single_lines_on_held_out_documents():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(0, 2, 200), 25)
    features = np.stack([np.ones(5000), labels + rng.normal(size=5000)], axis=1)
    offsets = np.arange(0, 5001, 50)
    weights = fit(features[:3000], labels[:3000], offsets[:61])
    found = viterbi(features[3000:], offsets[60:] - 3000, weights)
    alone = (features[3000:, 1] > 0.5) == labels[3000:]
    assert (found == labels[3000:]).mean() > alone.mean() + 0.15


def test_menus_in_good_documents_are_found(spark, docs_of):
    # made-up documents: prose, menus, and a few with menus between prose, which are labelled good
    rng = random.Random(4)

    def menu() -> str:
        return " | ".join(prose(rng, 12)).upper()

    def lines(kinds: str) -> str:
        return "\n".join(menu() if k == "m" else " ".join(prose(rng, 15)) for k in kinds)

    rows = [(i, lines("m" * 6 if i % 4 == 0 else "pppmmp" if i % 8 == 1 else "p" * 6)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id long, quality int")
    docs = docs_of([*rows, (500, "\n".join(t for _, t in rows[1::2]) * 50)])   # a very long one
    weights = quality_rules.fit_lines(docs, labels)
    out = {r.doc_id: r[-1] for r in quality_rules.judge(docs, weights).where("doc_id >= 100").collect()}
    assert [out[i].kept for i in range(100, 200)] == [i % 4 > 0 for i in range(100, 200)]
    shares = [out[i].content_share for i in range(105, 200, 8)]
    assert max(shares) < 0.75 and min(shares) > 0.5


def test_line_labels_start_from_those_of_documents():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < np.repeat([0.8, 0.1], 2000)
    features = np.stack([np.ones(4000), truth * 4 + rng.normal(size=4000)], axis=1)
    found = line_labels(features, np.repeat([1, 0], 2000))
    assert (found == truth).mean() > 0.95


def test_near_duplicates_with_repeated_and_missing_ids(docs_of):
    rng = random.Random(12)
    a, b, c = (prose(rng, 60) for _ in range(3))
    near = {k: " ".join([*t[:-1], "edit"]) for k, t in (("a", a), ("b", b), ("c", c))}
    a, b, c = map(" ".join, (a, b, c))
    rows = [(5, a), (5, b), (5, c), (7, near["a"]), (None, near["b"]), (None, near["c"]), (None, None), (None, "x"), (3, c)]
    found = near_duplicates.near_duplicates(docs_of(rows))
    assert sorted(r.n_links for r in found.collect()) == [0, 0, 1, 1, 1, 1, 2, 2, 2]
    kept = near_duplicates.keep_first(docs_of(rows)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(5, a), (5, b), (3, c), (None, None), (None, "x")}


def test_many_documents_without_words_are_spread_over_the_mix(spark):
    rows = [(i, "a", None if i % 2 else " ") for i in range(4000)] + [(i, "b", "w " * 9) for i in range(4000, 4100)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    blocks = collections.Counter(r.block for r in mixing.schedule(df, block_tokens=500, part_tokens=300).collect())
    assert len(blocks) > 8 and max(blocks.values()) < 1000


def test_resampling_prefers_texts_like_the_target(spark, docs_of):
    rng = random.Random(2)
    good, bad = prose(rng, 60), prose(rng, 60)
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=40))) for i in range(200)] + [(200, None), (201, "")]
    weights = resampling.log_weights(docs_of(rows), docs_of([r for r in rows[:60] if r[0] % 2]))
    kept = [r.doc_id for r in resampling.resample(weights, 0.4).where("kept").collect()]
    assert len(kept) == 81 and all(i % 2 for i in kept)
    assert ranks.kth_largest(spark.range(5000), "id", 1234) == 5000 - 1234


def test_mix_uses_every_document_and_keeps_the_limit(spark):
    rows = [(i, s, "w " * (5 + i % 7)) for i, s in enumerate(["a"] * 300 + ["b"] * 40 + ["c"] * 9 + [None] * 5)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mixing.schedule(df, max_repeats=2.0, block_tokens=500, part_tokens=300).collect()
    uses = collections.Counter(r.doc_id for r in plan)
    assert set(uses) == set(range(354)) and max(uses.values()) == 2
    assert len({(r.block, r.place) for r in plan}) == len(plan)
    assert collections.Counter(r.doc_id for r in mixing.mixed_documents(df).collect()) == uses
    assert mixing.schedule(df.limit(0)).collect() == []


def test_licences_are_recognised_by_family(docs_of):
    rng = random.Random(6)
    rows = [(i, "\n".join(" ".join(prose(rng, 12)) for _ in range(4))) for i in range(40)]
    notices = {   # none of these stands among the notices that the model learns from
        "You may use this tool under GPLv3.": "gpl", "BSD-3-Clause": "bsd", "// SPDX-License-Identifier: Apache-2.0": "apache",
        "This library is LGPL-2.1 or later.": "lgpl", "Its code is covered by the AGPLv3.": "agpl",
        "Licensed under the GNU Affero General Public License v3.0": "agpl", "Photos: CC BY-SA 4.0, by the author": "cc",
        "some text\nReleased under the MIT License.": "mit", "Published (2021) - all rights reserved worldwide": "reserved",
        "Permission is hereby granted, free of\ncharge, to any person obtaining a\ncopy of this software and its manual": "mit",
        " ".join(prose(rng, 3000)) + " You can redistribute it under the\nMozilla Public\nLicense.": "mozilla"}
    rows += [(100 + i, text) for i, text in enumerate(notices)]
    rows += [(200, "He lost his driving license."), (201, None), (202, ""), (203, "MIT students met. Er kam mit ihr.")]
    found = license_scan.find_notices(docs_of(rows, "family string")).collect()
    assert {r.doc_id: r.family for r in found if r.family != "unknown"} == {100 + i: f for i, f in enumerate(notices.values())}
    assert all(r.doc_id >= 100 for r in found) and len(found) <= len(notices) + 1
    assert license_scan.find_notices(docs_of([])).collect() == []


def test_digest_of_an_untouched_text(docs_of):
    row = repeated_passages.without_repeats(docs_of([(1, "é short")])).first()
    assert hashlib.sha256(row.kept).digest() == hashlib.sha256("é short".encode()).digest()
