"""The whole jobs over small tables, column by column against brute force."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm import (license_scan, mixing, near_duplicates, near_vectors, pieces, quality_rules, repeated_passages,
                          resampling, secret_scan, token_files)

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="needs the tokenizer files")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, data_small) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_small}/documents.parquet").collect()}


def rows_of(df) -> dict[int, tuple]:
    rows = df.collect()
    out = {r[0]: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out


@needs_tokenizers
def test_encoded_documents(spark, data_small, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    ids = {i: library.encode(t) for i, t in texts.items()}
    assert rows_of(pieces.encoded_documents(spark, data_small)) == {
        i: (len(x), sha(",".join(map(str, x))), sha(library.decode(x))) for i, x in ids.items()}


def test_documents_without_repeats(spark, data_small, texts):
    raw, size = {i: t.encode() for i, t in texts.items()}, 400
    seen = collections.Counter(hash(t[k: k + size]) for t in raw.values() for k in range(len(t) - size + 1))
    expected = {}
    for i, t in raw.items():
        gone = np.zeros(len(t) + 1, np.int64)
        for k in range(len(t) - size + 1):
            if seen[hash(t[k: k + size])] > 1:
                gone[k] += 1
                gone[k + size] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        expected[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), sha(kept))
    assert any(x[1] for x in expected.values())
    assert {i: x[:4] for i, x in rows_of(repeated_passages.documents_without_repeats(spark, data_small)).items()} == expected


@needs_tokenizers
def test_token_file_documents(spark, data_small, texts):
    library, start, expected = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json")), 0, {}
    for i in sorted(texts):
        ids = np.array([*library.encode(texts[i], add_special_tokens=False).ids, 2], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {i: x[:3] for i, x in rows_of(token_files.token_file_documents(spark, data_small)).items()} == expected


def test_embedding_groups(spark, data_small):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{data_small}/embeddings.parquet").collect()}
    ids, x = list(rows), np.array(list(rows.values()), float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = dict(zip(ids, ((x @ x.T >= 0.9).sum(axis=1) - 1).tolist()))
    found = rows_of(near_vectors.embedding_groups(spark, data_small))
    assert found.keys() == links.keys() and all(f[0] <= links[i] and f[2] == (i == f[1]) for i, f in found.items())
    assert sum(f[0] for f in found.values()) >= 0.9 * sum(links.values())


def test_document_groups(spark, data_small, texts):
    words = {i: t.split() for i, t in texts.items()}
    runs = {i: {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} for i, w in words.items() if w}
    links = {i: [j for j, b in runs.items() if i != j and 5 * len(a & b) >= 4 * len(a | b)] for i, a in runs.items()}
    found = rows_of(near_duplicates.document_groups(spark, data_small))
    assert {i: f[1:] for i, f in found.items()} == {i: (len(links.get(i, [])), len(w)) for i, w in words.items()}
    assert all(found[i][0] == found[j][0] <= i for i, near in links.items() for j in near)


def test_document_secrets(spark, data_small, texts):
    rules = [(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
             ("AKIA[A-Z0-9]+", 0, 18), ("[0-9a-f]+", 0, 16)]
    names, expected = ("assign", "access", "hex"), {}
    for i, t in texts.items():
        spans = sorted((m.start(), k, m.end()) for k, (p, group, least) in enumerate(rules)
                       for m in re.finditer(p, t) if len(m[group]) >= least)
        expected[i] = (*(sum(s[1] == k for s in spans) for k in range(3)), sha(",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)))
    found = rows_of(secret_scan.document_secrets(spark, data_small))
    assert {i: f[:4] for i, f in found.items()} == expected and any(any(x[:3]) for x in expected.values())


def test_document_quality(spark, data_small, texts):
    found = rows_of(quality_rules.document_quality(spark, data_small))
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        assert found[i][:3] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)))
        assert not (found[i][5] and found[i][6])


def test_jobs_without_fixed_results_cover_all_documents(spark, data_small, texts):
    assert rows_of(resampling.resampled_documents(spark, data_small)).keys() == texts.keys()
    licences = rows_of(license_scan.document_licenses(spark, data_small))
    assert licences.keys() == texts.keys()
    named = {i for i, t in texts.items() if "Apache License" in t}
    assert named and all("apache" in licences[i][0] for i in named)
    assert {r.doc_id for r in mixing.document_mix(spark, data_small).collect()} == texts.keys()


@needs_tokenizers
def test_pipeline_keeps_clean_documents_and_encodes_them(spark, data_small, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    out = corpus_pipeline.run(spark, data_small).collect()
    good = {r.doc_id for r in spark.read.parquet(f"{data_small}/labels.parquet").where("quality = 1").collect()}
    groups = {r.doc_id: r for r in near_duplicates.document_groups(spark, data_small).collect()}
    alone = {i for i in good if groups[i].n_links == 0 and groups[i].n_words >= 50}
    assert alone <= {r.doc_id for r in out} <= texts.keys()
    for r in out:
        text = library.decode(r.ids)
        assert "<secret>" in text or text == library.decode(library.encode(texts[r.doc_id]))
