"""Encoders compared with the libraries whose ids they must give, and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplake.llm import pieces, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
MODEL, WORDS = os.path.join(FOLDER, "piece_bpe_32k.model"), os.path.join(FOLDER, "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the tokenizer files")
ODD = [None, "", " ", "\n", "   a", "a  b   c ", "a▁▁b", "ab" * 300, " " * 300 + "x", "日本語 😀", "e\u0301 é",
       "\x00\x01\x1c\x85", "<s> </s> <0x41> <|endoftext|>", "same words", "same words", "I'll go, it's 2024!\r\n",
       "Word, WORD?! word É. ÀÿŸ. ß; ΑΣ. İx, J\u030c. don't, a1. _b. x<|endoftext|>,"]


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    return ODD + ["".join(rng.choice("ab te\nhin ▁ 🙂éİ.") for _ in range(rng.randint(0, 90))) for _ in range(200)]


def test_pieces_equal_the_library(docs_of):
    texts = odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = pieces.encode_texts(docs_of(list(enumerate(texts)), "ids string"), MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "")
        assert row.ids == expected
        assert row.decoded == library.decode(expected)


def test_pieces_of_long_words_equal_the_library(docs_of):
    rng = random.Random(8)
    texts = ["".join(rng.choice("etaoinshrdlu") for _ in range(1_000_000)), "a" * 5001, "ab" * 4000, "=" * 3001 + "x",
             "".join(rng.choice(["日本", "é", "the", "ing", "🎈", "=="]) for _ in range(9000))]
    texts += ["".join(rng.choice(["a", "th", "the", "in", "er", "==", "é"]) for _ in range(700)) for _ in range(40)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in pieces.encode_texts(docs_of(list(enumerate(texts))), MODEL).collect():
        assert row.ids == library.encode(texts[row.doc_id])


def test_pieces_of_an_empty_table_and_null_ids(docs_of):
    assert pieces.encode_texts(docs_of([]), MODEL).collect() == []
    assert [r.doc_id for r in pieces.encode_texts(docs_of([(None, "a"), (None, "a")]), MODEL).collect()] == [None] * 2


@pytest.mark.parametrize("ids", [[], [7], [0, 2**32 - 1] * 900, list(range(3000)), [5] * 1024 + [2**31]])
def test_blocks_round_trip(ids):
    blocks = token_files.pack(np.array(ids, np.uint32), 0.9)
    assert token_files.unpack(blocks)[: len(ids)].tolist() == ids if ids else blocks == []


def test_token_files_equal_the_library(docs_of, tmp_path):
    texts = odd_texts()
    library = Tokenizer.from_file(WORDS)
    listed = token_files.write_token_files(docs_of([(i * 3, t) for i, t in enumerate(texts)]), str(tmp_path / "t"), WORDS, 2)
    rows = sorted(token_files.read_token_files(listed).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == [i * 3 for i in range(len(texts))]
    start = 0
    for row, text in zip(rows, texts):
        expected = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.tokens, "<u4").tolist() == expected
        assert row.start == start
        start += len(expected)


def test_token_files_of_no_rows_and_repeated_ids(docs_of, tmp_path):
    empty = token_files.write_token_files(docs_of([]), str(tmp_path / "none"), WORDS, 2)
    assert token_files.read_token_files(empty).collect() == []
    listed = token_files.write_token_files(docs_of([(1, "b"), (None, "x"), (1, "a")]), str(tmp_path / "t"), WORDS, 2)
    rows = sorted(token_files.read_token_files(listed).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == [None, 1, 1]
    assert zlib.crc32(rows[1].tokens) != zlib.crc32(rows[2].tokens)
