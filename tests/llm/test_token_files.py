"""Token files: exact round trip, random access and encoding equal to the tokenizer's."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillwright.llm import token_files
from tillwright.llm.token_files import TextEncoder, TokenFile, check_token_files, pack_tokens, write_token_files
from tillwright.sources.warehouse import new_scratch_path


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def direct(tokenizer_path: str, text: str | None) -> np.ndarray:
    ids = Tokenizer.from_file(tokenizer_path).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4")


def test_random_access_and_slices():
    rng = np.random.default_rng(2)
    # Ids of one to four chunks.
    ids = [(rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype(np.uint32) for n in (0, 1, 700, 5000)]
    source = TokenFile(pack_tokens([None, 4, 4, -9], ids))
    every = np.concatenate(ids)
    assert [source.token(i) for i in range(len(source))] == every.tolist()
    for _ in range(200):
        start, stop = sorted(rng.integers(0, len(every) + 1, 2).tolist())
        assert source.tokens(start, stop).tolist() == every[start:stop].tolist()
    assert [(i, found.tolist()) for i, found in source.documents()] == list(
        zip([None, 4, 4, -9], [found.tolist() for found in ids])
    )
    with pytest.raises(IndexError):
        source.token(len(every))


def test_encoder_equals_tokenizer_on_any_text(tokenizer_path):
    rng = random.Random(8)
    letters = "ab A'sé—ßπ1٣\n\t \xa0́.,ll're 字\x1c😀"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(5000)]
    with open(tokenizer_path, encoding="utf-8") as source:
        encoder = TextEncoder(source.read())
    want = Tokenizer.from_file(tokenizer_path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [one.ids for one in want]


def test_files_hold_every_text_in_id_order(spark, tokenizer_path, monkeypatch):
    # Small files, so that tasks write several.
    monkeypatch.setattr(token_files, "FILE_TOKENS", 2000)
    docs = [(i * 7 % 500, f"Text {i} of the test, " * (i % 9), "other") for i in range(500)]
    docs += [(None, "no id", "x"), (501, None, None), (502, "", ""), (503, "very long " * 100_000, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, start string")
    listed = write_token_files(table, tokenizer_path, new_scratch_path(spark, "tokens"))
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in check_token_files(listed).collect()}
    at, want = 0, {}
    for doc_id, text, _ in sorted(docs, key=lambda doc: (doc[0] is not None, doc[0] or 0)):
        ids = direct(tokenizer_path, text)
        want[doc_id] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert got == want


def test_empty_table(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert check_token_files(write_token_files(docs, tokenizer_path, new_scratch_path(spark, "tokens"))).count() == 0
