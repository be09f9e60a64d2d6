"""Byte-pair encoding against the tiktoken library."""

import os
import random

import numpy as np
import pytest
import tiktoken

from mulescope.llm import byte_pairs
from mulescope.llm.jobs import rank_file


@pytest.fixture(scope="module")
def reference():
    ranks = byte_pairs.read_ranks(rank_file())
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes()


@pytest.fixture(scope="module")
def encoder():
    return byte_pairs.Encoder(byte_pairs.read_ranks(rank_file()))


def test_random_texts(encoder, reference, monkeypatch):
    random.seed(1)
    letters = "ab  \n\t'se1 \xe9\xdf\xa0　\x1c\x85.,!日本\U0001f600tll"
    texts = ["".join(random.choice(letters) for _ in range(random.randint(0, 200))) for _ in range(2000)]
    texts += ["x" * 5000, "".join(random.choice("abcdeth") for _ in range(3000)), "<|endoftext|>", "", " "]
    expected = [reference(text) for text in texts]
    assert list(encoder.encode_all(texts)) == expected
    monkeypatch.setattr(byte_pairs, "GROUP_CHARS", 20)  # texts longer than a group are cut between words
    monkeypatch.setattr(byte_pairs, "MEMO_UNITS", 10)
    assert list(encoder.encode_all(texts)) == expected


def test_round_trip(spark, data_root, reference):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    ranks = rank_file()
    tokens = byte_pairs.encode(docs, ranks)
    rows = tokens.withColumn("text", byte_pairs.decoded("ids", ranks)).collect()
    texts = {(row.doc_id, row.text or "") for row in docs.collect()}
    assert len(rows) == docs.count() and {(row.doc_id, row.text.decode()) for row in rows} == texts
    assert all(bytes(row.ids) == reference(row.text.decode()) for row in rows[:200])
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0
