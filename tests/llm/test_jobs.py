"""Whole jobs against plain Python over the same tables."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest

from mulescope.llm import jobs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANK = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text or "" for row in sorted(rows)}


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_repeated_lines(spark, small, texts):
    key = lambda line: line.strip(BLANK).translate(LOWER)
    holders = collections.defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    found = by_id(jobs.repeated_lines(spark, small))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if len(h := holders.get(key(line), ())) < 5 or max(h) == doc_id]
        row = found[doc_id]
        assert (row.n_lines, row.n_dropped) == (len(lines), len(lines) - len(kept))
        assert row.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_nearest_vectors(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").toPandas()
    rows = rows[[v is not None and np.isfinite(np.array(v, float)).all() for v in rows["embedding"]]]
    vectors = np.floor(256 * np.stack(rows["embedding"]).astype(float)).astype(np.int64)
    ids = rows["vec_id"].to_numpy()
    expected = set()
    for i in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:5]
        expected |= {(ids[i], rank + 1, ids[j], scores[j]) for rank, j in enumerate(best)}
    assert {tuple(row) for row in jobs.nearest_vectors(spark, small).collect()} == expected


def test_document_licenses(spark, small, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = by_id(jobs.document_licenses(spark, small))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        row = found[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))


def test_token_output(spark, small, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(jobs.tokenizer_json())
    found, start = by_id(jobs.token_output(spark, small)), 0
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, jobs.END_ID], dtype="<u4")
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_language_model_scores(spark, small, texts):
    tokens = {d: [*re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER)), None] for d, text in texts.items()}
    held = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in texts}
    counts = collections.Counter(token for d in texts if not held[d] for token in tokens[d])
    n, size = sum(counts.values()), len(counts)
    found = by_id(jobs.language_model_scores(spark, small))
    for doc_id, words in tokens.items():
        row = found[doc_id]
        base = sum(math.log10((counts[word] + 0.5) / (n + 0.5 * (size + 1))) for word in words)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[doc_id], len(words), n)
        assert row.n_known == sum(word in counts for word in words)
        assert row.base_score == pytest.approx(base, rel=1e-9)
    unseen = [row for row in found.values() if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)


def test_source_mix(spark, small, texts):
    rows = jobs.source_mix(spark, small).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(row.taken <= 3 * row["size"] and len(row.shards) * row["size"] == row.taken for row in rows)
    sources = {row.doc_id: row.source for row in spark.read.parquet(f"{small}/documents.parquet").collect()}
    taken, target, most = collections.Counter(), {}, 0
    for row in rows:
        taken[sources[row.doc_id]] += row.taken
        target[sources[row.doc_id]] = row.target
        most = max(most, row["size"])
    assert sum(target.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert all(abs(taken[source] - target[source]) <= most for source in target)


def test_importance_sample(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet").collect()
    kept = {row.doc_id for row in jobs.importance_sample(spark, small).collect()}
    good = [row.doc_id in kept for row in labels if row.quality == 1 and not row.toxic]
    bad = [row.doc_id in kept for row in labels if row.quality == 0 or row.toxic]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.15


@pytest.mark.parametrize("job", ["repeated_lines", "source_mix", "near_duplicates", "language_model_scores",
                                 "document_licenses", "token_output"])
def test_odd_documents_keep_their_rows(spark, odd_dir, job):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert getattr(jobs, job)(spark, odd_dir).count() == rows


@pytest.mark.parametrize("job", ["importance_sample", "benchmark_leaks", "nearest_vectors", "url_verdicts"])
def test_odd_tables_run(spark, odd_dir, job):
    assert getattr(jobs, job)(spark, odd_dir).count() >= 0


def test_compressed_vectors(spark, small):
    rows = jobs.compressed_vectors(spark, small).toPandas()
    labels = spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "label").toPandas()
    rows = rows.merge(labels, on="vec_id")
    assert len(rows) == len(labels) and rows["code"].str.fullmatch("([0-3][0-9a-f]){16}").all()
    assert (rows.groupby("label")["error"].transform("sum") == rows["label_error"]).all()
    assert rows["codebooks_sha256"].nunique() == 1


def test_byte_pair_round_trip(spark, small, texts):
    found = by_id(jobs.byte_pair_round_trip(spark, small))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert found[doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
