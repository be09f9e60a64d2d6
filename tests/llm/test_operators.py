"""Operators on small rows made up for the tests, odd ones among them."""

import numpy as np
import pytest

from mulescope.llm import (decontaminate, language_model, license_scan, line_dedup, mixing, near_dup, quality,
                           token_records, top_k, url_filter)
from mulescope.llm.jobs import tokenizer_json
from mulescope.llm.words import WordHasher, labelled, letter_table, run_hashes, shingles

DOCS = "doc_id bigint, text string, source string, extra string"


def words(start, n):
    return " ".join(f"word{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """A null and an empty text, a repeated row, a null id, and a very long text."""
    long = words(0, 30_000)
    return spark.createDataFrame([(1, None, "a", "x"), (2, "", None, "x"), (3, words(0, 60), "b", None),
                                  (3, words(0, 60), "b", None), (None, words(9, 70), "b", "y"), (4, long, "c", "z")], DOCS)


def test_word_hashes_follow_words():
    hasher = WordHasher(letter_table())
    first = hasher("One, two; été!")
    assert len(first) == 3 and first.tolist() == hasher("  ONE two été").tolist()
    assert len(hasher(None)) == len(hasher(" .")) == len(shingles(hasher(""), 5)) == 0
    repeated = hasher("a b a b a b")
    runs = run_hashes(repeated, 2)
    assert runs[0] == runs[2] == runs[4] and runs[0] != runs[1]
    assert len(np.unique(labelled(repeated))) == 6


def test_near_duplicates(spark, odd_docs):
    base = words(0, 100).split()
    edited, moved = [*base[:50], "new", *base[51:]], base[60:] + base[:60]
    rows = [(10, " ".join(base)), (11, " ".join(base)), (12, " ".join(edited)), (13, words(500, 100)),
            (14, " ".join(moved)), (15, None), (16, ""), (None, " ".join(base))]
    classes = dict(near_dup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert classes == {10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 15, 16: 15, None: None}
    kept = near_dup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 3, 4]
    assert near_dup.near_duplicate_classes(odd_docs.limit(0)).count() == 0


def test_near_duplicates_meet_behind_other_texts(spark):
    # Made-up texts: 40 that miss a part of the passage, then two copies with one word changed.
    passage = words(0, 300).split()
    rows = [(k, " ".join([*passage[:6 * k], words(1000 + 100 * k, 36), *passage[6 * k + 36:]])) for k in range(40)]
    rows += [(k, " ".join([*passage[:k], "changed", *passage[k + 1:]])) for k in (100, 200)]
    classes = dict(near_dup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert classes == {**{k: k for k in range(40)}, 100: 100, 200: 100}


def test_short_near_duplicates(spark):
    rows = [(1, words(0, 9)), (2, words(0, 8)), (3, words(20, 9)), (4, words(21, 8)), (5, words(40, 8)), (6, words(40, 7))]
    classes = dict(near_dup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert classes == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = dict(near_dup.connected(links).collect())
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_tiles_catch_reordered_passages(spark, odd_docs):
    item = words(0, 30).split()
    moved = f"{words(900, 20)} {' '.join(item[15:])} and {' '.join(item[:15])} {words(950, 20)}"
    docs = spark.createDataFrame([(1, moved), (2, words(0, 10)), (3, None), (4, "")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    found = decontaminate.leaks(docs, items, block_chars=50).collect()
    assert [(row.doc_id, row.item_id, row.coverage, len(row.tiles)) for row in found] == [(1, 7, 1.0, 2)]
    left = decontaminate.drop_leaks(odd_docs, items)
    assert left.columns == odd_docs.columns
    assert {row.doc_id for row in left.collect()} == {1, 2, None}
    assert decontaminate.leaks(docs, items.limit(0)).count() == 0


def test_cuckoo_filter_forgets():
    draw = np.random.default_rng(3)
    held, other = draw.integers(0, 1 << 63, (2, 9000)).astype(np.uint64)
    cuckoo = line_dedup.CuckooFilter()
    assert not cuckoo.contains(held).any()
    cuckoo.insert(held)
    cuckoo = line_dedup.CuckooFilter(cuckoo.to_bytes())
    assert cuckoo.contains(held).all() and cuckoo.contains(other).mean() < 0.01
    cuckoo.delete(held[:6000])
    assert cuckoo.contains(held[6000:]).all() and cuckoo.contains(held[:6000]).mean() < 0.01


def test_line_index_is_reversible(spark):
    line = "A line that is long enough to be counted as repeated"
    docs = spark.createDataFrame([(i, f"own {i}\n {line.upper() if i % 2 else line} \nend") for i in range(6)],
                                 "doc_id bigint, text string")
    index = line_dedup.LineIndex(spark, shards=4)
    dropped = lambda: {row.doc_id: row.n_dropped for row in index.clean(docs).collect()}
    index.insert(docs.where("doc_id < 4"))
    assert set(dropped().values()) == {0}
    index.insert(docs.where("doc_id >= 4"))
    assert dropped() == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 0}
    index.delete(docs.where("doc_id = 5"))
    assert dropped() == {0: 1, 1: 1, 2: 1, 3: 1, 4: 0, 5: 1}
    index.delete(docs.where("doc_id = 4"))
    assert set(dropped().values()) == {0}


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 500), (None, 390)], "source string, source_size bigint")
    found = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    # b stops at 30; the other 970 words are shared 1 : 3 : 1.
    assert found == pytest.approx({"a": 194, "b": 30, "c": 582, None: 194})


def test_shards_use_up_all_blocks(spark):
    quotas = spark.createDataFrame([(0, 100), (1, 37), (2, 0), (3, 5)], "source_no int, n_blocks bigint")
    rows = mixing.shard_quotas(quotas, 7, 1).collect()
    of = lambda key, value: sum(row.n for row in rows if row[key] == value)
    assert [of("source_no", i) for i in range(4)] == [100, 37, 0, 5]
    assert {of("shard", i) for i in range(7)} <= {20, 21}


def test_mix_repeats_whole_documents(spark, odd_docs):
    mixed = mixing.mix(odd_docs)
    assert set(odd_docs.columns) <= set(mixed.columns)
    assert {row.text for row in mixed.collect()} <= {row.text for row in odd_docs.collect() if row.text}
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_max_score_equals_all_products():
    draw = np.random.default_rng(4)
    vectors, ids = draw.integers(-50, 50, (800, 24)), np.arange(800)
    vectors[:, 3] *= 40
    postings = top_k.Postings(vectors, ids, 2000)
    queries = np.arange(0, 800, 97)
    for query_id, (rows, scores) in zip(queries, postings.search(vectors[queries], queries, 6)):
        products = vectors @ vectors[query_id]
        best = [i for i in np.lexsort((ids, -products)) if i != query_id][:6]
        assert rows.tolist() == best and scores.tolist() == products[best].tolist()


def test_top_k_of_odd_vectors(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, None), (3, [1, None]), (4, []), (None, [9, 9])],
                                 "vec_id bigint, vector array<bigint>")
    found = [tuple(row) for row in top_k.top_k(rows, rows.where("vec_id = 0"), 5).collect()]
    assert sorted(found) == [(0, 1, 1, 3), (0, 2, 4, 0)]
    assert top_k.top_k(rows.limit(0), rows, 5).count() == 0


def test_probabilities_add_up():
    draw = np.random.default_rng(5)
    symbol_n = draw.integers(1, 100, 30).astype(float)
    parameters = language_model.start_parameters(symbol_n)
    one, two, out, bias = parameters
    logs = (one[3] + two[7]) @ out.T + bias[:, 0] - language_model.log_normalisers(parameters)[3, 7]
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_of_odd_documents(spark, odd_docs):
    from pyspark.sql import functions as F

    rows = language_model.score_texts(odd_docs.withColumn("held_out", F.lit(None).cast("boolean"))).collect()
    assert len(rows) == 6 and all(row.score < 0 and row.n_known == row.n_tokens for row in rows)
    nothing = language_model.score_texts(odd_docs.withColumn("held_out", F.lit(True))).collect()
    assert {row.n_known for row in nothing} == {0}


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.example.org/es/1", "https://example.org/en/12?x", "https://x.org/", "http://notexample.com/de/",
            "ftp://x.com/fr/a#b", None, "no address", "http://casinowin.net/page"]
    pages = spark.createDataFrame([(i, url, "<p>casino win page</p>") for i, url in enumerate(urls)],
                                  "page_id bigint, url string, html string")
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("x.org", "/", "org/", "allow")
    assert found[3][2:] == ("com/de/", "block") and found[4][1:] == ("/fr/a", "com/fr/", "allow")
    assert found[5][:3] == found[6][:3] == ("", "", None) and found[7][2] is None
    assert url_filter.best_split("casinowin", {"casino": 5, "win": 5, "in": 9}, 100) == ["casino", "win"]


def test_license_notices_are_found_with_gaps(spark):
    notice = license_scan.NOTICES["bsd"].replace("with or without", "with or even without")
    docs = spark.createDataFrame([(1, f"{words(0, 30)} {notice} {words(0, 9)}"), (2, None), (3, "MIT license, MIT License")],
                                 "doc_id bigint, text string")
    found = {row.doc_id: row for row in license_scan.license_labels(docs).collect()}
    assert found[1].labels == "bsd" and found[1].n_base == 0 and 0.6 <= found[1].score < 1
    assert found[2].n_words == 0 and found[2].labels == "" and found[2].score == 0
    assert (found[3].n_base, found[3].first_word, found[3].last_word, found[3].labels) == (2, 0, 2, "mit")


def test_columns_named_like_internal_ones_stay(spark):
    names = ["size", "target", "start", "copies", "shard", "place", "log_weight", "sample_key", "_score", "n_lines", "_kept", "_id"]
    rows = [(i, words(40 * i, 30), "ab"[i % 2], *range(i, i + len(names))) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    labels = spark.createDataFrame([(i, int(i < 4), 0) for i in range(8)], "doc_id bigint, quality int, toxic int")
    index = line_dedup.LineIndex(spark)
    index.insert(docs)
    results = [mixing.mix(docs), quality.resample(docs, labels, k=8), index.clean(docs)]
    assert [df.columns[len(docs.columns):] for df in results] == [
        ["copy", "shard_", "place_"], ["log_weight_", "sample_key_"], ["n_lines_", "n_dropped"]]
    for df in results:
        found = {tuple(row) for row in df.select(docs.columns).collect()}
        assert found and found <= set(rows)


def test_license_spans_are_verified(spark):
    """Fragments don't add up to a notice, however often they stand there; parts in order do."""
    notice = license_scan.NOTICES["bsd"].split()
    halves = " ".join(notice[:10]), " ".join(notice[10:])
    start = " ".join(notice[:5])
    texts = [" ".join([start] * 6), f" {words(0, 3)} ".join([start] * 8), f"{halves[0]} {words(0, 12)} {halves[1]}",
             f"{halves[1]} {halves[0]}", f"{halves[0]} {words(0, 300)} {halves[1]}", f"{start} {' '.join(notice)} {start}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row.doc_id: row.labels for row in license_scan.license_labels(docs).collect()}
    assert found == {0: "", 1: "", 2: "bsd", 3: "", 4: "", 5: "bsd"}


def test_best_chain_equals_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(50):
        at = np.sort(rng.integers(0, 60, 9))
        place = rng.integers(0, 12, 9)
        longest = 1
        for chosen in range(1, 1 << 9):
            i = [j for j in range(9) if chosen >> j & 1]
            apart, step = np.diff(at[i]), np.diff(place[i])
            if np.all((apart > 0) & (step > 0) & (apart <= step + 5)):
                longest = max(longest, len(i))
        assert license_scan.best_chain(at, place, 5)[0] == longest


def test_every_notice_has_its_own_label_only(spark):
    docs = spark.createDataFrame(list(enumerate(license_scan.NOTICES.values())), "doc_id bigint, text string")
    found = {row.doc_id: row.labels for row in license_scan.license_labels(docs).collect()}
    assert found == dict(enumerate(license_scan.NOTICES))


def test_token_records_read_back(spark, odd_docs, tmp_path):
    index = token_records.write_token_records(odd_docs, f"file://{tmp_path}/out", tokenizer_json(), 2)
    rows = token_records.read_token_records(spark, f"file://{tmp_path}/out").collect()
    assert sorted((row.start, len(row.ids)) for row in rows) == sorted((row.start, row.n_tokens) for row in index.collect())
    one = token_records.read_token_records(spark, f"file://{tmp_path}/out", index.where("doc_id = 2")).collect()
    assert [(row.doc_id, row.ids) for row in one] == [(2, [2])]
    encoder = token_records.MemoEncoder(tokenizer_json())
    for text in ("a  b", " a\n b  c", "<|endoftext|> it's <|endoftext|>on", "\u00a0x \x85 \u3000y z\x1c u \u0120 v", "  ", "x" * 9 + "\t"):
        ids = np.frombuffer(encoder(text), encoder.dtype).tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    damaged = bytearray(token_records.frame(1, b"\x01\x00", 2))
    damaged[-5] ^= 1
    with pytest.raises(ValueError):
        token_records.read_frame(bytes(damaged), 0)


def test_token_records_stay_in_order_over_many_files(spark, tmp_path):
    rows = [(None, "a")] * 3 + [(n // 3, f"word {n}") for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    path = f"file://{tmp_path}/out"
    index = token_records.write_token_records(docs, path, tokenizer_json(), 2, file_records=2).collect()
    index.sort(key=lambda row: row.start)
    assert len(index) == 63 and len({row.file for row in index}) >= 32
    ids = [-1 if row.doc_id is None else row.doc_id for row in index]
    assert ids == sorted(ids)
    ends = [0] + [row.start + row.n_tokens for row in index]
    assert [row.start for row in index] == ends[:-1]


def test_sampling_needs_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    kept = quality.resample(odd_docs, labels)
    assert set(odd_docs.columns) <= set(kept.columns) and kept.count() == 4
    values = spark.createDataFrame([(float(i % 50),) for i in range(500)], "key double")
    assert quality.kth_largest(values, 11) == 48.0 and quality.kth_largest(values, 501) == -np.inf
