"""Near-duplicate classes against a comparison of all pairs that share a shingle."""

import collections
import itertools

import numpy as np

from mulescope.llm import near_dup
from mulescope.llm.near_dup import SHINGLE_WORDS, SIMILARITY, aligned_similarity, near_duplicate_classes
from mulescope.llm.words import WordHasher, labelled, letter_table, shingles


def near_pairs(texts):
    """All pairs of texts at the threshold or above."""
    hasher = WordHasher(letter_table())
    values = {doc_id: labelled(shingles(hasher(text), SHINGLE_WORDS)) for doc_id, text in texts.items()}
    holders, shared = collections.defaultdict(list), collections.Counter()
    for doc_id, found in values.items():
        for value in found.tolist():
            holders[value].append(doc_id)
    for ids in holders.values():
        shared.update(itertools.combinations(ids, 2))
    for (a, b), n in shared.items():
        if n / (len(values[a]) + len(values[b]) - n) >= SIMILARITY and \
                aligned_similarity(values[a], values[b], SIMILARITY) >= SIMILARITY:
            yield a, b


def test_links_of_all_pairs_are_found(spark):
    """Copies edited a little or a lot, and pairs of copies in a crowd that shares a long passage."""
    random = np.random.default_rng(7)
    word = lambda n: [f"w{i}" for i in random.integers(0, 1 << 40, n)]
    base, passage, texts = word(200), word(100), []
    for i in range(200):
        edited = list(base)
        for at in random.integers(0, 200, i % 8):
            edited[at] = word(1)[0]
        crowd = passage + word(100)
        changed = [*crowd[:180], *word(1), *crowd[181:]]
        texts += [" ".join(text) for text in (edited, crowd, changed)]
    texts = dict(enumerate(dict.fromkeys(texts)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    classes = {row.doc_id: row.class_id for row in near_duplicate_classes(docs).collect()}
    pairs = list(near_pairs(texts))
    assert len(pairs) > 2000
    assert sum(classes[a] == classes[b] for a, b in pairs) >= 0.99 * len(pairs)
    linked = {doc_id for pair in pairs for doc_id in pair}
    assert all(class_id == doc_id for doc_id, class_id in classes.items() if doc_id not in linked)


def crowd_of_pairs(pairs):
    """Pairs (2i, 2i + 1) near the threshold, in texts that all share a long passage, but less than 0.8."""
    random = np.random.default_rng(11)
    word = lambda n: [f"w{i}" for i in random.integers(0, 1 << 40, n)]
    passage, rows = word(90), []
    for i in range(pairs):
        text = passage + word(15)
        changed = list(text)
        changed[10 + i % 30], changed[50 + i % 30] = word(2)
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(changed))]
    return rows


def test_every_pair_in_a_crowd_is_found(spark):
    rows = crowd_of_pairs(400)
    classes = dict(near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert classes == {doc_id: doc_id // 2 * 2 for doc_id, _ in rows}


def test_one_text_of_every_pair_in_a_crowd_is_kept(spark):
    """Whole rows are kept, with the columns that later steps of a corpus need."""
    rows = [(doc_id, text, f"s{doc_id % 3}") for doc_id, text in crowd_of_pairs(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert sorted(map(tuple, near_dup.drop_near_duplicates(docs).collect())) == rows[::2]


def test_shared_values_are_never_undercounted(monkeypatch):
    values = [np.arange(at, at + 40) for at in (0, 10, 35, 90)]
    exact = [[len(np.intersect1d(a, b)) for b in values] for a in values]
    pairs = ~np.eye(4, dtype=bool)
    assert np.array_equal(near_dup.most_shared(values)[pairs], np.array(exact)[pairs])
    monkeypatch.setattr(near_dup, "COUNT_COLUMNS", 7)
    assert np.all(near_dup.most_shared(values)[pairs] >= np.array(exact)[pairs])
