"""Vector codes against Lloyd's algorithm in plain Python."""

import random

import pytest

from mulescope.llm import vector_codes

SCHEMA = "vec_id bigint, vector array<bigint>, code string, row int"


def lloyd(vectors, parts, entries, rounds):
    size = len(vectors[0]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, x: min(range(len(books[p])), key=lambda e: (distance(x, books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut:
                members.setdefault(nearest(p, v[p]), []).append(v[p])
            for e, rows in members.items():
                books[p][e] = [sum(column) // len(rows) for column in zip(*rows)]
    codes = [[nearest(p, v[p]) for p in range(parts)] for v in cut]
    return books, ["".join(f"{e:02x}" for e in code) for code in codes], [
        sum(distance(v[p], books[p][e]) for p, e in enumerate(code)) for v, code in zip(cut, codes)]


@pytest.mark.parametrize("rounds", [0, 2, 3])
def test_equals_plain_lloyd(spark, monkeypatch, rounds):
    monkeypatch.setattr(vector_codes, "OWNER_ROWS", 50)
    random.seed(5)
    vectors = [[random.randint(-40, 40) for _ in range(8)] for _ in range(150)] + [[7] * 8] * 60
    odd = [(900, None, "x", 1), (901, [1, None, 3, 4, 5, 6, 7, 8], "x", 1), (902, [1, 2], "x", 1)]
    rows = [(i, v, "mine", i) for i, v in enumerate(vectors)]
    found, books = vector_codes.compress(spark.createDataFrame(rows[::-1] + odd, SCHEMA), 4, 20, rounds)
    expected = lloyd(vectors, 4, 20, rounds)
    assert books.tolist() == expected[0]
    out = sorted((row.given.vec_id, row.code, row.error, row.given.code) for row in found.collect())
    assert out == [(i, code, error, "mine") for i, (code, error) in enumerate(zip(*expected[1:]))]


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, [1, 2], "x", 0), (1, [3, 4], None, 0), (1, [3, 4], None, 0)], SCHEMA)
    found, books = vector_codes.compress(df, parts=2)
    assert sorted(row.code for row in found.collect()) == ["0000", "0000", "0202"] and books.shape == (2, 3, 1)
    found, books = vector_codes.compress(df.limit(0))
    assert found.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(df, parts=3)
