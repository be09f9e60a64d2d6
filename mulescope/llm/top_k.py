"""Exact top-k search by inner product with MaxScore.

A vector's components are its terms. A query's term can raise a score by at most the term's bound,
the best product with any vector of the shard. Terms are split into essential ones and the rest,
whose bounds together stay below the k-th best score known: a vector that gains nothing from an
essential term can't enter the result. Only the postings of essential terms are traversed for all
vectors; the other terms are added, largest bound first, while a vector can still reach the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
FIRST_TERMS = 8
BATCH = 64


class Postings:
    """One shard of vectors, stored term by term and searched by many queries at once."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, largest: int):
        """``largest`` is the largest absolute component of any query."""
        top = int(np.abs(vectors).max(initial=0)) * largest * vectors.shape[1]
        # Floating-point sums of whole numbers are exact below 2**53, and much faster.
        self.terms = np.ascontiguousarray(vectors.T, dtype=np.float64 if top < 1 << 53 else np.int64)
        self.ids = ids
        self.most, self.least = self.terms.max(axis=1), self.terms.min(axis=1)

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of its k best vectors, ties by the smaller id.

        Vectors with the query's own id are left out.
        """
        queries = queries.astype(self.terms.dtype)
        bounds = np.maximum(np.maximum(self.most * queries, self.least * queries), 0)
        order = np.argsort(-bounds, axis=1, kind="stable")
        place = np.argsort(order, axis=1)
        # Bound of the terms from each place on, when they stand by falling bound.
        rest = np.cumsum(np.take_along_axis(bounds, order, 1)[:, ::-1], axis=1)[:, ::-1]
        rest = np.hstack([rest, np.zeros_like(rest[:, :1])])
        # The k-th best of a few vectors that look promising by their largest terms is a lower limit.
        looks = np.where(place < FIRST_TERMS, queries, 0) @ self.terms
        few = min(4 * k + 1, len(self.ids))
        least = np.full(len(queries), -np.inf)
        for i, query in enumerate(queries):
            promising = np.argpartition(-looks[i], few - 1)[:few]
            promising = promising[self.ids[promising] != query_ids[i]]
            if len(promising) >= k:
                least[i] = np.sort(query @ self.terms[:, promising])[-k]
        # The other terms together stay below the limit.
        essential = np.where((rest < least[:, None]).any(axis=1), np.argmax(rest < least[:, None], axis=1), queries.shape[1])
        scores = np.where(place < essential[:, None], queries, 0) @ self.terms
        for i, query in enumerate(queries):
            rows = np.flatnonzero((scores[i] + rest[i, essential[i]] >= least[i]) & (self.ids != query_ids[i]))
            found, done = scores[i, rows], essential[i]
            while done < len(query):
                step = order[i, done:done + FIRST_TERMS]
                found = found + query[step] @ self.terms[np.ix_(step, rows)]
                done += len(step)
                competing = found + rest[i, done] >= least[i]
                rows, found = rows[competing], found[competing]
            best = np.lexsort((self.ids[rows], -found))[:k]
            yield self.ids[rows[best]], found[best].astype(np.int64)


def _searched(k: int):
    def search(key: tuple, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            width = max(vectors["vector"].map(len).max(), queries["vector"].map(len).max(), 1)
            dense = lambda rows: np.array([np.pad(v, (0, width - len(v))) if len(v) < width else v for v in rows],
                                          dtype=np.int64)
            wanted = dense(queries["vector"])
            postings = Postings(dense(vectors["vector"]), vectors["vec_id"].to_numpy(), int(np.abs(wanted).max()))
            query_ids = queries["vec_id"].to_numpy()
            for at in range(0, len(wanted), BATCH):
                part = slice(at, at + BATCH)
                for query_id, (ids, scores) in zip(query_ids[part], postings.search(wanted[part], query_ids[part], k)):
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest inner products of every query: ``query_id, rank, vec_id, score``.

    Both tables have vec_id and vector (array of whole numbers below 2**31). Null vectors, those
    with a null component and rows without vec_id take no part; shorter vectors are filled with
    zeros. A query never finds rows with its own vec_id. Ties go to the smaller vec_id. Vectors
    that repeat an id count once each.

    Vectors and queries are dealt into shards of bounded size by a hash of their id. Each pair of
    shards is one search; the results of a query's shards are merged at the end.
    """
    usable = "vec_id is not null and vector is not null and forall(vector, x -> x is not null)"
    vectors, queries = (x.where(usable).select("vec_id", "vector") for x in (vectors, queries))
    shards, blocks = 1 + vectors.count() // SHARD_ROWS, 1 + queries.count() // QUERY_ROWS
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    right = queries.withColumn("block", part(blocks)).withColumn("shard", every(shards))
    found = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInPandas(_searched(k), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
