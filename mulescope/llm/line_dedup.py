"""Incremental, reversible removal of lines that many documents repeat.

:class:`LineIndex` keeps an exact reference table, one row for each line and document that holds
it, and one cuckoo filter per shard of lines. The filters hold the lines that are repeated just
now. A cuckoo filter can forget entries, so deleting documents takes their lines out again as
soon as too few documents hold them. Lines the filter doesn't know need no look into the exact
table; those it may know are checked there, so the filter's errors change no result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.llm.columns import put_back, set_aside
from mulescope.llm.words import mix
from mulescope.session import run_dir, store

LEAST_CHARS = 40
LEAST_DOCS = 5
SHARDS = 256
BUCKETS = 1 << 10
SLOTS = 4
MOST_MOVES = 200


class CuckooFilter:
    """A growing set of 64-bit hashes, held as 16-bit fingerprints with two possible buckets each.

    Holds a stack of equal tables; a new one is added when an entry finds no place.
    """

    def __init__(self, data: bytes = b""):
        self.tables = np.frombuffer(data, dtype=np.uint16).reshape(-1, BUCKETS, SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.tables.tobytes()

    @staticmethod
    def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint (never 0, which marks a free slot), first and second bucket."""
        prints = (hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        first = hashes % np.uint64(BUCKETS)
        return prints, first, CuckooFilter._other(first, prints)

    @staticmethod
    def _other(bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints) % np.uint64(BUCKETS))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set; always true for those that are."""
        prints, first, second = self._places(hashes)
        found = np.zeros(len(hashes), dtype=bool)
        for table in self.tables:
            found |= ((table[first] == prints[:, None]) | (table[second] == prints[:, None])).any(axis=1)
        return found

    def _insert_into(self, table: np.ndarray, value: int, bucket: int) -> bool:
        moved = []
        for turn in range(MOST_MOVES):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = value
                return True
            slot = turn % SLOTS
            moved.append((bucket, slot, int(table[bucket, slot])))
            value, table[bucket, slot] = moved[-1][2], value
            bucket = int(self._other(np.array([bucket], np.uint64), np.array([value], np.uint64))[0])
        for bucket, slot, value in reversed(moved):
            table[bucket, slot] = value
        return False

    def insert(self, hashes: np.ndarray) -> None:
        for value, first, second in zip(*(x.tolist() for x in self._places(hashes))):
            if not any(self._insert_into(self.tables[-1], value, b) for b in (first, second) if len(self.tables)):
                self.tables = np.concatenate([self.tables, np.zeros((1, BUCKETS, SLOTS), np.uint16)])
                self._insert_into(self.tables[-1], value, first)

    def delete(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted before."""
        for value, *buckets in zip(*(x.tolist() for x in self._places(hashes))):
            held = [(t, b, s) for t in range(len(self.tables)) for b in buckets
                    for s in np.flatnonzero(self.tables[t, b] == value)]
            if held:
                self.tables[held[0]] = 0


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


def document_keys(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``key, doc_id`` once for every document and line of at least ``least_chars`` characters in it."""
    keys = F.filter(F.transform(_lines(F.col("text")), line_key), lambda key: F.length(key) >= least_chars)
    return (docs.where("doc_id is not null").select("doc_id", F.explode(F.array_distinct(keys)).alias("key"))
            .select(_digest(F.col("key")).alias("key"), "doc_id"))


def _updated(shard: tuple, old: pd.DataFrame, moves: pd.DataFrame) -> pd.DataFrame:
    cuckoo = CuckooFilter(old["cuckoo"].iloc[0] if len(old) else b"")
    hashes = moves["hash"].to_numpy().astype(np.uint64)
    cuckoo.insert(hashes[moves["added"].to_numpy(dtype=bool)])
    cuckoo.delete(hashes[~moves["added"].to_numpy(dtype=bool)])
    return pd.DataFrame({"shard": [shard[0]], "cuckoo": [cuckoo.to_bytes()]})


def _possible(shard: tuple, filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    if not len(filters) or not len(keys):
        return keys[["key"]].iloc[:0]
    return keys.loc[CuckooFilter(filters["cuckoo"].iloc[0]).contains(keys["hash"].to_numpy().astype(np.uint64)), ["key"]]


class LineIndex:
    """The lines of a growing and shrinking set of documents, in tables under the shared folder.

    A line counts as repeated while at least ``least_docs`` documents hold it; only lines of at
    least ``least_chars`` characters count. ``shards`` should grow with the number of different
    repeated lines: the filter of one shard is in a task's memory.
    """

    def __init__(self, spark: SparkSession, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS,
                 shards: int = SHARDS):
        self.spark, self.least_docs, self.least_chars, self.shards = spark, least_docs, least_chars, shards
        self.path = run_dir(spark, "lines")
        self.batches: list[DataFrame] = []
        self.filters = spark.createDataFrame([], "shard int, cuckoo binary")

    def _sharded(self, keys: DataFrame) -> DataFrame:
        hashed = keys.withColumn("hash", F.xxhash64("key"))
        return hashed.withColumn("shard", F.pmod(F.hash("key"), F.lit(self.shards)))

    def _counts(self, batches: list[DataFrame], keys: DataFrame | None = None) -> DataFrame:
        """``key, n_docs, keeper`` (largest doc_id) of the repeated lines, of ``keys`` only if given."""
        refs = reduce(DataFrame.union, batches)
        if keys is not None:
            refs = refs.join(keys, "key", "left_semi")
        if len(batches) > 1:
            refs = refs.groupBy("key", "doc_id").agg(F.sum("change").alias("change")).where("change > 0")
        return (refs.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
                .where(F.col("n_docs") >= self.least_docs))

    def _apply(self, docs: DataFrame, change: int) -> None:
        batch = f"{self.path}/refs-{len(self.batches)}"
        (document_keys(docs, self.least_chars).distinct().withColumn("change", F.lit(change)).write.parquet(batch))
        before, self.batches = self.batches, [*self.batches, self.spark.read.parquet(batch)]
        touched = self.batches[-1].select("key").distinct() if before else None
        now = self._counts(self.batches, touched).select("key", F.lit(True).alias("now"))
        if before:
            then = self._counts(before, touched).select("key", F.lit(True).alias("then"))
            now = now.join(then, "key", "full").where("now is null or then is null")
        moves = self._sharded(now.select("key", F.col("now").isNotNull().alias("added"))).select("shard", "hash", "added")
        changed = (self.filters.groupBy("shard").cogroup(moves.groupBy("shard"))
                   .applyInPandas(_updated, "shard int, cuckoo binary"))
        self.filters = store(changed, "filters")

    def insert(self, docs: DataFrame) -> None:
        """Add documents (doc_id, text) that aren't in the index; those without doc_id are ignored."""
        self._apply(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take documents out again, given with the text they were inserted with."""
        self._apply(docs, -1)

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without repeated lines: all columns, ``text`` cleaned, ``n_lines`` and ``n_dropped``.

        The last two get an underscore at the end where ``docs`` has a column of that name.

        A repeated line stays only in the document with the largest doc_id that holds it, there at
        all its places. Null and empty texts are one empty line. Documents without doc_id keep all
        lines. Rows that repeat a doc_id are one document to the index.
        """
        held = store(document_keys(docs, self.least_chars), "held")
        keys = self._sharded(held.select("key").distinct())
        possible = (self.filters.groupBy("shard").cogroup(keys.groupBy("shard"))
                    .applyInPandas(_possible, "key binary"))
        repeated = store(self._counts(self.batches, store(possible, "possible")), "repeated")
        dropped = (held.join(repeated, "key").where("doc_id <> keeper")
                   .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias("_drop")))
        lines = F.col("_lines")
        kept = F.filter(lines, lambda line: ~F.array_contains("_drop", _digest(line_key(line))))
        kept = F.when(F.col("_drop").isNull(), lines).otherwise(kept)
        used = ("doc_id", "text")
        cleaned = (set_aside(docs, used).join(dropped, F.col("doc_id") == F.col("_id"), "left")
                   .withColumn("_lines", _lines(F.col("text"))).withColumn("_kept", kept)
                   .withColumn("text", F.array_join("_kept", "\n"))
                   .withColumn("n_lines", F.size("_lines").cast("bigint"))
                   .withColumn("n_dropped", F.col("n_lines") - F.size("_kept")))
        return put_back(cleaned, docs, used, ("n_lines", "n_dropped"))
