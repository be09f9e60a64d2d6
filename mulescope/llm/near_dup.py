"""Near-duplicate documents by Order MinHash and banded alignment.

1. Every text becomes its sequence of five-word shingles, each labelled with its occurrence
   number. A sketch takes the few labelled shingles with the smallest hash and joins them
   **in text order**, so two texts share a sketch only if they share these shingles and
   their order: the sketch follows edit similarity, not just the overlap of sets.
2. Texts that share a sketch meet in a bucket, and each is compared with the first text of
   its bucket. That joins groups of copies at little cost. Pairs that have hardly any sketch in
   common are left to the next step.
3. In buckets that still hold several classes, every text is compared with all texts of other
   classes, so no two texts that share a sketch are missed, however many share a passage. Large
   buckets are cut into blocks, and each task takes two blocks. It counts the shared shingles of
   all its pairs at once, aligns only pairs that could pass, and returns links, not pairs.
4. A comparison aligns both shingle sequences inside a diagonal band. The band is as wide as
   a pair at the threshold can drift, so it loses no alignment that could pass.
5. Links grow into classes by repeated star contraction over tables, never on the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulescope.llm.words import WordHasher, labelled, letter_table, mix, shingles
from mulescope.session import store

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
SKETCH_LENGTH = 5
COMMON_SKETCHES = 2  # a pair at the threshold shares 8 of 24 on average, and fewer than 2 once in 1000
BLOCK_TEXTS = 500  # of one bucket in one block, on average
BLOCK_SHINGLES = 1 << 20
COUNT_COLUMNS = 1 << 13


def order_sketches(values: np.ndarray, sketches: int, length: int) -> np.ndarray:
    """One 64-bit value per sketch of a sequence of labelled shingles; none if it is empty."""
    out = np.zeros(sketches if len(values) else 0, dtype=np.int64)
    for i in range(len(out)):
        ranked = values * np.uint64(2 * int(mix(np.array([i + 1], dtype=np.uint64))[0] >> 1) + 1)
        at = np.arange(len(values)) if len(values) <= length else np.sort(
            np.argpartition(ranked, length)[:length])
        out[i] = shingles(values[at], length)[0].astype(np.int64)
    return out


def shorter_sketches(values: np.ndarray, length: int, least: float) -> np.ndarray:
    """The sketches of a short sequence without each one of its shingles.

    A sequence of at most ``length`` shingles has a single sketch of all of them, which a text
    with one shingle more would hardly or never share. None if that text is below ``least``.
    """
    n = len(values)
    if not 1 < n <= length + 1 or (n - 1) / n < least:
        return np.zeros(0, dtype=np.int64)
    return np.array([shingles(np.delete(values, i), length)[0] for i in range(n)]).astype(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that align in order, as a share of all shingles of both sequences.

    Both hold labelled shingles, so each value occurs once and the best alignment is the
    longest increasing run of matched positions. Below ``least`` the result is only an upper
    bound (computed without aligning). Two empty sequences have similarity 0.
    """
    both = len(a) + len(b)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    share = len(at_a) / max(both - len(at_a), 1)
    if share < least:
        return share
    at_b = at_b[np.argsort(at_a)]
    at_a = np.sort(at_a)
    # Rounded up: a pair exactly at the threshold drifts by the whole band.
    band = np.ceil(both * (1 - least) / (1 + least))
    at_b = at_b[np.abs(at_a - at_b) <= band]
    if np.all(at_b[1:] > at_b[:-1]):
        length = len(at_b)
    else:
        tails: list[int] = []
        for j in at_b.tolist():
            k = bisect_left(tails, j)
            tails[k:k + 1] = [j]
        length = len(tails)
    return length / max(both - length, 1)


def _sketched(least: float):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(letter_table())
        for batch in batches:
            values = [labelled(shingles(hasher(text), SHINGLE_WORDS)) for text in batch["text"]]
            rows = [np.concatenate([order_sketches(x, SKETCHES, SKETCH_LENGTH),
                                    shorter_sketches(x, SKETCH_LENGTH, least)]) for x in values]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": batch["digest"],
                                "length": [len(x) for x in values], "sketches": rows})
    return sketch


def _verified(least: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(letter_table())
        last: tuple = (None, None)
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            for i, (a, text_a, text_b) in enumerate(zip(batch["a"], batch["text_a"], batch["text_b"])):
                if last[0] != a:
                    last = a, labelled(shingles(hasher(text_a), SHINGLE_WORDS))
                other = labelled(shingles(hasher(text_b), SHINGLE_WORDS))
                keep[i] = aligned_similarity(last[1], other, least) >= least
            yield batch.loc[keep, ["a", "b"]]
    return compare


def all_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` only, and no ``b`` is itself an ``a``."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("leaf")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("leaf")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.leaf").alias("leaf"), F.min("end.leaf").alias("least"))
    return nodes.where("leaf > 1 or (leaf = 1 and least = 0)").count() == 0


def connected(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row ``node, root`` per larger node.

    ``root`` is the smallest node of the component; roots themselves have no row. Every
    round points each node's neighbours at the smallest of them (first the larger ones, then
    the smaller ones), which shortens a chain of n links to a star in about log n rounds.
    Each round is a written table, so a lost executor repeats one round at most.
    """
    edges = store(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not all_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Minima are written first: a join of two shuffled tables splits the rows of a hub.
        low = store(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "minima")
        large = store(both.join(low, "a").where("b > a")
                      .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), "links")
        low = store(large.groupBy("a").agg(F.min("b").alias("root")), "minima")
        small = (large.join(low, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(low.select("a", F.col("root").alias("b"))).distinct())
        edges = store(small, "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def in_buckets(texts: DataFrame) -> DataFrame:
    """``texts`` (node, sketches, ...) once for each bucket it is in, with the sketch's place ``pos``.

    Shorter sketches, after the others, meet the first sketch of texts with one shingle fewer.
    """
    return texts.select("*", F.posexplode("sketches").alias("pos", "value")).withColumn(
        "bucket", F.xxhash64(F.when(F.col("pos") < SKETCHES, F.col("pos")).otherwise(0), "value")).drop("value")


def most_shared(values: list[np.ndarray]) -> np.ndarray:
    """How many values each two of these sequences of distinct values share, or a little more.

    Exact as long as at most COUNT_COLUMNS values occur in several sequences; beyond that,
    values that fall into one column may be counted as the same.
    """
    row = np.repeat(np.arange(len(values)), [len(x) for x in values])
    _, at, holders = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    column = np.cumsum(holders > 1) - 1
    shared = holders[at] > 1
    columns = min(max(np.count_nonzero(holders > 1), 1), COUNT_COLUMNS)
    table = np.zeros((len(values), columns), dtype=np.float32)
    np.add.at(table, (row[shared], column[at[shared]] % columns), 1)
    return table @ table.T


def _links_between_classes(least: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links that join the classes of two blocks (``low``, ``high``) of one bucket."""
        values, node, root = list(rows["shingles"]), rows["node"].to_numpy(), rows["root"].to_numpy(copy=True)
        size = np.array([len(x) for x in values])
        shared = most_shared(values)
        high = (rows["block"] == rows["high"]).to_numpy()
        one_block = rows["low"].iat[0] == rows["high"].iat[0]
        links = []
        for i in np.flatnonzero((rows["block"] == rows["low"]).to_numpy()):
            # No pair shares more than all of its shorter text.
            most = np.minimum(shared[i], np.minimum(size, size[i]))
            near = high & (root != root[i]) & (most / np.maximum(size + size[i] - most, 1) >= least)
            for j in np.flatnonzero(near):
                if one_block and j < i or root[j] == root[i]:
                    continue
                if aligned_similarity(values[i], values[j], least) >= least:
                    links.append((node[i], node[j]))
                    root[root == root[j]] = root[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return compare


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(letter_table())
    for batch in batches:
        yield pd.DataFrame({"node": batch["doc_id"], "shingles": [
            labelled(shingles(hasher(text), SHINGLE_WORDS)).astype(np.int64) for text in batch["text"]]})


def links_in_buckets(texts: DataFrame, docs: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join all classes of ``roots`` with near-duplicates in a common bucket.

    ``texts`` has ``node, length, sketches``, and ``docs`` the text of each node as ``doc_id, text``.
    """
    placed = texts.join(roots.withColumnRenamed("root", "_root"), "node", "left").select(
        "node", "length", "sketches", F.coalesce("_root", "node").alias("root"))
    members = in_buckets(placed).select("bucket", "node", "root", "length")
    # Texts that share one sketch often share more: buckets of the same texts are compared once.
    same = [F.count("*").alias("nodes"), F.sum(F.hash("node")).alias("sum"),
            F.sum(F.shiftright(F.xxhash64("node"), 32)).alias("other_sum")]
    blocks = F.ceil(F.greatest(F.col("nodes") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES))
    mixed = (members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                           F.sum("length").alias("shingles"), *same).where("low < high")
             .withColumn("blocks", blocks).groupBy("nodes", "sum", "other_sum", "blocks").agg(F.min("bucket").alias("bucket")))
    crowd = store(members.join(store(mixed.select("bucket", "blocks"), "mixed"), "bucket").select(
        "bucket", "node", "root", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")).distinct(), "crowd")
    wanted = store(crowd.select(F.col("node").alias("doc_id")).distinct(), "wanted")
    shingled = store(docs.join(wanted, "doc_id", "left_semi").distinct()
                     .mapInPandas(_shingled, "node bigint, shingles array<bigint>"), "shingles")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (crowd.join(shingled, "node").withColumn("other", other)
            .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "node", "root", "shingles")
            .groupBy("bucket", "low", "high").applyInPandas(_links_between_classes(similarity), "a bigint, b bigint"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row ``doc_id, class_id`` per row of ``docs`` (doc_id, text, ...).

    ``class_id`` is the smallest doc_id of the class. Equal texts always share a class; null
    counts as the empty text, and texts without words equal only their exact copies. Texts under
    one doc_id count as one document. Rows without doc_id take no part: their class is null.
    Other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    present = docs.where("doc_id is not null")
    sketched = store(present.withColumn("digest", F.unhex(F.md5("text"))).mapInPandas(
        _sketched(similarity), "doc_id bigint, digest binary, length int, sketches array<bigint>"), "sketches")
    # Exact copies are one node, named by their smallest doc_id.
    copies = store(sketched.groupBy("digest").agg(F.min("doc_id").alias("node")), "copies")
    unique = store(sketched.join(copies, "digest").where("doc_id = node").select("node", "length", "sketches"), "unique")
    buckets = in_buckets(unique).select("bucket", "node")
    shared = store(buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("nodes"))
                   .where("nodes > 1"), "buckets")
    tried = store(buckets.join(shared, "bucket").where("first < node")
                  .select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(), "pairs")

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda name: unique.select(*(F.col(c).alias(f"{c}_{name}") for c in ("length", "sketches")),
                                          F.col("node").alias(name))
        common = F.size(F.filter(F.arrays_zip("sketches_a", "sketches_b"), lambda x: x["sketches_a"] == x["sketches_b"]))
        shorter, longer = F.least("length_a", "length_b"), F.greatest("length_a", "length_b")
        likely = store(pairs.join(side("a"), "a").join(side("b"), "b").where(shorter / longer >= similarity)
                       .where((common >= COMMON_SKETCHES) | (shorter <= SKETCH_LENGTH + 1)).select("a", "b"), "likely")
        # Written first, so that its size is known before all texts would be shuffled for the join.
        wanted = store(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct(), "wanted")
        texts = store(present.join(wanted, "doc_id", "left_semi"), "texts")
        text = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
        return store(likely.join(text("b"), "b").join(text("a"), "a")
                     .mapInPandas(_verified(similarity), "a bigint, b bigint"), "near")

    # A doc_id with several texts links their classes.
    own = sketched.join(copies, "digest").groupBy("doc_id").agg(F.min("node").alias("node"), F.max("node").alias("other"))
    own = store(own, "own")
    roots = connected(linked(tried).union(sketched.join(copies, "digest").join(
        own.where("node < other").select("doc_id", F.col("node").alias("b")), "doc_id").select(F.col("node").alias("a"), "b")))
    near = store(links_in_buckets(unique, present, roots, similarity), "near")
    roots = connected(near.union(roots))
    classes = own.join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("class_id"))
    return docs.select("doc_id").join(classes, "doc_id", "left")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: one with the smallest doc_id.

    All columns stay, and so do rows without doc_id.
    """
    kept = near_duplicate_classes(docs, similarity).where("doc_id = class_id").select("doc_id").distinct()
    first = (docs.join(kept, "doc_id", "left_semi")
             .withColumn("_nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))))
    return (first.where("_nth = 1").drop("_nth").unionByName(docs.where("doc_id is null"))
            .select(docs.columns))
