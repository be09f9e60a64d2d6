"""Short codes for vectors: one codebook entry for each of a vector's equal parts.

The codebooks come from Lloyd's algorithm on whole numbers, with all positions fitted at once.
Every part of every vector is a row that lives with the other members of its entry: the table is
partitioned by (position, entry, salt), where the salts split an entry that many parts share. A
round sums the resident members of each entry, moves the entries to the means, and compares all
parts with them where they lie. Only parts whose entry changes move to another partition in the
next shuffle. The driver holds the codebooks alone, whose size depends on no table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.session import store

PARTS = 16
ENTRIES = 64
ROUNDS = 2
OWNER_ROWS = 100_000

PART_COLUMNS = "row bigint, position int, part array<bigint>, entry int, moved boolean, distance bigint"


class VectorCodes(NamedTuple):
    """``rows`` (given, code, error) and the final ``codebooks`` (part, entry, component)."""

    rows: DataFrame
    codebooks: np.ndarray


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of each part; ties go to the lower index."""
    distance = np.zeros((len(parts), len(codebook)), dtype=np.int64)
    for j in range(codebook.shape[1]):
        distance += (parts[:, j, None] - codebook[:, j]) ** 2
    entry = distance.argmin(axis=1)
    return entry, distance[np.arange(len(parts)), entry]


def _assigned(codebooks: np.ndarray):
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entry, distance = (np.zeros(len(batch), dtype=np.int64) for _ in range(2))
            for position, at in batch.groupby("position").indices.items():
                entry[at], distance[at] = nearest_entries(np.stack(batch["part"].iloc[at]), codebooks[position])
            yield batch.assign(entry=entry, moved=entry != batch["entry"], distance=distance)
    return assign


def _moved_to_means(codebooks: np.ndarray, members: DataFrame) -> np.ndarray:
    """The codebooks with every used entry at the mean of its members, rounded down."""
    sums = members.groupBy("position", "entry").agg(
        F.count("*"), *(F.sum(F.col("part")[j]) for j in range(codebooks.shape[2]))).collect()
    codebooks = codebooks.copy()
    for position, entry, n, *total in sums:
        codebooks[position, entry] = [x // n for x in total]
    return codebooks


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes:
    """Fit codebooks to ``vectors`` (vec_id, vector: array<bigint>, ...) and encode every row.

    The codebooks start from the ``entries`` rows with the smallest vec_id (null last, then by
    vector), or all rows if there are fewer. Each result row has the input row as struct ``given``,
    ``code`` (two hex digits of the entry's index for each part) and ``error`` (squared distance to
    the entries). Repeated rows are rows of their own. The length of the first vector counts: rows
    without a vector, with nulls in it or of another length are left out. An empty table gives no
    rows and empty codebooks. Sums of squares must fit into 64 bits.
    """
    whole = vectors.where("vector is not null and forall(vector, x -> x is not null)")
    rows = store(whole.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")), "vectors")
    first = [row[0] for row in rows.orderBy(F.col("given.vec_id").asc_nulls_last(), "given.vector")
             .select("given.vector").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    size = length // parts
    codebooks = (np.array([vector for vector in first if len(vector) == length], dtype=np.int64)
                 .reshape(-1, parts, size).swapaxes(0, 1))
    rows = rows.where(F.size("given.vector") == length)

    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("given.vector", i * size + 1, size))
    loose = rows.select("row", F.posexplode(cut).alias("position", "part"), F.lit(-1).alias("entry"))
    salts = rows.count() // OWNER_ROWS + 1
    owner = ["position", "entry", F.pmod(F.xxhash64("row"), F.lit(salts))]
    assigned = loose.mapInPandas(_assigned(codebooks), PART_COLUMNS)
    members = assigned.repartition(*owner)
    for _ in range(rounds):
        members = store(members, "members")
        codebooks = _moved_to_means(codebooks, members)
        assigned = store(members.mapInPandas(_assigned(codebooks), PART_COLUMNS), "assigned")
        members = assigned.where("not moved").union(assigned.where("moved").repartition(*owner))
    code = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))),
                                    lambda x: F.lpad(F.lower(F.hex(x["entry"])), 2, "0")), "")
    coded = assigned.groupBy("row").agg(code.alias("code"), F.sum("distance").alias("error"))
    return VectorCodes(rows.join(coded, "row").select("given", "code", "error"), codebooks)
