"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items that share a run of five words are candidates. For each, the
longest common run of words not yet marked is found with running Karp-Rabin hashes and marked
in both, again and again until no run of five words is left. These tiles never overlap and may
stand in any order, so a passage whose sentences were moved around is still caught. A document
leaks an item if its tiles cover enough of the item's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.llm.words import WordHasher, letter_table, run_hashes, shingles

TILE_WORDS = 5
COVERAGE = 0.8
BLOCK_CHARS = 8_000_000

LEAK_COLUMNS = ("doc_id bigint, digest string, item_id bigint, item_words int, covered int, coverage double, "
                "tiles array<struct<doc_start: int, item_start: int, words: int>>")


def _free_runs(words: np.ndarray, marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the runs of ``length`` words of which none is marked."""
    before = np.concatenate([[0], np.cumsum(marked)])
    start = np.flatnonzero(before[length:] == before[:len(before) - length])
    return run_hashes(words, length)[start], start


def greedy_tiles(doc: np.ndarray, item: np.ndarray, least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Tiles ``(start in doc, start in item, words)`` of two sequences of word hashes, longest first."""
    in_doc, in_item = np.zeros(len(doc), dtype=bool), np.zeros(len(item), dtype=bool)
    tiles: list[tuple[int, int, int]] = []
    longest = min(len(doc), len(item))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:  # a common run of n words holds one of n - 1
            length = (low + high + 1) // 2
            common = np.isin(_free_runs(item, in_item, length)[0], _free_runs(doc, in_doc, length)[0])
            low, high = (length, high) if common.any() else (low, length - 1)
        longest = low
        if longest < least:
            break
        hashes, starts = _free_runs(doc, in_doc, longest)
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        for value, j in zip(*_free_runs(item, in_item, longest)):
            at = np.searchsorted(hashes, value)
            while at < len(hashes) and hashes[at] == value and in_doc[starts[at]:starts[at] + longest].any():
                at += 1
            if at < len(hashes) and hashes[at] == value and not in_item[j:j + longest].any():
                i = int(starts[at])
                in_doc[i:i + longest] = in_item[j:j + longest] = True
                tiles.append((i, int(j), longest))
    return tiles


def _leaks_of(items: pd.DataFrame, coverage: float):
    """Function for ``mapInPandas`` that tiles documents against the benchmark items of one block."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(letter_table())
        words = [hasher(text) for text in items["text"]]
        seeds = [shingles(w, TILE_WORDS) if len(w) >= TILE_WORDS else w[:0] for w in words]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        seeds = np.concatenate([*seeds, np.zeros(0, dtype=np.uint64)])
        order = np.argsort(seeds, kind="stable")
        seeds, owner = seeds[order], owner[order]
        for batch in batches:
            rows = []
            for doc_id, digest, text in zip(batch["doc_id"], batch["digest"], batch["text"]):
                doc = hasher(text)
                if len(doc) < TILE_WORDS or not len(seeds):
                    continue
                runs = shingles(doc, TILE_WORDS)
                at = np.searchsorted(seeds, runs)
                hits = np.unique(runs[seeds[np.minimum(at, len(seeds) - 1)] == runs])
                if not len(hits):
                    continue
                for i in np.unique(owner[np.isin(seeds, hits)]):
                    tiles = greedy_tiles(doc, words[i])
                    covered = sum(n for *_, n in tiles)
                    if covered >= coverage * len(words[i]):
                        rows.append((doc_id, digest, items["item_id"].iloc[i], len(words[i]), covered,
                                     covered / len(words[i]),
                                     [dict(zip(("doc_start", "item_start", "words"), t)) for t in tiles]))
            yield pd.DataFrame(rows, columns=["doc_id", "digest", "item_id", "item_words", "covered",
                                              "coverage", "tiles"])
    return find


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
          block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark item that it leaks, with the tiles.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Words are runs of letters and
    digits in any case. Null and empty texts, and items of fewer than five words, leak nothing.
    Repeated documents or items give repeated rows. ``digest`` is the MD5 of the document's text.

    The benchmark is dealt into blocks of about ``block_chars`` characters, and the documents are
    read once for each. Only one block at a time is in a task's memory, however large the
    benchmark is.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    read = docs.where("text is not null").select("doc_id", F.md5("text").alias("digest"), "text")
    found = [read.mapInPandas(_leaks_of(benchmark.where(block == b).toPandas(), coverage), LEAK_COLUMNS)
             for b in range(blocks)]
    return reduce(DataFrame.union, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that leak a benchmark item; all columns stay."""
    found = leaks(docs, benchmark, coverage).select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.md5("text") == F.col("_digest")),
                     "left_anti")
