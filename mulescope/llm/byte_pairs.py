"""Byte-level BPE by merge ranks: texts to token ids and back.

A text is cut into pieces by the tokenizer's pattern, and each piece is merged on its own: of all
neighbouring tokens, the pair whose joined bytes have the smallest rank becomes one token, the
leftmost of equals first, until no pair has a rank.

Every piece has a segment tree over its byte positions. The leaf of a live token holds the rank of
the pair it forms with its right neighbour, and the root the leftmost minimum. A merge changes
three leaves (the joined token, its left neighbour and the swallowed one), so it costs a few steps
up the tree, not another look at the whole piece. Short pieces are merged together, one column of
a matrix each; long ones one by one.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NONE = np.iinfo(np.int64).max
SHORT_BYTES = 64
CELLS = 1 << 19
GROUP_CHARS = 1_000_000
MEMO_UNITS = 300_000
SLICE_ROWS = 1000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def packed(ids: list[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Merger:
    """Merges the bytes of pieces by ``ranks``; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([i])] for i in range(256)])
        self.pair_rank = {(ranks[a], ranks[b]): rank for token, rank in ranks.items() for cut in range(1, len(token))
                          if (a := token[:cut]) in ranks and (b := token[cut:]) in ranks}
        left, right = np.array(list(self.pair_rank)).reshape(-1, 2).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NONE)
        self.values = np.append(np.array(list(self.pair_rank.values()), dtype=np.int64)[order], NONE)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of token ids; NONE where the joined bytes are no token."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], NONE)

    def merge_long(self, piece: bytes) -> bytes:
        """The token ids of one piece."""
        n, rank_of = len(piece), self.pair_rank
        ids = self.single[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        size = 1 << (n - 1).bit_length()
        nothing = (NONE, 0)
        tree = [nothing] * (2 * size)
        for i in range(n - 1):
            if (rank := rank_of.get((ids[i], ids[i + 1]))) is not None:
                tree[size + i] = (rank, i)
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(i: int, rank: int | None) -> None:
            node = size + i
            tree[node] = nothing if rank is None else (rank, i)
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] is not nothing:
            rank, i = tree[1]
            gone = after[i]
            ids[i], after[i] = rank, after[gone]
            put(gone, None)
            ids[gone] = -1
            if after[i] < n:
                before[after[i]] = i
            put(i, rank_of.get((rank, ids[after[i]])) if after[i] < n else None)
            if before[i] >= 0:
                put(before[i], rank_of.get((ids[before[i]], rank)))
        return packed([i for i in ids if i >= 0])

    def merge_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """The token ids of each piece; ``width`` is a power of two no piece is longer than.

        Row i of each matrix belongs to piece i. The matrices are addressed as flat arrays.
        """
        m, place = len(pieces), np.arange(width)
        data = np.frombuffer(b"".join([piece.ljust(width, b"\0") for piece in pieces]), dtype=np.uint8)
        size = np.array([len(piece) for piece in pieces])
        inside = place < size[:, None]
        ids = np.where(inside, self.single[data.reshape(m, width)], -1)
        tree = np.full((m, 2 * width), NONE)
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        tree[:, width:-1] = np.where(ranks == NONE, NONE, ranks * width + place[:-1])
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        ids, tree = ids.ravel(), tree.ravel()
        after = np.tile(place + 1, m)
        before = after - 2

        def put(piece: np.ndarray, i: np.ndarray, rank: np.ndarray | None) -> None:
            root, node = piece * (2 * width), width + i
            value = NONE if rank is None else np.where(rank == NONE, NONE, rank * width + i)
            tree[root + node] = value
            while node[0] > 1:
                value = np.minimum(value, tree[root + (node ^ 1)])
                node = node >> 1
                tree[root + node] = value

        piece = np.arange(m)
        while True:
            best = tree[piece * (2 * width) + 1]
            piece, best = piece[best != NONE], best[best != NONE]
            if not len(piece):
                break
            rank, i = best // width, best % width
            start = piece * width
            gone = after[start + i]
            following = after[start + gone]
            ids[start + i], ids[start + gone], after[start + i] = rank, -1, following
            put(piece, gone, None)
            more = following < size[piece]
            before[(start + following)[more]] = i[more]
            put(piece, i, np.where(more, self.pair_ranks(rank, ids[start + np.where(more, following, 0)]), NONE))
            left = before[start + i]
            has = left >= 0
            if has.any():
                put(piece[has], left[has], self.pair_ranks(ids[(start + left)[has]], rank[has]))
        used = ids >= 0
        ends = np.cumsum(used.reshape(m, width).sum(axis=1)).tolist()
        tokens = ids[used].astype("<u4").tobytes()
        return [tokens[4 * a:4 * b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def __call__(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """The token ids of each piece. A piece that is a token stays whole."""
        out = {piece: packed([self.ranks[piece]]) for piece in pieces if piece in self.ranks}
        widths: dict[int, list[bytes]] = {}
        for piece in pieces - out.keys():
            if len(piece) > SHORT_BYTES:
                out[piece] = self.merge_long(piece)
            else:
                widths.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, alike in widths.items():
            step = CELLS // width
            for at in range(0, len(alike), step):
                out.update(zip(alike[at:at + step], self.merge_short(alike[at:at + step], width), strict=True))
        return out


class Encoder:
    """Encodes texts and remembers the ids of the words it has seen.

    A word is a run of white space and the visible characters after it. No match of the pattern
    reaches across two words, so each is encoded on its own.
    """

    WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
    EDGE = re.compile(f"(?<=[^{WHITE}])[{WHITE}]")

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex

        self.pieces = regex.compile(pattern).findall
        self.merger = Merger(ranks)
        self.memo: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``."""
        cut = {word: [piece.encode("utf-8", "surrogatepass") for piece in self.pieces(word)] for word in words}
        ids = self.merger({piece for pieces in cut.values() for piece in pieces})
        self.memo.update((word, b"".join(map(ids.__getitem__, pieces))) for word, pieces in cut.items())

    def parts(self, text: str) -> Iterator[str]:
        """``text`` cut between words into parts of about GROUP_CHARS characters."""
        start = 0
        while len(text) - start > GROUP_CHARS and (edge := self.EDGE.search(text, start + GROUP_CHARS)):
            yield text[start:edge.start()]
            start = edge.start()
        yield text[start:]

    def __call__(self, parts: list[str]) -> list[bytes]:
        """The ids of each part; new words of all parts are merged together."""
        cut = [self.WORD.findall(part) for part in parts]
        if len(self.memo) > MEMO_UNITS:
            self.memo.clear()
        self._learn({word for words in cut for word in words if word not in self.memo})
        return [b"".join(map(self.memo.__getitem__, words)) for words in cut]

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, computed for groups of about GROUP_CHARS characters."""
        group, size = [], 0
        for text in texts:
            if len(text) > GROUP_CHARS:
                yield from self(group)
                group, size = [], 0
                yield b"".join(self([part])[0] for part in self.parts(text))
                continue
            group.append(text)
            size += len(text)
            if size > GROUP_CHARS:
                yield from self(group)
                group, size = [], 0
        yield from self(group)


def encode(docs: DataFrame, rank_file: bytes, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs`` (doc_id, text); ``rank_file`` is a rank file's content.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value. Null and empty texts
    have none. Strings of special tokens are ordinary text. Rows that repeat or lack a doc_id are
    encoded like all others; other columns are ignored, and an empty table gives no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(read_ranks(rank_file), pattern)
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):  # so that few ids are in memory at once
                part = batch.iloc[at:at + SLICE_ROWS]
                yield pd.DataFrame({"doc_id": part["doc_id"],
                                    "ids": list(encoder.encode_all(text or "" for text in part["text"]))})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {doc_id}, ids binary")


def decoded(ids: Column | str, rank_file: bytes) -> Column:
    """The bytes that encoded ``ids`` stand for; null for null."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: token for token, rank in read_ranks(rank_file).items()}
        for batch in batches:
            yield pd.Series([None if data is None else b"".join(
                map(token.__getitem__, np.frombuffer(data, dtype="<u4").tolist())) for data in batch], dtype=object)
    return decode(ids)
