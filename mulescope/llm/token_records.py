"""Token ids of a corpus as length-delimited binary records with an offset index.

A file is a sequence of frames, one per document, in ascending doc_id over all files:

    length   8 bytes, little-endian: bytes of the payload
    check    4 bytes: masked CRC-32 of the length
    payload  doc_id (8 bytes), 1 if there is a doc_id else 0 (1 byte), bytes per id (1 byte), ids
    check    4 bytes: masked CRC-32 of the payload
    newline  1 byte

Every frame ends with a newline, so Spark's text writer can write the files: on any file system
that Spark knows, and through its commit protocol, which keeps the output whole when executors
are lost. The index is a Parquet table of the file, offset and length of every frame; with it a
training job can read sequences in any order without scanning the files.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEAD = "<QI"
DOC = "<qBB"
PIECE_CHARS = 200_000
FILE_RECORDS = 20_000
MEMO_UNITS = 400_000

INDEX_COLUMNS = ("file string, offset bigint, length bigint, doc_id bigint, n_tokens bigint, before bigint, "
                 "ids_crc32 bigint")


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data that holds checksums stays useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One frame, but for its newline, of ids stored in ``width`` bytes each."""
    payload = struct.pack(DOC, doc_id or 0, doc_id is not None, width) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload,
                     struct.pack("<I", masked_crc(payload))))


def read_frame(data: bytes, offset: int) -> tuple[int | None, np.ndarray, int]:
    """The doc_id, ids and whole length of the frame at ``offset``; fails if a checksum is wrong."""
    size, check = struct.unpack_from(HEAD, data, offset)
    start = offset + struct.calcsize(HEAD)
    payload = data[start:start + size]
    if check != masked_crc(data[offset:offset + 8]) or data[start + size:start + size + 4] != struct.pack(
            "<I", masked_crc(payload)):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, present, width = struct.unpack_from(DOC, payload)
    ids = np.frombuffer(payload, dtype=f"<u{width}", offset=struct.calcsize(DOC))
    return doc_id if present else None, ids, struct.calcsize(HEAD) + size + 5


def pieces(text: str) -> Iterator[str]:
    """``text`` cut into parts of about PIECE_CHARS characters that encode like the whole.

    Byte-level BPE splits a text into words first, and a space before a visible character
    always starts a new word; the cuts lie before such spaces.
    """
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = text.find(" ", start + PIECE_CHARS)
        while 0 <= cut < len(text) - 1 and text[cut + 1].isspace():
            cut = text.find(" ", cut + 1)
        if not 0 <= cut < len(text) - 1:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class MemoEncoder:
    """Encodes texts with a byte-level BPE tokenizer; remembers the ids of words it has seen.

    Texts are cut before every space that a visible character follows, where the tokenizer starts
    a new word anyway. All new words of a text go to the tokenizer in one call, so the ids equal
    those of encoding the whole text, special tokens in it included.
    """

    CUT = re.compile(r" (?=\S)")

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # tokens that start with a space
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.memo: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        encode = self.tokenizer.encode_batch_fast
        return np.concatenate([np.array(encode([part], add_special_tokens=False)[0].ids, dtype=self.dtype)
                               for part in pieces(text)])

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, each with the space before it."""
        single = [word for word in words if " " not in word]
        ids = self._ids("".join(f" {word}" for word in single))
        edges = [*np.flatnonzero(self.opens[ids]).tolist(), len(ids)]
        data, size = ids.tobytes(), self.dtype.itemsize
        self.memo.update((word, data[start * size:end * size]) for word, start, end in zip(
            single, edges[:-1], edges[1:], strict=True))
        self.memo.update((word, self._ids(f" {word}").tobytes()) for word in words if " " in word)

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian integers of ``dtype``."""
        first, *words = self.CUT.split(text)
        if len(self.memo) > MEMO_UNITS:
            self.memo.clear()
        self._learn([word for word in set(words) if word not in self.memo])
        return self._ids(first).tobytes() + b"".join(map(self.memo.__getitem__, words))


def _framed(tokenizer_json: str, end_id: int):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = MemoEncoder(tokenizer_json)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        for batch in batches:
            missing = batch["doc_id"].isna()
            for at in range(0, len(batch), 512):
                part = slice(at, at + 512)
                yield pd.DataFrame({"frame": [
                    frame(None if null else int(doc_id), encoder(text or "") + end, encoder.dtype.itemsize)
                    for doc_id, null, text in zip(batch["doc_id"][part], missing[part], batch["text"][part])]})
    return encode


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, data in zip(batch["path"], batch["content"]):
            rows, offset, before = [], 0, 0
            while offset < len(data):
                doc_id, ids, length = read_frame(data, offset)
                rows.append((path, offset, length, doc_id, len(ids), before, zlib.crc32(ids.astype("<u4").tobytes())))
                offset, before = offset + length, before + len(ids)
            out = pd.DataFrame(rows, columns=["file", "offset", "length", "doc_id", "n_tokens", "before", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")


def write_token_records(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                        file_records: int = FILE_RECORDS, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into records under ``path`` and return their index.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Every document ends
    with ``end_id``; a null or empty text is just that. Documents are in ascending doc_id, null
    first; rows that repeat a doc_id are records of their own, in no set order. An empty table
    gives no records. ``order`` names other columns to order them by. Further columns are ignored. A file holds at most ``file_records`` records, as
    whole files are read back.

    The index is made by reading all files back and checking them. It has one row per record:
    ``file, offset, length, doc_id, start`` (ids of all records before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    spark = docs.sparkSession
    in_order = docs.select("doc_id", "text", *(F.col(name).alias(f"_{i}") for i, name in enumerate(order)))
    keys = in_order.columns[2:]
    in_order = in_order.repartitionByRange(*keys).sortWithinPartitions(*keys)
    (in_order.select("doc_id", "text").mapInPandas(_framed(tokenizer_json, end_id), "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", "\n")
     .option("maxRecordsPerFile", file_records).text(f"{path}/records"))
    _files(spark, path).select("path", "content").mapInPandas(_indexed, INDEX_COLUMNS).write.parquet(f"{path}/scan")
    found = spark.read.parquet(f"{path}/scan")
    # One row per file. The writer numbers files by partition, and again within one.
    number = lambda pattern: F.regexp_extract("file", pattern, 1).cast("long")
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    order = Window.orderBy(number(r"part-(\d+)-[^/]*$"), number(r"-c(\d+)[^/-]*$")).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("earlier"))
    (found.join(files, "file").select("file", "offset", "length", "doc_id", (F.col("earlier") + F.col("before"))
                                      .alias("start"), "n_tokens", "ids_crc32").write.parquet(f"{path}/index"))
    return spark.read.parquet(f"{path}/index")


def read_token_records(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, ids`` of the records whose index rows are in ``wanted`` (all by default).

    Only the frames at the wanted offsets are decoded, in any order of the index rows.
    """
    wanted = spark.read.parquet(f"{path}/index") if wanted is None else wanted
    places = wanted.groupBy("file").agg(F.collect_list(F.struct("offset", "start")).alias("places"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, at in zip(batch["content"], batch["places"]):
                for place in at:
                    doc_id, ids, _ = read_frame(data, place["offset"])
                    yield pd.DataFrame({"doc_id": pd.array([doc_id], dtype="Int64"), "start": [place["start"]],
                                        "ids": [ids.astype(np.int32)]})

    return (_files(spark, path).withColumnRenamed("path", "file").join(places, "file").select("content", "places")
            .mapInPandas(decode, "doc_id bigint, start bigint, ids array<int>"))
