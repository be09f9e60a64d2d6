"""One function per named job over a folder of corpus tables, taking ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.llm import (byte_pairs, decontaminate, language_model, license_scan, line_dedup, mixing, near_dup,
                           quality, token_records, top_k, url_filter, vector_codes)
from mulescope.session import run_dir
from mulescope.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that importance resampling keeps, with their weights."""
    kept = quality.resample(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return kept.select("doc_id", "log_weight", "sample_key")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the matching tiles."""
    return decontaminate.leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")).drop("digest")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.taken_words(documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dup.near_duplicate_classes(documents(spark, tables_dir))


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition from ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the written token records."""
    index = token_records.write_token_records(documents(spark, tables_dir), run_dir(spark, "tokens"),
                                              tokenizer_json(), END_ID)
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to line deduplication, and the digest of what is left."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    index = line_dedup.LineIndex(spark)
    index.insert(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.expr("transform(embedding, x -> floor(256D * x))").alias("vector")
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", whole)
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth of them is held out from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held_out")
    return language_model.score_texts(documents(spark, tables_dir).select("doc_id", "text", held_out))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page's URL, by rule or by the words in it."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return license_scan.license_labels(documents(spark, tables_dir))


def rank_file(folder: str | None = None) -> bytes:
    """The tokenizer's merge ranks from ``folder``, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = rank_file()
    tokens = byte_pairs.encode(documents(spark, tables_dir), ranks)
    return tokens.select("doc_id", F.expr("bigint(length(ids) / 4)").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(byte_pairs.decoded("ids", ranks), 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 16 codebook entries for every vector, and what is lost by it."""
    whole = F.expr("transform(embedding, x -> floor(256D * x))").alias("vector")
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", "label", whole)
    rows, codebooks = vector_codes.compress(vectors)
    coded = rows.select("given.vec_id", "given.label", "code", "error")
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
