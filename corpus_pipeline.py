"""Turn a folder of corpus tables into token records ready for training.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on; the last one
returns the index of the written records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.llm import decontaminate, jobs, mixing, near_dup, quality, token_records
from mulescope.session import run_dir, store
from mulescope.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that importance resampling rejects."""
    return quality.resample(docs, read_table(spark, tables_dir, "labels")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_dup.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that every source gets its share.

    The rows come shard by shard, in the random order that the mix gives them within a shard.
    """
    mixed = mixing.mix(docs)
    order = mixed.columns[-2:]  # shard and place
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token records and return their index. Records keep the order of the files of ``docs``."""
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return token_records.write_token_records(placed, run_dir(spark, "tokens"), jobs.tokenizer_json(), jobs.END_ID,
                                             order=("file", "row"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents of ``tables_dir``; each result is written before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), "stage")
    return docs
