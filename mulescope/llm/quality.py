"""Quality filtering by importance resampling.

Two generative models of hashed character n-grams are fitted on labelled documents: one on
the accepted ones (the target) and one on all of them (the raw text). A document's importance
weight is the ratio of its probabilities under both. The documents to keep are a sample
without replacement, drawn in proportion to the weights by adding Gumbel noise to their
logarithms and taking the largest k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.llm.columns import put_back, set_aside
from mulescope.llm.words import lower_table
from mulescope.session import store

NGRAM = 5
BUCKET_BITS = 20
PRIOR = 0.5
CHUNK = 1 << 20
BINS = 4096


def ngram_buckets(text: str | None, lower: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of the UTF-8 bytes of ``text``, in chunks."""
    data = np.frombuffer(f" {text or ''} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)
    for at in range(0, len(data) - NGRAM + 1 if text else 0, CHUNK):
        part = lower[data[at:at + CHUNK + NGRAM - 1]]
        n = len(part) - NGRAM + 1
        value = np.zeros(n, dtype=np.uint64)
        for j in range(NGRAM):
            value = value * np.uint64(0x100000001B3) + part[j:n + j]
        yield (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    lower = lower_table()
    counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    for batch in batches:
        for text, accepted in zip(batch["text"], batch["accepted"]):
            for buckets in ngram_buckets(text, lower):
                np.add.at(counts[int(accepted)], buckets, 1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": seen, "rejected": counts[0, seen], "accepted": counts[1, seen]})


def fit_importance(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000) -> tuple[np.ndarray, float]:
    """Log ratio of both models for every n-gram bucket, and the mean log ratio that separates.

    Fitted on about ``labelled_rows`` rows of ``labels`` (doc_id, quality, toxic), chosen by
    a hash of doc_id. Accepted are those of quality 1 that aren't toxic; rows with a null
    doc_id or quality are ignored. The separating value is the one that puts fewest of these
    documents on the wrong side. Without usable labels all ratios are 0 and it is minus
    infinity, so that nothing is rejected.
    """
    labels = labels.where("doc_id is not null and quality is not null")
    share = min(1.0, labelled_rows / max(labels.count(), 1))
    sample = (labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
              .select("doc_id", F.expr("quality = 1 and coalesce(toxic, 0) = 0").alias("accepted")))
    # About labelled_rows rows of two values are broadcast.
    labelled = store(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled")
    counts = (labelled.select("text", "accepted")
              .mapInPandas(_counted, "bucket bigint, rejected bigint, accepted bigint")
              .groupBy("bucket").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted"))
              .toPandas())
    target, raw = np.full(1 << BUCKET_BITS, PRIOR), np.full(1 << BUCKET_BITS, PRIOR)
    target[counts["bucket"]] += counts["accepted"]
    raw[counts["bucket"]] += counts["accepted"] + counts["rejected"]
    if not len(counts) or not counts["accepted"].any() or not counts["rejected"].any():
        return np.zeros(1 << BUCKET_BITS, dtype=np.float32), -np.inf
    ratios = (np.log(target / target.sum()) - np.log(raw / raw.sum())).astype(np.float32)
    scores = (labelled.select("accepted", mean_log_ratio(docs, ratios).alias("score"))
              .where("score.grams > 0").select("accepted", "score.mean").toPandas().sort_values("mean"))
    accepted = scores["accepted"].to_numpy()
    wrong = np.concatenate([[0], np.cumsum(accepted) - np.cumsum(~accepted)])
    means = scores["mean"].to_numpy()
    at = int(wrong.argmin())
    return ratios, float((means[max(at - 1, 0)] + means[min(at, len(means) - 1)]) / 2)


def mean_log_ratio(docs: DataFrame, ratios: np.ndarray) -> Column:
    """Column ``struct(mean, grams)``: the mean log ratio of a text's n-grams, and their number."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.pandas_udf("mean double, grams bigint")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lower = lower_table()
        for texts in batches:
            sums, grams = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
            for i, text in enumerate(texts):
                for buckets in ngram_buckets(text, lower):
                    sums[i] += shared.value[buckets].sum(dtype=np.float64)
                    grams[i] += len(buckets)
            yield pd.DataFrame({"mean": sums / np.maximum(grams, 1), "grams": grams})

    return score("text")


def gumbel(seed: int, *columns: str) -> Column:
    """Standard Gumbel noise that depends only on the seed and the values of ``columns``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return -F.log(-F.log((bits + 0.5) / float(1 << 52)))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest value of the single double column ``key``, found by counting in bins.

    Each pass counts the values in equal bins and goes on inside the bin that holds the k-th,
    so only the counts reach the driver. Infinite if k is 0, minus infinite if k exceeds the rows.
    """
    values = values.where("key is not null and not isnan(key) and abs(key) < double('infinity')")
    low, high, n = values.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k <= 0:
        return np.inf
    if k > n:
        return -np.inf
    while low < high:
        width = (high - low) / BINS
        bin_of = F.least(F.floor((F.col("key") - low) / width), F.lit(BINS - 1)).alias("bin")
        bins = (values.where(F.col("key").between(low, high)).groupBy(bin_of)
                .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
                .orderBy(F.desc("bin")).collect())
        for row in bins:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, labelled_rows: int = 20_000,
             seed: int = 1) -> DataFrame:
    """The ``k`` documents drawn by importance, with all columns and ``log_weight``, ``sample_key``.

    Both get an underscore at the end where ``docs`` has a column of that name.

    The log weight of a document is its number of n-grams times how far its mean log ratio lies
    above the separating value; its key adds Gumbel noise. ``k`` defaults to the number of
    documents with a positive log weight, those likelier to be target than raw text. Documents
    without any n-gram (null, empty) weigh nothing and are never drawn. Equal keys (repeated
    rows) at the limit all stay. Without usable labels every document with text is kept.
    """
    ratios, cut = fit_importance(docs, labels, labelled_rows)
    score = F.col("_score")
    used = ("doc_id", "text")
    scored = (set_aside(docs, used).withColumn("_score", mean_log_ratio(docs, ratios)).where(score["grams"] > 0)
              .withColumn("log_weight", score["grams"] * (score["mean"] - F.lit(max(cut, -1e9))))
              .withColumn("sample_key", F.col("log_weight") + gumbel(seed, "doc_id", "text")).drop("_score"))
    keys = store(scored.select("log_weight", F.col("sample_key").alias("key")), "keys")
    if k is None:
        k = keys.where("log_weight > 0").count()
    least = kth_largest(keys.select("key"), k)
    return put_back(scored.where(F.col("sample_key") >= least), docs, used, ("log_weight", "sample_key"))
