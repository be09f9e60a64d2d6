"""Scoring texts with a log-bilinear language model.

The model predicts each word from the two before it: each context word has a vector for its
position, their sum is compared with a vector for every possible next word, and a bias is added.
It is trained with noise-contrastive estimation, which tells real words from ones drawn by
frequency and needs no normalisation. All tasks train on their share of the text from the same
start, and their parameters are averaged. For scoring, batched matrix products over all pairs
of context words give the normalising constants, so the log-probabilities are exact.

Frequent words are symbols of the model. All others are grouped by their ending into classes, which
are symbols too; a word's share of its class follows from corpus counts. Probabilities over all
words, unseen ones included as one, add up to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.llm.words import WordHasher, non_space_table
from mulescope.session import store

SYMBOL_WORDS = 1024
ENDINGS = 64
DIMENSIONS = 16
NOISE = 64
NOISE_WEIGHT = 8.0
BATCH = 8192
STEP = 0.05
KNOWN_WORDS = 1 << 17
END = np.uint64(1)
PRIOR = 0.5


def text_tokens(hasher: WordHasher, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of a text, the end last, and the class of each token's ending."""
    hashes, start, end, data = hasher.spans(text)
    last = hasher.lower[data[end - 1]] if len(end) else np.zeros(0, dtype=np.uint64)
    before = np.where(end - start > 1, hasher.lower[data[np.maximum(end - 2, 0)]], 0) if len(end) else last
    endings = (last * np.uint64(31) + before.astype(np.uint64) * np.uint64(7)) % np.uint64(ENDINGS)
    return np.append(hashes, END).astype(np.int64), np.append(endings, 0).astype(np.int64)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(non_space_table())
    for batch in batches:
        tokens, endings = zip(*(text_tokens(hasher, text) for text in batch["text"])) if len(batch) else ([], [])
        tokens, endings = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (tokens, endings))
        found, first, n = np.unique(tokens, return_index=True, return_counts=True)
        yield pd.DataFrame({"token": found, "ending": endings[first], "n": n})


class Vocabulary:
    """Counts of the most frequent tokens, and sums over all: ``n`` tokens, ``size`` different ones."""

    def __init__(self, counts: DataFrame):
        # How many words occur n times: few rows, as large counts are rare.
        sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
        frequent = sizes["n"][sizes["words"].cumsum() <= KNOWN_WORDS]
        least = int(frequent.min()) if len(frequent) else np.iinfo(np.int64).max
        top = (counts.where(F.col("n") >= least).toPandas()
               .sort_values(["n", "token"], ascending=[False, True], ignore_index=True))
        sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("size")).toPandas()
        self.n, self.size = int(sums["n"].sum()), int(sums["size"].sum())
        symbols = top.head(SYMBOL_WORDS)
        self.class_n, self.class_size = np.zeros(ENDINGS), np.zeros(ENDINGS)
        np.add.at(self.class_n, sums["ending"].to_numpy(int), sums["n"].to_numpy(float))
        np.add.at(self.class_size, sums["ending"].to_numpy(int), sums["size"].to_numpy(float))
        np.subtract.at(self.class_n, symbols["ending"].to_numpy(int), symbols["n"].to_numpy(float))
        np.subtract.at(self.class_size, symbols["ending"].to_numpy(int), 1.0)
        self.symbol_n = np.concatenate([symbols["n"].to_numpy(float), np.zeros(SYMBOL_WORDS - len(symbols)), self.class_n])
        order = np.argsort(top["token"].to_numpy(np.int64))
        self.tokens = np.append(top["token"].to_numpy(np.int64)[order], np.iinfo(np.int64).max)
        self.counts = np.append(top["n"].to_numpy(np.int64)[order], 0)
        self.symbols = np.append(np.where(order < SYMBOL_WORDS, order, -1), -1)

    def look_up(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each token, and its count, 0 if it isn't among the most frequent."""
        at = np.searchsorted(self.tokens, tokens)
        known = self.tokens[at] == tokens
        symbols = np.where(known, self.symbols[at], -1)
        return np.where(symbols < 0, SYMBOL_WORDS + endings, symbols), np.where(known, self.counts[at], 0)


def context_of(symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each; texts begin as if after two ends."""
    padded = np.concatenate([[end, end], symbols])
    return padded[1:-1], padded[:-2]


def start_parameters(symbol_n: np.ndarray) -> list[np.ndarray]:
    """Vectors for words one and two places back and for next words, and biases by frequency."""
    draw = np.random.default_rng(1)
    vectors = [draw.normal(0, 0.1, (len(symbol_n), DIMENSIONS)).astype(np.float32) for _ in range(3)]
    return [*vectors, np.log((symbol_n + PRIOR) / (symbol_n + PRIOR).sum()).astype(np.float32)[:, None]]


def train_noise_contrastive(parameters: list[np.ndarray], noise: np.ndarray,
                            batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Train on batches of (word, one back, two back); ``noise`` has the symbols' probabilities."""
    one, two, out, bias = parameters = [p.copy() for p in parameters]
    squares = [np.full_like(p, 1e-2) for p in parameters]
    draw, chance = np.random.default_rng(2), np.cumsum(noise)
    offset = np.log(NOISE_WEIGHT * noise).astype(np.float32)

    def update(i: int, at: np.ndarray, slope: np.ndarray) -> None:
        total = np.stack([np.bincount(at, column, len(noise)) for column in slope.T], axis=1).astype(np.float32)
        squares[i] += total * total
        parameters[i] += STEP * total / np.sqrt(squares[i])

    for word, back, further in batches:
        drawn = np.minimum(np.searchsorted(chance, draw.random(NOISE) * chance[-1]), len(noise) - 1)
        context = one[back] + two[further]
        real = (context * out[word]).sum(axis=1) + bias[word, 0] - offset[word]
        false = context @ out[drawn].T + bias[drawn, 0] - offset[drawn]
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        down = -NOISE_WEIGHT / NOISE / (1 + np.exp(np.clip(-false, -30, 30)))
        slope = up[:, None] * out[word] + down @ out[drawn]
        update(2, np.append(word, drawn), np.concatenate([up[:, None] * context, down.T @ context]))
        update(3, np.append(word, drawn), np.append(up, down.sum(axis=0))[:, None])
        update(0, back, slope)
        update(1, further, slope)
    return parameters


def log_normalisers(parameters: list[np.ndarray]) -> np.ndarray:
    """Log of the summed exponentials over all next words, for every pair (one back, two back)."""
    one, two, out, bias = parameters
    rows = [np.log(np.exp((one[i] + two) @ out.T + bias[:, 0]).sum(axis=1)) for i in range(len(one))]
    return np.array(rows, dtype=np.float32)


def _trained(vocabulary, parameters: list[np.ndarray]):
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary.value
        hasher = WordHasher(non_space_table())
        end = int(words.look_up(np.array([END]).astype(np.int64), np.zeros(1, np.int64))[0][0])
        seen = 0

        def samples() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            nonlocal seen
            waiting, size = [], 0
            for batch in batches:
                for text in batch["text"]:
                    symbols, _ = words.look_up(*text_tokens(hasher, text))
                    waiting.append((symbols, *context_of(symbols, end)))
                    size += len(symbols)
                    if size >= BATCH:
                        joined = [np.concatenate(x) for x in zip(*waiting)]
                        for at in range(0, size, BATCH):
                            yield tuple(x[at:at + BATCH] for x in joined)
                        seen, waiting, size = seen + size, [], 0
            if size:
                seen += size
                yield tuple(np.concatenate(x) for x in zip(*waiting))

        noise = (words.symbol_n + PRIOR) / (words.symbol_n + PRIOR).sum()
        flat = np.concatenate([p.ravel() for p in train_noise_contrastive(parameters, noise, samples())])
        if seen:
            yield pd.DataFrame({"i": np.arange(len(flat)), "value": flat * float(seen), "seen": float(seen)})
    return train


def _scored(vocabulary, model):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, (parameters, normalisers) = vocabulary.value, model.value
        one, two, out, bias = parameters
        hasher = WordHasher(non_space_table())
        end = int(words.look_up(np.array([END]).astype(np.int64), np.zeros(1, np.int64))[0][0])
        whole = math.log10(words.n + PRIOR * (words.size + 1))
        # A class holds its known words and one word that stands for all unseen ones.
        classes = np.log10(words.class_n + PRIOR * (words.class_size + 1))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens, endings = text_tokens(hasher, text)
                symbols, counts = words.look_up(tokens, endings)
                back, further = context_of(symbols, end)
                logs = ((one[back] + two[further]) * out[symbols]).sum(axis=1) + bias[symbols, 0] - normalisers[back, further]
                rare, known = symbols >= SYMBOL_WORDS, counts > 0
                share = np.log10(counts[known] + PRIOR)
                rows.append((len(tokens), int(known.sum()), share.sum() - len(tokens) * whole,
                             logs.sum(dtype=np.float64) / math.log(10) - classes[endings[rare]].sum()
                             + np.log10(counts[known & rare] + PRIOR).sum(), tokens[~known]))
            out_rows = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "others"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), out_rows], axis=1)
    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts under a model trained on those not held out.

    ``docs`` has doc_id, text and held_out. The result has one row for each of its rows: ``doc_id,
    held_out, n_tokens`` (words and one end), ``n_known`` (tokens that occur in training),
    ``train_tokens, base_score`` (smoothed word frequencies alone) and ``score`` (the model).
    Words are separated by white space, with A-Z in lower case. Null counts as the empty text, and a
    null held_out as false. Repeated rows count and are scored each. If nothing is left to train
    on, all tokens are unknown.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    training = docs.where("not held_out").select("text")
    counts = store(training.mapInPandas(_counted, "token bigint, ending bigint, n bigint")
                   .groupBy("token").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "counts")
    words = Vocabulary(counts)
    vocabulary = spark.sparkContext.broadcast(words)
    start = start_parameters(words.symbol_n)
    averaged = (training.mapInPandas(_trained(vocabulary, start), "i int, value double, seen double")
                .groupBy("i").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas().sort_values("i"))
    parameters = start
    if len(averaged):
        cuts = np.cumsum([p.size for p in start])[:-1]
        parameters = [x.reshape(p.shape) for x, p in zip(np.split(averaged["value"].to_numpy(np.float32), cuts), start)]
    model = spark.sparkContext.broadcast((parameters, log_normalisers(parameters)))
    scored = store(docs.mapInPandas(_scored(vocabulary, model), """doc_id bigint, held_out boolean, n_tokens bigint,
        n_known bigint, base_score double, score double, others array<bigint>""")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    # Words that aren't among the most frequent get their counts by a join.
    rest = (scored.select("row", F.explode("others").alias("token")).join(counts.select("token", "n"), "token", "left")
            .groupBy("row").agg(F.count("n").alias("known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("share")))
    share = F.coalesce("share", F.lit(0.0))
    return scored.drop("others").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(words.n).cast("bigint").alias("train_tokens"), (F.col("base_score") + share).alias("base_score"),
        (F.col("score") + share).alias("score"))
