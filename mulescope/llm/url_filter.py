"""Judging URLs by rules, and by the words of their host and path where no rule fits.

Host names are concatenated words. A unigram model of the pages' own words splits them: of all
ways to cut a name, Viterbi search finds the one whose words are likeliest together. Host and path
words then go to a multinomial naive Bayes classifier. It learns from the URLs that the rules
decide, so its verdicts carry the rules' intent over to hosts and paths that no rule names.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.session import store

LONGEST_WORD = 20

# Host, start of the path, verdict. A rule holds for its host and all subdomains.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty for null and for text without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return lower_ascii(host), F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest fitting rule, null if none fits."""
    fits = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for name, start, verdict in sorted(rules, key=lambda rule: (-len(rule[0] + rule[1]), rule))]
    return F.coalesce(*fits)


def html_words(pages: DataFrame) -> DataFrame:
    """``word, n``: how often every word of letters and digits stands in the text of all pages."""
    text = F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), r"<[^>]*>", " "))
    return (pages.select(F.explode(F.split(text, "[^a-z0-9]+")).alias("word"))
            .where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")))


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``name`` (Viterbi search).

    Unknown strings get a probability that falls tenfold with every character.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end], 0)
            chance = math.log(n / total) if n else -math.log(total) - (end - start) * math.log(10)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def host_words(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``host, words``: every distinct host with its names split into words.

    Only the counts of strings that a host contains are brought to it, so the model of all words
    is never in one place.
    """
    total = words.agg(F.sum("n")).first()[0] or 1
    hosts = hosts.select("host").distinct().withColumn("names", F.filter(
        F.split("host", "[^a-z0-9]+"), lambda name: F.length(name) > 0))
    parts = F.expr(f"""flatten(transform(names, name -> flatten(transform(sequence(1, length(name)), i ->
        transform(sequence(1, least({LONGEST_WORD}, length(name) - i + 1)), n -> substring(name, i, n))))))""")
    known = (hosts.select("host", F.explode(F.array_distinct(parts)).alias("word")).join(words, "word")
             .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("counts")))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([[word for name in host for word in best_split(name, dict(known or {}), total)]
                          for host, known in zip(names, counts)])

    return hosts.join(known, "host", "left").select("host", split("names", "counts").alias("words"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html): ``page_id, host, path, rule, verdict, score``.

    The longest fitting rule decides; ``rule`` is its host and path. Elsewhere ``rule`` is null
    and the classifier decides: ``score`` is its log odds for blocking, and it blocks above 0. URLs
    without any word, null ones among them, get the odds of the rules' verdicts alone, and if the
    rules decide nothing everything is allowed. Digits in paths count as one word, ``#``.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    distinct = store(urls.groupBy("host", "path").agg(F.first("_rule.verdict").alias("verdict"), F.count("*").alias("n")),
                     "urls")
    split = store(host_words(distinct, html_words(pages)), "hosts")
    path_words = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "#"), "[^a-z#]+"),
                          lambda word: F.length(word) > 0)
    tokens = (distinct.join(split, "host").select("host", "path", "verdict", "n", F.explode_outer(F.concat(
        F.transform("words", lambda word: F.concat(F.lit("host:"), word)), path_words)).alias("word")))
    blocked, allowed = (F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)) for v in ("block", "allow"))
    counts = store(tokens.where("word is not null").groupBy("word").agg(
        blocked.alias("block"), allowed.alias("allow")), "words")
    sums = counts.agg(F.sum("block"), F.sum("allow"), F.count("*")).first()
    prior = distinct.agg(blocked, allowed).first()
    n_block, n_allow, size = (x or 0 for x in sums)
    odds = F.log((F.col("block") + 1) / (n_block + size + 1)) - F.log((F.col("allow") + 1) / (n_allow + size + 1))
    base = math.log(((prior[0] or 0) + 1) / ((prior[1] or 0) + 1)) if any(prior) else 0.0
    scores = (tokens.join(counts.select("word", odds.alias("odds")), "word", "left").groupBy("host", "path")
              .agg((F.coalesce(F.sum("odds"), F.lit(0.0)) + base).alias("score")))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return (urls.join(store(scores, "scores"), ["host", "path"])
            .select("page_id", "host", "path", "_rule.rule", verdict.alias("verdict"), "score"))
