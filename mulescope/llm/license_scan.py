"""License texts in documents, found by diagonal voting.

Every run of k words of a document that also stands in a template is a hit; the difference of
both positions is the hit's diagonal. Hits of one copy of the template lie on one diagonal, or on
neighbouring ones where words were added or left out. So hits are gathered per diagonal, and close
diagonals are merged into a candidate. A candidate is then verified: enough of the template's runs
must stand in it in the template's order, each counted once, without too much text in between.

Short phrases are templates of their own that must match whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mulescope.llm.words import WordHasher, letter_table, run_hashes
from mulescope.session import store

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Characteristic sentences of common licenses, as their owners publish them.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache": "Unless required by applicable law or agreed to in writing, software distributed under the License "
              "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
              "or implied.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0": "To the extent possible under law, the person who associated CC0 with this work has waived all "
           "copyright and related or neighboring rights to this work.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted",
    "boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
             "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
             "display, distribute, execute, and transmit the Software",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
            "be held liable for any damages arising from the use of this software.",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                 "modify, publish, use, compile, sell, or distribute this software",
}

PHRASE_RUN = 2
NOTICE_RUN = 4
MOST_EXTRA = 40  # words between two parts of a notice, such as a page's footer and header
LEAST_SHARE = 0.6


def template_positions(spark: SparkSession, phrases: dict[str, str] = PHRASES,
                       notices: dict[str, str] = NOTICES) -> DataFrame:
    """``run`` (hash), ``template``, ``label``, ``whole`` (a phrase), ``place`` and ``runs`` (of the template)."""
    hasher, rows = WordHasher(letter_table()), []
    texts = [(text, label, True) for text, label in phrases.items()]
    texts += [(text, label, False) for label, text in notices.items()]
    for template, (text, label, whole) in enumerate(texts):
        hashes = word_runs(hasher(text), PHRASE_RUN if whole else NOTICE_RUN)
        rows += [(int(h), template, label, whole, place, len(hashes)) for place, h in enumerate(hashes)]
    return spark.createDataFrame(rows, "run bigint, template int, label string, whole boolean, place int, runs int")


def word_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, told apart from runs of other lengths."""
    return (run_hashes(words, length) + np.uint64(length)).astype(np.int64)


def _hits(known: np.ndarray):
    """Function for ``mapInPandas``: words of each document and its runs that any template holds."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(letter_table())
        for batch in batches:
            counts, hits = [], []
            for text in batch["text"]:
                words = hasher(text)
                found = []
                for length in (PHRASE_RUN, NOTICE_RUN):
                    runs = word_runs(words, length)
                    at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
                    found += [{"at": int(i), "run": int(runs[i])} for i in np.flatnonzero(known[at] == runs)]
                counts.append(len(words))
                hits.append(found)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": counts, "hits": hits})
    return scan


def best_chain(at: np.ndarray, place: np.ndarray, most_extra: int = MOST_EXTRA) -> tuple[int, int, int]:
    """Runs in the longest chain of hits in template order, and the position of its first and last.

    ``at`` (ascending) are positions in the text, ``place`` those in the template. Between two
    hits the text may hold at most ``most_extra`` words more than the template.
    """
    runs, start = np.ones(len(at), dtype=np.int64), at.copy()
    reach = np.searchsorted(at, at - (place.max() + most_extra))
    for i in range(1, len(at)):
        before = slice(reach[i], i)
        apart, step = at[i] - at[before], place[i] - place[before]
        length = np.where((apart > 0) & (step > 0) & (apart <= step + most_extra), runs[before], 0)
        if length.any():
            best = len(length) - 1 - int(length[::-1].argmax())  # the nearest of equally long chains
            runs[i], start[i] = length[best] + 1, start[before][best]
    end = int(runs.argmax())
    return int(runs[end]), int(start[end]), int(at[end])


def _verified(candidates: pd.Series) -> pd.DataFrame:
    """The best chain of each candidate, given as its sorted hits (position, place)."""
    chains = []
    for hits in candidates:
        pairs = np.array([(hit["at"], hit["place"]) for hit in hits], dtype=np.int64)
        chains.append(best_chain(pairs[:, 0], pairs[:, 1]))
    return pd.DataFrame(chains, columns=["found", "first", "last"])


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None,
                  least_share: float = LEAST_SHARE) -> tuple[DataFrame, DataFrame]:
    """Documents and the license spans in them.

    The first table has one row per row of ``docs`` (doc_id, text): ``row`` (its number),
    ``doc_id`` and ``n_words``. The second has ``row, template, label, whole, first, last, share``:
    the first and last word of a span and the share of the template's runs found in it. Copies of
    a notice that follow each other closely give one span, that of the most complete copy. Words are
    runs of digits, letters and non-ASCII characters, with A-Z in lower case. Null is the empty
    text, which has no words and no spans; repeated rows are scanned each on its own.
    """
    templates = template_positions(docs.sparkSession) if templates is None else templates
    # The templates are the package's own few sentences, or as few of the caller's.
    known = np.unique(np.array([row.run for row in templates.select("run").collect()], dtype=np.int64))
    scanned = store(docs.select("doc_id", "text").mapInPandas(
        _hits(known), "doc_id bigint, n_words bigint, hits array<struct<at: bigint, run: bigint>>")
        .withColumn("row", F.monotonically_increasing_id()), "licenses")
    votes = (scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.at", "hit.run")
             .join(F.broadcast(templates), "run"))
    votes = votes.withColumn("diagonal", F.col("at") - F.col("place"))
    template = ["row", "template", "label", "whole", "runs"]
    phrases = (votes.where("whole").groupBy(*template, "diagonal")
               .agg(F.count_distinct("place").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
               .where("votes = runs")
               .select("row", "template", "label", "whole", "first", F.expr(f"last + {PHRASE_RUN - 1}").alias("last"),
                       F.lit(1.0).alias("share")))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(in_order)
    candidates = (votes.where("not whole").groupBy(*template, "diagonal")
                  .agg(F.collect_list(F.struct("at", "place")).alias("hits"))
                  .withColumn("_new", (F.coalesce(gap, F.lit(1 << 30)) > MOST_EXTRA).cast("int"))
                  .withColumn("_span", F.sum("_new").over(in_order))
                  .groupBy(*template, "_span").agg(F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"))
                  # More runs than the template's different ones can't be in order.
                  .where(F.size(F.array_distinct("hits.place")) >= least_share * F.col("runs")))
    verified = F.pandas_udf(_verified, "found bigint, first bigint, last bigint")
    spans = (candidates.withColumn("chain", verified("hits"))
             .withColumn("share", F.col("chain.found") / F.col("runs")).where(F.col("share") >= least_share)
             .select("row", "template", "label", "whole", "chain.first",
                     F.expr(f"chain.last + {NOTICE_RUN - 1}").alias("last"), "share"))
    return scanned.select("row", "doc_id", "n_words"), phrases.union(spans)


def joined_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per document: its license labels, and where its license phrases stand.

    ``score`` is the largest share of a template found, 0 without any.
    """
    documents, spans = scan_licenses(docs)
    phrase = lambda column: F.when(F.col("whole"), F.col(column))
    found = spans.groupBy("row").agg(
        F.count(phrase("first")).alias("n_base"), F.min(phrase("first")).alias("first_word"),
        F.max(phrase("first")).alias("last_word"), joined_labels(phrase("label")).alias("base_labels"),
        joined_labels(F.col("label")).alias("labels"), F.max("share").alias("score"))
    return (documents.join(found, "row", "left").drop("row")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
