"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source gets a target number of words. Its documents stand in a random order, repeated as
often as the target asks, and this stream is cut into blocks of equal length. A binary tree then
deals the blocks to the output shards: each node halves its shards and draws, without
replacement, how many of its blocks of every source go left. So every shard gets the same number
of blocks and each source's blocks are used up exactly. The counts are filled with the source's
blocks in a random permutation, and each shard is shuffled on its own.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mulescope.llm.columns import put_back, set_aside
from mulescope.session import store

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SHARDS = 16
BLOCKS_PER_SHARD = 64

# Draws n of a node's blocks for its left half: each block goes left with the chance that the
# remaining draws have among the remaining blocks. `left_n` has the outcome for each source.
LEFT_BLOCKS = """
aggregate(blocks, named_struct('draws', draws, 'rest', total, 'left_n', cast(array() as array<bigint>)),
  (node, n) -> aggregate(
    if(n > 0, sequence(1L, n), cast(array() as array<bigint>)),
    named_struct('draws', node.draws, 'rest', node.rest, 'left_n', node.left_n, 'got', 0L),
    (s, i) -> if((shiftrightunsigned(xxhash64({seed}, first, last, s.rest), 12) + 0.5D) / 4503599627370496D
                   * s.rest < s.draws,
      named_struct('draws', s.draws - 1, 'rest', s.rest - 1, 'left_n', s.left_n, 'got', s.got + 1),
      named_struct('draws', s.draws, 'rest', s.rest - 1, 'left_n', s.left_n, 'got', s.got)),
    s -> named_struct('draws', s.draws, 'rest', s.rest, 'left_n', concat(s.left_n, array(s.got)))),
  node -> node.left_n)
"""


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target of every source: columns ``source, source_size`` get ``source_no`` and ``target``.

    Sources in code-point order (null last) take the weights in turn. Together they get as many
    words as there are. A target stops at ``most`` times its source's size; what lies above is
    shared among the others by weight. There is one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    # A source is full once the common level (words per unit of weight) reaches its own limit.
    by_limit = Window.orderBy("_limit", "source_no")
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("_weight", weight.cast("double"))
            .withColumn("_limit", most * F.col("source_size") / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(whole)
                                   - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                        / F.sum("_weight").over(after))
            .withColumn("_level", F.first(F.when(F.col("_level") <= F.col("_limit"), F.col("_level")),
                                          ignorenulls=True).over(whole))
            .withColumn("target", F.least(most * F.col("source_size").cast("double"),
                                          F.coalesce(F.col("_level") * F.col("_weight"), F.lit(0.0))))
            .drop("_weight", "_limit", "_level"))


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split ``source_no, n_blocks`` into ``shard, source_no, n``: blocks of each source per shard."""
    nodes = (quotas.agg(F.array_sort(F.collect_list(F.struct("source_no", "n_blocks"))).alias("quotas"))
             .select(F.lit(0).alias("first"), F.lit(shards).alias("last"),
                     F.col("quotas.source_no").alias("sources"), F.col("quotas.n_blocks").alias("blocks")))
    for _ in range((shards - 1).bit_length()):
        nodes = (nodes.withColumn("middle", F.expr("(first + last) div 2"))
                 .withColumn("total", F.expr("aggregate(blocks, 0L, (a, n) -> a + n)"))
                 .withColumn("draws", F.expr("total * (middle - first) div (last - first)"))
                 .withColumn("left_n", F.expr(LEFT_BLOCKS.format(seed=f"{seed}L")))
                 .select("sources", F.explode(F.expr("""if(last - first = 1,
                     array(named_struct('first', first, 'last', last, 'blocks', blocks)),
                     array(named_struct('first', first, 'last', cast(middle as int), 'blocks', left_n),
                           named_struct('first', cast(middle as int), 'last', last,
                                        'blocks', zip_with(blocks, left_n, (n, l) -> n - l))))""")).alias("node"))
                 .select("sources", "node.*"))
    return (nodes.select(F.col("first").alias("shard"), F.explode(F.arrays_zip("sources", "blocks")).alias("part"))
            .select("shard", F.col("part.sources").alias("source_no"), F.col("part.blocks").alias("n")))


def _dealt_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``source_no, block, shard`` for every block: permuted blocks fill the quotas of the shards."""
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    blocks = (quotas.where("n_blocks > 0")
              .select("source_no", F.explode(F.expr("sequence(0L, n_blocks - 1)")).alias("block"))
              .withColumn("place", F.row_number().over(permuted)))
    places = (shard_quotas(quotas, shards, seed).where("n > 0")
              .withColumn("end", F.sum("n").over(Window.partitionBy("source_no").orderBy("shard")))
              .select("source_no", "shard", F.explode(F.expr("sequence(end - n + 1, end)")).alias("place")))
    return blocks.join(places, ["source_no", "place"]).select("source_no", "block", "shard")


def _copies(passes: Column, extra: Column) -> Column:
    return (passes + extra.cast("int")).cast("int")


def plan_mix(docs: DataFrame, shards: int = SHARDS, blocks_per_shard: int = BLOCKS_PER_SHARD,
             weights: tuple = WEIGHTS, most: int = MOST_REPEATS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """How often each document is taken, and the shard of every block.

    The first table has all columns of ``docs`` and ``size`` (words), ``source_size``,
    ``target`` (of its source), ``copies``, and its place in its source's stream: ``source_no``,
    ``nth``, ``start`` and ``block_words``. The second has ``source_no, block, shard``.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    # Ranges of the random order, several per task, so that a large source is spread out.
    bits = (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    ordered = (docs.withColumn("size", size).withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
               .withColumn("_range", F.shiftright("_order", 64 - bits)))
    ranges = store(ordered.groupBy("source", "_range").agg(
        F.sum("size").alias("_words"), F.count("*").alias("_rows")), "ranges")
    sources = store(source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")),
                                   weights, most), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    block_words = max(1, -(-total // (shards * blocks_per_shard)))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.select("source", "_range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c)
                                                   for c in ("_words", "_rows")))
               .join(sources, ranges["source"].eqNullSafe(sources["source"]))
               .select("source_no", "source_size", "target", "_range", "_words", "_rows",
                       ranges["source"].alias("_source")))
    offsets = store(offsets, "offsets")
    placed = ordered.join(offsets, ordered["source"].eqNullSafe(offsets["_source"])
                          & (ordered["_range"] == offsets["_range"])).drop(offsets["_range"])
    within = Window.partitionBy("source_no", "_range").orderBy("_order", "doc_id", "size")
    start = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    share = F.col("target") / F.greatest("source_size", F.lit(1))
    planned = (placed.withColumn("start", start + F.col("_words"))
               .withColumn("nth", F.row_number().over(within) + F.col("_rows"))
               .withColumn("block_words", F.lit(block_words))
               .withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(_copies(
                   F.floor(share), F.col("start") + F.col("size") / 2
                   < (share - F.floor(share)) * F.col("source_size"))))
               .drop("_order", "_range", "_words", "_rows", "_source"))
    quotas = sources.select("source_no", F.ceil(F.col("target") / block_words).alias("n_blocks"))
    return planned, store(_dealt_blocks(quotas, shards, seed), "blocks")


def mix(docs: DataFrame, seed: int = 1, **settings) -> DataFrame:
    """The mixed corpus: one row per document taken, as often as it is taken.

    ``docs`` has doc_id, text and source; all columns stay, and the last three of the result are
    ``copy``, ``shard`` and ``place`` (with an underscore where ``docs`` has the name). ``copy`` numbers the repeats of a
    document, ``shard`` is the output shard, and ``place`` a random order within it. Each
    source gets its target (see :func:`source_targets`) to within one document. Documents are taken
    whole, at most three times. Those without words (null, empty) are never taken. Null sources
    form one source, rows that repeat a doc_id are documents of their own, and an empty table
    gives an empty mix. ``settings`` go to :func:`plan_mix`.
    """
    used = ("doc_id", "text", "source")
    planned, blocks = plan_mix(set_aside(docs, used), seed=seed, **settings)
    mixed = (place_copies(planned, blocks, F.explode)
             .withColumn("place", F.xxhash64(F.lit(seed), "shard", "doc_id", "copy")))
    return put_back(mixed, docs, used, ("copy", "shard", "place"))


def place_copies(planned: DataFrame, blocks: DataFrame, explode=F.explode_outer) -> DataFrame:
    """Rows of ``planned`` once per copy, with ``copy`` and ``shard``.

    With ``explode_outer``, documents that aren't taken keep one row without both.
    """
    copies = planned.withColumn("copy", explode(F.expr("if(copies > 0, sequence(1, copies), null)")))
    last = F.ceil(F.col("target") / F.col("block_words")) - 1
    block = F.least(F.floor(((F.col("copy") - 1) * F.col("source_size") + F.col("start")) / F.col("block_words")), last)
    block = F.when(F.col("copy").isNotNull(), block)
    return copies.withColumn("block", block).join(blocks, ["source_no", "block"], "left")


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """One row per row of ``docs``: how many words the mix takes from it, and the shards they go to."""
    planned, blocks = plan_mix(docs.select("doc_id", "source", "text"), **settings)
    keys = ["source_no", "nth", "doc_id", "size", "source_size", "target"]
    return (place_copies(planned.drop("text", "source"), blocks).groupBy(*keys)
            .agg((F.count("shard") * F.col("size")).alias("taken"), F.array_sort(F.collect_list("shard")).alias("shards"))
            .select("doc_id", "size", "source_size", "target", "taken", "shards"))
