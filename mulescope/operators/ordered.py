"""Running totals in a global order, without sending a whole group to one task.

A window ordered over a whole table (or a whole low-cardinality group, such as a
binary label) runs in a single task. Instead:

1. range-partition the rows by group and order key, and write them with the number of
   their partition, which grows along the order;
2. total each partition and turn the totals into exclusive offsets (a window over one row
   per partition and group);
3. add the offset to a running sum computed inside each partition.

Spark samples the whole order key to choose the ranges, so a value that many rows share is
spread over partitions by the columns after it. The result is exact whatever ranges it picks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mulescope.session import store


def _sort_col(name: str, ascending: bool) -> Column:
    return F.col(name).asc_nulls_first() if ascending else F.col(name).desc_nulls_last()


def running_totals(df: DataFrame, order: list[tuple[str, bool]], sums: list[str],
                   partition_by: list[str] | tuple = ()) -> DataFrame:
    """Add ``<c>_cum``: the sum of ``c`` over rows up to and including this one.

    ``order`` is a list of ``(column, ascending)``; the full order key should be unique
    within a group (aggregate ties first) so that the running sum is well defined. Rows
    with a null group are left out. The rows are written once when this is called.
    """
    part = list(partition_by)
    keys = [_sort_col(c, asc) for c, asc in order]
    # The number of a partition is only fixed once the rows are stored with it.
    ranged = store(df.repartitionByRange(*part, *keys).withColumn("_range", F.spark_partition_id()), "ranges")
    group = [*part, "_range"]
    earlier = Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*group).agg(*[F.sum(c).alias(f"_off_{c}") for c in sums]).select(
        *group, *[F.coalesce(F.sum(f"_off_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sums])
    inside = Window.partitionBy(*group).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(offsets, group).withColumns(
        {f"{c}_cum": F.sum(c).over(inside) + F.col(f"_off_{c}") for c in sums})
    return out.drop("_range", *[f"_off_{c}" for c in sums])


def value_counts(df: DataFrame, value: str, partition_by=(), weight: str | None = None) -> DataFrame:
    """Rows (or summed ``weight``) per distinct non-null ``value`` within each group."""
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (df.where(F.col(value).isNotNull())
              .groupBy(*partition_by, value).agg(n.alias("_n")))


def exact_quantiles(df: DataFrame, value: str, probs, partition_by=(),
                    weight: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolating linearly between order
    statistics at position ``p * (n - 1)`` (0-based); nulls are ignored.

    Returns one row per group and probability: ``*partition_by, p, quantile``. Groups
    with no non-null value give no row. ``weight`` names a row-count column when the
    input is already counted per value. Works on counts per distinct value with
    distributed running totals, so no group is collected into one task.
    """
    part = list(partition_by)
    grouped = bool(part)
    if not grouped:
        df = df.withColumn("_grp", F.lit(0))
        part = ["_grp"]
    counts = value_counts(df, value, part, weight)
    cum = running_totals(counts, [(value, True)], ["_n"], part)
    cum = cum.withColumn("_before", F.col("_n_cum") - F.col("_n"))
    totals = counts.groupBy(*part).agg(F.sum("_n").alias("_total"))
    prob_rows = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    targets = (totals.select(*part, "_total", prob_rows)
                     .withColumn("_pos", F.col("p") * (F.col("_total") - 1))
                     .withColumn("_lo", F.floor("_pos"))
                     .withColumn("_hi", F.ceil("_pos")))
    ranks = targets.select(*part, "p", "_pos", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("_lo").alias("rank")),
        F.struct(F.lit("hi").alias("end"), F.col("_hi").alias("rank")))).alias("_r"))
    ranks = ranks.select(*part, "p", "_pos", "_r.end", "_r.rank")
    # groups x probabilities x 2 rows: broadcast, equi-join on the group, then the
    # range condition picks the value holding each rank.
    matched = (cum.join(F.broadcast(ranks), on=part, how="inner")
                  .where((F.col("_before") <= F.col("rank")) & (F.col("rank") < F.col("_n_cum"))))
    picked = matched.select(*part, "p", "_pos", "end", F.col(value).cast("double").alias("_v"))
    q = (picked.groupBy(*part, "p", "_pos")
               .agg(F.max(F.when(F.col("end") == "lo", F.col("_v"))).alias("_vlo"),
                    F.max(F.when(F.col("end") == "hi", F.col("_v"))).alias("_vhi")))
    frac = F.col("_pos") - F.floor("_pos")
    out = q.select(*part, "p", (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
                   .alias("quantile"))
    return out if grouped else out.drop("_grp")
