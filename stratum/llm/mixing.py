"""Mixing sources to target weights with hash-threshold histograms.

Every document has a stable hash. The words of each source are summed by hash
bucket; the bucket in which the running sum passes the source's budget is split
again, and only that one, until the threshold is as fine as the hash. A document
is taken if its hash lies below the threshold: no sort, and larger budgets keep
what smaller ones took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.common import apart, small_side, stored

MOST_REPEATS = 3
LEVEL_BITS = 14
LEVELS = 3


def with_sizes(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``size``, the words between ASCII white space, and ``size_hash``, which decides what a mix takes.

    A null text has no words. The hash depends on key and text only.
    """
    words = F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.col(text)), 64 - LEVEL_BITS * LEVELS)
    return df.withColumns({"size": F.coalesce(words, F.lit(0)).cast("long"), "size_hash": hashed})


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS) -> DataFrame:
    """Each source's size and target, from rows of (source, size).

    Sources in the order of their names, null last, take the weights in turn. All
    sizes together are shared out by weight; no target exceeds ``most`` times its
    source's size, and what is cut off is shared among the others again. That ends
    at one level: a source gets its weight times the level, or its limit. Sources
    sorted by limit over weight show where the level lies.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    ranked = (totals.withColumn("weight", weight.cast("double"))
              .withColumn("full_at", limit / F.col("weight"))
              .withColumn("left_size", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
              .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.col("left_size") / F.col("left_weight")))
    # The first source that the level does not fill sets the level for it and all after it.
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everything)["level"]
    return ranked.select("source", "source_size",
                         F.least(limit.cast("double"), F.col("weight") * F.coalesce(level, F.lit(0.0))).alias("target"))


def mix_sources(df: DataFrame, weights: tuple[int, ...] = (1, 2, 3), source: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes a row) to rows that have sizes.

    A source whose target is k times its size or more gives every row k times; the
    rest of the target comes from rows below the source's hash threshold. The row at
    the threshold is taken if that brings the sum nearer to the target. Reruns agree;
    rows that are equal in key and text are taken together. Rows without words have
    size 0. A null source is a source; an empty table stays empty; columns that
    already bear the new names are replaced.
    """
    sized = stored(df.select(F.col(source).alias("source"), "size", "size_hash"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = stored(source_targets(sized, weights).withColumn("whole", repeats.cast("int")))
    limits = budgets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"),
                            F.lit(0).cast("long").alias("limit"))
    for level in range(LEVELS):
        limits = stored(refine(sized, limits, LEVEL_BITS * (LEVELS - 1 - level), last=level == LEVELS - 1))
    plan = stored(budgets.join(limits.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                  .select("_source", "source_size", "target", F.col("whole").alias("_whole"), F.col("limit").alias("_limit")))
    return (apart(df, F.col(source).alias("source"), "size_hash", without=["source_size", "target", "copies"])
            .join(small_side(plan), F.col("source").eqNullSafe(F.col("_source")))
            .select("given.*", "source_size", "target", (F.col("_whole") + (F.col("size_hash") < F.col("_limit")).cast("int")).alias("copies")))


def refine(sized: DataFrame, limits: DataFrame, shift: int, last: bool) -> DataFrame:
    """Move each source's threshold up within the range in which its budget runs out.

    ``limit`` is where that range begins and ``rest`` the budget still open there. The
    range is split into buckets of ``1 << shift`` hashes, and only its rows are summed.
    """
    edge = limits.select(F.col("source").alias("_source"), "rest", "limit")
    place = F.shiftright(F.col("size_hash") - F.col("limit"), shift)
    sums = (sized.join(small_side(edge), F.col("source").eqNullSafe(F.col("_source")) & (place >= 0) & (place < 1 << LEVEL_BITS))
            .groupBy("source", "rest", place.alias("bucket")).agg(F.sum("size").alias("words")))
    through, rest = F.col("through"), F.col("rest")
    fits = through <= rest
    if last:  # the bucket at the edge is taken whole or not at all, whichever comes nearer
        fits = through - rest <= rest - (through - F.col("words"))
    found = (sums.withColumn("through", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
             .groupBy(F.col("source").alias("_source"))
             .agg(F.max(F.when(fits, through)).alias("_words"), F.min(F.when(~fits, F.col("bucket"))).alias("_edge")))
    # A source whose budget covers its whole range goes on behind it, where no rows are left.
    return (limits.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", (rest - F.coalesce("_words", F.lit(0))).alias("rest"),
                    (F.col("limit") + F.coalesce("_edge", F.lit(1 << LEVEL_BITS)) * F.lit(1 << shift)).alias("limit")))
