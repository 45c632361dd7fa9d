"""Sharding by rendezvous hashing: a record goes to the shard whose weighted hash with its key is largest.

A record's shard depends on its key and the shards alone. One more shard takes
records only into itself, and every other record stays where it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.common import apart, stored

SLOT_BUCKETS = 256  # parts in which a shard's rows are numbered side by side


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins a record's key.

    A shard's score is its weight over the exponential of a uniform hash, so its
    share of the keys is its share of the weights. A null key is a key of its own;
    equal scores go to the lower shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def entry(shard: int, weight: float) -> Column:
        hashed = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
        uniform = (hashed + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(-shard).alias("shard"))

    entries = [entry(shard, weight) for shard, weight in enumerate(weights)]
    best = F.greatest(*entries) if len(entries) > 1 else entries[0]
    return -best["shard"]


def assign_shards(df: DataFrame, weights: Sequence[float], key: str = "doc_id", out: str = "shard") -> DataFrame:
    """Add ``out``: the shard of every row. Rows with equal keys share a shard.

    No row moves between tasks. An empty table stays empty; a column that already
    bears the name ``out`` is replaced.
    """
    return df.withColumn(out, rendezvous_shard(F.col(key), weights))


def number_slots(df: DataFrame, shard: str = "shard", out: str = "slot") -> DataFrame:
    """Add ``out``: each row's number within its shard, from 0 without gaps.

    A shard's rows are dealt into buckets in turn, whatever their keys, and
    numbered bucket by bucket, so neither a large shard nor a frequent key ends in
    one task. The rows are stored first: their buckets then stay the same in all
    passes. ``df`` should hold only the columns that are wanted.
    """
    dealt = stored(apart(df, F.col(shard).alias("shard"), (F.monotonically_increasing_id() % SLOT_BUCKETS).alias("_bucket"), without=[out]))
    counts = dealt.groupBy(F.col("shard").alias("_shard"), F.col("_bucket").alias("_part")).count()
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_bucket").orderBy("_bucket")
    # SLOT_BUCKETS rows per shard: small enough to send to every task.
    return (dealt.withColumn("_place", F.row_number().over(within).cast("long") - 1)
            .join(F.broadcast(first), F.col("shard").eqNullSafe(F.col("_shard")) & (F.col("_bucket") == F.col("_part")))
            .select("given.*", (F.col("_place") + F.col("_first")).alias(out)))
