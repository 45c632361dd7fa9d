"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Every block of vectors has posting lists: for each dimension, the rows whose component
lies in one impact level, and these components. Queries take the lists from the highest
level down. What the lists still to come can add to a row is at most the length of the
query times the length of what is left of the row, so a query stops as soon as most
rows are proven to lie below its k best; the others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.common import stored

LEVELS = 8
BLOCK_ROWS = 8192  # rows of a block while there are fewer blocks than shuffle partitions
MOST_BLOCK_ROWS = 65536  # rows of a block in a large table, where fewer blocks mean fewer copies of the queries
QUERIES_AT_ONCE = 64
FEW = 0.25  # share of a block that is cheaper to score than to rule out by further lists


def scaled(vector: Column, factor: int) -> Column:
    """Each component times ``factor``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


class ImpactIndex:
    """Posting lists of one block of whole-number vectors (rows), by impact level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        size = np.abs(vectors)
        # Levels hold about as many postings each; the edges are the least impacts of the levels. Zeros have no posting.
        impacts = size[size > 0]
        edges = np.unique(np.quantile(impacts, np.linspace(0, 1, LEVELS + 1)[:-1], method="lower"))[::-1] if impacts.size else [1]
        # Sums are kept in single precision; how far they may be off counts as part of what is left.
        rounding = np.sqrt((self.vectors ** 2).sum(axis=1)) * (size.shape[1] + 8) * 2.0 ** -22
        self.levels = []
        above = np.inf
        for edge in edges:
            lists = []
            for dimension, column in enumerate(size.T):
                rows = np.flatnonzero((column >= edge) & (column < above))
                lists.append((rows, vectors[rows, dimension, None].astype(np.float32)))
            left = np.sqrt((np.where(size < edge, self.vectors, 0) ** 2).sum(axis=1))
            self.levels.append((lists, (left + rounding)[:, None].astype(np.float32)))
            above = edge

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query: its number, and rows with their exact scores, the k best and all ties with them among these."""
        still_open = np.arange(len(queries))
        exact = queries.astype(np.float64)
        weights = exact.T.astype(np.float32)
        lengths = (np.sqrt((exact ** 2).sum(axis=1)) * (1 + 1e-5)).astype(np.float32)  # never below the exact length
        scores = np.zeros((len(self.vectors), len(queries)), np.float32)
        k = min(k, len(self.vectors))
        for number, (lists, left) in enumerate(self.levels, 1):
            for weight, (rows, impacts) in zip(weights, lists):
                scores[rows] += impacts * weight
            margin = left * lengths
            kth = np.partition((scores - margin).T, -k, axis=1)[:, -k]
            possible = scores + margin >= kth
            done = (possible.sum(axis=0) <= max(FEW * len(self.vectors), 2 * k)) | (number == len(self.levels))
            for at in np.flatnonzero(done):
                rows = np.flatnonzero(possible[:, at])
                yield int(still_open[at]), rows, (self.vectors[rows] @ exact[still_open[at]]).astype(np.int64)
            if done.all():
                return
            if done.any():
                still_open, weights, lengths, scores = still_open[~done], weights[:, ~done], lengths[~done], scores[:, ~done]


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as the rows of a matrix; shorter ones end in zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def top_k(df: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k best rows of ``df`` for each of its rows that fulfil ``queries``, by inner product of whole-number vectors.

    Returns query_<key>, rank (from 1), <key> and score. Every row but the query's own is
    searched, also those with an equal key; a repeated query row is a query of its own.
    Ties go to the smaller key. Fewer than k other rows give as many results; rows with
    a null key or vector take no part. Components beyond 2**53 / width would lose precision.
    Every row moves once, into its block; the queries visit every block and stream past its index, so a
    task holds one block at a time, however many queries there are.
    """
    rows = stored(df.where(F.col(vector).isNotNull() & F.col(key).isNotNull())
                  .select(F.col(key).alias("key"), F.col(vector).alias("vector"), queries.alias("asks"),
                          F.monotonically_increasing_id().alias("row")))
    total, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-total // MOST_BLOCK_ROWS), min(tasks, -(-total // BLOCK_ROWS)))
    columns = ("key", "row", "vector")
    indexed = rows.select(*columns, F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"))
    asking = rows.where("asks").select(*columns, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for part in runs(batches):
            if part["block"][0] != block:
                block, held, index = part["block"][0], [], None
            vectors = matrix(part["vector"], width)
            keys, ids = part["key"].to_numpy(), part["row"].to_numpy()
            if not part["asks"][0].as_py():
                held.append((keys, ids, vectors))
            elif held:
                if index is None:
                    base_keys, base_ids, base = map(np.concatenate, zip(*held))
                    index = ImpactIndex(base)
                    held = [()]
                yield from answers(index, base_keys, base_ids, keys, ids, vectors, k)

    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "key", "row")
    return (indexed.unionByName(asking).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")
            .mapInArrow(search, "query bigint, query_row bigint, key bigint, row bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query").alias(f"query_{key}"), "rank", F.col("key").alias(key), "score"))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted batches cut where the block changes or its queries begin."""
    for batch in batches:
        kind = batch["block"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
        yield from (batch.slice(start, stop - start) for start, stop in zip(cuts, cuts[1:]) if stop > start)


def answers(index: ImpactIndex, keys: np.ndarray, ids: np.ndarray, query_keys: np.ndarray, query_ids: np.ndarray,
            queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The k best rows of one block for each query, its own row left out."""
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        found = []
        for number, members, scores in index.search(queries[start:start + QUERIES_AT_ONCE], k + 1):
            other = ids[members] != query_ids[start + number]
            members, scores = members[other], scores[other]
            best = np.lexsort((ids[members], keys[members], -scores))[:k]
            asked = np.full((2, len(best)), [[query_keys[start + number]], [query_ids[start + number]]])
            found.append(np.vstack([asked, keys[members][best], ids[members][best], scores[best]]))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.hstack(found))), ["query", "query_row", "key", "row", "score"])
