"""The best documents for short texts by a BM25-like score in whole numbers.

Each task keeps, for blocks of its documents, one bitmap per term. For an item the
bitmaps split a block into groups of documents that hold the same of its terms. Groups are
split and scored in the order of the highest score that their members could have,
until no open group can reach the item's results so far, of earlier blocks too.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stratum.llm.common import ready

ITEMS_AT_ONCE = 2000
BLOCK_ROWS = 8192
BLOCK_CHARS = 1 << 25
# Letters and digits stay, A-Z in lower case; all other ASCII characters end a term. Bytes above 127 belong to other letters.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of a text, in order."""
    return text.encode().translate(LETTERS).split() if text else []


class Postings:
    """Which documents of a block hold which of the searched terms, and how often."""

    def __init__(self, texts: list[str | None], vocabulary: dict[bytes, int]):
        self.sizes, found = [], []
        for row, text in enumerate(texts):
            words = terms(text)
            self.sizes.append(len(words))
            found.append(np.array([vocabulary[w] for w in words if w in vocabulary], np.int64) * len(texts) + row)
        held, self.often = np.unique(np.concatenate(found), return_counts=True)
        self.terms, self.rows = np.divmod(held, len(texts))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str | None]]]:
    """Keys and texts of a partition in blocks that fit in memory."""
    keys, texts, chars = [], [], 0
    for batch in batches:
        for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
            keys.append(key)
            texts.append(text)
            chars += len(text or "")
            if len(keys) == BLOCK_ROWS or chars >= BLOCK_CHARS:
                yield keys, texts
                keys, texts, chars = [], [], 0
    if keys:
        yield keys, texts


class Best:
    """The ``k`` highest scores of an item so far; equal ones by the smaller key, a null key first."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.rows: list[tuple] = []

    def add(self, score: int, key) -> None:
        if score >= self.least:
            insort(self.rows, (-score, key is not None, key))
            del self.rows[self.k:]
            if len(self.rows) == self.k:
                self.least = -self.rows[-1][0]


class Block:
    """A bitmap, the documents' scores and the highest of them for each term that a block holds."""

    def __init__(self, texts: list[str | None], vocabulary: dict[bytes, int], weights: np.ndarray, documents: int, all_terms: int):
        postings = Postings(texts, vocabulary)
        # In Python's whole numbers, which do not overflow for very long texts in very large tables.
        length = np.array([25 + 75 * n * documents // all_terms if n else 0 for n in postings.sizes], np.int64)[postings.rows]
        impact = weights[postings.terms] * (1_000_000_000 * postings.often // (1000 * postings.often + 8 * length))
        cuts = np.flatnonzero(np.diff(postings.terms)) + 1
        self.impacts: dict[int, dict[int, int]] = {}
        self.bitmaps: dict[int, int] = {}
        self.highest: dict[int, int] = {}
        bits = np.zeros(len(texts), bool)
        for term, rows, scores in zip(postings.terms[np.append(0, cuts)] if len(impact) else [], np.split(postings.rows, cuts), np.split(impact, cuts)):
            bits[:] = False
            bits[rows] = True
            self.bitmaps[int(term)] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
            self.impacts[int(term)] = dict(zip(rows.tolist(), scores.tolist()))
            self.highest[int(term)] = int(scores.max())

    def search(self, item: list[tuple[int, int]], keys: list, best: Best) -> None:
        """Add to ``best`` the documents that score high enough for an item of (term, times)."""
        held = sorted(((self.highest[t] * times, t, times) for t, times in item if t in self.highest), reverse=True)
        rest = [0]
        for highest, _, _ in reversed(held):
            rest.append(rest[-1] + highest)
        rest.reverse()  # the most that the terms from each one on can add
        anyone = 0
        for _, term, _ in held:
            anyone |= self.bitmaps[term]
        order = count()
        groups = [(-rest[0], next(order), anyone, 0, 0)] if anyone else []
        while groups and -groups[0][0] >= best.least:
            _, _, members, depth, sure = heappop(groups)
            # Follow those who hold the next term; the others wait until their highest score is due.
            for depth, (highest, term, _) in enumerate(held[depth:], depth + 1):
                if having := members & self.bitmaps[term]:
                    if lacking := members ^ having:
                        heappush(groups, (-(sure + rest[depth]), next(order), lacking, depth, sure))
                    members, sure = having, sure + highest
            # All terms are decided: these documents hold the same ones.
            while members and sure >= best.least:
                row = (members & -members).bit_length() - 1
                members &= members - 1
                best.add(sum(self.impacts[t].get(row, 0) * times for _, t, times in held), keys[row])


def rank_documents(df: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    Returns ``item_key``, rank (from 1), ``key`` and score. Equal scores go to the smaller key,
    a null key first. Terms are runs of letters and digits, compared without case for A-Z.
    A document without terms is never found and counts in no statistics; nor do items without
    terms have results. Equal rows of ``items`` count once, repeated documents each for
    themselves; other columns are not read. Items are searched in blocks of fixed number,
    each in two passes over all documents.
    """
    spark = ready(df.sparkSession)
    documents = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType([StructField("item", items.schema[item_key].dataType), StructField("number", IntegerType()),
                         StructField("key", df.schema[key].dataType), StructField("score", LongType())])
    found, block = spark.createDataFrame([], schema), []
    for number, (item, words) in enumerate(items.select(item_key, item_text).distinct().toLocalIterator()):
        block.append(((item, number), Counter(terms(words))))
        if len(block) == ITEMS_AT_ONCE:
            found, block = found.unionByName(search_block(documents, block, k, schema)), []
    if block:
        found = found.unionByName(search_block(documents, block, k, schema))
    best = Window.partitionBy("item", "number").orderBy(F.desc("score"), "key")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score"))


def search_block(documents: DataFrame, items: list[tuple[tuple, Counter]], k: int, schema: StructType) -> DataFrame:
    """The best ``k`` documents of each task for some items, which together have a bounded number of terms."""
    context = documents.sparkSession.sparkContext
    vocabulary = {term: number for number, term in enumerate(sorted({t for _, counts in items for t in counts}))}
    shared, arrow = context.broadcast(vocabulary), to_arrow_schema(schema)

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, all_terms = np.zeros(len(shared.value), np.int64), 0, 0
        for _, texts in blocks(batches):
            postings = Postings(texts, shared.value)
            held += np.bincount(postings.terms, minlength=len(held))
            documents += sum(n > 0 for n in postings.sizes)
            all_terms += sum(postings.sizes)
        number = np.append(np.flatnonzero(held), [-1, -2])
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(np.append(held[held > 0], [documents, all_terms]))], names=["term", "n"])

    counted = documents.mapInArrow(statistics, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = dict(zip(*(counted[c].to_pylist() for c in ("term", "n"))))
    size, all_terms = totals.get(-1, 0), totals.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    wanted = context.broadcast((weights, [[(vocabulary[t], n) for t, n in counts.items()] for _, counts in items], [name for name, _ in items]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked, names = wanted.value
        best = [Best(k) for _ in asked]
        for keys, texts in blocks(batches):
            block = Block(texts, shared.value, weights, size, all_terms)
            for item, results in zip(asked, best):
                block.search(item, keys, results)
        rows = [(*name, key, -score) for name, results in zip(names, best) for score, _, key in results.rows]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, arrow)], schema=arrow)

    return documents.mapInArrow(search, schema)
