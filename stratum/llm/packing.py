"""Training sequences of related documents, found with BM25.

Texts are encoded and cut where they fill a window by themselves. What is shorter goes
to shards of bounded size, by a rare token that it repeats, so that related texts meet.
Each shard has an inverted index over token ids. A seed document asks it for the most
similar documents not yet used, which fill the seed's window one after another; the
part that no longer fits becomes the next seed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stratum.llm.byte_bpe import byte_tokenizer
from stratum.llm.common import ready, stored

SHARD_TOKENS = 1 << 22
ROW_COST = 64  # what a document counts besides its tokens, so that a shard has a bounded number of rows
QUERY_TERMS = 32
SATURATION, LENGTH_SHARE = 1.2, 0.75  # BM25's k1 and b


def binaries(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Parts of an array of numbers as binary values; ``starts`` has one offset more than there are parts."""
    offsets = pa.py_buffer((starts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def theme(ids: np.ndarray) -> int:
    """The rarest token that a text repeats, or its rarest one: later ids belong to rarer strings."""
    ordered = np.sort(ids)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    return int(repeated[-1] if len(repeated) else ordered[-1])


def encode_pieces(df: DataFrame, tokenizer: bytes, key: str, text: str, window: int, end: int) -> DataFrame:
    """The token ids of every text with the id ``end`` behind them, in pieces of at most ``window``."""
    shared = ready(df.sparkSession).sparkContext.broadcast(tokenizer)
    key_field = StructField("key", df.schema[key].dataType)
    schema = StructType([key_field, *StructType.fromDDL("start long, length long, doc_tokens long, theme int, tokens binary")])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokenizer(shared.value)
        last = np.array([end], np.uint32)
        for batch in batches:
            texts = [np.append(encoder.ids(t), last) if t else last for t in batch["text"].to_pylist()]
            rows = [(at, start, min(window, len(ids) - start), len(ids)) for at, ids in enumerate(texts) for start in range(0, len(ids), window)]
            if rows:
                at, start, length, total = np.array(rows, np.int64).T
                themes = [theme(texts[a][s:]) if n < window else None for a, s, n, _ in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(at)), pa.array(start), pa.array(length), pa.array(total), pa.array(themes, pa.int32()),
                     binaries(np.concatenate(texts), np.append(0, np.cumsum(length)))], names=schema.names)

    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(pieces, schema)


def token_statistics(pieces: DataFrame, size: int) -> np.ndarray:
    """For every token id: how many pieces hold it, and the cost of those that have it as their theme."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cost = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for tokens, name in zip(batch["tokens"], batch["theme"].to_pylist()):
                ids = np.frombuffer(tokens.as_buffer(), np.uint32)
                held[np.unique(ids)] += 1
                cost[name] += len(ids) + ROW_COST
        token = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(held[token]), pa.array(cost[token])], names=["token", "held", "cost"])

    found = (pieces.select("tokens", "theme").mapInArrow(counts, "token long, held long, cost long")
             .groupBy("token").agg(F.sum("held").alias("held"), F.sum("cost").alias("cost")).toArrow())
    totals = np.zeros((2, size), np.int64)
    totals[:, found["token"].to_numpy()] = found["held"].to_numpy(), found["cost"].to_numpy()
    return totals


class Index:
    """Postings with BM25 weights over the texts of a shard; terms are token ids."""

    def __init__(self, tokens: np.ndarray, starts: np.ndarray, rarity: np.ndarray, mean: float):
        lengths = np.diff(starts)
        self.texts, self.rarity, self.count = np.split(tokens, starts[1:-1]), rarity, len(lengths)
        narrow = tokens.astype(np.uint16) if len(rarity) <= 1 << 16 else tokens  # sorted much faster
        order = np.argsort(narrow, kind="stable")
        terms, rows = tokens[order], np.repeat(np.arange(self.count, dtype=np.int32), lengths)[order]
        first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])))
        often = np.diff(np.append(first, len(terms))).astype(np.float32)
        self.rows, terms = rows[first], terms[first]
        length = (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / mean).astype(np.float32)[self.rows]
        self.weights = rarity[terms] * often * (SATURATION + 1) / (often + SATURATION * length)
        self.starts = np.append(0, np.cumsum(np.bincount(terms, minlength=len(rarity))))

    def neighbours(self, row: int, used: np.ndarray) -> Iterator[int]:
        """The unused texts that share telling tokens with a text, the most similar first."""
        terms, often = np.unique(self.texts[row], return_counts=True)
        telling = np.argsort(-self.rarity[terms] * often / (often + SATURATION), kind="stable")[:QUERY_TERMS]
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms[telling]]
        scores = np.bincount(np.concatenate([self.rows[s] for s in spans]),
                             np.concatenate([self.weights[s] for s in spans]), minlength=self.count)
        scores[used] = 0
        found = np.flatnonzero(scores)
        yield from found[np.argsort(-scores[found], kind="stable")].tolist()


def fill_windows(lengths: list[int], neighbours: Callable[[int, np.ndarray], Iterator[int]], window: int) -> list[tuple[int, ...]]:
    """Place all texts: (text, first token, number of tokens, window, offset in it) for each part."""
    used, placed = np.zeros(len(lengths), bool), []
    unused = (row for row in range(len(lengths)) if not used[row])
    sequence = offset = 0
    rest: tuple[int, int] | None = None
    while (seed := rest or next(((row, 0) for row in unused), None)) is not None:
        used[seed[0]] = True
        for row, begin in chain([seed], ((row, 0) for row in neighbours(seed[0], used))):
            used[row] = True
            taken = min(lengths[row] - begin, window - offset)
            placed.append((row, begin, taken, sequence, offset))
            offset += taken
            rest = (row, begin + taken) if begin + taken < lengths[row] else None
            if offset == window:
                sequence, offset = sequence + 1, 0
                break
    return placed


def pack_documents(df: DataFrame, tokenizer: bytes, key: str = "doc_id", text: str = "text", window: int = 2048, end: int = 1,
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack the token ids of all texts into sequences of ``window`` tokens, related documents together.

    One row for each part of a document: ``key``, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens`` (with the closing id ``end``), ``sequence_id``,
    ``offset`` (in the sequence) and ``tokens`` (little-endian 32-bit ids). Only the last
    sequence of a shard may be shorter than the window. A null or empty text is its
    closing id alone; repeated rows are packed once each, long texts whole. Other columns
    of ``df`` are not read; an empty table gives an empty one. ``tokenizer`` is the content
    of a byte-level tokenizer file.
    """
    pieces = stored(encode_pieces(df, tokenizer, key, text, window, end).withColumn("piece", F.monotonically_increasing_id()))
    short = pieces.where(F.col("length") < window)
    size = byte_tokenizer(tokenizer).size
    held, cost = token_statistics(short, size)
    # Both have an entry for each token of the vocabulary, however many documents there are.
    count, tokens = short.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    rarity = np.log1p((count - held + 0.5) / (held + 0.5)).astype(np.float32)
    rarity[end] = 0
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast((rarity, tokens / max(count, 1)))
    names = np.flatnonzero(cost)
    themes = spark.createDataFrame(
        list(zip(names.tolist(), (np.cumsum(cost) - cost)[names].tolist(), cost[names].tolist())), "theme int, before long, cost long")
    # Themes lie one behind another, each as long as its texts; a shard is a stretch of that line.
    place = F.col("before") + F.col("cost") * F.pmod(F.xxhash64("piece"), F.lit(1 << 20)) / (1 << 20)
    dealt = short.join(F.broadcast(themes), "theme").withColumn("shard", F.floor(place / shard_tokens))
    schema = StructType([pieces.schema["key"], *StructType.fromDDL(
        "start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")])

    def pack(shard: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        lengths = table["length"].to_numpy()
        starts = np.append(0, np.cumsum(lengths))
        ids = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint32)
        index = Index(ids, starts, *shared.value)
        row, begin, length, sequence, offset = np.array(fill_windows(lengths.tolist(), index.neighbours, window), np.int64).T
        parts = [ids[a:b] for a, b in zip(starts[row] + begin, starts[row] + begin + length)]
        # Odd numbers; sequences that one document fills have even ones.
        number = ((shard[0].as_py() << 32) + sequence) * 2 + 1
        return pa.table([table["key"].take(pa.array(row)), pa.array(table["start"].to_numpy()[row] + begin), pa.array(length),
                         table["doc_tokens"].take(pa.array(row)), pa.array(number), pa.array(offset),
                         binaries(np.concatenate(parts), np.append(0, np.cumsum(length)))], names=schema.names)

    mixed = dealt.select("shard", "piece", "key", "start", "length", "doc_tokens", "tokens").groupBy("shard").applyInArrow(pack, schema)
    whole = pieces.where(F.col("length") == window).select(
        "key", "start", "length", "doc_tokens", (F.col("piece") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "tokens")
    return whole.unionByName(mixed).withColumnRenamed("key", key)
