"""How the tokens of two tokenizers correspond, by the bytes of the text that they cover.

A token-byte incidence matrix has a row for each token and a column for each byte. The
product of one tokenizer's matrix with the other's transpose holds the overlaps; where
an overlap ends with both tokens, a group of tokens ends. The product of the two
matrices of token kinds by groups then holds the links of all tokens that share a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stratum.llm.byte_bpe import ByteTokenizer, byte_tokenizer
from stratum.llm.common import ready, small_side, stored

SLICE_CHARS = 1 << 18
PRODUCTS_AT_ONCE = 1 << 22
PAIRS_AT_ONCE = 1 << 21
FREQUENT_PAIRS = 500_000


class Sparse(NamedTuple):
    """A sparse matrix in compressed rows: where each row begins, and the columns and values of all entries."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> Sparse:
        """From entries in the order of their rows."""
        return Sparse(np.append(0, np.cumsum(np.bincount(rows, minlength=height))), columns, values)

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def row_products(left: Sparse, right: Sparse) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of ``left`` times ``right``, in parts of bounded size.

    Each entry of a row of ``left`` adds that many times a row of ``right``. Products for the
    same place that follow each other are summed; a place may come again.
    """
    sizes = np.diff(right.starts)[left.columns]
    ends, rows = np.cumsum(sizes), left.rows()
    begin = 0
    while begin < len(rows):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + PRODUCTS_AT_ONCE, "right")))
        some, size = slice(begin, end), sizes[begin:end]
        entry = np.arange(size.sum()) + np.repeat(right.starts[left.columns[some]] - (ends[some] - size - before), size)
        row, column = np.repeat(rows[some], size), right.columns[entry]
        value = np.repeat(left.values[some], size) * right.values[entry]
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1])))[:len(row)]
        if len(row):
            yield row[first], column[first], np.add.reduceat(value, first)
        begin = end


def groups(ends: np.ndarray, other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two tokenizers; ``ends`` are the offsets where their tokens end.

    Both cover the same bytes. A group ends where a token of each of them ends.
    """
    width = int(ends[-1])
    ones = np.ones(width, np.int32)
    incidence = Sparse(np.append(0, ends), np.arange(width, dtype=np.int32), ones)
    transposed = Sparse(np.arange(width + 1), np.repeat(np.arange(len(other_ends), dtype=np.int32), np.diff(other_ends, prepend=0)), ones)
    last, other_last = [], []
    for token, other, _ in row_products(incidence, transposed):
        both_end = ends[token] == other_ends[other]
        last.append(token[both_end])
        other_last.append(other[both_end])
    # A token whose last bytes lie in two parts of the product comes twice.
    last, other_last = np.unique(np.concatenate(last)), np.unique(np.concatenate(other_last))
    number = np.arange(len(last))
    return np.repeat(number, np.diff(last, prepend=-1)), np.repeat(number, np.diff(other_last, prepend=-1))


def kinds_by_group(ids: np.ndarray, group: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group, and how often they occur there: (groups, ids, counts)."""
    kinds, often = np.unique(group * vocabulary + ids, return_counts=True)
    return *np.divmod(kinds, vocabulary), often


class Aligner:
    """Both tokenizers, the bytes that their tokens stand for, and their ids as text."""

    def __init__(self, byte_content: bytes, piece_content: bytes):
        self.bytes: ByteTokenizer = byte_tokenizer(byte_content)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_content)
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.spelling = (self.bytes.spelling, [
            bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)])
        self.sizes = tuple(np.array(list(map(len, s))) for s in self.spelling)
        # An id with the sign that follows it: within a group, after the first tokenizer's ids, after the group.
        written = lambda count, sign: np.array([f"{i}{sign}" for i in range(count)], object)
        self.inside, self.between, self.after = (written(max(map(len, self.spelling)), sign) for sign in ",|;")

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of both tokenizers for each text after a space; None if there is no text or if they spell another one."""
        found: list[tuple[np.ndarray, np.ndarray] | None] = []
        for text, pieces in zip(texts, self.pieces.encode([t or "" for t in texts], num_threads=1)):
            if not text:
                found.append(None)
                continue
            spaced = " " + text
            ids = self.bytes.ids(spaced, special=False).tolist()
            same = all(b"".join(map(spelling.__getitem__, i)) == spaced.encode() for spelling, i in zip(self.spelling, (ids, pieces)))
            found.append((np.array(ids), np.array(pieces)) if same else None)
        return found

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text: tokens of both kinds, groups, links, checksum of the groups, pairs of ids and how often each is linked."""
        encoded = self.encode(texts)
        full = [pair for pair in encoded if pair]
        if not full:
            yield from ((0, 0, 0, 0, "", [], []) for _ in texts)
            return
        # All texts stand one behind another; each border between two of them is one between groups.
        a, b = (np.concatenate([pair[side] for pair in full]) for side in (0, 1))
        group_a, group_b = groups(*(np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b))))
        count = int(group_a[-1]) + 1
        a_stops, b_stops = (np.cumsum([len(pair[side]) for pair in full]) for side in (0, 1))
        group_stops = group_a[a_stops - 1] + 1
        text_of = np.repeat(np.arange(len(full)), np.diff(group_stops, prepend=0))
        # Each side's ids in order, with signs; a stable sort by group puts the first tokenizer's ids before the second's.
        last = lambda group: np.append(group[1:] != group[:-1], True)
        signed = np.concatenate([np.where(last(group_a), self.between[a], self.inside[a]), np.where(last(group_b), self.after[b], self.inside[b])])
        signed = signed[np.argsort(np.concatenate([group_a, group_b]), kind="stable")].tolist()
        held_a, kind_a, often_a = kinds_by_group(a, group_a, len(self.inside))
        held_b, kind_b, often_b = kinds_by_group(b, group_b, len(self.inside))
        by_group = Sparse.of(held_b, kind_b, often_b, count)
        links = Sparse(np.arange(len(held_a) + 1), held_a, often_a)
        pairs, times = [], []
        for row, other, linked in row_products(links, by_group):
            key = (text_of[held_a[row]] << 40) | pair_key(kind_a[row], other)
            kinds, at = np.unique(key, return_inverse=True)
            pairs.append(kinds)
            times.append(np.bincount(at, linked, len(kinds)).astype(np.int64))
        pair, at = np.unique(np.concatenate(pairs), return_inverse=True)
        linked = np.bincount(at, np.concatenate(times), len(pair)).astype(np.int64)
        stops = np.searchsorted(pair >> 40, np.arange(len(full)), "right")
        pair &= (1 << 40) - 1
        a_at = b_at = group_at = pair_at = 0
        stop = iter(zip(a_stops.tolist(), b_stops.tolist(), group_stops.tolist(), stops.tolist()))
        for ids in encoded:
            if ids is None:
                yield 0, 0, 0, 0, "", [], []
                continue
            a_stop, b_stop, group_stop, pair_stop = next(stop)
            shown = "".join(signed[a_at + b_at:a_stop + b_stop])[:-1]
            own = linked[pair_at:pair_stop]
            yield (a_stop - a_at, b_stop - b_at, group_stop - group_at, int(own.sum()), hashlib.sha256(shown.encode()).hexdigest(),
                   pair[pair_at:pair_stop], own)
            a_at, b_at, group_at, pair_at = a_stop, b_stop, group_stop, pair_stop


def pair_key(a, b):
    """One number for a pair of ids below 2**20."""
    return (a << 20) | b


@lru_cache(maxsize=1)
def aligner(byte_content: bytes, piece_content: bytes) -> Aligner:
    """The aligner of two tokenizers, kept for a worker's next tasks."""
    return Aligner(byte_content, piece_content)


def slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Texts in turn, so many at a time that their matrices stay small; a long one comes alone."""
    some, chars = [], 0
    for text in texts:
        if some and chars + len(text or "") > SLICE_CHARS:
            yield some
            some, chars = [], 0
        some.append(text)
        chars += len(text or "")
    if some:
        yield some


def link_tokens(df: DataFrame, byte_content: bytes, piece_content: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenizers on every text.

    Returns ``key``, n_a, n_b, n_groups, n_links, groups_sha256 and the different pairs of linked
    ids: ``pairs`` (see ``pair_key``) and ``times``, how often each is linked in the text.
    """
    shared = ready(df.sparkSession).sparkContext.broadcast((byte_content, piece_content))
    schema = StructType([StructField("key", df.schema[key].dataType), *StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>")])
    types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"].to_pylist()):
                columns = zip(*aligner(*shared.value).align(texts))
                yield pa.RecordBatch.from_arrays([batch["key"].slice(at, len(texts)), *map(pa.array, columns, types)], names=schema.names)
                at += len(texts)

    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(links, schema)


def count_pairs(linked: DataFrame) -> DataFrame:
    """In how many rows each pair of ids is linked, and whether no other pair with that first id is linked in more."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, held, waiting = np.empty(0, np.int64), np.empty(0, np.int64), []
        merge = lambda: np.unique(np.concatenate([pairs, *waiting]), return_inverse=True)
        add = lambda kinds, at: np.bincount(at, np.append(held, np.ones(len(at) - len(held))), len(kinds)).astype(np.int64)
        out = lambda: pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(held)], names=["pair", "held"])
        for batch in batches:
            waiting.append(batch["pairs"].flatten().to_numpy())
            if sum(map(len, waiting)) >= PAIRS_AT_ONCE:
                kinds, at = merge()
                held, pairs, waiting = add(kinds, at), kinds, []
                if len(pairs) >= PAIRS_AT_ONCE:
                    yield out()
                    pairs, held = pairs[:0], held[:0]
        kinds, at = merge()
        held, pairs = add(kinds, at), kinds
        yield out()

    highest = F.max("held").over(Window.partitionBy(F.shiftright("pair", 20)))
    return (linked.select("pairs").mapInArrow(counts, "pair long, held long").groupBy("pair").agg(F.sum("held").alias("held"))
            .withColumn("best", F.col("held") == highest))


def align_tokenizers(df: DataFrame, byte_content: bytes, piece_content: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align a byte-level and a piece tokenizer on every text and weigh the links by the whole table.

    Returns ``key``, n_a, n_b (tokens), n_groups, n_links (pairs of tokens that share a group),
    n_best (links to the partner that an id has in most texts, ties included), count_sum (over
    the links, in how many texts their ids are linked) and groups_sha256 (of ``a1,a2|b1;a3|b2``).
    Texts that are null, empty or not spelled alike by both tokenizers have zeros and an
    empty checksum. Repeated rows count each, long texts are aligned whole, other columns
    are not read; an empty table gives an empty one.
    """
    linked = stored(link_tokens(df, byte_content, piece_content, key, text).withColumn("row", F.monotonically_increasing_id()))
    counts = stored(count_pairs(linked))
    # The least power of two that so few pairs reach that tasks can hold them. The others are in few texts each, so
    # that a join can deal them out evenly.
    sizes = counts.groupBy(F.floor(F.log2("held")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    least, known = 0, 0
    for power, number in sizes:
        known += number
        if known > FREQUENT_PAIRS:
            least = 2 ** (power + 1)
            break
    frequent = counts.where(F.col("held") >= least).orderBy("pair").toArrow()
    shared = df.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "held", "best")))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, held, best = shared.value
        for batch in batches:
            rows = np.repeat(np.arange(batch.num_rows), batch["pairs"].value_lengths().to_numpy())
            pairs, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            at = np.searchsorted(frequent, pairs)
            at[at == len(frequent)] = 0
            known = frequent[at] == pairs if len(frequent) else np.zeros(len(pairs), bool)
            at, links = at[known], times[known]
            total = lambda values: np.bincount(rows[known], values, batch.num_rows).astype(np.int64)
            row = batch["row"].to_numpy()
            # A row for the text itself, whose negative pair finds no partner, and one for each of its rarer pairs.
            columns = [np.append(row, row[rows[~known]]), np.append(-1 - row, pairs[~known]), np.append(np.zeros_like(row), times[~known])]
            columns += [np.append(total(v), np.zeros(len(pairs) - len(at), np.int64)) for v in (links * best[at], links * held[at])]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["row", "pair", "times", "n_best", "count_sum"])

    weighed = linked.select("row", "pairs", "times").mapInArrow(weigh, "row long, pair long, times long, n_best long, count_sum long")
    rare = small_side(counts.where(F.col("held") < least), FREQUENT_PAIRS)
    held, best = F.coalesce("held", F.lit(0)), F.coalesce(F.col("best").cast("long"), F.lit(0))
    sums = weighed.join(rare, "pair", "left").groupBy("row").agg(
        F.sum(F.col("n_best") + F.col("times") * best).alias("n_best"), F.sum(F.col("count_sum") + F.col("times") * held).alias("count_sum"))
    return linked.join(sums, "row").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
