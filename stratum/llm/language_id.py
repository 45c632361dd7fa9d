"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter with its two neighbours
is bound into one vector by multiplying the three letter vectors, each permuted
by its position. A text's vector is the sum of these bound vectors, a language's
prototype the sum over its training texts. A text gets the language whose
prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.common import ready

UNDETERMINED = "und"
DIMENSIONS = 1024
SYMBOLS = 64  # 0 is the gap between words, 1 to 26 are a to z, other letters share the rest
PIECE_CHARS = 1 << 20
NGRAMS_AT_ONCE = 4096  # whose bound vectors are in memory together


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of every code point: 0 unless it is a letter."""
    table = np.zeros(0x110000, np.int32)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    table[letters] = 27 + letters % (SYMBOLS - 27)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table


@lru_cache(maxsize=4)
def letter_vectors(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each symbol's vector, permuted for the first, second and third place of an n-gram."""
    base = np.random.default_rng(7).integers(0, 2, (SYMBOLS, dimensions)).astype(np.float32) * 2 - 1
    return np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base


def bound_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """The bound vector of each n-gram code."""
    first, second, third = letter_vectors(dimensions)
    return first[codes >> 12] * second[codes >> 6 & 63] * third[codes & 63]


def letter_ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text positions and n-gram codes of every letter, in groups of bounded size.

    Very long texts are cut; a cut piece keeps one character of context on
    either side, so no n-gram is lost or altered.
    """
    group: list[tuple[int, str, bool, bool]] = []
    size = 0
    for at, text in enumerate(texts):
        text = (text or "").lower()
        for start in range(0, len(text), PIECE_CHARS):
            end = start + PIECE_CHARS
            group.append((at, text[max(start - 1, 0):end + 1], start > 0, end < len(text)))
            size += len(group[-1][1])
            if size >= PIECE_CHARS:
                yield _codes(group)
                group, size = [], 0
    if group:
        yield _codes(group)


def _codes(group: list[tuple[int, str, bool, bool]]) -> tuple[np.ndarray, np.ndarray]:
    joined = " ".join(piece for _, piece, _, _ in group).encode("utf-32-le", "surrogatepass")
    symbols = np.zeros(len(joined) // 4 + 2, np.int32)
    symbols[1:-1] = symbol_table()[np.frombuffer(joined, np.uint32)]
    lengths = np.array([len(piece) + 1 for _, piece, _, _ in group])
    ends = np.cumsum(lengths) - 1
    letter = symbols[1:-1] > 0
    letter[[end - n + 1 for end, n, g in zip(ends, lengths, group) if g[2]]] = False
    letter[[end - 1 for end, g in zip(ends, group) if g[3]]] = False
    codes = symbols[:-2] << 12 | symbols[1:-1] << 6 | symbols[2:]
    owners = np.repeat([at for at, _, _, _ in group], lengths)[:-1]
    return owners[letter], codes[letter]


def text_vectors(texts: list[str | None], dimensions: int) -> np.ndarray:
    """The bundled vector of every text (zero for a text without letters)."""
    vectors = np.zeros((len(texts), dimensions), np.float32)
    for owners, codes in letter_ngrams(texts):
        used = np.flatnonzero(np.bincount(codes, minlength=SYMBOLS**3))
        slot = np.zeros(SYMBOLS**3, np.int64)
        slot[used] = np.arange(len(used))
        first = owners[0] if len(owners) else 0
        rows = int(owners[-1]) - first + 1 if len(owners) else 0
        counts = np.bincount((owners - first) * len(used) + slot[codes], minlength=rows * len(used))
        counts = counts.reshape(rows, len(used))
        for at in range(0, len(used), NGRAMS_AT_ONCE):
            part = slice(at, at + NGRAMS_AT_ONCE)
            vectors[first:first + rows] += counts[:, part].astype(np.float32) @ bound_vectors(used[part], dimensions)
    return vectors


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names in order, and one prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def learn_profiles(df: DataFrame, text: str = "text", lang: str = "lang",
                   dimensions: int = DIMENSIONS) -> LanguageProfiles:
    """Sum the bound vectors of all rows with a text and a language.

    Each task adds up its own rows and hands on one vector per language, so the
    driver receives ``dimensions`` numbers per language, whatever the input size.
    Rows without text or language teach nothing; without any row there are no
    languages, and every text is then undetermined.
    """
    ready(df.sparkSession)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for owners, codes in letter_ngrams(batch.column(1).to_pylist()):
                for name in set(langs[np.unique(owners)]):
                    found = np.bincount(codes[langs[owners] == name], minlength=SYMBOLS**3)
                    counts[name] = counts.get(name, 0) + found
        for name, found in counts.items():
            used, total = np.flatnonzero(found), np.zeros(dimensions)
            for part in np.array_split(used, len(used) // NGRAMS_AT_ONCE + 1):
                total += found[part].astype(np.float64) @ bound_vectors(part, dimensions)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * dimensions), pa.array(np.arange(dimensions, dtype=np.int32)),
                 pa.array(total.astype(np.int64))], names=["lang", "dimension", "value"])

    rows = (df.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .where("lang is not null and text is not null")
            .mapInArrow(bundle, "lang string, dimension int, value bigint")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
            .collect())
    languages = sorted({r["lang"] for r in rows})
    prototypes = np.zeros((len(languages), dimensions), np.float32)
    place = {name: i for i, name in enumerate(languages)}
    for r in rows:
        prototypes[place[r["lang"]], r["dimension"]] = r["value"]
    return LanguageProfiles(languages, prototypes)


def identify_language(df: DataFrame, profiles: LanguageProfiles, text: str = "text",
                      out: str = "language") -> DataFrame:
    """Add ``out``: a struct of the language and its cosine (0 to 1).

    A text that is null, empty or has no letter is undetermined with score 0. Equal
    cosines go to the language that comes first by name. Repeated rows get equal
    results; a column that already bears the name ``out`` is replaced.
    """
    ready(df.sparkSession)
    languages, prototypes = profiles.languages, profiles.prototypes
    lengths = np.linalg.norm(prototypes, axis=1, keepdims=True)
    directions = prototypes / np.where(lengths > 0, lengths, 1)

    @F.arrow_udf("lang string, score double")
    def closest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            vectors = text_vectors(batch.to_pylist(), directions.shape[1])
            size = np.linalg.norm(vectors, axis=1)
            known = (size > 0) & bool(languages)
            names, scores = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            if known.any():
                cosines = vectors[known] @ directions.T / size[known, None]
                names[known] = np.array(languages, object)[cosines.argmax(axis=1)]
                scores[known] = np.clip(cosines.max(axis=1), 0, 1)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    # So marked, it runs once per text also where a filter on its result follows.
    return df.withColumn(out, closest.asNondeterministic()(F.col(text)))
