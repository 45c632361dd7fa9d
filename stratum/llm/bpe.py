"""Byte-pair encoding and decoding of whole texts.

The encoder goes through a word from left to right. An Aho-Corasick automaton has
found the tokens that start at every letter; the longest one that is compatible with
the token before it is taken, and where none is, the encoder goes back one token.
Every letter is given up at most once, so long words take linear time, and the
result equals that of merging pairs one by one. Decoding copies the tokens' names
out of one buffer by a table of their offsets.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.bpe_vocabulary import CONTRACTIONS, SPACES, WORD_END, composed, vocabulary
from stratum.llm.common import ready

MAX_KEPT_CHUNKS = 500_000
MAX_KEPT_LENGTH = 64
IDS_AT_ONCE = 1 << 18

WORDS = regex.compile("|".join(CONTRACTIONS) + r"|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
GAPS = re.compile("[" + "".join(map(re.escape, map(chr, sorted(SPACES)))) + "]+")
# str.split() also splits at these separators, which the tokenizer takes for symbols.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


class Encoder(dict):
    """Token ids (as bytes of int32) of words, and of words and signs written together; recent ones are kept."""

    def __init__(self, content: bytes):
        super().__init__()
        self.vocabulary = vocabulary(content)
        self.tokens = ahocorasick.Automaton()
        for token, spelling in enumerate(self.vocabulary.spelling):
            self.tokens.add_word(spelling[::-1], token)
        self.tokens.make_automaton()
        self.size = [len(s) for s in self.vocabulary.spelling]
        number = {s: token for token, s in enumerate(self.vocabulary.spelling)}
        # For each token the longest one that it begins with, or -1.
        self.shorter = [next((number[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in number), -1) for s in number]
        self.special = {s: np.int32(i).tobytes() for s, i in self.vocabulary.special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __missing__(self, chunk: str) -> bytes:
        words = [chunk] if chunk.isalpha() else WORDS.findall(chunk)
        if len(words) == 1:
            names = self.vocabulary.ids
            ids = array("i", [names[t] for t in self.merge(chunk.encode())]).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, words))
        if len(chunk) <= MAX_KEPT_LENGTH:
            if len(self) >= MAX_KEPT_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def merge(self, word: bytes) -> list[int]:
        """The tokens of one word."""
        letters = word[:-1].decode("latin-1") + chr(word[-1] + WORD_END)
        size, shorter, compatible, known = self.size, self.shorter, self.vocabulary.compatible, self.vocabulary.known
        # Of the tokens that start at a letter the automaton names the longest first; the last to enter a dict stays.
        longest = dict(reversed(list(self.tokens.iter(letters[::-1]))))
        last = len(letters) - 1
        given_up: set[int] = set()
        taken: list[int] = []
        at, token = 0, longest[last]
        while True:
            end = at + size[token]
            if taken:
                pair = (taken[-1], token)
                fits = known[pair] if pair in known else compatible(*pair)
            else:
                fits = True
            if fits and end not in given_up:
                taken.append(token)
                if end > last:
                    return taken
                at, token = end, longest[last - end]
            else:
                while (token := shorter[token]) < 0:
                    given_up.add(at)
                    token = taken.pop()
                    at -= size[token]

    def text(self, text: str) -> bytes:
        """The ids of a text; special tokens written out in it become their own ids."""
        parts = self.cut.split(text) if self.cut and any(s in text for s in self.special) else [text]
        ids = []
        for at, part in enumerate(parts):
            if at % 2:
                ids.append(self.special[part])
            elif any(s in part for s in SEPARATORS):
                ids.extend(self[chunk] for chunk in GAPS.split(composed(part)) if chunk)
            else:
                ids.extend(map(self.__getitem__, composed(part).split()))
        return b"".join(ids)


@lru_cache(maxsize=2)
def encoder(content: bytes) -> Encoder:
    """The encoder for a tokenizer file's content, kept for a worker's next tasks."""
    return Encoder(content)


def encode(df: DataFrame, tokenizer: bytes, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add ``out``: the token ids (array of int) of every whole text.

    A null or empty text has no tokens. Repeated rows get equal ids; a column that
    already bears the name ``out`` is replaced. ``tokenizer`` is the content of a
    tokenizer file, see ``read_tokenizer``.
    """
    shared = ready(df.sparkSession).sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def token_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded = encoder(shared.value)
        for batch in texts:
            ids = [encoded.text(t) if t else b"" for t in batch.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return df.withColumn(out, token_ids(F.col(text)))


class NameTable:
    """The names of all tokens in one buffer, each after a space, and where they begin."""

    def __init__(self, content: bytes):
        names = vocabulary(content).names
        pieces = [(" " + names[i]).encode() if i in names else b"" for i in range(max(names) + 1)]
        self.offsets = np.cumsum([0, *map(len, pieces)])
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)

    def texts(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The names of each list of ids, joined by spaces; ``ends`` has the lists' offsets."""
        known = (ids >= 0) & (ids < len(self.offsets) - 1)
        known[known] = self.offsets[ids[known] + 1] > self.offsets[ids[known]]
        if not known.all():
            ends, ids = np.concatenate([[0], np.cumsum(known)])[ends], ids[known]
        starts, sizes = self.offsets[ids], np.diff(self.offsets)[ids]
        first = ends[:-1][ends[:-1] < ends[1:]]  # no space before a text's first token
        starts[first] += 1
        sizes[first] -= 1
        stops = np.concatenate([[0], np.cumsum(sizes)])
        joined = np.empty(stops[-1], np.uint8)
        for at in range(0, len(ids), IDS_AT_ONCE):
            some = slice(at, at + IDS_AT_ONCE)
            begin, end = stops[at], stops[min(at + IDS_AT_ONCE, len(ids))]
            joined[begin:end] = self.buffer[np.repeat(starts[some] - stops[:-1][some], sizes[some]) + np.arange(begin, end)]
        return pa.Array.from_buffers(pa.string(), len(ends) - 1, [
            None, pa.py_buffer(stops[ends].astype(np.int32)), pa.py_buffer(joined)])


@lru_cache(maxsize=2)
def name_table(content: bytes) -> NameTable:
    """The name table for a tokenizer file's content, kept for a worker's next tasks."""
    return NameTable(content)


def decode(df: DataFrame, tokenizer: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the names of the tokens in ``ids``, joined by single spaces.

    That is what a tokenizer without a decoder of its own gives: word ends stay
    visible and letter case and spacing of the encoded text are not restored. An
    empty or null list gives an empty text; ids that the tokenizer does not have,
    and nulls in a list, are left out. A column that already bears the name ``out`` is replaced.
    """
    shared = ready(df.sparkSession).sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def names(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = name_table(shared.value)
        for batch in lists:
            sizes = batch.value_lengths().fill_null(0).to_numpy()
            yield table.texts(batch.flatten().fill_null(-1).to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))

    return df.withColumn(out, names(F.col(ids)))
