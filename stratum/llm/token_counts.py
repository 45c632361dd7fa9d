"""Token counts by finite-state transducer, without producing the tokens.

The transducer reads a word's letters. Its state says which beginnings of tokens
are under way, after which token each began and how many tokens that took; every
transition bears the change in the number of tokens. States are compiled when a
text first leads to them. A batch of texts is one long row of letters, cut into
chunks that are read side by side. Each chunk maps the state at its start to the
state at its end; joining these maps from chunk to chunk corrects those that began
inside a word, so the cuts may fall anywhere.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.bpe_vocabulary import CONTRACTIONS, LETTERS, SPACES, WORD_END, composed, vocabulary
from stratum.llm.common import ready

CHUNKS = 2048
CHUNK_LETTERS = 128
GROUP_CHARS = 1 << 21
MAX_CELLS = 1 << 25
PAUSE = LETTERS  # stands for no letter where a chunk is shorter than the others
CHANGE, MIDDLE = 256, 128  # a transition is stored as target * CHANGE + MIDDLE + change of the count
SPACE, LETTER, NUMBER, SIGN = range(4)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Whether each code point is a space, a letter, a number or any other sign."""
    initial = {"L": LETTER, "N": NUMBER}
    classes = np.array([initial.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.int8)
    classes[list(SPACES)] = SPACE
    return classes


def word_letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words of a text, and how many of them stand before each of its characters."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = np.zeros(len(points) + 2, np.int8)  # a space before and after
    classes[1:-1] = character_classes()[points]
    here = classes[1:-1]
    ends = (here != classes[2:]) | (here == NUMBER)
    quotes = np.flatnonzero((points == ord("'")) & (classes[:-2] != SIGN))
    for at in quotes.tolist():
        if short := next((c for c in CONTRACTIONS if text.startswith(c, at)), None):
            ends[at:at + len(short)] = False
            ends[at + len(short) - 1] = True
    sizes = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    letters = np.frombuffer(text.encode(), np.uint8).astype(np.int32)
    letters[np.cumsum(sizes)[ends] - 1] += WORD_END
    inside = here != SPACE
    return letters[np.repeat(inside, sizes)], np.concatenate([[0], np.cumsum(sizes * inside)])


class Transducer:
    """States and transitions over the letters of a vocabulary, compiled as they are met.

    A state is a set of (place in the token tree, last token before it, tokens used
    so far less those of the whole prefix). The first state stands between words.
    """

    def __init__(self, content: bytes):
        self.vocabulary = vocabulary(content)
        self.child: dict[int, int] = {}
        self.token, self.grows = [-1], [False]
        for token, spelling in enumerate(self.vocabulary.spelling):
            node = 0
            for letter in map(ord, spelling):
                key = node * LETTERS + letter
                if key not in self.child:
                    self.child[key] = len(self.token)
                    self.token.append(-1)
                    self.grows.append(False)
                self.grows[node], node = True, self.child[key]
            self.token[node] = token
        self.column = np.full(LETTERS + 1, -1)
        self.letters = [PAUSE]
        self.column[PAUSE] = 0
        self.table = np.empty((0, 128), np.int32)
        self.states: list[tuple] = []
        self.restart(0)

    def restart(self, state: int) -> int:
        """Drop all states but the first and the given one, whose new number is returned."""
        kept = self.states[state] if state else None
        self.states, self.number = [], {}
        self.table = np.full((4096, self.table.shape[1]), -1, np.int32)
        self.add(((0, -1, 0),))
        return self.add(kept) if kept else 0

    def add(self, content: tuple) -> int:
        """The number of a state, which is new or known."""
        state = self.number.setdefault(content, len(self.states))
        if state == len(self.states):
            self.states.append(content)
            if state == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
            self.table[state, 0] = state * CHANGE + MIDDLE
        return state

    def columns(self, letters: np.ndarray) -> np.ndarray:
        """The table columns of letters, with new columns for new letters."""
        for letter in np.flatnonzero(np.bincount(letters, minlength=LETTERS + 1)):
            if self.column[letter] < 0:
                self.column[letter] = len(self.letters)
                self.letters.append(int(letter))
        if len(self.letters) > self.table.shape[1]:
            self.table = np.concatenate([self.table, np.full_like(self.table, -1)], axis=1)
            return self.columns(letters)
        return self.column[letters]

    def compile(self, state: int, letter: int) -> None:
        """Fill in one transition."""
        going, token, total = [], -1, 0
        for node, before, used in self.states[state]:
            node = self.child.get(node * LETTERS + letter, -1)
            if node < 0:
                continue
            ends = self.token[node]
            if ends >= 0 and token < 0 and (before < 0 or self.vocabulary.compatible(before, ends)):
                token, total = ends, used + 1
            if self.grows[node]:
                going.append((node, before, used))
        target = 0
        if letter < WORD_END:
            target = self.add(tuple(sorted([(0, token, 0), *((n, b, u - total) for n, b, u in going)])))
        self.table[state, self.column[letter]] = target * CHANGE + MIDDLE + total

    def step(self, states: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state and the change of the count for each pair of state and column."""
        cells = self.table[states, columns]
        while cells.min() < 0:
            missing = cells < 0
            for state, column in set(zip(states[missing].tolist(), columns[missing].tolist())):
                self.compile(state, self.letters[column])
            cells = self.table[states, columns]
        return cells // CHANGE, cells % CHANGE - MIDDLE

    def changes(self, letters: np.ndarray) -> np.ndarray:
        """How the token count changes at every letter of a row of words."""
        parts, state = [], 0
        for at in range(0, len(letters), CHUNKS * CHUNK_LETTERS):
            if len(self.states) * self.table.shape[1] > MAX_CELLS:
                state = self.restart(state)
            part, state = self.part_changes(letters[at:at + CHUNKS * CHUNK_LETTERS], state)
            parts.append(part)
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def part_changes(self, letters: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """The same for at most CHUNKS chunks, from a given state; also gives the last state."""
        length = -(-len(letters) // CHUNKS)
        padded = np.full(length * CHUNKS, PAUSE, np.int64)
        padded[:len(letters)] = letters
        word_end = (padded.reshape(CHUNKS, length).T >= WORD_END) & (padded.reshape(CHUNKS, length).T != PAUSE)
        columns = np.ascontiguousarray(self.columns(padded).reshape(CHUNKS, length).T)
        changes = np.empty((length, CHUNKS), np.int32)
        # Every chunk's map is read for the state between words first.
        began = np.zeros(CHUNKS, np.int64)
        ended = began
        for at in range(length):
            ended, changes[at] = self.step(ended, columns[at])
        # Where the chunk before ends in another state, the map is read for that one, up to the first word end:
        # from there on all states go the same way.
        while True:
            begins = np.concatenate([[state], ended[:-1]])
            chunks = np.flatnonzero(begins != began)
            if not len(chunks):
                return changes.T.ravel()[:len(letters)], int(ended[-1])
            began, states = begins, begins[chunks]
            for at in range(length):
                states, changes[at, chunks] = self.step(states, columns[at, chunks])
                inside = ~word_end[at, chunks]
                chunks, states = chunks[inside], states[inside]
                if not len(chunks):
                    break
            ended = ended.copy()
            ended[chunks] = states


@lru_cache(maxsize=2)
def transducer(content: bytes) -> Transducer:
    """The transducer for a tokenizer file's content, kept for a worker's next tasks."""
    return Transducer(content)


def counts(machine: Transducer, texts: list[str | None]) -> np.ndarray:
    """The number of tokens of each text."""
    special = machine.vocabulary.special
    cut = re.compile("|".join(map(re.escape, special))) if special else None
    totals = np.zeros(len(texts), np.int64)
    group: list[tuple[int, str]] = []
    size = 0
    for at, text in enumerate(texts):
        text = text or ""
        if any(s in text for s in special):
            text, totals[at] = cut.subn(" ", text)
        text = composed(text)
        while text:  # very long texts are read in pieces that end at a space
            stop = text.find(" ", GROUP_CHARS) + 1 or len(text)
            group.append((at, text[:stop]))
            text, size = text[stop:], size + stop
            if size >= GROUP_CHARS:
                add_group(machine, group, totals)
                group, size = [], 0
    add_group(machine, group, totals)
    return totals


def add_group(machine: Transducer, group: list[tuple[int, str]], totals: np.ndarray) -> None:
    """Add the token counts of pieces of text to the totals of their texts."""
    letters, before = word_letters(" ".join(piece for _, piece in group))
    counted = np.concatenate([[0], np.cumsum(machine.changes(letters))])
    ends = np.cumsum([len(piece) + 1 for _, piece in group], dtype=np.int64) - 1
    np.add.at(totals, [at for at, _ in group], np.diff(counted[before[ends]], prepend=0))


def count_tokens(df: DataFrame, tokenizer: bytes, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add ``out``: the number of tokens (long) of every whole text.

    A null or empty text has none. Special tokens written out in a text count as
    one each. Repeated rows get equal counts; a column that already bears the name
    ``out`` is replaced. ``tokenizer`` is the content of a tokenizer file.
    """
    shared = ready(df.sparkSession).sparkContext.broadcast(tokenizer)

    @F.arrow_udf("bigint")
    def number(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = transducer(shared.value)
        for batch in texts:
            yield pa.array(counts(machine, batch.to_pylist()))

    return df.withColumn(out, number(F.col(text)))
