"""A byte-pair vocabulary with word ends, read from a tokenizer file (JSON).

Words are spelled in an alphabet of 512 letters: one for each byte, and one more
for each byte that ends a word. Tokens are numbered in merge order: the letters
first, then every merge in the order in which the file lists it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

LETTERS = 512
WORD_END = 256  # added to a word's last byte
MAX_KNOWN_PAIRS = 1_000_000

# Code points that the tokenizer's pattern \s stands for.
SPACES = frozenset([*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
# Contractions that are words of their own, in the order in which the tokenizer tries them.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Where a tokenizer file lies: in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """The file's content, which jobs broadcast to their tasks (a few MB at most)."""
    with open(path, "rb") as file:
        return file.read()


def printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in the file: printable ones for themselves, others from 256 up."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, how they are spelled, and which of them may stand side by side."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        model = file["model"]
        suffix, ids = model["end_of_word_suffix"], model["vocab"]
        letters = {}
        for char, byte in printable_bytes().items():
            letters[char], letters[char + suffix] = byte, byte + WORD_END
        number = dict(letters)
        self.ids = [0] * LETTERS
        self.spelling = [chr(i) for i in range(LETTERS)]
        for name, letter in letters.items():
            self.ids[letter] = ids[name]
        self.halves: list[tuple[int, int]] = [(i, i) for i in range(LETTERS)]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in (m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            pair, name = (number[left], number[right]), left + right
            number[name] = self.merged[pair] = len(self.ids)
            self.ids.append(ids[name])
            self.halves.append(pair)
            self.spelling.append(self.spelling[pair[0]] + self.spelling[pair[1]])
        self.names = {i: name for name, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.names.update({i: name for name, i in self.special.items()})
        self.known: dict[tuple[int, int], bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the letters of both tokens together gives these two tokens again.

        The merges that made the tokens are undone from the last to the first. If
        the parts that then touch would have merged before the merge just undone,
        the border between the tokens could not have lasted.
        """
        pair = (left, right)
        if (known := self.known.get(pair)) is not None:
            return known
        limit, fits = len(self.ids), True
        while True:
            merge = self.merged.get((left, right))
            if merge is not None and merge < limit:
                fits = False
                break
            if left < LETTERS and right < LETTERS:
                break
            if left > right:
                limit, left = left, self.halves[left][1]
            else:  # of equal merges, the one further left comes first
                limit, right = right + 1, self.halves[right][0]
        if len(self.known) >= MAX_KNOWN_PAIRS:
            self.known.clear()
        self.known[pair] = fits
        return fits


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary in a tokenizer file's content, kept for a worker's next tasks."""
    return Vocabulary(content)


def composed(text: str) -> str:
    """Canonical composition and lower case, letter by letter (a final sigma is no exception)."""
    if not unicodedata.is_normalized("NFC", text):
        text = unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()
