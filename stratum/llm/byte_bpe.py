"""Token ids of texts under a byte-level BPE vocabulary, read from a tokenizer file (JSON)."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

from stratum.llm.bpe_vocabulary import printable_bytes

# The pattern by which such tokenizers cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokenizer:
    """A vocabulary whose ids follow the order of its merges."""

    def __init__(self, content: bytes):
        file, letters = json.loads(content), printable_bytes()
        self.content = content
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        names = file["model"]["vocab"].items()
        ranks = {bytes(letters[c] for c in name): i for name, i in names if name not in special}
        self.size = 1 + max([*ranks.values(), *special.values()])
        self.spelling = [b""] * self.size
        for spelled, i in ranks.items():
            self.spelling[i] = spelled
        self.merges = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of a whole text; special tokens written out in it are their own ids, or plain text."""
        try:
            return self.merges.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # a run of white space too long for the pattern; the file's own library takes it
            return np.array(self._library(special).encode(text, add_special_tokens=False).ids, np.uint32)

    @lru_cache(maxsize=2)
    def _library(self, special: bool):
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.content.decode())
        library.encode_special_tokens = not special
        return library


@lru_cache(maxsize=2)
def byte_tokenizer(content: bytes) -> ByteTokenizer:
    """The tokenizer for a file's content, kept for a worker's next tasks."""
    return ByteTokenizer(content)
