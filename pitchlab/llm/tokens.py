"""Byte-pair token ids from a published rank file."""

from __future__ import annotations

from array import array
from base64 import b64decode
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
REMEMBERED_WORDS = 200_000


class _Linked(Exception):
    """White space that belongs to more than one word."""


class WordTokens(dict):
    """The ids of `` word`` (with its space), by word, as unsigned 32-bit bytes."""

    def __init__(self, ranks: bytes) -> None:
        merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Linked
        ids = self.whole(" " + word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def ids(self, text: str) -> np.ndarray:
        """A text's token ids. A special token spelled out in a text is that token's id.

        A word after a single space is cut and merged on its own, so its ids are
        remembered; texts with other white space around a space are encoded whole.
        """
        first, *rest = text.split(" ")
        try:
            if rest and first[-1:].isspace():
                raise _Linked
            found = self.whole(first) + b"".join(map(self.__getitem__, rest))
        except _Linked:
            found = self.whole(text)
        return np.frombuffer(found, dtype="<u4")


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> WordTokens:
    """The tokenizer of a rank file's content, kept by each worker."""
    return WordTokens(ranks)
