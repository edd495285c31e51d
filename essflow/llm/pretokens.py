"""Cutting text into the pieces that byte-level tokenizers merge on their own."""

from __future__ import annotations

from collections.abc import Callable

import regex

# The public split pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BEFORE_WORD = regex.compile(r" (?=\S)")
_SPACE_RUN = regex.compile(r" (?:\s|$)")


def spaced_pieces(text: str) -> tuple[str, list[str]]:
    """The text before its first word-leading space, and what follows each such space.

    No match of the split pattern crosses a space that a word follows, so ``first`` and each of
    ``" " + piece`` can be encoded on their own; the results joined are those of the whole text.
    """
    pieces = _BEFORE_WORD.split(text) if _SPACE_RUN.search(text) else text.split(" ")
    return pieces[0], pieces[1:]


class Remembered(dict):
    """What ``encode`` returned for strings met lately, in bounded memory.

    Once ``limit`` strings are held they become the old generation, from which those met again
    are taken over; the rest are forgotten with the next change of generations.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 250_000):
        super().__init__()
        self.encode, self.limit, self.old = encode, limit, {}

    def __missing__(self, text: str) -> bytes:
        found = self.old.get(text)
        if found is None:
            found = self.encode(text)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[text] = found
        return found
