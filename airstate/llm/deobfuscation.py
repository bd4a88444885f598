"""Restoring words that were disguised to get past filters.

A disguised word is a path through a lattice: each character may stand for a
letter that it resembles, a repeated letter for one or two, and a separator for
nothing.  The Viterbi algorithm finds the path that a character language model
and the costs of these disguises make likeliest.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np

#: Letters that digits and signs stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Cost, in natural-log units, of a look-alike, of a stretched letter, of a
#: separator between letters, and of a sign or digit that stands for nothing.
SWAP, STRETCH, SEPARATE, DROP = 1.0, 1.0, 0.5, 6.0

#: Symbols of the language model: 0 for anything but letters, 1-26 for a-z, and
#: 27-63 shared by all other letters.
SYMBOLS = 64
_LETTERS = re.compile(r"[^\W\d_]+")
_STRETCHED = re.compile(r"(\w)\1\1")
_EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»“”„’…"
SPACED = re.compile(r"(?<!\S)(?:[^\s,;:][ .\-_*]){2,}[^\s,;:](?!\S)")


def symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - 96
    return 27 + ord(character) % 37 if character.isalpha() else 0


_SYMBOL = np.array([symbol(chr(i)) for i in range(0x3000)], np.int64)


def count_characters(table: np.ndarray, text: str) -> None:
    """Add a text's character trigrams to a table of SYMBOLS^3 counters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = np.concatenate([[0, 0], np.where(codes < len(_SYMBOL), _SYMBOL[np.minimum(codes, len(_SYMBOL) - 1)], 0), [0]])
    grams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    table += np.bincount(grams, minlength=len(table)).astype(table.dtype)


def language_model(counts: np.ndarray) -> np.ndarray:
    """Costs of each symbol after two others, smoothed with shorter contexts."""
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
    one = three.sum(axis=(0, 1)) + 1
    one /= one.sum()
    two = three.sum(axis=0) + 20 * one
    two /= two.sum(axis=1, keepdims=True)
    three = three + 20 * two
    return -np.log(three / three.sum(axis=2, keepdims=True)).astype(np.float32)


class Restorer:
    def __init__(self, costs: np.ndarray):
        self.costs = costs.ravel().tolist()

    def restore(self, word: str) -> str:
        """A lower-case word without the signs around it, decoded if it looks
        disguised."""
        plain = word.strip(_EDGES)
        if plain.isalpha() and not _STRETCHED.search(plain):
            return plain
        if not any(c.isalpha() for c in word):
            return plain
        return self.decode(word)

    def decode(self, word: str) -> str:
        paths = {(0, 0): (0.0, "")}
        for character, run in groupby(word):
            length = len(list(run))
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for letters, cost in _readings(character, length):
                for (a, b), (total, text) in paths.items():
                    total += cost
                    for letter in letters:
                        c = symbol(letter)
                        total += self.costs[(a * SYMBOLS + b) * SYMBOLS + c]
                        a, b = b, c
                    if (a, b) not in following or total < following[a, b][0]:
                        following[a, b] = total, text + letters
            paths = following
        return min((total + self.costs[(a * SYMBOLS + b) * SYMBOLS], text) for (a, b), (total, text) in paths.items())[1]


def _readings(character: str, length: int) -> list[tuple[str, float]]:
    """What a run of one character may stand for, with its cost."""
    if character.isalpha():
        if length == 1:
            return [(character, 0.0)]
        return [(character, STRETCH), (2 * character, 0.0 if length == 2 else STRETCH)]
    meant = [(letter, SWAP) for letter in LOOKALIKES.get(character, "")]
    if length > 1:
        meant += [(2 * letter, 2 * SWAP) for letter, _ in meant]
    return [*meant, ("", DROP if character.isdigit() or meant else SEPARATE)]
