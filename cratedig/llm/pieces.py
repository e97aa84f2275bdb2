"""Splitting texts into the pieces that byte-level tokenizers encode one by one."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from cratedig.llm.arrays import HashIndex, ranges, span_hashes, utf8_view

CODE_POINTS = 0x110000
SPACE, LETTER, NUMBER, OTHER = range(4)
# Endings that stay with their apostrophe: 's 't 'm 'd 're 've 'll
SHORT_ENDINGS = ("s", "t", "m", "d")
LONG_ENDINGS = ("re", "ve", "ll")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """White space, letter, number or other, for each code point."""
    classes = np.full(CODE_POINTS, OTHER, np.uint8)
    points = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, CODE_POINTS)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, points):
            first, last = ord(points[run.start()]), ord(points[run.end() - 1])
            classes[first : last + 1] = kind
    return classes


def piece_starts(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts laid end to end; ``rows`` are the texts' offsets.

    A piece is a run of letters, of numbers or of other characters, with one
    space before it if there is one; an apostrophe with one of the endings
    above; or white space up to, not including, its last character before a word.
    """
    size = len(symbols)
    if not size:
        return np.zeros(0, np.int64)
    classes = character_classes()[symbols]
    edge = np.zeros(size + 3, bool)
    edge[rows] = True
    start = edge[:size].copy()
    start[1:] |= classes[1:] != classes[:-1]
    word = np.flatnonzero((classes[1:] != SPACE) & (classes[:-1] == SPACE) & ~edge[1:size]) + 1
    start[word - 1] = True
    start[word] = symbols[word - 1] != ord(" ")

    padded = np.append(symbols, np.zeros(3, symbols.dtype))
    quote = np.flatnonzero((symbols == ord("'")) & start & ~edge[1 : size + 1])
    first, second = padded[quote + 1], padded[quote + 2]
    long = np.zeros(len(quote), bool)
    for ending in LONG_ENDINGS:
        long |= (first == ord(ending[0])) & (second == ord(ending[1])) & ~edge[quote + 2]
    held = np.where(np.isin(first, [ord(c) for c in SHORT_ENDINGS]), 1, np.where(long, 2, 0))
    quote, held = quote[held > 0], held[held > 0]
    start[quote + 1] = False
    after = quote + 1 + held
    after = after[after < size]
    start[after[classes[after] == LETTER]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes texts by encoding each distinct piece once.

    ``encode`` turns a list of new pieces into lists of token ids.  At most
    ``room`` pieces are remembered; beyond that the memory starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], list], room: int = 500_000):
        self._encode, self._room = encode, room
        self._forget()

    def _forget(self) -> None:
        self._index = HashIndex()
        self._ids, self._used = np.zeros(1 << 16, np.int32), 0
        self._offsets, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts end to end, and the texts' offsets in them."""
        if self._index.size > self._room:
            self._forget()
        data, offsets = utf8_view(column)
        text = data.tobytes().decode()
        symbols = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        starts = piece_starts(symbols, characters)
        ends = np.append(starts[1:], len(symbols))[: len(starts)]
        keys = span_hashes(symbols, starts, ends, alphabet=CODE_POINTS)
        pieces = self._index.find(keys)
        new = np.flatnonzero(pieces < 0)
        if len(new):
            fresh, first = np.unique(keys[new], return_index=True)
            self._learn(fresh, [text[a:b] for a, b in zip(starts[new[first]].tolist(), ends[new[first]].tolist())])
            pieces[new] = self._index.find(keys[new])
        lengths = self._lengths[pieces]
        ids = self._ids[ranges(self._offsets[pieces], lengths)]
        totals = np.append(0, np.cumsum(lengths))
        return ids, totals[np.searchsorted(starts, characters)]

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self._encode(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total = int(lengths.sum())
        while self._used + total > len(self._ids):
            self._ids = np.append(self._ids, np.zeros_like(self._ids))
        self._ids[self._used : self._used + total] = np.fromiter((i for x in found for i in x), np.int32, total)
        self._offsets = np.append(self._offsets, self._used + np.cumsum(lengths) - lengths)
        self._lengths = np.append(self._lengths, lengths)
        self._used += total
        self._index.add(keys)
