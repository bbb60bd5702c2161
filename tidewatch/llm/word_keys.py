"""64-bit keys for all words of many texts at once.

A word's key is a polynomial of its bytes, so running sums over the text give the
keys of all its words without a loop. Texts are taken in pieces of PIECE bytes; a word
that goes on in the next piece is carried over, so texts and words may have any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewatch.llm.common import SPACES

PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15
END = np.uint64(0x5851F42D4C957F2C)  # the end of a text; keys of words are even, those of pairs odd
CODES = np.random.RandomState(7).randint(0, 1 << 64, 256, dtype=np.uint64)
CODES[ord("A"):ord("Z") + 1] = CODES[ord("a"):ord("z") + 1]
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[ord(c) for c in " " + SPACES]] = False


def mixed(keys: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of the key."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(33))


def pairs(before: np.ndarray, now: np.ndarray) -> np.ndarray:
    """Keys of pairs of words."""
    return mixed(before * np.uint64(BASE) + now) | np.uint64(1)


@cache
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(PIECE + 1, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))


def _words(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sums and the first byte of every word; the data end with a space."""
    up, down = powers()
    open_sum, open_size = 0, 0  # of the word that reaches the end of the piece before
    for low in range(0, len(data), PIECE):
        part = data[low:low + PIECE]
        inside = np.concatenate([[False], IN_WORD[part], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, behind = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[part] * up[:len(part)])])
        found, starts = (sums[behind] - sums[first]) * down[first], first + low
        if open_size:
            if inside[1]:
                found[0] = np.uint64((open_sum + int(found[0]) * pow(BASE, open_size, 1 << 64)) % (1 << 64))
                starts[0] = low - open_size
            else:
                found = np.concatenate([np.array([open_sum], np.uint64), found])
                starts = np.concatenate([[low - open_size], starts])
        open_size = 0
        if inside[-2]:
            open_sum, open_size = int(found[-1]), low + len(part) - int(starts[-1])
            found, starts = found[:-1], starts[:-1]
        yield found, starts


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, A-Z read as lower case, with END after each text; and the number of tokens of each text."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    kind = pa.large_binary()
    texts = pc.binary_join_element_wise(texts.cast(kind), pa.scalar(b"", kind), pa.scalar(b" ", kind))
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[at[0]:at[-1]]
    sums, first = (np.concatenate(x) for x in zip(*_words(data)))
    ends = np.searchsorted(first, at[1:] - at[0])
    return np.insert(mixed(sums) & ~np.uint64(1), ends, END), np.diff(ends, prepend=0) + 1
