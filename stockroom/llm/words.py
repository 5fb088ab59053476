"""Words of whole texts as arrays of numbers.

Python workers receive texts as Arrow columns. The functions here look at the
UTF-8 bytes of many texts at once: which bytes belong to words, where words
start and end, and a 64-bit number for each word or run of words. Equal words
have equal numbers; two different ones share a number with a chance of about
one in 2**64. Nothing loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts handled at once; a longer text is handled alone

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def byte_class(members: str) -> np.ndarray:
    """A table over byte values: true for the given ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in members]] = True
    return table


#: Words between white space: anything but space, tab, line breaks, vertical tab and form feed.
SPACED = ~byte_class("\t\n\x0b\x0c\r ")
#: Words of letters and digits: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_class("0123456789abcdefghijklmnopqrstuvwxyz")
ALPHANUMERIC[128:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SLICE_BYTES)


def _word_numbers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A number for the bytes of each word, worked out for about a megabyte of words at a time."""
    numbers, row = np.empty(len(start), np.uint64), 0
    while row < len(start):
        low = start[row]
        stop = max(row + 1, int(np.searchsorted(end, low + SLICE_BYTES, "right")))
        part = data[low : end[stop - 1]]
        up, down = _kept_powers() if len(part) <= SLICE_BYTES else _powers(len(part))
        summed = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=summed[1:])
        first, last = start[row:stop] - low, end[row:stop] - low
        numbers[row:stop] = mix((summed[last] - summed[first]) * down[first])
        row = stop
    return numbers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (an invertible bit mixer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over every ``size`` values in a row."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


@dataclass
class Words:
    """Words of several texts: text number, first byte, end byte and number of
    each word; ``bounds[i]:bounds[i + 1]`` are the words of text i, whose first
    byte is ``offsets[i]``."""

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    number: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def numbers_at(self, first: np.ndarray, length: int) -> np.ndarray:
        """Number of the run of ``length`` words that starts at each given word."""
        total = np.full(len(first), length, np.uint64)
        for i in range(length):
            total *= _BASE
            total += self.number[first + i]
        return mix(total)

    def starts(self, length: int) -> np.ndarray:
        """First word of every run of ``length`` words within a text."""
        n = max(0, len(self.number) - length + 1)
        return np.flatnonzero(self.text[:n] == self.text[length - 1 : length - 1 + n])

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of every run of ``length`` words within a text."""
        first = self.starts(length)
        return first, self.numbers_at(first, length)


def gram_numbers(words: Words, length: int) -> np.ndarray:
    """Number of the gram of ``length`` words at every word; the highest number where it would cross into the next text."""
    numbers = np.full(max(0, len(words.number) - length + 1), np.iinfo(np.uint64).max)
    first, number = words.runs(length)
    numbers[first] = number
    return numbers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets of each; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def find_words(texts: pa.Array, members: np.ndarray = SPACED, fold: bool = True) -> Words:
    """Words of whole texts; ``members`` says which bytes words consist of.
    A–Z are taken as a–z unless ``fold`` is false."""
    raw, at = text_bytes(texts)
    data = _LOWER[raw] if fold else raw
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = members[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    breaks = at[1:-1]
    first[breaks] = inside[breaks]
    before = breaks[breaks > 0] - 1
    last[before] = inside[before]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    number = _word_numbers(data, start, end)
    bounds = np.searchsorted(start, at)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(data, text, start, end, number, bounds, at)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece take about ``limit`` bytes;
    a longer text comes alone and whole. Memory then follows the longest text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop
