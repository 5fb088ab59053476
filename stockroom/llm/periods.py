"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, with at least two periods and a dozen words in it, that no
neighbouring word extends. Its period is the smallest one it has.

Runs are found like a minimum spanning tree of the text's suffixes. Neighbours
in sorted order are united by falling length of what both begin with (their LCP),
and every class keeps its positions in order. Where a union makes two positions
neighbours that are no further apart than the LCP, the words between them repeat:
a run starts there if the words before them differ. A position between them with
as long a common beginning would already be in the class, so the period found is
the smallest.

A run of a dozen words begins with six that stand again one period later. So only
the positions whose six words repeat within the text are sorted and united, which
in ordinary prose are few.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from stockroom.llm.words import SPACED, Words, find_words, mix, slices

RUN_WORDS = 12

RUN = StructType([StructField(name, IntegerType()) for name in ("start", "length", "period")])
_RUNS = pa.list_(pa.struct([(f.name, pa.int32()) for f in RUN]))


def repeated_positions(words: Words, length: int) -> np.ndarray:
    """Words at which ``length`` words begin that begin again elsewhere in the same text."""
    first, number = words.runs(length)
    number = mix(number ^ mix(words.text[first].astype(np.uint64) + np.uint64(1)))
    # Most stand once: a table of counts by the number's last bits rules them out without sorting.
    bits = max(10, 2 + int(len(first)).bit_length())
    slot = (number & np.uint64((1 << bits) - 1)).astype(np.int64)
    some = np.flatnonzero(np.bincount(slot, minlength=1 << bits)[slot] > 1)
    _, group, count = np.unique(number[some], return_inverse=True, return_counts=True)
    return first[some[count[group] > 1]]


def _ranks(*columns: np.ndarray) -> np.ndarray:
    """Position of each row among the distinct rows in ascending order."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def sorted_suffixes(words: Words, positions: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``positions`` in the order of what follows them in their text, and how
    many words each has in common with the one before (0 if under ``length``)."""
    n = len(words.number)
    # A text's end is a word of its own, smaller than any other.
    number = np.append(words.number, np.zeros(length, np.uint64))
    text = np.append(words.text, np.full(length, -1))
    # What comes after the repeated words decides the order too.
    known = np.unique(np.concatenate([positions, positions + length]))
    known = known[known < n]
    place = np.full(n + 1, -1)
    place[known] = np.arange(len(known))
    owner = text[known]
    within = lambda i: np.where(text[known + i] == owner, number[known + i], np.uint64(0))
    levels = [_ranks(owner, *(within(i) for i in range(length)))]
    reach = length
    while True:
        after = np.minimum(known + reach, n)
        after = np.where((after < n) & (text[np.minimum(after, n - 1)] == owner), place[after], -1)
        later = np.where(after >= 0, levels[-1][after], -1)
        ranks = _ranks(levels[-1], later)
        levels.append(ranks)
        reach *= 2
        if ranks.max(initial=0) == len(known) - 1 or reach > n:
            break
    own = place[positions]
    order = positions[np.argsort(levels[-1][own], kind="stable")]
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = place[np.minimum(left, n)], place[np.minimum(right, n)]
        same = (a >= 0) & (b >= 0) & (levels[level][a] == levels[level][b])
        step = np.where(same, length << level, 0)
        common, left, right = common + step, left + step, right + step
    open_ends = np.flatnonzero(common)
    for _ in range(length - 1):  # less than ``length`` words are left to compare
        a, b = left[open_ends], right[open_ends]
        open_ends = open_ends[(a < n) & (b < n) & (text[a] == text[order[:-1][open_ends]]) & (text[b] == text[a]) & (number[a] == number[b])]
        common[open_ends] += 1
        left[open_ends] += 1
        right[open_ends] += 1
    return order, np.append(0, common)


def find_runs(words: Words, least: int = RUN_WORDS) -> np.ndarray:
    """Rows (first word, length, period) of all runs, by first word and period."""
    half = max(1, least // 2)
    positions = repeated_positions(words, half)
    if not len(positions):
        return np.empty((0, 3), np.int64)
    order, common = sorted_suffixes(words, positions, half)
    # The word before each position; at a text's start, one that nothing equals.
    before = np.where(order == words.bounds[words.text[order]], -1 - order, 0)
    inner = before == 0
    before[inner] = (words.number[order[inner] - 1] >> np.uint64(1)).astype(np.int64)
    before = dict(zip(order.tolist(), before.tolist()))
    # A class is a stretch of the order: its set stands at its first place, and its ends know each other.
    sets = [[p] for p in order.tolist()]
    first, last = list(range(len(sets))), list(range(len(sets)))
    joined = np.flatnonzero(common >= half)
    joined = joined[np.argsort(-common[joined], kind="stable")]
    runs = []
    for at, lcp in zip(joined.tolist(), common[joined].tolist()):
        low, high = first[at - 1], last[at]
        large, small = sets[low], sets[at]
        if len(large) < len(small):
            large, small = small, large
        for i, p in enumerate(small):
            k = bisect_left(large, p)
            # Only neighbours from different sets are new; members of the same one met at a longer LCP.
            if k and p - (q := large[k - 1]) <= lcp and (not i or q > small[i - 1]) and before[q] != before[p]:
                runs.append((q, p - q + lcp, p - q))
            if k < len(large) and (q := large[k]) - p <= lcp and (i + 1 == len(small) or small[i + 1] > q) and before[q] != before[p]:
                runs.append((p, q - p + lcp, q - p))
            large.insert(k, p)
        sets[at], sets[low] = None, large
        first[high], last[low] = low, high
    found = np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)
    return found[found[:, 1] >= least]


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts with one space between words and only the first period of each run."""
    change = np.zeros(len(words.number) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    start, end, text = words.start[kept], words.end[kept], words.text[kept]
    more = np.append(text[1:] == text[:-1], False) if len(text) else np.empty(0, bool)  # not the text's last
    data = np.append(words.data, np.uint8(32))
    data[end[more]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    edges[end + more] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    sizes = np.bincount(text, end + more - start, len(words.bounds) - 1).astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def repeating_runs(docs: DataFrame, least: int = RUN_WORDS) -> DataFrame:
    """Runs of at least ``least`` words in every text: ``docs`` with ``runs``
    (start and period in words, length in words, by start and period) and
    ``collapsed``, the text with one space between words and each run cut
    after its first period, in place of ``text``.

    Words are separated by white space and compared as they are. NULL, empty and
    blank texts have no runs and collapse to an empty text. Each row is handled
    alone, so repeated rows give equal results; other columns are kept, but for
    ones named ``runs`` or ``collapsed``, which are replaced.
    """
    docs = docs.drop("runs", "collapsed").withColumn("text", F.col("text").cast("string"))
    kept = [f for f in docs.schema if f.name != "text"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = find_words(piece.column("text"), SPACED, fold=False)
            runs = find_runs(words, least)
            owner = words.text[runs[:, 0]]
            offsets = np.searchsorted(owner, np.arange(piece.num_rows + 1)).astype(np.int32)
            columns = [runs[:, 0] - words.bounds[owner], runs[:, 1], runs[:, 2]]
            structs = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], RUN.names)
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(f.name) for f in kept), pa.ListArray.from_arrays(pa.array(offsets), structs).cast(_RUNS), _collapsed(words, runs)],
                [*(f.name for f in kept), "runs", "collapsed"],
            )

    return docs.mapInArrow(search, StructType([*kept, StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]))
