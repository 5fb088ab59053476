"""Benchmark passages inside training documents.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with
A–Z taken as a–z. A benchmark item matches where a window of 13 of its words in
a row stands in a document; an item of fewer words is one window.

Matches are found by winnowing. Of the nine 5-word grams in any 13 words, the
one with the smallest number is the window's fingerprint. A document's
fingerprints are looked up among those of the benchmark, and each hit is
extended to the windows that it stands for, which are compared as a whole. A
shared window always has the same fingerprint on both sides, so none is missed.

Texts are never shuffled. The benchmark's windows travel to them, each once, in
blocks of a fixed number, so one of any size needs only more passes. Which items a
window belongs to is looked up afterwards, for the windows found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read
from stockroom.llm.words import ALPHANUMERIC, Words, find_words, gram_numbers, slices, sliding
from stockroom.session import saved

WINDOW_WORDS = 13
GRAM_WORDS = 5
BLOCK_WINDOWS = 1_000_000  # benchmark windows sent to the workers at once

MATCHES = "doc_id bigint, row bigint, n_words bigint, spans array<struct<start:int,end:int>>, windows array<bigint>"


def fingerprints(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every window of ``window`` words within a text."""
    gram = min(gram, window)
    if len(words.number) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    smallest = sliding(np.minimum, gram_numbers(words, gram), window - gram + 1)
    inside = words.starts(window)
    return inside, smallest[inside]


def _found(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values stand in a sorted table, and where there."""
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    hits = np.flatnonzero(table[at] == values)
    return hits, at[hits]


def _item_windows(window: int, gram: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = find_words(piece.column("text"), ALPHANUMERIC)
            counts = np.minimum(np.diff(words.bounds), window)
            for length in np.unique(counts[counts > 0]):
                first, marks = fingerprints(words, int(length), gram)
                _, numbers = words.runs(int(length))
                own = counts[words.text[first]] == length
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("item_id").take(pa.array(words.text[first][own])),
                        pa.array(np.full(own.sum(), length, np.int32)),
                        pa.array(marks[own].view(np.int64)),
                        pa.array(numbers[own].view(np.int64)),
                    ],
                    ["item_id", "length", "mark", "number"],
                )

    return cut


def _matcher(block, gram: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = block.value
        for piece in slices(batches, "text"):
            words = find_words(piece.column("text"), ALPHANUMERIC)
            spans: dict[int, list] = {}
            windows: dict[int, set] = {}
            for length, (marks, numbers) in known.items():
                first, own = fingerprints(words, length, gram)
                # Neighbouring windows mostly share their fingerprint: look each up once.
                picked = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.empty(0, np.int64)
                hit, _ = _found(own[picked], marks)
                sizes = np.diff(np.append(picked, len(own)))[hit]
                first = first[np.repeat(picked[hit], sizes) + _steps(sizes)]
                right, where = _found(words.numbers_at(first, length), numbers)
                first = first[right]
                for start, row, number in zip(first.tolist(), words.text[first].tolist(), numbers[where].view(np.int64).tolist()):
                    start -= int(words.bounds[row])
                    own_spans = spans.setdefault(row, [])
                    if own_spans and own_spans[-1]["start"] <= start <= own_spans[-1]["end"]:
                        own_spans[-1]["end"] = max(own_spans[-1]["end"], start + length)
                    else:
                        own_spans.append({"start": start, "end": start + length})
                    windows.setdefault(row, set()).add(number)
            rows = range(piece.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    piece.column("row"),
                    pa.array(np.diff(words.bounds).astype(np.int64)),
                    pa.array([spans.get(i, []) for i in rows], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([sorted(windows.get(i, ())) for i in rows], pa.list_(pa.int64())),
                ],
                ["doc_id", "row", "n_words", "spans", "windows"],
            )

    return match


def _steps(runs: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of several runs."""
    ends = np.cumsum(runs)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - runs, runs)


def _block(windows: DataFrame) -> dict:
    """Fingerprints and windows by window length, as sorted arrays."""
    table = windows.toArrow()
    lengths = table["length"].to_numpy()
    marks, numbers = (table[c].to_numpy().view(np.uint64) for c in ("mark", "number"))
    return {n: (np.unique(marks[lengths == n]), np.unique(numbers[lengths == n])) for n in np.unique(lengths).tolist()}


def _covered(spans: Column) -> Column:
    """Number of words in any of the spans."""
    step = lambda acc, s: F.struct(
        (acc["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["reach"], s["start"]))).alias("words"),
        F.greatest(acc["reach"], s["end"]).alias("reach"),
    )
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), start, step, lambda acc: acc["words"].cast("bigint"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS,
                      block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Where benchmark items stand in documents, one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence), ``spans``
    (the occurrences, as word positions from 0) and ``items`` (item_ids as text,
    sorted).

    NULL and empty texts have no words and no hits; benchmark rows without
    words or without item_id match nothing; repeated rows of ``benchmark`` count
    once, those of ``docs`` each give a row. Other columns of both are ignored.
    """
    spark = docs.sparkSession
    windows = saved(
        benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), F.col("text").cast("string"))
        .mapInArrow(_item_windows(window, gram), "item_id string, length int, mark bigint, number bigint").distinct(),
        "benchmark_matches",
    )
    known = windows.select("length", "mark", "number").distinct()
    blocks = max(1, -(-known.count() // block_windows))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string"))
    if blocks > 1:  # every pass must see the same row numbers
        texts = saved(texts, "benchmark_matches")
    found = None
    for i in range(blocks):
        part = known.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == i)
        matched = texts.mapInArrow(_matcher(spark.sparkContext.broadcast(_block(part)), gram), MATCHES)
        found = matched if found is None else found.union(matched)
    found = saved(found, "benchmark_matches")
    if blocks > 1:
        found = found.groupBy("row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("windows")).alias("windows")
        )
    items = (
        found.select("row", F.explode("windows").alias("number")).join(windows.select("number", "item_id"), "number")
        .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    none = F.array().cast("array<string>")
    return found.join(items, "row", "left").select(
        "doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", F.coalesce("items", none).alias("items")
    )


def is_contaminated() -> Column:
    """At least a twentieth of the document's words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found."""
    found = benchmark_matches(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
