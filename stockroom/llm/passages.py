"""Passages that repeat across documents, exactly or with small changes.

1. Seeds: of every 6 six-word grams in a row, the one with the smallest number
   is kept, so two texts that share 11 words in a row share a seed.
2. A seed found in several documents is matched with the first of them (by
   doc_id) only. A passage in thousands of documents gives one match per document
   and seed, never one per pair.
3. The parts of a passage may stand in different earlier documents, which then
   take its seeds. So runs of 50 words all of whose seeds are shared are looked up
   as a whole too, and matched with the first document that has the same run.
4. Matches of two documents that follow each other on both sides are chained.
   A Fenwick tree finds each match's best predecessor; skipped words cost.
5. The words along each chain are aligned, also beyond its ends, and cut into
   stretches in which at least four of five words agree. Those of 50 words or more
   are the result.
6. Matches that leave no word between them on both sides show an exact copy. Each
   one of 50 words or more that no aligned stretch holds is added as it is, so no
   exact passage depends on how its surroundings were aligned.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockroom.llm.tables import read
from stockroom.llm.words import Words, find_words, gram_numbers, slices, sliding
from stockroom.session import saved

SEED_WORDS = 6
SEED_GRAMS = 6  # no more than SEED_WORDS, so that neighbouring seeds leave no word between them
PASSAGE_WORDS = 50
SKIP_COST = 0.1  # per word skipped on either side, against 1 for a matched word
MISMATCH_COST = 4  # balances four matches, so agreement stays at four fifths or more
MARGIN = 60  # words aligned beyond each end of a chain

CHAINS = "doc_id bigint, other_id bigint, chains array<array<struct<at:int,other:int,words:int>>>"
COPIES = "copies array<struct<at:int,other:int,words:int>>"
PASSAGES = "doc_id bigint, start int, stop int, other_id bigint, other_start int, other_stop int, matched int"


PLACES = "number bigint, doc_id bigint, at int, place int, places int"


def _numbered(piece: pa.RecordBatch, words: Words, at: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    """Numbers of what stands at the words ``at``, each with its document and
    position, and which of how many places of that number in the text it is."""
    text = words.text[at]
    key = text.astype(np.uint64) << np.uint64(44) | numbers >> np.uint64(20)
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)) if len(at) else np.empty(0, np.int64)
    at, text, places = at[order], text[order], np.diff(np.append(first, len(at)))
    counts = (at - words.bounds[text], np.arange(len(at)) - np.repeat(first, places), np.repeat(places, places))
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers[order].view(np.int64)), piece.column("doc_id").take(pa.array(text)), *(pa.array(c.astype(np.int32)) for c in counts)],
        ["number", "doc_id", "at", "place", "places"],
    )


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        words = find_words(piece.column("text"))
        numbers = gram_numbers(words, SEED_WORDS)
        at = np.empty(0, np.int64)
        if len(numbers) >= SEED_GRAMS:
            smallest = sliding(np.minimum, numbers, SEED_GRAMS)
            padded = np.concatenate([np.zeros(SEED_GRAMS - 1, np.uint64), smallest, np.zeros(SEED_GRAMS - 1, np.uint64)])
            # A gram is kept if it is the smallest of some window around it.
            at = np.flatnonzero((sliding(np.maximum, padded, SEED_GRAMS) == numbers) & (numbers != np.iinfo(np.uint64).max))
        yield _numbered(piece, words, at, numbers[at])


def best_chains(at: np.ndarray, other: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Chains of matched seeds of two texts, given by position in either, as
    runs (position, position in the other text, words)."""
    order = np.lexsort((other, at))
    at, other = at[order], other[order]
    breaks = np.flatnonzero((np.diff(at) != np.diff(other)) | (np.diff(at) > SEED_GRAMS)) + 1
    starts, stops = np.append(0, breaks), np.append(breaks, len(at)) - 1
    runs = list(zip(at[starts].tolist(), other[starts].tolist(), (at[stops] - at[starts] + SEED_WORDS).tolist()))
    if len(runs) == 1:
        return [runs]
    ranks = {q: i + 1 for i, q in enumerate(sorted({q for _, q, _ in runs}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)  # Fenwick tree of the best score up to a rank
    scores, before, waiting = [], [], []

    def enter(i: int) -> None:
        p, q, n = runs[i]
        value, rank = (scores[i] + SKIP_COST * (p + q + 2 * n), i), ranks[q]
        while rank < len(tree):
            tree[rank] = max(tree[rank], value)
            rank += rank & -rank

    for i, (p, q, n) in enumerate(runs):
        while waiting and runs[waiting[0]][0] < p:
            enter(waiting.pop(0))
        best, rank = (0.0, -1), ranks[q] - 1
        while rank:
            best = max(best, tree[rank])
            rank -= rank & -rank
        gain = best[0] - SKIP_COST * (p + q)
        scores.append(n + max(0.0, gain))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(i)
    chains, used = [], set()
    for i in sorted(range(len(runs)), key=scores.__getitem__, reverse=True):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(runs[i])
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` in tables that hold whole groups, with the groups' bounds."""
    held = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            if not batch.num_rows:
                continue
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])]).combine_chunks()
        if not held:
            return
        changes = [np.diff(held[k].to_numpy()) != 0 for k in keys]
        bounds = np.concatenate([[0], np.flatnonzero(np.any(changes, axis=0)) + 1, [len(held)]])
        table, held = held, None
        if batch is not None:  # the last group may go on in the next batch
            held, bounds = table.slice(bounds[-2]), bounds[:-1]
        if len(bounds) > 1:
            yield table, bounds


def _open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First words of the runs of ``PASSAGE_WORDS`` words that another document
    may have, as spans from ``low`` to ``high``: all seeds in them are shared.
    Runs that the seeds show to stand in one earlier document are left out."""
    for table, _ in _whole_groups(batches, "doc_id"):
        doc, at, other_id, other = (table[n].to_numpy() for n in ("doc_id", "at", "other_id", "other"))
        apart = (np.diff(doc) != 0) | (np.diff(at) > SEED_GRAMS)
        turns = apart | (np.diff(other_id) != 0) | (np.diff(at) != np.diff(other))

        def parts(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            first = np.append(0, np.flatnonzero(breaks) + 1)
            return first, at[first], at[np.append(first[1:], len(at)) - 1] + SEED_WORDS - PASSAGE_WORDS

        first, low, high = parts(apart)
        low, high = np.maximum(low - SEED_GRAMS + 1, 0), high + SEED_GRAMS - 1
        settled, known_low, known_high = parts(turns)
        known = (known_high >= known_low) & (doc[settled] != other_id[settled])
        settled, known_low, known_high = settled[known], known_low[known].tolist(), known_high[known].tolist()
        inside = np.searchsorted(settled, np.append(first, len(at))).tolist()
        spans: dict[int, list] = {}
        for i in np.flatnonzero(high >= low).tolist():
            start, own = int(low[i]), spans.setdefault(int(doc[first[i]]), [])
            for k in range(inside[i], inside[i + 1]):
                if start < known_low[k]:
                    own.append({"low": start, "high": known_low[k] - 1})
                start = max(start, known_high[k] + 1)
            if start <= high[i]:
                own.append({"low": start, "high": int(high[i])})
        yield pa.RecordBatch.from_arrays([pa.array(spans.keys(), pa.int64()), pa.array(spans.values(), SPANS)], ["text_id", "spans"])


SPANS = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of the runs of ``PASSAGE_WORDS`` words that start in ``spans``."""
    for piece in slices(batches, "text"):
        words = find_words(piece.column("text"))
        first = [np.empty(0, np.int64)]
        for spans, start, stop in zip(piece.column("spans").to_pylist(), words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            first += [np.arange(start + s["low"], min(start + s["high"], stop - PASSAGE_WORDS) + 1) for s in spans]
        first = np.concatenate(first)
        yield _numbered(piece, words, first, words.numbers_at(first, PASSAGE_WORDS))


def exact_copies(group: np.ndarray, at: np.ndarray, other: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Copies of ``PASSAGE_WORDS`` words or more that matches of equal words make up
    where they touch or overlap: group (pair of texts), both positions and words."""
    order = np.lexsort((at, at - other, group))
    group, at, other, stop = group[order], at[order], other[order], (at + words)[order]
    turns = np.append(True, (np.diff(group) != 0) | (np.diff(at - other) != 0))
    line = np.cumsum(turns) << 40  # the furthest word reached starts anew on each line
    reach = np.maximum.accumulate(line + stop)
    first = np.flatnonzero(np.append(True, (line + at)[1:] > reach[:-1]))
    length = (reach - line)[np.append(first[1:], len(at)) - 1] - at[first]
    first, length = first[length >= PASSAGE_WORDS], length[length >= PASSAGE_WORDS]
    return group[first], at[first], other[first], length


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in _whole_groups(batches, "doc_id", "other_id"):
        doc, other = table["doc_id"].to_numpy(), table["other_id"].to_numpy()
        at, place = table["at"].to_numpy(), table["other"].to_numpy()
        counts, sizes, runs = [], [], []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if high - low == 1:
                chains = [[(int(at[low]), int(place[low]), SEED_WORDS)]]
            else:
                chains = best_chains(at[low:high], place[low:high])
            counts.append(len(chains))
            sizes += map(len, chains)
            runs += itertools.chain.from_iterable(chains)
        lists = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in zip(*runs)], ["at", "other", "words"])
        for lengths in (sizes, counts):
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), lists)
        groups = len(bounds) - 1
        group = np.repeat(np.arange(groups), np.diff(bounds))
        held, *copies = exact_copies(group, *(table[n].to_numpy()[: bounds[-1]].astype(np.int64) for n in ("at", "other", "words")))
        ends = np.append(0, np.cumsum(np.bincount(held, minlength=groups))).astype(np.int32)
        copies = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in copies], ["at", "other", "words"]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[bounds[:-1]]), pa.array(other[bounds[:-1]]), lists, copies], ["doc_id", "other_id", "chains", "copies"]
        )


def _word_numbers(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts as 16-bit numbers, and each row's first and last one. Rows of one text share them."""
    _, first, text = np.unique(piece.column("text_id").to_numpy(), return_index=True, return_inverse=True)
    words = find_words(piece.column("text").take(pa.array(first)))
    return (words.number >> np.uint64(48)).astype(np.uint16), words.bounds[text], words.bounds[text + 1]


def _take_other(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each chain the words of the other text around it."""
    for piece in slices(batches, "text"):
        numbers, begin, end = _word_numbers(piece)
        chains = piece.column("chains").flatten()
        runs, counts = chains.flatten(), piece.column("chains").value_lengths().to_numpy()
        first = np.append(0, np.cumsum(chains.value_lengths().to_numpy()))[:-1]
        place, size = runs.field("other").to_numpy(), runs.field("words").to_numpy()
        begin, end = np.repeat(begin, counts), np.repeat(end, counts)
        start = np.maximum(place[first] - MARGIN, 0)
        stop = np.minimum(begin + np.maximum.reduceat(place + size, first) + MARGIN, end)
        words = [numbers[low:high].tobytes() for low, high in zip((begin + start).tolist(), stop.tolist())]
        parts = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(words, pa.binary())], ["from", "words"])
        parts = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), parts)
        yield pa.RecordBatch.from_arrays([*(piece.column(n) for n in ("doc_id", "other_id", "chains")), parts], ["doc_id", "other_id", "chains", "parts"])


def matching_blocks(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int]]:
    """Equal stretches of two word lists, in order: both positions and words. Of
    words that only one list has, the first after a common one keeps the rest apart."""
    common = set(a) & set(b)
    if common:
        i, j = ([k for k, word in enumerate(x) if word in common or k and x[k - 1] in common] for x in (a, b))
        between = SequenceMatcher(None, [a[k] for k in i], [b[k] for k in j], autojunk=False)
        for first, other, size in between.get_matching_blocks()[:-1]:
            yield i[first], j[other], size


def align(own: np.ndarray, other: np.ndarray, runs: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of word positions along a chain and beyond its ends, and whether
    the words are equal. Words that one text has more face nothing (-1)."""
    left: list[int] = []
    right: list[int] = []

    def pair(p: int, q: int, a: int, b: int) -> None:
        """Pair ``a`` words from p with ``b`` words from q one by one."""
        left.extend(range(p, p + a))
        right.extend(range(q, q + b))
        (left if a < b else right).extend([-1] * abs(a - b))

    def bridge(start: int, place: int) -> None:
        """Pair what lies between the words paired so far and a place further on."""
        p0, q0 = p, q
        if start - p != place - q or (own[p:start] != other[q:place]).sum() > 1:
            for i, j, size in matching_blocks(own[p:start].tolist(), other[q:place].tolist()):
                pair(p0, q0, p + i - p0, q + j - q0)
                p0, q0 = p + i + size, q + j + size
                pair(p0 - size, q0 - size, size, size)
        pair(p0, q0, start - p0, place - q0)

    p, q, _ = runs[0]
    before = min(p, q, MARGIN)
    p, q = p - before, q - before
    for start, place, n in runs:
        late = max(p - start, q - place, 0)  # runs may overlap by a few words
        if late >= n:
            continue
        start, place, n = start + late, place + late, n - late
        bridge(start, place)
        pair(start, place, n, n)
        p, q = start + n, place + n
    rest = min(len(own) - p, len(other) - q, MARGIN)
    bridge(p + rest, q + rest)
    pairs = np.array([left, right], np.int32)
    return *pairs, (pairs >= 0).all(axis=0) & (own[pairs[0]] == other[pairs[1]])


def stretches(equal: np.ndarray) -> Iterator[tuple[int, int]]:
    """The best stretches of an alignment, of ``PASSAGE_WORDS`` or more matches."""
    waiting = [(0, len(equal))]
    while waiting:
        low, high = waiting.pop()
        if high - low < PASSAGE_WORDS:
            continue
        total = np.append(0, np.cumsum(np.where(equal[low:high], 1, -MISMATCH_COST)))
        rise = total - np.minimum.accumulate(total)
        stop = int(rise.argmax())
        start = int(total[: stop + 1].argmin()) if rise[stop] else stop
        if rise[stop] <= 0:
            continue
        if equal[low + start : low + stop].sum() >= PASSAGE_WORDS:
            yield low + start, low + stop
        waiting += [(low, low + start), (low + stop, high)]


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "stop", "other_id", "other_start", "other_stop", "matched"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    present = np.zeros(1 << 16, bool)
    for piece in slices(batches, "text"):
        found = []
        numbers, begin, end = _word_numbers(piece)
        for row, low, high in zip(piece.drop_columns(["text", "text_id"]).to_pylist(), begin.tolist(), end.tolist()):
            own = numbers[low:high]
            known = np.zeros(len(own) if len(row["chains"]) > 1 else 0, bool)
            for runs, part in zip(row["chains"], row["parts"]):  # best chains first
                other, skipped = np.frombuffer(part["words"], np.uint16), part["from"]
                near = slice(max(0, runs[0]["at"] - MARGIN), max(r["at"] + r["words"] for r in runs) + MARGIN)
                present[other] = True
                equal = present[own[near]]
                present[other] = False
                # Most single seeds have too few equal words around them, in any order. Others
                # lie in passages found already and have no equal word to add.
                if equal.sum() < PASSAGE_WORDS or len(known) and not (equal & ~known[near]).any():
                    continue
                left, right, equal = align(own, other, [(r["at"], r["other"] - skipped, r["words"]) for r in runs])
                for low, high in stretches(equal):
                    p, q = left[low], right[low]  # a stretch starts and ends with equal words
                    stop = left[high - 1] + 1
                    known[p:stop] = True
                    found.append((row["doc_id"], p, stop, row["other_id"], q + skipped, right[high - 1] + 1 + skipped, equal[low:high].sum()))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)


def _first_matches(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places of numbers that several documents have, matched with places in the
    first of these documents; and the places in that document itself."""
    # Most numbers occur once; only they and their document are shuffled to find that out.
    # Plain numbers are grouped by hashing; a struct would have them all sorted.
    shared = found.groupBy("number").agg(
        F.min("doc_id").alias("other_id"), F.min_by("places", "doc_id").alias("known"), F.max("doc_id").alias("last")
    ).where("other_id < last").drop("last")
    met = saved(found.drop("places").join(shared, "number"), "passages")
    own = met.where("doc_id = other_id")
    # Each place is matched. Where the first document has several, they take turns.
    turns = met.where("doc_id > other_id").withColumn("place", F.col("place") % F.col("known"))
    matches = turns.join(own.groupBy("number", "place").agg(F.min("at").alias("other")), ["number", "place"])
    return (
        saved(matches.select("doc_id", "other_id", "at", "other"), "passages"),
        own.select("doc_id", "other_id", "at", F.col("at").alias("other")),
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` that an earlier document (by doc_id) has too, with
    50 or more equal words and at least four of five words equal: ``doc_id``,
    ``start``, ``stop``, ``other_id``, ``other_start``, ``other_stop`` (positions
    of words between white space, from 0) and ``matched`` words.

    Documents without such a passage have no row, nor have NULL and short texts,
    rows without doc_id, and passages that only repeat within one document.
    Rows that share a doc_id are taken as one document. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    matches, own = _first_matches(docs.mapInArrow(_seeds, PLACES))
    spans = matches.union(own).repartition("doc_id").sortWithinPartitions("doc_id", "at").mapInArrow(
        _open_runs, "text_id bigint, spans array<struct<low:int,high:int>>"
    )
    runs = spans.join(texts, "text_id").withColumnRenamed("text_id", "doc_id").mapInArrow(_whole_runs, PLACES)
    whole = _first_matches(saved(runs, "passages"))[0]
    matches = matches.withColumn("words", F.lit(SEED_WORDS)).union(whole.withColumn("words", F.lit(PASSAGE_WORDS)))
    found = matches.repartition("doc_id", "other_id").sortWithinPartitions("doc_id", "other_id", "at").mapInArrow(_chain, f"{CHAINS}, {COPIES}")
    found = saved(found, "passages")
    chains = found.drop("copies")
    held = chains.join(texts, F.col("other_id") == F.col("text_id")).mapInArrow(_take_other, CHAINS + ", parts array<struct<from:int,words:binary>>")
    aligned = held.join(texts, F.col("doc_id") == F.col("text_id")).mapInArrow(_align, PASSAGES).distinct()
    copies = found.select("doc_id", "other_id", F.explode("copies").alias("c")).select(
        "doc_id", F.col("c.at").alias("start"), (F.col("c.at") + F.col("c.words")).alias("stop"),
        "other_id", F.col("c.other").alias("other_start"), (F.col("c.other") + F.col("c.words")).alias("other_stop"), F.col("c.words").alias("matched"),
    )
    return _with_copies(aligned, copies)


def _with_copies(aligned: DataFrame, copies: DataFrame) -> DataFrame:
    """``aligned`` passages and those ``copies`` that lie in no passage listed before them."""
    both = aligned.withColumn("copy", F.lit(False)).union(copies.withColumn("copy", F.lit(True)))
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("stop"), "copy", "other_id", "other_start").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max("stop").over(before), F.lit(0))
    return both.withColumn("reach", reach).where("not copy or stop > reach").drop("copy", "reach")


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the words that ``passages`` lists for them, so that one
    copy of each passage stays. Text around a passage is left as it is, n_chars
    follows the new text, and a document of which no word is left goes."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("_spans"))
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = find_words(piece.column("text"))
            spans, kept = piece.column("_spans").to_pylist(), np.ones(piece.num_rows, bool)
            texts = piece.column("text").to_pylist()
            for i, own in enumerate(spans):
                if not own:
                    continue
                low, high = words.bounds[i : i + 2]
                raw, offset = texts[i].encode(), words.offsets[i]
                left, at, covered, reach = [], 0, 0, 0
                for span in own:
                    start, stop = max(span["start"], reach), span["stop"]
                    if start < stop:
                        left.append(raw[at : words.start[low + start] - offset])
                        at, covered, reach = words.end[low + stop - 1] - offset, covered + stop - start, stop
                texts[i] = b"".join([*left, raw[at:]]).decode()
                kept[i] = covered < high - low
            values = [pa.array(texts, pa.string()) if n == "text" else piece.column(n) for n in columns]
            yield pa.RecordBatch.from_arrays(values, columns).filter(pa.array(kept))

    left = docs.join(spans, "doc_id", "left").select(*columns, "_spans").mapInArrow(cut, StructType(docs.schema.fields))
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in columns else left


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_passages(read(spark, root, "documents"))
