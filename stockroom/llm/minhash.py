"""Near-duplicate documents by word shingles.

Two documents are linked when the Jaccard similarity of their sets of distinct
five-word shingles reaches a threshold (0.85 by default). Links are found in
four steps, none of which pairs up a whole group of copies:

1. Each text gets its shingle count, a number for the whole set and a MinHash
   signature of 64 coordinates. Documents with equal sets form a class, and
   only the class's first document goes on.
2. Signatures are inverted: every coordinate and value has a list of documents.
   A linked pair agrees in at least 41 coordinates (it fails to with a chance
   below 1 in 100,000), so it must meet in one of any 24 lists of a document.
   The rarest 24 are merged. The long lists are skipped: how many coordinates a
   pair shares is read off the two signatures instead.
3. Each document is compared with the most central document it meets, which
   joins large groups with one comparison per member. Only pairs still in
   different groups are looked at further. Two that were compared with the same
   document can be linked only if they share enough shingles that it lacks; a
   bitmap of those settles most pairs. Long lists, as pages with the same
   boilerplate make them, are split by the documents' rarest shingles first:
   a linked pair has one of those in common.
4. Every link is confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.components import connected_components
from stockroom.llm.tables import broadcast_ids, read
from stockroom.llm.words import find_words, mix, slices
from stockroom.session import saved

SHINGLE_WORDS = 5
COORDINATES = 64
MATCHES = 41
SIMILARITY_PERCENT = 85

_LANES = COORDINATES // 8  # eight coordinates of 8 bits in each 64-bit lane
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_LOWEST_BITS = 0x0101010101010101
LONG_LIST = 50  # documents; longer lists are split before their documents are paired
_BITS = 1024  # of the bitmap of shingles that the central document lacks


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of at most 65,536 texts: 48-bit numbers in ascending
    order text by text, and the offsets of each text. A text of fewer than
    ``length`` words has one shingle, all its words; one without words has none."""
    words = find_words(texts)
    first, number = words.runs(length)
    owner = words.text[first]
    counts = np.diff(words.bounds)
    for short in range(1, length):
        first, whole = words.runs(short)
        alone = counts[words.text[first]] == short
        owner, number = np.append(owner, words.text[first][alone]), np.append(number, whole[alone])
    keyed = np.unique(owner.astype(np.uint64) << np.uint64(48) | number >> np.uint64(16))
    offsets = np.searchsorted(keyed, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    if len(texts) == 1 << 16:
        offsets[-1] = len(keyed)
    return (keyed & np.uint64((1 << 48) - 1)).astype(np.int64), offsets


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text"):
        for row in range(0, piece.num_rows, 1 << 16):
            yield piece.slice(row, 1 << 16)


def _signatures(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            shingles, at = shingle_sets(piece.column("text"), length)
            size = np.diff(at)
            some = np.flatnonzero(size)
            starts, mixed = at[:-1][some], mix(shingles.astype(np.uint64))
            whole = np.zeros(len(size), np.uint64)
            values = np.zeros((len(size), COORDINATES), np.uint32)
            if len(some):
                whole[some] = np.add.reduceat(mix(mixed), starts)
                for i, factor in enumerate(_FACTORS):
                    values[some, i] = np.minimum.reduceat(((mixed ^ factor) * factor >> np.uint64(32)).astype(np.uint32), starts)
            lanes = (values & np.uint32(255)).astype(np.uint8).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(size.astype(np.int64)),
                    pa.array(whole.view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(values.view(np.int32).ravel()), COORDINATES).cast(pa.list_(pa.int32())),
                    *(pa.array(np.ascontiguousarray(lanes[:, i])) for i in range(_LANES)),
                ],
                ["doc_id", "n_shingles", "set_number", "signature", *(f"lane{i}" for i in range(_LANES))],
            )

    return sign


def _sets(length: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            shingles, at = shingle_sets(piece.column("text"), length)
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(shingles))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), lists], ["doc_id", "shingles"])

    return collect


def _matches(a: str, b: str) -> Column:
    """In how many coordinates two signatures agree: equal bytes of their lanes."""
    differing = F.lit(0)
    for i in range(_LANES):
        x = F.col(f"{a}.lane{i}").bitwiseXOR(F.col(f"{b}.lane{i}"))
        for shift in (4, 2, 1):  # fold each byte into its lowest bit
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        differing += F.bit_count(x.bitwiseAND(F.lit(_LOWEST_BITS)))
    return COORDINATES - differing


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with both shingle sets."""
    return pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of two sets and of what they share, and a bitmap of what only the first has."""
    for batch in batches:
        rows, bits = [], np.zeros((batch.num_rows, _BITS), bool)
        for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            common = np.isin(x, y, assume_unique=True)
            bits[i, (mix(x[~common].astype(np.uint64)) % np.uint64(_BITS)).astype(np.int64)] = True
            rows.append((int(common.sum()), len(x), len(y)))
        common, own, other = (pa.array(c, pa.int64()) for c in zip(*rows)) if rows else (pa.array([], pa.int64()),) * 3
        lanes = np.packbits(bits, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), common, own, other, *(pa.array(np.ascontiguousarray(lane)) for lane in lanes.T)],
            ["a", "b", "common", "own", "other", *(f"new{i}" for i in range(_BITS // 64))],
        )


def _may_link(p: str, q: str, percent: int) -> Column:
    """False for two documents that cannot be linked: compared with the same
    document c, they share at most what the lesser one shares with c, and
    shingles that c lacks. The latter show in both bitmaps (a quarter may coincide),
    unless they are so many that the bitmaps are full and tell nothing."""
    size = F.col(f"{p}.own") + F.col(f"{q}.own")
    needed = percent * size / (100 + percent) - F.least(F.col(f"{p}.common"), F.col(f"{q}.common"))
    shared = F.lit(0)
    for i in range(_BITS // 64):
        shared += F.bit_count(F.col(f"{p}.new{i}").bitwiseAND(F.col(f"{q}.new{i}")))
    enough = shared >= _BITS * (1 - F.exp(-0.75 * needed / _BITS))
    return F.coalesce(F.col(f"{p}.centre") != F.col(f"{q}.centre"), F.lit(True)) | enough | (needed > 4 * _BITS)


def _pairs_by_rare_shingles(documents: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``p``, ``q`` of different components that may be linked.

    Put each set's shingles in order, the rarest first. Of a linked pair's n + m
    shingles at least ``percent`` / (100 + ``percent``) are common, so the first
    common one has at least as many places from it to the end of either set. In the
    smaller set that leaves few places, and what only one document has takes up
    the first of them. Documents of a shingle's main component are paired only with others.
    """
    posted = documents.select("doc_id").join(sets, "doc_id").select(
        "doc_id", F.size("shingles").cast("bigint").alias("n"), F.explode("shingles").alias("shingle")
    )
    shared = posted.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    # Shingles of one document alone come first, so places are counted from the end.
    from_end = Window.partitionBy("doc_id").orderBy(F.desc("documents"), "shingle")
    placed = posted.join(shared, "shingle").withColumn("left", F.row_number().over(from_end)).where(
        100 * F.col("left") >= percent * F.col("n")
    )
    placed = saved(placed.select("doc_id", "n", "shingle", "left").join(documents, "doc_id"), "near_duplicates")
    main = (
        placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("shingle").agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
        .where("components > 1").select("shingle", "main")
    )
    least = percent * (F.col("p.n") + F.col("q.n"))
    smaller = placed.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n")).join(main, "shingle")
    larger = placed.join(main, "shingle")
    fits = (
        (F.col("p.shingle") == F.col("q.shingle"))
        & (F.col("p.component") != F.col("q.component"))
        & (F.col("p.n") <= F.col("q.n"))
        & ((100 + percent) * F.least("p.left", "q.left") >= least)
    )
    other = F.col("component") != F.col("main")
    return (
        smaller.where(other).alias("p").join(larger.alias("q"), fits),
        smaller.where(~other).alias("p").join(larger.where(other).alias("q"), fits),
    )


def near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                    matches: int = MATCHES) -> DataFrame:
    """Groups of near-duplicate documents, one row per row of ``docs``:
    ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (smallest
    doc_id reachable over links) and ``kept`` (true for that document).

    Columns other than ``doc_id`` and ``text`` are ignored. NULL, empty and
    blank texts have no shingles and stay alone, as do rows without doc_id
    (their component_id is NULL and they are kept). Rows that repeat a doc_id
    count as linked.
    """
    signed = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _signatures(length),
        "doc_id bigint, n_shingles bigint, set_number bigint, signature array<int>, "
        + ", ".join(f"lane{i} bigint" for i in range(_LANES)),
    )
    signed = saved(signed, "near_duplicates")
    lanes = [f"lane{i}" for i in range(_LANES)]

    # Equal sets: one class each, named by its smallest document.
    equal = ["n_shingles", "set_number"]
    some = signed.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy(*equal).agg(F.min("doc_id").alias("class_id"))
    members = saved(some.select("doc_id", *equal).join(classes, equal).select("doc_id", "class_id"), "near_duplicates")
    firsts = some.join(classes.select(F.col("class_id").alias("doc_id"), *equal), ["doc_id", *equal]).dropDuplicates(["doc_id"])

    # Lists of documents by coordinate and value; lists of one lead nowhere.
    posted = firsts.select(
        "doc_id", F.posexplode("signature").alias("coordinate", "value")
    ).select("doc_id", F.expr("shiftleft(cast(coordinate as bigint), 32) | (value & 4294967295L)").alias("list"))
    shared = posted.groupBy("list").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    ranked = posted.join(shared, "list").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("length", "list"))).alias("lists"), F.round(F.sum(F.log("length")), 6).alias("central")
    )
    # A document's lists of one are its rarest, so they use up the prefix first.
    prefix = COORDINATES - matches + 1
    rarest = F.slice("lists", 1, F.greatest(F.lit(0), F.size("lists") - (COORDINATES - prefix)))
    merged = saved(
        ranked.select("doc_id", "central", F.explode(rarest).alias("l"))
        .join(firsts.select("doc_id", *lanes), "doc_id")
        .select("doc_id", "central", F.col("l.list").alias("list"), *lanes),
        "near_duplicates",
    )

    # The most central document of each list, against the list's other documents.
    # Of equally central ones it is the first: an original mostly precedes its copies.
    centre = merged.groupBy("list").agg(F.max(F.struct("central", (-F.col("doc_id")).alias("first"))).alias("c")).select(
        "list", "c.central", (-F.col("c.first")).alias("doc_id")
    )
    met = (
        merged.alias("m").join(centre.alias("c"), "list")
        .where(F.col("m.doc_id") != F.col("c.doc_id"))
        .groupBy(F.col("m.doc_id").alias("a"))
        .agg(F.max(F.struct(F.col("c.central"), (-F.col("c.doc_id")).alias("first"))).alias("best"))
        .select("a", (-F.col("best.first")).alias("b"))
    )
    wanted = broadcast_ids(merged.select("doc_id").distinct())
    sets = saved(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(wanted, "doc_id")
        .mapInArrow(_sets(length), "doc_id bigint, shingles array<bigint>").dropDuplicates(["doc_id"]),
        "near_duplicates",
    )
    bitmap = [f"new{i}" for i in range(_BITS // 64)]
    met = saved(
        _with_sets(met, sets).select("a", "b", "x", "y")
        .mapInArrow(_compare, "a bigint, b bigint, common bigint, own bigint, other bigint, " + ", ".join(f"{b} bigint" for b in bitmap)),
        "near_duplicates",
    )
    links = met.where(100 * F.col("common") >= percent * (F.col("own") + F.col("other") - F.col("common"))).select("a", "b")
    groups = connected_components(links, "a", "b")

    # What is left: documents that meet in a list but are in different groups so far.
    grouped = merged.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    open_lists = grouped.groupBy("list").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("length")
    ).where("lo < hi")
    # A central document itself shares everything with itself and has nothing that it lacks.
    centres = met.groupBy(F.col("b").alias("doc_id")).agg(F.max("other").alias("own")).select(
        "doc_id", F.col("doc_id").alias("centre"), F.col("own").alias("common"), "own", *(F.lit(0).cast("bigint").alias(b) for b in bitmap)
    )
    compared = met.select(F.col("a").alias("doc_id"), F.col("b").alias("centre"), "common", "own", *bitmap)
    compared = compared.union(centres.join(compared, "doc_id", "left_anti"))
    grouped = saved(grouped.join(open_lists.select("list", "length"), "list").join(compared, "doc_id", "left"), "near_duplicates")
    short = grouped.where(F.col("length") <= LONG_LIST)
    crowded = grouped.where(F.col("length") > LONG_LIST).select("doc_id", "component", *lanes).dropDuplicates(["doc_id"])
    met_again = short.alias("p").join(
        short.alias("q"),
        (F.col("p.list") == F.col("q.list")) & (F.col("p.component") < F.col("q.component")) & _may_link("p", "q", percent),
    )
    rest = reduce(DataFrame.union, (
        pairs.where(_matches("p", "q") >= matches).select(
            F.least("p.doc_id", "q.doc_id").alias("a"), F.greatest("p.doc_id", "q.doc_id").alias("b")
        )
        for pairs in (met_again, *_pairs_by_rare_shingles(crowded, sets, percent))
    )).distinct()
    common = F.size(F.array_intersect("x", "y"))
    confirmed = _with_sets(rest, sets).where(100 * common >= percent * (F.size("x") + F.size("y") - common))
    links = links.union(confirmed.select("a", "b"))
    groups = connected_components(links, "a", "b")

    named = (
        members.join(groups, F.col("class_id") == F.col("id"), "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "class_id")).alias("component_id"))
    )
    return signed.select("doc_id", "n_shingles").join(named, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read(spark, root, "documents"))
