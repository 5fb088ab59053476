"""SentencePiece token ids for texts of any length, and texts from ids.

The ids are those that the sentencepiece library gives for the whole text. A
text up to a chunk long is encoded in one go. Encoding a longer one is a search
for the best path through its pieces, which max-plus algebra lets us run on all
chunks at once:

* The state at a cut is the piece that reaches or crosses it.
* A chunk's transfer matrix scores every pair of states at its two cuts: 0 if
  the piece model, given the text between them, starts with the one piece and
  ends with the other, else minus infinity. A byte-pair encoding is the only
  path whose neighbouring pieces all stay as they are when encoded together, so
  a path is right exactly if it is so within each chunk.
* Max-plus products of the matrices give the states that can be reached, and
  going back from the text's end picks one state at every cut.
* Each chunk is then encoded between its own two states.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from stockroom.llm.tables import read
from stockroom.llm.words import slices
from stockroom.session import saved

CHUNK_CHARS = 16_384
MODEL_FILE = "piece_bpe_32k.model"
_TOKENS = pa.list_(pa.int32())
_STATES = pa.list_(pa.list_(pa.int32()))


class Pieces:
    """A piece model for parts of normalised text, beside the plain one."""

    def __init__(self, model: bytes):
        self.whole = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        self.part = SentencePieceProcessor(model_proto=proto.SerializeToString())
        names = [p.piece for p in proto.pieces if p.type == p.NORMAL or p.type == p.USER_DEFINED]
        self.longest = max(map(len, names))
        self.word_start = None if any(re.search("[^▁]▁", n) for n in names) else re.compile("(?<=[^▁])▁")

    def states(self, text: str, cut: int) -> list[list[int]]:
        """Start and end, from the cut, of each possible piece that reaches or crosses ``cut``."""
        found = []
        for start in range(max(0, cut - self.longest), cut):
            for end in range(cut, min(len(text), start + self.longest) + 1):
                own = text[start:end]
                if len(own) == 1 or len(own) > 1 and len(self.part.encode(own)) == 1:
                    found.append([start - cut, end - cut])
        return found

    def transfer(self, text: str, left: list, right: list) -> np.ndarray:
        """Scores of going from each left piece (start, end) to each right one."""
        # Many states share a start or an end: each stretch is encoded once.
        encode = cache(lambda start, end: self.part.encode(text[start:end]))
        starts = lambda s, e, to: (ids := encode(s, to))[: len(own := encode(s, e))] == own and len(ids) >= len(own)
        ends = lambda s, e, at: (ids := encode(at, e))[len(ids) - len(own := encode(s, e)) :] == own
        low, high = max(e for _, e in left), min(s for s, _ in right)
        # No piece crosses the start of a word: between two of them, either side is free of the other.
        words = [w.start() for w in self.word_start.finditer(text, low, high)] if self.word_start else []
        if words:
            open_pairs = np.logical_and.outer([starts(s, e, words[0]) for s, e in left], [ends(s, e, words[-1]) for s, e in right])
        else:
            open_pairs = np.array([[starts(*i, j[1]) and ends(*j, i[0]) and i[1] <= j[0] for j in right] for i in left])
        return np.where(open_pairs, 0.0, -np.inf)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best score of each way through two matrices."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def _encode_whole(model):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=model.value)
        for piece in slices(batches, "text"):
            ids = pieces.encode(piece.column("text").fill_null("").to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(ids, _TOKENS)], [*piece.schema.names, "tokens"])

    return encode


def _cut(model, chunk: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        reach = pieces.longest
        for piece in slices(batches, "text"):
            for key, text in zip(piece.column("text_key").to_pylist(), piece.column("text").to_pylist()):
                text = pieces.whole.normalize(text)
                cuts = [*range(0, max(1, len(text) - chunk // 2), chunk), len(text)]
                for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    before = min(start, reach)
                    yield pa.RecordBatch.from_pydict({
                        "text_key": [key], "chunk": [i], "start": [before], "end": [before + end - start],
                        "last": [end == len(text)], "part": [text[start - before : end + reach]],
                    })

    return cut


def _transfer(model):
    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for row in (r for batch in batches for r in batch.to_pylist()):
            text, start, end = row["part"], row["start"], row["end"]
            left = pieces.states(text, start) if row["chunk"] else [[0, 0]]
            right = [[0, 0]] if row["last"] else pieces.states(text, end)
            scores = pieces.transfer(text, [(s + start, e + start) for s, e in left], [(s + end, e + end) for s, e in right])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["text_key"]]), pa.array([row["chunk"]], pa.int32()), pa.array([left], _STATES), pa.array([right], _STATES), pa.array([scores.tolist()])],
                ["text_key", "chunk", "left", "right", "scores"],
            )

    return transfer


def _choose(chunks: pa.Table) -> pa.Table:
    """One state at every cut of a text: the best way through all its matrices."""
    rows = chunks.sort_by("chunk").to_pylist()
    scores = [np.array(r["scores"]) for r in rows]
    reached = list(accumulate(scores, max_plus))
    at, chosen = 0, []
    if not np.isfinite(reached[-1][0, at]):
        raise ValueError("no way through the pieces of a text")
    for i in range(len(rows) - 1, -1, -1):
        before = int(np.argmax(reached[i - 1][0] + scores[i][:, at])) if i else 0
        chosen.append((rows[i]["left"][before], rows[i]["right"][at]))
        at = before
    return pa.table({
        "text_key": chunks["text_key"], "chunk": pa.array([r["chunk"] for r in rows], pa.int32()),
        "entry": pa.array([a for a, _ in reversed(chosen)], _TOKENS), "exit": pa.array([b for _, b in reversed(chosen)], _TOKENS),
    })


def _encode_parts(model):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = Pieces(model.value).part
        for row in (r for batch in batches for r in batch.to_pylist()):
            start, stop = row["start"] + row["entry"][0], row["end"] + row["exit"][1]
            known = part.encode(row["part"][start : row["start"] + row["entry"][1]])  # the chunk before has it
            ids = part.encode(row["part"][start:stop])[len(known) :]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["text_key"]]), pa.array([row["chunk"]], pa.int32()), pa.array([ids], _TOKENS)], ["text_key", "chunk", "tokens"]
            )

    return encode


def model_bytes(path: str | None = None) -> bytes:
    """The piece model at ``path``, by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: str | None = None, chunk: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` plus ``tokens``, the ids of the whole ``text`` (replacing a
    column of that name). NULL and empty texts have no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(model_bytes(model))
    docs = docs.drop("tokens").withColumn("text", F.col("text").cast("string"))
    columns = [f.name for f in docs.schema]
    with_tokens = StructType([*docs.schema, StructField("tokens", ArrayType(IntegerType()))])
    plain = docs.where(f"text is null or length(text) <= {chunk}").mapInArrow(_encode_whole(shared), with_tokens)
    long = saved(docs.where(f"length(text) > {chunk}").withColumn("text_key", F.monotonically_increasing_id()), "pieces")
    # Chunks of one text go to many tasks.
    parts = saved(
        long.select("text_key", "text")
        .mapInArrow(_cut(shared, chunk), "text_key bigint, chunk bigint, start bigint, end bigint, last boolean, part string")
        .withColumn("chunk", F.col("chunk").cast("int")).repartition("text_key", "chunk"),
        "pieces",
    )
    states = "array<array<int>>"
    chosen = parts.mapInArrow(
        _transfer(shared), f"text_key bigint, chunk int, left {states}, right {states}, scores array<array<double>>"
    ).groupBy("text_key").applyInArrow(_choose, "text_key bigint, chunk int, entry array<int>, exit array<int>")
    joined = (
        parts.join(chosen, ["text_key", "chunk"])
        .mapInArrow(_encode_parts(shared), "text_key bigint, chunk int, tokens array<int>")
        .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("chunk", "tokens"))).alias("parts"))
        .select("text_key", F.flatten("parts.tokens").alias("tokens"))
    )
    return plain.union(long.join(joined, "text_key").select(*columns, "tokens"))


def decode(encoded: DataFrame, column: str, model: str | None = None) -> DataFrame:
    """``encoded`` plus ``column``, the text that its ``tokens`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(model_bytes(model))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                lists = part.column("tokens")
                ids = lists.flatten().to_numpy()
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
                texts = [pieces.decode(own.tolist()) for own in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, column])

    return encoded.drop(column).mapInArrow(restore, StructType([*encoded.drop(column).schema, StructField(column, StringType())]))


def pieces_job(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they give back its text exactly."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return round_trip(docs, model)


def round_trip(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``tokens`` and ``exact``, whether they give
    back the text (by its SHA-1 digest), in place of ``text``."""
    digest = lambda column: F.sha1(F.coalesce(F.col(column), F.lit("")))
    encoded = encode(docs.withColumn("_digest", digest("text")), model).drop("text")
    return decode(encoded, "_decoded", model).select(
        *(c for c in docs.columns if c != "text"), F.size("tokens").cast("bigint").alias("n_tokens"), "tokens",
        (F.col("_digest") == digest("_decoded")).alias("exact"),
    )
