"""Language of whole texts with a string kernel.

Two texts are alike by the character sequences of one to three bytes that occur
in both, however often: k(x, y) = |X ∩ Y| / sqrt(|X| |Y|) over hashed sequences.
A bounded sample of labelled texts gives landmarks, whose kernel values place
any text in a small vector space (Nyström). Ridge regression learns one score
per language there. As the kernel is a dot product, landmarks and weights fold
into one matrix, so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read
from stockroom.llm.words import slices, text_bytes

SLOTS = 1 << 14  # hashed sequences
LANDMARKS = 300
SAMPLE_PER_LANGUAGE = 500  # labelled texts learned from, about
RIDGE = 1e-3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER[~_LETTER] = 32  # digits, signs and white space only part words


def presence(texts: pa.Array) -> np.ndarray:
    """Which hashed sequences of one to three bytes occur in each text (0 or 1)."""
    raw, at = text_bytes(texts)
    data = _LOWER[raw].astype(np.uint32)
    seen = np.zeros((len(texts), SLOTS), np.float32)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    key = np.zeros(len(data), np.uint32)
    for length in range(1, 4):
        n = len(data) - length + 1
        if n <= 0:
            break
        key = key[:n] * np.uint32(257) + data[length - 1 :] + np.uint32(1)
        slot = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
        inside = owner[:n] == owner[length - 1 :]
        seen[owner[:n][inside], slot[inside]] = 1
    return seen


def _unit(seen: np.ndarray) -> np.ndarray:
    return seen / np.sqrt(np.maximum(1, seen.sum(axis=1, keepdims=True)))


def has_letter(texts: pa.Array) -> np.ndarray:
    """Which texts have a letter of any script."""
    found = pc.match_substring_regex(texts.fill_null(""), r"\pL")
    return found.to_numpy(zero_copy_only=False)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # sequences by languages


def fit(seen: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE, seed: int = 1) -> LanguageModel:
    """Learn one-versus-rest scores from the sequences seen in labelled texts."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel(["und"], np.zeros((SLOTS, 1), np.float32))
    x = _unit(seen)
    chosen = x[np.random.default_rng(seed).permutation(len(x))[:landmarks]]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    good = values > 1e-6 * values.max(initial=1e-12)
    place = chosen.T @ (vectors[:, good] / np.sqrt(values[good]))  # from sequences to the landmarks' space
    z = x @ place
    targets = np.array([[1.0 if own == name else 0.0 for name in names] for own in languages])
    shares = targets.sum(axis=0)
    weight = 1 / (targets @ shares)[:, None]  # each language counts the same
    alpha = np.linalg.solve(z.T @ (z * weight) + ridge * np.eye(z.shape[1]), z.T @ (targets * weight))
    return LanguageModel(names, (place @ alpha).astype(np.float32))


def _predict(shared):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for piece in slices(batches, "text", 1 << 19):
            for row in range(0, piece.num_rows, 256):
                part = piece.slice(row, 256)
                scores = _unit(presence(part.column("text"))) @ model.weights
                best = scores.argmax(axis=1)
                known = has_letter(part.column("text"))
                odds = np.exp(8 * (scores - scores.max(axis=1, keepdims=True)))
                sure = np.where(known, 1 / odds.sum(axis=1), 0.0)
                names = [model.languages[b] if k else "und" for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names), pa.array(sure.astype(float))], ["doc_id", "lang_pred", "score"]
                )

    return predict


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, "text", 1 << 19):
        for row in range(0, piece.num_rows, 256):
            part = piece.slice(row, 256)
            bits = np.packbits(presence(part.column("text")).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), part.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())], ["doc_id", "lang", "seen"]
            )


def learn_language(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to about ``per_language`` texts of each value of ``lang``,
    picked by a hash of doc_id. Rows without lang or text are left out. Only
    which sequences occur in each text (2 KB) comes back from the workers."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    rows = (
        labelled.join(F.broadcast(share), "lang").where(drawn).select("doc_id", "lang", "text")
        .mapInArrow(_seen, "doc_id bigint, lang string, seen binary").orderBy("doc_id", "lang", "seen").collect()
    )
    seen = np.unpackbits(np.frombuffer(b"".join(r.seen for r in rows), np.uint8)).reshape(len(rows), SLOTS)
    return fit(seen.astype(np.float32), [r.lang for r in rows])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    Whole texts are read. A NULL text or one without letters is ``und`` with
    score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _predict(shared), "doc_id bigint, lang_pred string, score double"
    )


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document. A third of the documents, by a
    checksum of doc_id, is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = predict_language(docs, learn_language(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
