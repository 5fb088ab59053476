"""Text quality from a sparse set of rules.

Every text is reduced to a dozen statistics. A forest of shallow trees, grown on
labelled documents, proposes conditions on them: each path from a root is a
rule such as "signs > 0.1 and words > 20". A logistic regression with lasso
penalty then weighs the rules and drops most. What is left compiles to one
Spark column, so scoring needs nothing but the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stockroom.llm.tables import read
from stockroom.llm.words import SPACED, byte_class, find_words, slices, text_bytes
from stockroom.session import saved

STATISTICS = (
    "bytes", "words", "word_bytes", "line_words", "upper", "digits", "signs", "beyond_ascii", "distinct_words", "distinct_lines",
)
TRAINING_ROWS = 20_000  # labelled documents learned from, about
TREES = 20
DEPTH = 3
LASSO = 0.002
GOOD = 0.7

_LINES = ~byte_class("\n\r")
_KINDS = np.zeros((256, 4))
_KINDS[65:91, 0] = _KINDS[48:58, 1] = _KINDS[128:, 3] = 1
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum()], 2] = 1


def _distinct(owner: np.ndarray, number: np.ndarray, texts: int) -> np.ndarray:
    keyed = np.unique(owner.astype(np.uint64) << np.uint64(44) | number >> np.uint64(20))
    return np.bincount((keyed >> np.uint64(44)).astype(np.int64), minlength=texts)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text (at most a million texts). Shares are of bytes, words or lines."""
    raw, at = text_bytes(texts)
    size = np.diff(at)
    kinds = []
    for kind in _KINDS.T:
        total = np.append(0, np.cumsum(kind[raw]))
        kinds.append((total[at[1:]] - total[at[:-1]]) / np.maximum(1, size))
    words, lines = find_words(texts, SPACED), find_words(texts, _LINES)
    n, m = np.diff(words.bounds), np.diff(lines.bounds)
    letters = np.bincount(words.text, words.end - words.start, len(texts))
    return np.column_stack([
        size, n, letters / np.maximum(1, n), n / np.maximum(1, m), *kinds,
        _distinct(words.text, words.number, len(texts)) / np.maximum(1, n),
        _distinct(lines.text, lines.number, len(texts)) / np.maximum(1, m),
    ])


def with_statistics(docs: DataFrame, column: str = "statistics", keep_text: bool = True) -> DataFrame:
    """``docs`` plus a struct of ``STATISTICS`` of the whole text (replacing a
    column of that name). A NULL text counts as empty: all its statistics are 0."""
    docs = docs.drop(column)
    kept = [f for f in docs.schema if keep_text or f.name != "text"]
    struct = StructType([StructField(name, DoubleType()) for name in STATISTICS])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            rows = statistics(piece.column("text"))
            own = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c, dtype=float)) for c in rows.T], list(STATISTICS))
            yield pa.RecordBatch.from_arrays([*(piece.column(f.name) for f in kept), own], [*(f.name for f in kept), column])

    return docs.mapInArrow(measure, StructType([*kept, StructField(column, struct)]))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a set of (statistic, above, limit) conditions that must all hold."""

    rules: tuple[tuple[frozenset, float], ...]
    base: float

    def score(self, column: str = "statistics") -> Column:
        """Chance, 0 to 1, that a text with these statistics is good."""
        total = F.lit(self.base)
        for rule, weight in self.rules:
            total += F.when(holds(rule, column), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: frozenset, column: str) -> Column:
    condition = F.lit(True)
    for name, above, limit in sorted(rule):
        value = F.col(column)[name]
        condition &= value > limit if above else value <= limit
    return condition


def _paths(node, conditions: frozenset = frozenset()) -> Iterator[frozenset]:
    """Conditions on the way to every node of a tree below its root."""
    if conditions:
        yield conditions
    if node.getClass().getSimpleName() == "InternalNode":
        name, limit = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), conditions | {(name, False, limit)})
        yield from _paths(node.rightChild(), conditions | {(name, True, limit)})


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, text, quality) of about ``rows`` labelled documents, picked by a hash of doc_id."""
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    n = docs.select("doc_id").join(labels, "doc_id").count()
    return docs.where(_drawn(n, rows)).select("doc_id", "text").join(labels, "doc_id")


def _drawn(n: int, rows: int) -> Column:
    """True for about ``rows`` of ``n`` documents."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(min(1.0, rows / max(1, n)) * (1 << 20))


def learn_rules(labelled: DataFrame, column: str = "statistics", rows: int = TRAINING_ROWS, seed: int = 3) -> RuleModel:
    """Fit rules to rows with a ``quality`` of 0 or 1, on about ``rows`` of
    them picked by a hash of doc_id. With one class only, or no rows at all, the
    score is the share of good rows (0.5 without rows)."""
    labelled = labelled.where("quality in (0, 1)")
    n, good = labelled.agg(F.count(F.lit(1)), F.sum("quality")).first()
    if not n or good in (0, n):
        return RuleModel((), 0.0 if not n else 10.0 if good else -10.0)
    # Python workers import this module too; they need not load Spark ML.
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    drawn = labelled.where(_drawn(n, rows))
    values = F.array(*(F.col(column)[name] for name in STATISTICS))
    drawn = saved(
        drawn.select(F.col("quality").cast("double").alias("label"), column, array_to_vector(values).alias("features")).coalesce(4), "quality"
    )
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=seed).fit(drawn)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode())}, key=sorted)
    if not rules:
        return RuleModel((), float(np.log(good / (n - good))))
    marks = F.array(*(holds(rule, column).cast("double") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60)
    fitted = lasso.fit(drawn.select("label", array_to_vector(marks).alias("features")))
    weights = fitted.coefficients.toArray().tolist()
    return RuleModel(tuple((r, w) for r, w in zip(rules, weights) if w), float(fitted.intercept))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of doc_id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    docs = read(spark, root, "documents").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    measured = saved(with_statistics(docs, keep_text=False), "quality")
    labels = read(spark, root, "labels").select("doc_id", "quality")
    model = learn_rules(measured.where(~held_out()).join(labels, "doc_id"))
    return measured.select("doc_id", held_out().alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )
