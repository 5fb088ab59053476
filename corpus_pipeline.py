"""From raw documents to token ids, in five stages.

Each stage gets the documents that the one before it kept. Poor texts go first,
then near-duplicates, passages that repeat in other documents, and documents
that hold benchmark text; what is left is turned into token ids. Every stage's
result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import contamination, minhash, passages, pieces, quality
from stockroom.llm.tables import broadcast_ids, read
from stockroom.session import saved

REJECT_BELOW = 0.5  # quality scores; a text more likely poor than good goes


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules, learned from ``labels``, reject.
    A NULL text is judged like an empty one; rows that repeat are judged alike."""
    known = quality.labelled_texts(docs.where(~quality.held_out()), read(spark, sf_dir, "labels"))
    model = quality.learn_rules(saved(quality.with_statistics(known, keep_text=False), "pipeline_quality_labels"))
    measured = quality.with_statistics(docs, "_statistics")
    return measured.where(model.score("_statistics") >= REJECT_BELOW).select(docs.columns)


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row per doc_id, of several the smallest; rows without doc_id all stay.
    Only rows whose doc_id repeats are moved."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    repeated = broadcast_ids(repeated)
    single = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(single.select("row.*"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, texts that share
    four fifths of their shingles or more, and one row of each doc_id. Texts
    without words are not alike, so NULL and empty ones all stay."""
    # At this similarity a pair agrees in 36 coordinates but for about four in a million.
    gone = minhash.near_duplicates(docs, percent=80, matches=36).where(~F.col("kept")).select("doc_id")
    return one_row_each(docs.join(gone, "doc_id", "left_anti").select(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too. NULL and empty texts stay as they are."""
    return passages.without_repeats(docs, passages.repeated_passages(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text; NULL and empty texts have none."""
    found = contamination.benchmark_matches(docs, read(spark, sf_dir, "benchmark"))
    gone = found.where(contamination.is_contaminated()).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, one row per document, and whether they give it back exactly."""
    return pieces.round_trip(docs.select("doc_id", "text", "lang", "source"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("benchmark_text", keep_uncontaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
