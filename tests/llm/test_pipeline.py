"""The pipeline's stages on a small extract and on odd documents."""

import corpus_pipeline
from stockroom.llm.minhash import near_duplicates


def test_stages_on_extract(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.4 * counts[0]
    assert near_duplicates(docs).where("not kept").count() <= 3
    tokens = corpus_pipeline.to_tokens(spark, docs, root)
    assert tokens.count() == counts[-1] and tokens.where("not exact").count() == 0


def test_near_duplicates_from_four_fifths(spark):
    words = [f"w{i}" for i in range(304)]
    changed = [*words[:272], *(f"x{i}" for i in range(32))]  # 268 of 332 shingles are common
    rows = [(1, " ".join(words)), (2, " ".join(changed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()] == [1]


def test_odd_documents(spark, data_dir):
    rows = [(1, None, None, None, None), (2, "", "en", "x", 0), (3, "a b", "en", "x", 3), (4, "A b", "en", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        if name != "quality":
            assert stage(spark, docs, f"{data_dir}/sf0.01").count() == (3 if name == "near_duplicates" else 4), name
            assert stage(spark, docs.limit(0), f"{data_dir}/sf0.01").count() == 0
