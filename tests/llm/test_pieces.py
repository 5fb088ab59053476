"""Token ids against the sentencepiece library on whole texts."""

import random

from sentencepiece import SentencePieceProcessor

from stockroom.llm.pieces import decode, encode, model_bytes, pieces_job


def made_up_texts():
    rng = random.Random(1)
    letters = "abcdeinorst"
    texts = [None, "", " ", "a", "  two  spaces ", "tab\tline\r\n\n", "<0x0A> <s> \x00", "é 漢字 😀"]
    for letters in ("abcdeinorst", "ab", "a", "ing tion the", "é漢😀a ", "  \n.x", "0123456789abcdef"):
        for n in (99, 100, 101, 333, 2000):
            texts.append("".join(rng.choice(letters) for _ in range(n)))
    return texts


def test_ids_are_those_of_the_library(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    library = SentencePieceProcessor(model_proto=model_bytes())
    rows = decode(encode(df.repartition(3), chunk=100), "back").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r.tokens == library.encode(texts[r.doc_id] or ""), texts[r.doc_id]
        assert r.back == (texts[r.doc_id] or "")
    assert encode(df.limit(0)).count() == 0


def test_long_runs_of_one_symbol(spark):
    texts = ["-" * 40_000, "ab" * 20_000]
    library = SentencePieceProcessor(model_proto=model_bytes())
    rows = encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == 2 and all(r.tokens == library.encode(texts[r.doc_id]) for r in rows)


def test_on_extract(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    library = SentencePieceProcessor(model_proto=model_bytes())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = pieces_job(spark, root).collect()
    assert len(rows) == len(texts)
    assert all(r.exact and r.tokens == library.encode(texts[r.doc_id] or "") for r in rows)
