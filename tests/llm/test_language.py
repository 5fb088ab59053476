"""Language predictions: held-out accuracy and odd texts."""

import zlib

import pyarrow as pa

from stockroom.llm.language import fit, language_job, learn_language, predict_language, presence


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    rows = language_job(spark, root).collect()
    assert len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    judged = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out and truth[r.doc_id]]
    print('accuracy', sum(judged) / len(judged))
    assert sum(judged) > 0.98 * len(judged)


def test_odd_texts(spark):
    model = fit(presence(pa.array(["the cat and the dog", "le chat et le chien"])), ["en", "fr"])
    texts = [None, "", " 12 !?", "the dog", "LE CHAT", "the dog " * 50_000, "é", "€ – “”"]
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(df, model).collect()}
    assert got[0] == got[1] == got[2] == got[7] == ("und", 0.0)
    assert [got[i][0] for i in (3, 4, 5)] == ["en", "fr", "en"]
    assert predict_language(df.limit(0), model).count() == 0


def test_no_labels(spark):
    df = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in predict_language(df, learn_language(df)).collect()] == ["und"]
