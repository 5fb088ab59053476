"""Quality rules: held-out accuracy, statistics of odd texts, rules as columns."""

import zlib

import pyarrow as pa

from stockroom.llm.quality import STATISTICS, learn_rules, quality_job, statistics, with_statistics


def test_statistics():
    texts = [None, "", "Ab 1!\nAb 1!\n\nc é", " \n "]
    rows = [dict(zip(STATISTICS, map(float, r))) for r in statistics(pa.array(texts))]
    assert set(rows[0].values()) == set(rows[1].values()) == {0.0}
    r = rows[2]
    assert (r["words"], r["line_words"], r["distinct_words"]) == (6, 2, 4 / 6)
    assert (r["distinct_lines"], r["upper"], r["digits"], r["signs"], r["beyond_ascii"]) == (2 / 3, 2 / 17, 2 / 17, 2 / 17, 2 / 17)


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = quality_job(spark, root).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    judged = [(r.score, r.predicted, truth[r.doc_id]) for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    good, bad = [s for s, _, t in judged if t == 1], [s for s, _, t in judged if t == 0]
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    right = sum(p == t for _, p, t in judged) / len(judged)
    print("area under the curve", above, "accuracy", right, "good kept", sum(p for _, p, t in judged if t == 1) / len(good), "bad kept", sum(p for _, p, t in judged if t == 0) / len(bad))
    assert above > 0.9 and right > 0.9


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a b", "x")], "doc_id long, text string, statistics string")
    measured = with_statistics(docs)
    for quality, score in (("null", 0.5), ("1", 1.0), ("0", 0.0)):
        model = learn_rules(measured.selectExpr("*", f"cast({quality} as int) as quality"))
        assert all(abs(r.s - score) < 0.01 for r in measured.select(model.score().alias("s")).collect())
    assert with_statistics(docs.limit(0)).count() == 0
