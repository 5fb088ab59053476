"""Repeated passages: every repeated run of 50 words is found, clean texts are not."""

import random
from difflib import SequenceMatcher

import numpy as np
import pytest

from stockroom.llm.passages import align, exact_copies, matching_blocks, repeated_passages, repeated_passages_job, stretches, without_repeats


def words(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def repeated_runs(docs, n=50):
    """(doc_id, position) of each run of ``n`` words that an earlier document has."""
    first, out = {}, []
    for doc, text in sorted(docs):
        own = [w for w in words(text) if w]
        for i in range(len(own) - n + 1):
            key = hash(tuple(own[i:i + n]))
            if first.setdefault(key, doc) != doc:
                out.append((doc, i))
    return out


def covered(rows):
    out = {}
    for r in rows:
        out.setdefault(r.doc_id, set()).update(range(r.start, r.stop))
    return out


def made_up_documents():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    text = lambda n: [word() for _ in range(n)]
    passage, long = text(60), text(400)
    docs = [text(rng.randrange(0, 300)) for _ in range(40)]
    exact, fuzzy, clean = [], [], list(range(40))
    for _ in range(30):
        exact.append(len(docs))
        docs.append(text(rng.randrange(80)) + passage + text(rng.randrange(80)))
    for _ in range(10):
        copy = list(long)
        for at in sorted(rng.sample(range(20, 380), 10), reverse=True):
            copy[at:at + 1] = rng.choice(([], [word()], [copy[at], word()]))
        fuzzy.append(len(docs))
        docs.append(copy)
    docs.append(text(40_000) + passage)
    return [(i, " ".join(d)) for i, d in enumerate(docs)], exact, fuzzy, clean


def test_exact_and_fuzzy_passages(spark):
    docs, exact, fuzzy, clean = made_up_documents()
    odd = [(None, docs[50][1]), (10_001, None), (10_002, ""), (10_003, "a " * 500), (10_004, "b\n" * 30), (10_005, "a " * 80)]
    df = spark.createDataFrame([(i, t, "x", 5) for i, t in docs + odd], "doc_id long, text string, seed string, n_chars long")
    rows = repeated_passages(df.repartition(4)).collect()
    found = covered(rows)
    assert all(set(range(i, i + 50)) <= found[doc] for doc, i in repeated_runs(docs) if doc not in fuzzy)
    assert not set(found) & set(clean) and len(found[10_005]) == 80
    assert all(len(found[doc]) >= 55 for doc in exact[1:])
    assert all(len(found[doc]) >= 0.9 * len(docs[doc][1].split()) for doc in fuzzy[1:])
    assert repeated_passages(df.limit(0)).count() == 0

    left = {r.doc_id: r for r in without_repeats(df.where("doc_id is not null"), repeated_passages(df)).collect()}
    assert left.keys() >= {*clean, exact[0], fuzzy[0], 10_001, 10_002, 10_003, 10_004}
    for doc, text in docs:
        own = text.split()
        assert doc not in left or left[doc].text.split() == [w for i, w in enumerate(own) if i not in found.get(doc, ())]
        assert doc not in left or left[doc].n_chars == len(left[doc].text)


def random_words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def found_in(spark, docs):
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    return covered(repeated_passages(df).collect())


def test_passages_made_of_known_parts(spark):
    rng = random.Random(3)
    text = lambda n: random_words(rng, n)
    docs, copies = [], {}
    for size in range(25, 49):
        one, two = text(size), text(size)
        docs += [text(30) + one + text(30), text(30) + two + text(30), text(20) + one + two + text(20), text(10) + one + two]
        copies[len(docs) - 1] = set(range(10, 10 + 2 * size))
    found = found_in(spark, docs)
    assert all(places <= found.get(doc, set()) for doc, places in copies.items())


def test_every_copy_within_a_document(spark):
    rng = random.Random(4)
    text = lambda n: random_words(rng, n)
    passage, line = text(60), text(12)
    docs = [text(20) + passage + text(20), passage + text(100) + passage + text(100) + passage]
    docs += [line + text(70) + line + passage[:30] + line + passage[30:], passage[:30] + line + passage[30:]]
    found = found_in(spark, docs)
    assert {*range(60), *range(160, 220), *range(320, 380)} <= found[1]
    assert set(range(72)) <= found[3]


def test_passages_with_every_tenth_word_changed(spark):
    rng = random.Random(5)
    text = lambda n: random_words(rng, n)
    docs = []
    for _ in range(200):
        passage = text(60)
        docs += [text(70) + passage + text(70), text(70) + [text(1)[0] if i % 10 == 5 else w for i, w in enumerate(passage)] + text(70)]
    found = found_in(spark, docs)
    assert sum(len(found.get(i, ())) >= 50 for i in range(1, 400, 2)) >= 194


def test_alignment_bridges_changed_words():
    own = np.arange(200, dtype=np.uint16)
    other = np.concatenate([own[:80], own[85:120], [7, 7, 7], own[120:]]).astype(np.uint16)
    left, right, equal = align(own, other, [(10, 10, 30), (90, 85, 20), (150, 148, 20)])
    assert equal.sum() == 195
    assert list(stretches(equal)) == [(0, len(equal))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_on_extracts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    found = covered(repeated_passages_job(spark, root).collect())
    expected = repeated_runs(docs)
    assert not [(doc, i) for doc, i in expected if not set(range(i, i + 50)) <= found.get(doc, set())]


def test_copies_made_of_touching_matches():
    group = np.array([0, 0, 0, 0, 1, 1, 1])
    at = np.array([0, 40, 3, 99, 10, 60, 111])
    other = np.array([5, 45, 80, 104, 0, 50, 101])
    words = np.array([50, 50, 50, 6, 50, 50, 6])
    # The match at 99 begins after word 89, the last one that those before it reach, and is too short alone.
    assert list(zip(*(c.tolist() for c in exact_copies(group, at, other, words)))) == [(0, 3, 80, 50), (0, 0, 5, 90), (1, 10, 0, 100)]


def test_copies_beside_several_places_of_the_same_words(spark):
    """Overlapping passages of texts that say the same lines again and again."""
    rng = random.Random(6)
    lines = [random_words(rng, n) for n in (7, 19, 31)]
    docs = [sum((rng.choice(lines) for _ in range(30)), random_words(rng, 20)) for _ in range(40)]
    rows = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    spans = {}
    for r in repeated_passages(rows).collect():
        spans.setdefault(r.doc_id, []).append((r.start, r.stop))
    expected = repeated_runs([(i, " ".join(d)) for i, d in enumerate(docs)])
    assert expected and all(any(a <= i and i + 50 <= b for a, b in spans.get(doc, [])) for doc, i in expected)


def test_matching_blocks_of_whole_lists():
    """Leaving out words that only one list has changes nothing."""
    rng = random.Random(4)
    for _ in range(3000):
        a, b = ([rng.randrange(low, low + rng.choice((3, 8, 40))) for _ in range(rng.randrange(40))] for low in (0, rng.randrange(6)))
        whole = SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()[:-1]
        assert list(matching_blocks(a, b)) == [tuple(block) for block in whole]
