"""Repeating stretches against a search of every start, end and period."""

import random

import pyarrow as pa
import pytest

from stockroom.llm.periods import find_runs, repeating_runs
from stockroom.llm.words import SPACED, find_words


def period(words):
    return next(q for q in range(1, len(words) + 1) if all(a == b for a, b in zip(words, words[q:])))


def plain_runs(words, least=12):
    """Every stretch whose smallest period fits twice and that no neighbour extends."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            if length >= max(least, 2 * q) and period(words[i : i + length]) == q:
                found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed, n):
    """Texts of few different words, some with a stretch repeated on purpose."""
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [draw.choice("aAbcdé"[: draw.randint(1, 6)]) for _ in range(draw.randint(0, 70))]
        if draw.random() < 0.5:
            part = [draw.choice("abcdefgh") for _ in range(draw.randint(1, 12))]
            words += (part * 9)[: draw.randint(0, 60)] + [draw.choice("abc") for _ in range(draw.randint(0, 9))]
        texts.append(draw.choice(["", " ", "\n"]) + draw.choice([" ", "  ", "\t\n"]).join(words) + draw.choice(["", " "]))
    return texts


@pytest.mark.parametrize("least", [12, 2, 5])
def test_same_runs_as_a_full_search(least):
    texts = made_up_texts(least, 1500)
    words = find_words(pa.array(texts), SPACED, fold=False)
    found = {}
    for start, length, q in find_runs(words, least).tolist():
        row = int(words.text[start])
        found.setdefault(row, []).append((start - int(words.bounds[row]), length, q))
    for row, text in enumerate(texts):
        assert found.get(row, []) == plain_runs(text.split(), least), text


def test_long_repeats():
    """A word, two words by turns and a long passage, many times over."""
    passage = [f"w{i}" for i in range(5000)]
    texts = [["x"] * 200_000, ["x", "y"] * 50_000 + ["z"], ["a", *passage * 4, "b"]]
    words = find_words(pa.array([" ".join(t) for t in texts]), SPACED, fold=False)
    assert find_runs(words).tolist() == [[0, 200_000, 1], [200_000, 100_000, 2], [300_002, 20_000, 5000]]


def test_rows_and_odd_texts(spark):
    texts = made_up_texts(1, 40)
    rows = [(i % 30, t, "other", i) for i, t in enumerate([*texts, None, "", " \n ", "x " * 12, "x " * 11, "x " * 12])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n long")
    out = {r.n: r for r in repeating_runs(docs).collect()}
    assert repeating_runs(docs).columns == ["doc_id", "n", "runs", "collapsed"] and len(out) == len(rows)
    for doc_id, text, _, n in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        assert out[n].doc_id == doc_id and [tuple(r) for r in out[n].runs] == runs
        assert out[n].collapsed == plain_collapsed(words, runs)
    assert repeating_runs(docs.limit(0)).count() == 0
