"""License notices: base phrases against a plain search, and overlapping rules."""

import re

import pytest

from stockroom.llm.licenses import NAMES, WORDINGS, license_notices, license_notices_job, signatures

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def base(text):
    low = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(own)] == own]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def check(docs, rows):
    texts = dict(docs)
    assert len(rows) == len(docs)
    for r in rows:
        assert tuple(r)[1:6] == base(texts[r.doc_id]), texts[r.doc_id]
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


TEXTS = {
    None: "", "": "", "plain text": "",
    "Licensed under the Apache License, Version 2.0. Apache License": "apache,apache-2.0",
    "GNU General Public License, version 3": "gpl,gpl-3.0",
    "SPDX-License-Identifier: MIT": "mit",
    "cc by CC-BY cc\nby": "cc-by",
    "Creative  Commons\tAttribution-NonCommercial 4.0 International": "cc-by-nc",
    "under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa-4.0",
    "émit license mit licenses": "",
    "MIT LICENSE " * 3 + "word " * 40_000 + "mit/license": "mit",
    "in the public-domain": "public-domain",
}


def test_made_up_notices(spark):
    docs = list(enumerate(TEXTS))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, label string, row_id int")
    rows = license_notices(df.repartition(3)).collect()
    check(docs, rows)
    for r in rows:
        assert r.labels == list(TEXTS.values())[r.doc_id], docs[r.doc_id]
    assert license_notices(df.limit(0)).count() == 0


def spelled_out(pattern):
    """Every text that a pattern of groups, choices and optional parts matches."""
    def choices(at):
        out, now = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                out, now, at = out + now, [""], at + 1
                continue
            if pattern[at] == "(":
                part, at = choices(at + 1)
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = [pattern[at + 1], pattern[end - 1]], end
            else:
                part = [pattern[at]]
            at += 1
            if pattern[at:at + 1] == "?":
                part, at = ["", *part], at + 1
            now = [a + b for a in now for b in part]
        return out + now, at

    return choices(0)[0]


def test_every_alternative_alone(spark):
    cases = [(text, label) for label, _, pattern in (*NAMES, *WORDINGS) for text in spelled_out(pattern)]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    rows = license_notices(df.repartition(8)).collect()
    assert not [(cases[r.doc_id], r.labels) for r in rows if cases[r.doc_id][1] not in r.labels.split(",")]


def test_wording_without_title(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files": "mit",
        "You can redistribute it and/or modify it under the same terms as Perl itself.": "perl",
        "The Software shall be used for Good, not Evil.": "json",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that": "bsd",
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_notices(df).collect()} == dict(enumerate(texts.values()))


def test_every_rule_has_its_keyword():
    rules = signatures()
    assert len({*NAMES, *WORDINGS}) > 200
    assert all(re.compile(r.pattern) and r.keyword for r in rules)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_on_extracts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    if len(dict(docs)) == len(docs):
        check(docs, license_notices_job(spark, root).collect())
