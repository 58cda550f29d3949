import math
import re

import pytest

from strata.llm.jobs import license_notices
from strata.llm.licenses import NOTICES, NOT_WORD, PHRASES, find_notices, find_phrases, find_wrapped_notices

TEXTS = [
    None,
    "",
    "...",
    "MIT License",
    "the MIT-license, mit license and CC BY by cc/by",
    "GNU General\nPublic License v3; gnu general public licenses",
    "Straße mit license\u00e9 mit license",
    "intro\nReleased under MIT license.\nLicensed under the Apache License, Version 2.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of software",
    "This program is free software: you can redistribute it and modify it under the GNU General Public License",
    "word " * 30_000 + "apache license",
    "released the",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)) + [(3, TEXTS[3])], "doc_id long, text string")


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(NOT_WORD, lowered) if w]


def test_phrases_match_word_by_word_search(docs):
    got = {r[0]: tuple(r)[1:] for r in find_phrases(docs).collect()}
    for i, text in enumerate(TEXTS):
        ws = words(text)
        at = [(k, label) for p, label in PHRASES for k in range(len(ws)) if ws[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in at]
        want = (len(ws), len(at), min(starts, default=None), max(starts, default=None), sorted({x for _, x in at}))
        assert got[i] == want, text


def test_notices_match_comparing_every_line_with_every_notice(docs):
    for threshold in (0.5, 0.8, 1.0):
        want = set()
        for i, text in enumerate(TEXTS):
            for line, block in enumerate((text or "").split("\n")):
                for k, (_, notice, naming) in enumerate(NOTICES):
                    template = set(notice.split())
                    if set(naming.split()) <= set(words(block)) and len(template & set(words(block))) >= threshold * len(template) - 1e-9:
                        want.add((i, line, k))
        got = [(r.doc_id, r.line, r.notice) for r in find_notices(docs.dropDuplicates(), threshold=threshold).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert want


WRAPPED = [
    "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
    " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
    "This Source Code Form\nis subject to\nthe terms of the\nMozilla Public\nLicense, v. 2.0.",
    "released yesterday\n" + "other words under way\n" * 5 + "the license",
    "Released under the Apache License",
    "released under the BSD license",
    "Licensed under the Mozilla Public License, Version 2.0",
    "The figures were released under the new driving license scheme",
]


def test_wrapped_notices_match_comparing_every_run_of_words(spark):
    texts = TEXTS + WRAPPED + ["some words\n" * k + WRAPPED[k % 3] + "\nsome words" * 40 for k in range(0, 60, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for threshold in (0.6, 0.8):
        want = {}
        for i, text in enumerate(texts):
            ws = words(text)
            for k, (_, notice, naming) in enumerate(NOTICES):
                template, span = set(notice.split()), math.ceil(len(notice.split()) / threshold - 1e-9)
                runs = [set(ws[a : a + span]) for a in range(max(1, len(ws) - span + 1))]
                most = max(len(template & run) if set(naming.split()) <= run else 0 for run in runs)
                if most >= threshold * len(template) - 1e-9:
                    want[i, k] = most / len(template)
        got = {}
        for r in find_wrapped_notices(docs, threshold=threshold).collect():
            got[r.doc_id, r.notice] = max(r.containment, got.get((r.doc_id, r.notice), 0))
        assert got == pytest.approx(want)


def test_job_labels_wrapped_headers(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(WRAPPED)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in license_notices(spark, str(tmp_path)).collect()}
    assert [rows[i].labels for i in range(8)] == ["bsd", "mpl", "mpl", "", "apache", "", "", ""]
    assert [rows[i].score for i in range(4)] == [1.0, 1.0, 1.0, 0.0]


def test_empty_table(docs):
    assert find_phrases(docs.limit(0)).count() == find_notices(docs.limit(0)).count() == 0
    assert find_wrapped_notices(docs.limit(0)).count() == 0
