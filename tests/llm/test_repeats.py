"""Runs of repeated words, checked against comparing all words with all periods."""

from __future__ import annotations

import random

import pytest

from gradewise.llm.repeats import collapse_runs, describe_runs

SCHEMA = "doc_id bigint, text string, runs string, row string"


def _runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period) and not any(
                    words[start:start + length - p] == words[start + p:start + length]
                    for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def _kept(words, runs):
    return " ".join(w for i, w in enumerate(words)
                    if not any(s + p <= i < s + n for s, n, p in runs))


def _texts(seed):
    """Made-up texts of few different words, with repeated passages put in."""
    draw = random.Random(seed)
    for _ in range(150):
        words = draw.choices("abcde"[:draw.randint(1, 5)], k=draw.randint(0, 150))
        for _ in range(draw.randint(0, 3)):
            at, part = draw.randint(0, 100), draw.choices("abc", k=draw.randint(1, 14))
            words[at:at + draw.randint(0, 9)] = part * draw.randint(1, 7)
        yield words


@pytest.mark.parametrize("seed", [1, 2])
def test_all_runs_are_found(spark, seed):
    texts = list(_texts(seed))
    docs = spark.createDataFrame([(i, " \t".join(w), "own", "own") for i, w in enumerate(texts)],
                                 SCHEMA)
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "row", "runs"]
    for r in got.collect():
        want = _runs(texts[r.doc_id])
        assert [tuple(x) for x in r.runs] == want
        assert r.text == _kept(texts[r.doc_id], want) and r.row == "own"


def test_long_runs_and_white_space(spark):
    rows = [(1, "a " * 50_000), (2, "x y\n" * 7), (3, "one two three " * 4_000 + "end"),
            (4, "A a " * 5), (5, " ".join(map(str, range(30_000))))]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()}
    assert got == {1: ([(0, 50_000, 1)], "a"), 2: ([(0, 7, 1)], "x y"),
                   3: ([(0, 12_000, 3)], "one two three end"), 4: ([(0, 10, 2)], "A a"),
                   5: ([], rows[4][1])}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None), (1, "", None, None), (1, " \n", None, None),
                                  (2, "b " * 6, None, None), (2, "b " * 6, None, None)], SCHEMA)
    got = sorted((r.text is not None, r.text or "", len(r.runs)) for r in collapse_runs(docs).collect())
    assert got == [(False, "", 0), (True, "", 0), (True, "", 0), (True, "b", 1), (True, "b", 1)]
    assert collapse_runs(docs.limit(0)).count() == 0
    assert collapse_runs(docs.select("text")).count() == 5


def test_description_of_the_longest_run(spark):
    import hashlib

    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c c", None, None),
                                  (2, None, None, None)], SCHEMA)
    one, none = sorted(describe_runs(docs).collect())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 0, 8, 2, 4000, sha("0,8,2\n8,8,1\n"), sha("a b c"))
    assert tuple(none) == (2, 0, None, None, None, None, sha(""), sha(""))
