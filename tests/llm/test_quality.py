"""Quality rules against plain Python, and the ratio against labelled documents."""

from __future__ import annotations

import os
import re
from collections import Counter

from gradewise.llm.quality import fit_ratio, judge, judge_documents, keep_good, trusted_ids


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_of_documents(spark, mid_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(
        os.path.join(mid_dir, "documents.parquet")).collect()}
    labels = {r.doc_id: r for r in spark.read.parquet(
        os.path.join(mid_dir, "labels.parquet")).collect()}
    got = judge_documents(spark, mid_dir).collect()
    assert len(got) == len(texts)
    assert all(tuple(r)[1:7] == _counts(texts[r.doc_id]) for r in got)
    judged = [(labels[r.doc_id].quality, r.kept) for r in got
              if r.doc_id in labels and not r.base_failed]
    good, junk = ([kept for quality, kept in judged if quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(junk) <= 0.1 * len(junk)


def test_odd_texts(spark):
    texts = [None, "", " \n\t ", "one", "a a", "a a a", "a b a b", "a b c a b c", "x\ny\nx\n\n\n x",
             "a\x00b \x1f <|> \U0001f600 \U0001f600", "a b c d " * 40000]
    docs = spark.createDataFrame([(None, t, "own") for t in texts] * 2,
                                 "doc_id bigint, text string, quality string")
    got = judge(docs, [0.0] * 16).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        assert tuple(r.quality)[:5] == _counts(r.text)[:5], repr(r.text)[:40]
        assert r.quality.base_failed == _counts(r.text)[5]


def test_ratio_prefers_trusted_words(spark):
    rows = [(i, "good clean words here " * 15 if i % 2 else "junk%% spam## " * 30) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    ratio = fit_ratio(docs, docs.where("doc_id % 2 = 1"), buckets=512)
    scores = {r.doc_id: r.quality.score for r in judge(docs, ratio).collect()}
    assert min(s for i, s in scores.items() if i % 2) > 0 > max(
        s for i, s in scores.items() if not i % 2)


def test_keeping_good_documents(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    good = {r.doc_id for r in judge_documents(spark, mid_dir).where("kept").collect()}
    assert {r.doc_id for r in kept.select("doc_id").collect()} == good
    assert keep_good(docs.limit(0), labels).count() == 0
    assert trusted_ids(labels.limit(0)).count() == 0
