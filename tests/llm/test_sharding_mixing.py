"""Sharding and mixing, checked against plain Python on small rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from gradewise.llm.mixing import mix_documents, mix_sources, source_targets
from gradewise.llm.sharding import shard_documents, shard_rows

SCHEMA = "doc_id bigint, text string, source string, shard string, row string"


def _rows(spark, rows):
    return spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)


def test_every_shard_has_the_mixture(spark):
    rows = [(i, f"text {i}", "big" if i % 3 else "small") for i in range(240)]
    rows += [(None, None, None)] * 12 + [(7, "text 7", "big")] * 12
    got = shard_rows(_rows(spark, rows), shards=6).collect()
    assert len(got) == len(rows)
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(rows)
    per = defaultdict(list)
    for r in got:
        per[r.shard].append(r)
    assert sorted(per) == list(range(6)) and {len(v) for v in per.values()} == {44}
    for part in per.values():
        assert sorted(r.slot for r in part) == list(range(44))
        share = Counter(r.source for r in part)
        assert abs(share["small"] - 80 / 6) <= 2 and abs(share[None] - 2) <= 1


def test_sharding_an_empty_table(spark):
    assert shard_rows(_rows(spark, []).limit(0)).count() == 0


def test_sharded_documents(spark, small_dir):
    import zlib

    docs = {r.doc_id: r.text for r in spark.read.parquet(
        os.path.join(small_dir, "documents.parquet")).collect()}
    got = shard_documents(spark, small_dir).collect()
    assert {r.doc_id for r in got} == set(docs) and len(got) == len(docs)
    for r in got:
        raw = (docs[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    counts = Counter(r.shard for r in got)
    assert len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1


def _targets(sizes, weights=(3, 1, 2)):
    """Share by weight; cap at twice the size; share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, capped = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 2 * sizes[s]]
        if not over:
            return capped | {s: level * weight[s] for s in free}
        for s in over:
            capped[s] = 2.0 * sizes[s]
            left -= capped[s]


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 5000, "c": 40, "d": 7, None: 300},
    {"a": 1, "b": 0, "c": 90}, {"only": 12}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(frame).collect()}
    assert got == pytest.approx(_targets(sizes))


def test_mixed_documents(spark, small_dir):
    got = mix_documents(spark, small_dir).collect()
    source = {r.doc_id: r.source for r in spark.read.parquet(
        os.path.join(small_dir, "documents.parquet")).select("doc_id", "source").collect()}
    assert sorted(r.doc_id for r in got) == sorted(source)
    taken, sizes, target = Counter(), Counter(), {}
    for r in got:
        assert r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        sizes[source[r.doc_id]] += r["size"]
        target[source[r.doc_id]] = r.target
    assert target == pytest.approx(_targets(dict(sizes)))
    largest = max(r["size"] for r in got)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)
    assert sorted(map(tuple, mix_documents(spark, small_dir).collect())) == sorted(map(tuple, got))


def test_mix_keeps_columns_and_odd_rows(spark):
    rows = [(i, f"{i} " * (1 + i % 5), "a" if i % 2 else "b") for i in range(60)]
    rows += [(None, None, None), (3, "", None), (None, "x y", None), (None, "x y", None)]
    docs = _rows(spark, rows)
    got = mix_sources(docs)
    assert got.columns == docs.columns
    assert max(Counter((r.doc_id, r.text) for r in got.collect()).values()) <= 4
    assert mix_sources(docs.limit(0)).count() == 0
