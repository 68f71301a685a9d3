"""SimHash groups, checked against plain Python over all pairs."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import xxhash

from gradewise.llm import simhash
from gradewise.operators.components import connected


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """Smallest id reachable, over all pairs within three bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 3 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_documents(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(
        os.path.join(small_dir, "documents.parquet")).collect()}
    prints = {i: _fingerprint(t) for i, t in docs.items()}
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash.simhash_documents(spark, small_dir).collect()}
    groups = _groups(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in docs}


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "A b", "x\x0by z", "É é a B c",
                                  "a b c d " * 30000])
def test_fingerprint(text):
    assert simhash.fingerprint(None if text is None else text.encode()) == _fingerprint(text)


@pytest.mark.parametrize("chunk", [4096, 7])
def test_groups_of_planted_prints(spark, monkeypatch, chunk):
    """Chains of near fingerprints around a few centres, and many unrelated ones."""
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    rng = np.random.default_rng(5)
    values = [int(v) for v in rng.integers(0, 1 << 63, 120)]
    for centre in values[:4]:
        for _ in range(30):
            centre ^= sum({1 << int(b) for b in rng.integers(0, 64, int(rng.integers(0, 5)))})
            values.append(centre)
    prints = dict(enumerate(values))
    frame = spark.createDataFrame([(i, int(np.uint64(v).view(np.int64))) for i, v in prints.items()],
                                  "id bigint, fingerprint bigint")
    got = {r.id: r.component_id for r in simhash.near_duplicates(frame).collect()}
    assert got == _groups(prints)


def test_one_of_each_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(1, base, "x"), (2, base + " more", "x"), (2, base, "x"), (None, base.upper(), None),
            (5, "something else entirely", "y"), (6, None, "y"), (7, "", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = simhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns and got.count() == 3
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (70, 70)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a bigint, b bigint"))
           .collect()}
    assert got == {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90}
