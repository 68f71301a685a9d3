"""Copies of test items, exact and edited, planted in made-up documents."""

from __future__ import annotations

import random

import numpy as np

from gradewise.llm import decontamination as dec


def _local_alignment(a, b):
    best, rows = 0, [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = max(0, rows[i][j] + (2 if x == y else -1), rows[i][j + 1] - 1,
                                     rows[i + 1][j] - 1)
            best = max(best, rows[i + 1][j + 1])
    return best / (2 * len(a))


def _corpus():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.choice((2, 3, 5))))
    items = [[word() for _ in range(rng.randint(12, 50))] for _ in range(30)]
    docs = []
    for k in range(90):
        before, after = ([word() for _ in range(rng.randint(0, 200))] for _ in range(2))
        copy = list(items[k % 30]) if k < 60 else []
        if k >= 30:  # every seventh word changed, one left out, one added
            copy = [word() if i % 7 == 3 else w for i, w in enumerate(copy)]
            copy[9:10], copy[5:5] = [], ["added"] * bool(copy)
        docs.append((k, " ".join([*before, *copy, *after])))
    return [(i, " ".join(w).title() + ".") for i, w in enumerate(items)], docs


def test_exact_and_edited_copies(spark, monkeypatch):
    items, docs = _corpus()
    benchmark = spark.createDataFrame([*items, (99, None), (98, "too short"), (97, "")],
                                      "item_id bigint, text string")
    rows = [*docs, (0, docs[0][1]), (None, docs[1][1]), (500, None), (501, ""), (None, None)]
    frame = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, score string")
    want = sorted([(k, k % 30) for k in range(60)] + [(0, 0), (None, 1)], key=str)
    for size in (dec.BLOCK_BYTES, 800):
        monkeypatch.setattr(dec, "BLOCK_BYTES", size)
        got = dec.find_copies(frame, benchmark).collect()
        assert sorted(((r.doc_id, r.item_id) for r in got), key=str) == want
        assert all(r.score == 1 for r in got if r.doc_id is not None and r.doc_id < 30)
        clean = dec.drop_copies(frame, benchmark)
        assert clean.columns == frame.columns
        assert sorted((r.doc_id for r in clean.collect()), key=str) == sorted(
            [*range(60, 90), 500, 501, None], key=str)
    assert dec.find_copies(frame, benchmark.limit(0)).count() == 0
    assert dec.find_copies(frame.limit(0), benchmark).count() == 0


def test_alignment_scores():
    items, docs = _corpus()
    block = dec.TestItems(items)
    for k, text in docs[30:45]:
        words = text.lower().split()
        item = items[k % 30][1].lower().rstrip(".").split()
        assert np.isclose(block.find(text)[k % 30], _local_alignment(item, words))


def test_common_phrases_are_no_seeds():
    shared = "choose the right answer from the list below"
    items = [(i, f"{shared} {' '.join(f'w{i}x{k}' for k in range(10))}") for i in range(40)]
    block = dec.TestItems([*items, (77, shared)])
    assert block.find(shared) == {77: 1.0}
    assert set(block.find("so " + items[3][1])) == {3, 77}


def test_passage_shared_by_many_items():
    # A made-up reading test: one passage, many questions.
    passage = " ".join(f"p{k}" for k in range(60))
    items = [(i, f"{passage} {' '.join(f'q{i}x{k}' for k in range(12))}") for i in range(45)]
    short = [(100 + i, f"{' '.join(f's{k}' for k in range(10))} {' '.join(f'r{i}x{k}' for k in range(8))}")
             for i in range(45)]
    block = dec.TestItems([*items, *short])
    found = block.find(f"before it {passage} after it")
    assert set(found) == set(range(45))
    assert np.allclose(list(found.values()), 60 / 72)
    assert set(block.find(" ".join(f"s{k}" for k in range(10)))) == set(range(100, 145))


def test_limit_is_never_below_the_score():
    items, docs = _corpus()
    block = dec.TestItems(items)
    for _, text in docs:
        words = np.array([block.vocabulary.get(w, -1) for w in text.lower().split()])
        item, at = np.repeat(np.arange(30), 5), np.tile(np.arange(-20, 180, 40), 30)
        places = np.sort(words * (len(words) + 1) + np.arange(len(words)))
        assert (block._limit(places, len(words), item, at)
                >= block._align(words, list(zip(item.tolist(), at.tolist())))).all()


def test_short_items_and_scripts_without_spaces():
    items = dec.TestItems([(1, "Mount Kosciuszko stands"), (2, "yes"), (3, "水的沸点是多少摄氏度"),
                           (4, "ประเทศไทยมีกี่จังหวัด"), (5, "北京"), (6, "Mount Kosciuszko stands")])
    assert items.find("so mount kosciuszko, stands tall") == {1: 1.0, 6: 1.0}
    assert items.find("mount kosciuszko never stands") == items.find("they said yes") == {}
    assert items.find(" Yes! ") == {2: 1.0}
    assert items.find("老师问水的沸点是多少摄氏度然后北京下雨了") == {3: 1.0, 5: 1.0}
    assert set(items.find("水的沸点大约是多少摄氏度")) == {3}
    assert set(items.find("อยากรู้ว่าประเทศไทยมีกี่จังหวัดครับ")) == {4}
