"""Students saved under two spellings, checked by comparing all pairs of names."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from gradewise.operators.spelling import deletion_keys, within_edits
from gradewise.plans.identities import likely_same_students, similar_students
from gradewise.sources.tables import SCHEMAS, read_table


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _edited(draw, name):
    for _ in range(draw.randint(0, 3)):
        at = draw.randint(0, len(name))
        name = name[:at] + draw.choice(["", "é", "ab", "a"]) + name[at + draw.randint(0, 1):]
    return name


@pytest.mark.parametrize("longest, edits", [(6, 2), (30, 2), (90, 2), (30, 1), (30, 3)])
def test_pairs_match_comparing_all(spark, longest, edits):
    """Made-up names over a small alphabet, and edited copies of them."""
    draw = random.Random(longest * edits)
    names = ["".join(draw.choices("abcé ", k=draw.randint(0, longest))) for _ in range(60)]
    names += [_edited(draw, draw.choice(names)) for _ in range(120)]
    rows = [(draw.choice([1, 1, 2, None]), n) for n in names] + [(1, None), (None, None)]
    want = {(s, *sorted(p, key=lambda x: x.encode()), d) for s in (1, 2, None)
            for p in combinations({n for o, n in rows if o == s and n is not None}, 2)
            if (d := _distance(*p)) <= edits}
    got = within_edits(spark.createDataFrame(rows, "school int, name string"), ["school"], "name", edits)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == want and want


def _pairs(rows):
    """(org, class, name, name, edits, rows, rows) from (org, class, name)."""
    compared = lambda n: " ".join(p for p in n.lower().split(" ") if p)
    counts = Counter(rows)
    return sorted((*a[:2], a[2], b[2], d, counts[a], counts[b])
                  for a, b in combinations(sorted(counts, key=lambda r: r[2].encode()), 2)
                  if a[:2] == b[:2] and (d := _distance(compared(a[2]), compared(b[2]))) <= 2)


def test_spellings_of_one_student(spark):
    names = [(1, 3, "Ana Lund"), (1, 3, "ana  lund "), (1, 3, "Ana Lunt"), (1, 3, "Ana Lund"),
             (1, 4, "Ana Lunt"), (2, 3, "Ana Lunt"), (1, 3, "Bo Ek"), (1, 3, "Éva Ek"), (1, 3, "éva Ek")]
    frame = spark.createDataFrame(names, "org_id bigint, class_level int, student_name string")
    assert sorted(map(tuple, similar_students(frame).collect())) == _pairs(names)
    assert similar_students(frame.limit(0)).count() == 0


def test_students_without_a_name_of_their_own_are_left_out(spark, tmp_path):
    names = ["Student_1", "Student_2", "Unnamed Student", "unnamed Student", "  ", "", None,
             "Student_x", "Student_y"]
    base = {"class_level": 3, "org_id": 1}
    rows = [{"id": i, "student_name": n, **base} for i, n in enumerate(names)]
    rows += [{"id": 20, "student_name": "Student_z", "class_level": None, "org_id": 1}]
    spark.createDataFrame(rows, SCHEMAS["predictions"]).write.parquet(f"{tmp_path}/predictions.parquet")
    got = [(r.name_a, r.name_b) for r in likely_same_students(spark, str(tmp_path)).collect()]
    assert got == [("Student_x", "Student_y")]


def test_history_matches_comparing_all(spark, small_dir):
    preds = read_table(spark, small_dir, "predictions").select("org_id", "class_level", "student_name")
    rows = [tuple(r) for r in preds.dropna().collect()]
    assert sorted(map(tuple, similar_students(preds.dropna()).collect())) == _pairs(rows)


def test_a_name_s_keys_are_distinct_without_a_shuffle(spark):
    # Made-up names; deleting either of two equal letters leaves the same.
    names = spark.createDataFrame([(1, "c", "anna"), (2, "c", ""), (3, "c", "aaaa")], "n bigint, scope string, name string")
    keys = deletion_keys(names, 2)
    assert "Exchange" not in keys._jdf.queryExecution().executedPlan().toString()
    # anna, 3 ways to lose one letter (nna, ana, ann) and 4 to lose two (na, nn, an, aa).
    assert keys.groupBy("n").count().orderBy("n").collect() == [(1, 8), (2, 1), (3, 3)]
    assert keys.distinct().count() == keys.count()
