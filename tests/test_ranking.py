"""Global and per-group row numbers without single-task windows, checked against a
plain sort, with one group holding most rows, a NULL group and tied times."""

import random

from pyspark.sql import functions as F
from gradewise.operators.ranking import global_row_number, row_number_within


def _rows(n=3000, seed=5):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        group = 1 if rng.random() < 0.7 else rng.choice([2, 3, None])
        out.append((i, group, rng.choice([None, rng.randint(0, 40)])))
    return out


def test_row_numbers_match_a_plain_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id bigint, g bigint, t bigint").repartition(7)
    got = {r.id: r.rank for r in row_number_within(
        df, ["g"], [F.col("t").desc_nulls_last(), F.col("id").desc()], "rank").collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = [r for r in rows if r[1] == g]
        members.sort(key=lambda r: (r[2] is None, -(r[2] or 0), -r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == want
    overall = {r.id: r.n for r in global_row_number(df, [F.col("id").desc()], "n").collect()}
    assert overall == {r[0]: len(rows) - r[0] for r in rows}
