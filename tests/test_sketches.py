import math

import pytest

from conftest import duck_raw, duck_rows
from gradewise.plans import sketches as K


def _exact_quantile(values, r):
    values = sorted(values)
    pos = max(1, math.ceil(r * len(values)))
    return values[min(pos, len(values)) - 1]


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_students_estimate_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = dict(duck_rows(d, """SELECT org_id, count(DISTINCT global_student_id)
                                 FROM predictions WHERE org_id IS NOT NULL GROUP BY 1"""))
    got = {r.org_id: r.students_estimate for r in K.approx_students_per_school(spark, d).collect()}
    assert set(got) == set(exact)
    for org, n in exact.items():
        assert abs(got[org] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_probability_quantiles_within_rank_band(spark, request, which):
    d = request.getfixturevalue(which)
    rows = duck_raw(d, """SELECT class_group, probability FROM predictions
                           WHERE class_group IS NOT NULL AND probability IS NOT NULL""")
    by_group = {}
    for g, p in rows:
        by_group.setdefault(g, []).append(p)
    got = K.probability_quantiles(spark, d).collect()
    assert len(got) == 5 * len(by_group)
    for r in got:
        vals = by_group[r.class_group]
        assert _exact_quantile(vals, r.q - 0.01) <= r.value <= _exact_quantile(vals, r.q + 0.01)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_mark_quantiles_within_rank_band(spark, request, which):
    d = request.getfixturevalue(which)
    got = K.mark_quantiles(spark, d).collect()
    assert len(got) == 3 * 8
    for r in got:
        vals = [v for (v,) in duck_raw(d, f"""SELECT {r.measure} FROM students
                 WHERE class_group = '{r.class_group}' AND {r.measure} IS NOT NULL""")]
        assert r.rows == len(vals)
        assert _exact_quantile(vals, 0.49) <= r.p50 <= _exact_quantile(vals, 0.51)
        assert _exact_quantile(vals, 0.89) <= r.p90 <= _exact_quantile(vals, 0.91)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_busiest_schools_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    exact = dict(duck_rows(d, "SELECT org_id, count(*) FROM predictions GROUP BY 1"))
    n = sum(exact.values())
    got = {r.org_id: r for r in K.busiest_schools(spark, d).collect()}
    for org, c in exact.items():
        if c / n >= 0.01:
            assert org in got
        if c / n < 0.005:
            assert org not in got
    for org, r in got.items():
        assert abs(r.rows_estimate - exact[org]) <= 0.005 * n
        assert r.share_estimate == pytest.approx(r.rows_estimate / n)
