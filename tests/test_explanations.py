"""The reason rules and explanation text, against a plain Python rendition of the
rules applied to every stored prediction, plus worked cases."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import duck_raw
from gradewise.functions.explain import certainty_band, explanation_text, reason_columns
from gradewise.plans import history as H


def py_features(text):
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        return {}
    if not isinstance(obj, dict):
        return {}
    return {k: float(v) for k, v in obj.items()
            if isinstance(v, (int, float)) and not isinstance(v, bool)}


def py_reasons(f):
    pos, neg = [], []
    m, e = f.get("math_score"), f.get("english_score")
    h, x, a = (f.get("weekly_self_study_hours"), f.get("extracurricular_activities"),
               f.get("absence_days"))
    if m is not None:
        if m < 40:
            neg.append(f"low math score ({int(m)})")
        elif m > 70:
            pos.append(f"strong math score ({int(m)})")
    if e is not None:
        if e < 40:
            neg.append(f"low English score ({int(e)})")
        elif e > 70:
            pos.append(f"strong English score ({int(e)})")
    if h is not None:
        if h == 0:
            neg.append("no self-study hours")
        elif h > 5:
            pos.append("consistent self-study")
    if x is not None:
        (neg.append("no extracurricular activities") if x == 0
         else pos.append("involvement in extracurriculars"))
    if a is not None:
        if a > 20:
            neg.append(f"{int(a)} absence days")
        elif a < 5:
            pos.append("very few absences")
    return pos, neg


def py_band(p):
    if p is None:
        return None
    if p > 0.85 or p < 0.15:
        return "high"
    if 0.65 <= p <= 0.85 or 0.15 <= p <= 0.35:
        return "moderate"
    return "low"


def py_text(result, p, f):
    pos, neg = py_reasons(f)
    verdict = "Pass" if result == "Pass" else "Fail"
    text = (f"This student is predicted to **{verdict}** with {py_band(p)} certainty "
            f"(model output: {p:.2f}). ")
    if verdict == "Pass":
        text += (f"Supported by {', '.join(pos)}. " if pos else "")
        text += (f"Some risks: {', '.join(neg)}." if neg else "")
    else:
        text += (f"Driven by {', '.join(neg)}. " if neg else "")
        text += (f"Positive signals: {', '.join(pos)}." if pos else "")
    return text


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rules_over_every_prediction(spark, request, which):
    d = request.getfixturevalue(which)
    stored = {r[0]: r[1:] for r in duck_raw(
        d, "SELECT id, input_json, result, probability, explanation FROM predictions")}
    reasons = {r.id: (list(r.positives), list(r.negatives))
               for r in H.reason_lists(spark, d).collect()}
    texts = {r.id: r.explanation for r in H.explanation_text_report(spark, d).collect()}
    audit = {r.id: (r.stored, r.expected) for r in H.explanation_audit(spark, d).collect()}
    bands = {r.id: r.band for r in H.certainty_band_report(spark, d).collect()}
    assert set(reasons) == set(stored)
    for pid, (js, result, p, explanation) in stored.items():
        f = py_features(js)
        assert reasons[pid] == py_reasons(f), pid
        assert bands[pid] == py_band(p)
        want = py_text(result, p, f) if result is not None and p is not None else None
        assert texts.get(pid) == want, pid
        if explanation != want:
            assert audit[pid] == (explanation, want)
        else:
            assert pid not in audit


def _one(spark, row, schema):
    return spark.createDataFrame([row], schema)


def test_worked_explanation(spark):
    df = _one(spark, (0.9, 80.0, 35.0, 1.0, 10.0), "p double, m double, e double, x double, a double")
    pos, neg = reason_columns({"math_score": F.col("m"), "english_score": F.col("e"),
                               "extracurricular_activities": F.col("x"),
                               "absence_days": F.col("a")}, with_hours=False)
    text = df.select(explanation_text(F.lit(True), F.col("p"), pos, neg)).first()[0]
    assert text == ("This student is predicted to **Pass** with high certainty (model output: "
                    "0.90). Supported by strong math score (80), involvement in "
                    "extracurriculars. Some risks: low English score (35).")
    df2 = _one(spark, (0.9, 80.0, 50.0, 1.0, 10.0), "p double, m double, e double, x double, a double")
    text2 = df2.select(explanation_text(F.lit(True), F.col("p"), pos, neg)).first()[0]
    assert text2.endswith("extracurriculars. ")


def test_band_edges(spark):
    ps = [0.145, 0.15, 0.35, 0.355, 0.645, 0.65, 0.85, 0.855]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(certainty_band(F.col("p"))).collect()]
    assert got == ["high", "moderate", "moderate", "low", "low", "moderate", "moderate", "high"]


def test_middle_rules_at_the_edges(spark):
    # math 40, English 70, hours 5, activities 1, absences 20: only the activity positive.
    df = spark.createDataFrame([(40.0, 70.0, 5.0, 1.0, 20.0)], "m double, e double, h double, x double, a double")
    pos, neg = reason_columns({"math_score": F.col("m"), "english_score": F.col("e"),
                               "weekly_self_study_hours": F.col("h"),
                               "extracurricular_activities": F.col("x"),
                               "absence_days": F.col("a")})
    r = df.select(pos, neg).first()
    assert list(r[0]) == ["involvement in extracurriculars"] and list(r[1]) == []


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_subject_breakdown_and_profile(spark, request, which):
    d = request.getfixturevalue(which)
    stored = duck_raw(d, "SELECT id, input_json, class_group, result FROM predictions")
    want, profile = set(), {}
    for pid, js, group, result in stored:
        try:
            obj = json.loads(js) if js is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or not all(
                v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))
                for v in obj.values()):
            continue
        for k, v in obj.items():
            key = (group, result, k)
            n, total, zeros = profile.get(key, (0, 0.0, 0))
            if v is not None:
                profile[key] = (n + 1, total + v, zeros + (v == 0))
            else:
                profile[key] = (n, total, zeros)
            if k.endswith("_score") and v is not None:
                name = k[:-len("_score")]
                want.add((pid, name[:1].upper() + name[1:], float(v), v >= 40))
    got = {(r.id, r.subject, r.mark, r.passed) for r in H.subject_breakdown(spark, d).collect()}
    assert got == want
    prof = {(r.class_group, r.result, r.feature): (r.rows, r.mean_value, r.zero_rows)
            for r in H.feature_profile_by_result(spark, d).collect()}
    assert set(prof) == set(profile)
    for key, (n, total, zeros) in profile.items():
        rows, mean, z = prof[key]
        assert rows == n and z == zeros
        assert (mean is None and n == 0) or mean == pytest.approx(total / n)
