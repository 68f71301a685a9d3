import itertools
import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck_raw
from gradewise.plans import models as PM
from gradewise.sources.tables import read_table

INF = np.inf
pytestmark = pytest.mark.usefixtures("small_models")


def _training_counts(data_dir, group, features):
    """Usable and passing students of a group, counted in plain Python."""
    subjects = [f for f in features if f.endswith("_score")]
    needed = {3: 2, 7: 5}[len(subjects)]
    usable = passing = 0
    for row in duck_raw(data_dir, f"SELECT {', '.join(features)} FROM students "
                                  f"WHERE class_group = '{group}'"):
        cells = dict(zip(features, row))
        flags = [str(cells[f]).strip().lower() for f in ("extracurricular_activities", "part_time_job")
                 if f in cells]
        if None in row or any(f not in ("true", "false") for f in flags):
            continue
        usable += 1
        passing += sum(cells[s] >= 40 for s in subjects) >= needed
    return usable, passing


def test_training_report_and_scores(spark, small_dir):
    report = {r.class_group: r for r in PM.train_outcome_models(spark, small_dir).collect()}
    assert set(report) == {"primary", "middle", "secondary"}
    assert all(r.num_trees == 200 and 0 < r.pass_rows < r.training_rows
               for r in report.values())
    assert report["secondary"].features[-2:] == ["career_aspiration", "part_time_job"]
    for group, r in report.items():
        assert (r.training_rows, r.pass_rows) == _training_counts(small_dir, group, r.features)
    out = PM.rescore_history(spark, small_dir).filter(F.col("new_probability").isNotNull())
    bad = out.filter((F.col("new_probability") < 0) | (F.col("new_probability") > 1)
                     | ((F.col("new_probability") > 0.5) != (F.col("new_result") == "Pass")))
    assert bad.count() == 0


def test_rescoring_flags_the_results_that_change(spark, small_dir):
    stored = dict(duck_raw(small_dir, "SELECT id, result FROM predictions"))
    rows = PM.rescore_history(spark, small_dir).collect()
    assert len(rows) == len(stored)
    for r in rows:
        want = None if r.new_result is None else r.new_result != stored[r.id]
        assert r.changed is want
    assert {r.changed for r in rows} >= {True, False}


def test_scoring_is_saved_once_and_replays_add_nothing(spark, small_dir):
    first = PM.score_roster_batches(spark, small_dir, saved_at="2025-01-01 00:00:00",
                                    export=False).collect()
    again = PM.score_roster_batches(spark, small_dir, saved_at="2025-02-01 00:00:00",
                                    export=False).collect()
    assert sorted(first) == sorted(again)
    keys = {(r.batch_id, r.row_id) for r in first}
    assert len(keys) == len(first)
    rejected = {(r.batch_id, r.row_id) for r in PM.roster_validation(spark, small_dir).collect()}
    assert not keys & rejected
    for r in first:
        assert 0 <= r.probability <= 1
        assert len(r.global_student_id) == 12
        assert set(r.global_student_id) <= set("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def test_append_reuses_ids_and_numbers_after_existing(spark, odd_dir):
    out = PM.append_prediction_history(spark, odd_dir, saved_at="2025-01-01 00:00:00")
    rows = out.collect()
    top = duck_raw(odd_dir, "SELECT max(id) FROM predictions")[0][0]
    ordered = sorted(rows, key=lambda r: (r.batch_id, r.row_id))
    ids = [r.id for r in ordered]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and ids[0] > top
    known = dict(((n, o, c), g) for n, o, c, g in duck_raw(odd_dir, """
        SELECT student_name, org_id, class_level, arg_min(global_student_id, id)
        FROM predictions WHERE global_student_id IS NOT NULL GROUP BY ALL"""))
    fresh = {}
    for r in rows:
        key = (r.student_name, r.org_id, r.class_level)
        if key in known:
            assert r.global_student_id == known[key]
        else:
            assert fresh.setdefault(key, r.global_student_id) == r.global_student_id
    assert len(set(fresh.values())) == len(fresh)
    assert not set(fresh.values()) & set(known.values())
    assert PM.append_prediction_history(spark, odd_dir).count() == len(rows)


@pytest.fixture
def cluster(spark, monkeypatch):
    """A session that believes it runs on a cluster, without a salt for student ids."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up:7077")


def test_a_cluster_without_a_salt_draws_one_and_keeps_it(spark, small_dir, cluster):
    drawn = PM.salt(spark)
    assert len(drawn) == 64 and PM.salt(spark) == drawn
    rows = PM.append_prediction_history(spark, small_dir).collect()
    assert rows and PM.append_prediction_history(spark, small_dir).count() == len(rows)


def test_form_entries_are_saved_on_a_cluster_without_a_salt(spark, small_dir, cluster):
    # A made-up entry that leaves most fields untouched.
    entry = spark.createDataFrame([(90, 0, 5, "t", 3, "Jo", "90")], "batch_id bigint, row_id bigint, "
                                  "org_id bigint, username string, class_level int, student_name string, "
                                  "math_score string")
    rest = {f: F.lit(None).cast("string") for f in PM.ALL_FEATURES if f not in entry.columns}
    saved = PM.score_form_entries(spark, small_dir, entry.withColumns(rest)).collect()
    assert [(r.student_name, len(r.global_student_id)) for r in saved] == [("Jo", 12)]


def test_rosters_are_scored_on_a_cluster_without_a_salt(spark, small_dir, cluster):
    scored = PM.score_roster_batches(spark, small_dir, export=False)
    assert 0 < scored.count() == scored.where("length(global_student_id) = 12").count()


def test_rosters_are_checked_once(spark, small_dir, small_models, tmp_path):
    rows = read_table(spark, small_dir, "roster_rows")
    saved = PM.scored_roster_rows(spark, small_dir, rows, str(tmp_path))
    checked, rejected = (spark.read.parquet(f"{tmp_path}/{t}") for t in ("checked", "quarantine"))
    assert checked.count() == rejected.count() + saved.count()
    assert checked.where("problem_count > 0").count() == rejected.count() > 0
