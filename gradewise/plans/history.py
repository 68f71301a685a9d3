"""Reports over the prediction history.

Each job takes ``(spark, data_dir)`` plus optional parameters and returns a
lazy DataFrame. Where the result can be stated in SQL, a DuckDB/ANSI query
over tables of the same names sits beside the job as ``*_SQL``; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.explain import (certainty_band, explained_struct, explanation_text,
                                 json_features, reason_columns, struct_features)
from ..functions.time import micros
from ..operators.latest import latest_per_key
from ..operators.ranking import global_row_number, row_number_within, with_previous
from ..sources.sinks import export_csv
from ..sources.tables import PREDICTION_COLUMNS, read_table
from ..session import checkpoint, run_dir

STUDENT_KEY = ["org_id", "student_name", "class_level", "global_student_id"]


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def name_matches(name, pattern: str | None):
    """Case-insensitive (all Unicode letters) regular-expression search in a name.

    An unset or empty pattern keeps every row; a NULL name never matches a
    non-empty pattern.
    """
    if not pattern:
        return F.lit(True)
    return name.rlike("(?iu)" + pattern)


# --------------------------------------------------------------------------- listing

def prediction_history(spark: SparkSession, data_dir: str, org: int | None = None) -> DataFrame:
    """All twelve prediction columns for one school (or all), with ``rank`` 1 for the
    newest by timestamp, ties to the larger id, NULL timestamps last."""
    df = _predictions(spark, data_dir)
    if org is not None:
        df = df.filter(F.col("org_id") == F.lit(org))
    ranked = global_row_number(df, [F.col("timestamp").desc_nulls_last(), F.col("id").desc()],
                               "rank")
    return ranked.select(*PREDICTION_COLUMNS, "rank")


def filter_predictions(spark: SparkSession, data_dir: str, org: int = 1,
                       teacher: str | None = None, pattern: str | None = None,
                       class_level: int | None = None) -> DataFrame:
    """One school's predictions filtered by optional teacher, name pattern and class (AND)."""
    df = _predictions(spark, data_dir).filter(F.col("org_id") == F.lit(org))
    if teacher is not None:
        df = df.filter(F.col("username") == F.lit(teacher))
    if class_level is not None:
        df = df.filter(F.col("class_level") == F.lit(class_level))
    df = df.filter(name_matches(F.col("student_name"), pattern))
    return df.select(*PREDICTION_COLUMNS)


FILTER_PREDICTIONS_SQL = """
SELECT id, global_student_id, username, student_name, class_level, class_group, input_json,
       org_id, result, probability, explanation, timestamp
FROM predictions WHERE org_id = 1
"""


def org_student_report(spark: SparkSession, data_dir: str, org: int = 1,
                       class_level: int | None = None, pattern: str | None = None,
                       result: str | None = None, export: bool = True) -> DataFrame:
    """Each student's newest prediction in one school, filtered after choosing the newest.

    A student is (student_name, class_level, global_student_id) within the
    school. ``student_count`` is the number of rows returned. The rows are
    also exported as UTF-8 CSV with a header.
    """
    df = _predictions(spark, data_dir).filter(F.col("org_id") == F.lit(org))
    latest = latest_per_key(df.select("student_name", "class_level", "global_student_id",
                                      "result", "timestamp", "id"),
                            ["student_name", "class_level", "global_student_id"])
    if class_level is not None:
        latest = latest.filter(F.col("class_level") == F.lit(class_level))
    latest = latest.filter(name_matches(F.col("student_name"), pattern))
    if result is not None:
        latest = latest.filter(F.col("result") == F.lit(result))
    rows = latest.select("student_name", "class_level", "global_student_id", "result",
                         "timestamp")
    count = rows.select(F.count(F.lit(1))).scalar()
    out = rows.withColumn("student_count", count)
    if export:
        export_csv(out, f"{run_dir(spark, 'org_student_report')}/csv")
    return out


ORG_STUDENT_REPORT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY student_name, class_level, global_student_id
                               ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
  FROM predictions WHERE org_id = 1)
SELECT student_name, class_level, global_student_id, result, timestamp,
       count(*) OVER () AS student_count
FROM ranked WHERE rn = 1
"""


# --------------------------------------------------------------------------- outcomes

def _latest_students(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    df = _predictions(spark, data_dir).select(*STUDENT_KEY, "timestamp", "id", *cols)
    return latest_per_key(df, STUDENT_KEY)


def _outcome_counts(latest: DataFrame, group: str) -> DataFrame:
    return (latest.groupBy(group)
                  .agg(F.count(F.lit(1)).alias("students"),
                       F.count(F.when(F.col("result") == "Pass", 1)).alias("passing"),
                       F.count(F.when(F.col("result") == "Fail", 1)).alias("failing"))
                  .withColumn("pass_rate", F.col("passing") / F.col("students")))


def school_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: students by latest prediction, how many pass or fail, and the pass share."""
    latest = _latest_students(spark, data_dir, ["result"]).filter(F.col("org_id").isNotNull())
    return _outcome_counts(latest, "org_id").select("org_id", "students", "passing",
                                                     "failing", "pass_rate")


LATEST_CTE = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY org_id, student_name, class_level, global_student_id
        ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
    FROM predictions) t WHERE rn = 1)
"""

SCHOOL_OUTCOME_SUMMARY_SQL = LATEST_CTE + """
SELECT org_id, count(*) AS students,
       count(*) FILTER (WHERE result = 'Pass') AS passing,
       count(*) FILTER (WHERE result = 'Fail') AS failing,
       CAST(count(*) FILTER (WHERE result = 'Pass') AS DOUBLE) / count(*) AS pass_rate
FROM latest WHERE org_id IS NOT NULL GROUP BY org_id
"""


def class_level_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class level: students by latest prediction across schools, passing, failing."""
    latest = _latest_students(spark, data_dir, ["result"])
    return _outcome_counts(latest, "class_level").select("class_level", "students", "passing",
                                                          "failing", "pass_rate")


CLASS_LEVEL_OUTCOMES_SQL = LATEST_CTE + """
SELECT class_level, count(*) AS students,
       count(*) FILTER (WHERE result = 'Pass') AS passing,
       count(*) FILTER (WHERE result = 'Fail') AS failing,
       CAST(count(*) FILTER (WHERE result = 'Pass') AS DOUBLE) / count(*) AS pass_rate
FROM latest GROUP BY class_level
"""


def failing_students(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    """Each student's latest prediction, with ``cols``, where its result is Fail."""
    return _latest_students(spark, data_dir, ["result", *cols]).filter(F.col("result") == "Fail")


def students_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose latest prediction is Fail, with the negative reasons behind it,
    ranked per school by probability ascending (ties by id, NULL probability last)."""
    failing = failing_students(spark, data_dir, ["probability", "input_json"])
    failing = _with_features(failing)
    _, negatives = reason_columns(struct_features("_f"))
    failing = failing.withColumn("negatives", negatives).drop("_f")
    ranked = row_number_within(failing, ["org_id"],
                               [F.col("probability").asc_nulls_last(), F.col("id").asc()],
                               "rank")
    return ranked.select(*STUDENT_KEY[:3], "global_student_id", "id", "probability",
                         "negatives", "rank")


def teacher_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and teacher: predictions saved, distinct students, first and last activity."""
    df = _predictions(spark, data_dir)
    return (df.groupBy("org_id", "username")
              .agg(F.count(F.lit(1)).alias("predictions"),
                   F.countDistinct("global_student_id").alias("students"),
                   F.min("timestamp").alias("first_at"),
                   F.max("timestamp").alias("last_at")))


TEACHER_ACTIVITY_SQL = """
SELECT org_id, username, count(*) AS predictions, count(DISTINCT global_student_id) AS students,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM predictions GROUP BY org_id, username
"""


def monthly_prediction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and calendar month: predictions, passes and distinct students."""
    df = _predictions(spark, data_dir).filter(F.col("timestamp").isNotNull())
    return (df.groupBy("org_id", F.trunc(F.to_date("timestamp"), "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("predictions"),
                   F.count(F.when(F.col("result") == "Pass", 1)).alias("passes"),
                   F.countDistinct("global_student_id").alias("students")))


MONTHLY_PREDICTION_VOLUME_SQL = """
SELECT org_id, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS predictions,
       count(*) FILTER (WHERE result = 'Pass') AS passes,
       count(DISTINCT global_student_id) AS students
FROM predictions WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def result_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: predictions, Fail->Pass and Pass->Fail changes between consecutive
    predictions (by timestamp, ties by id), and the first and last result."""
    df = _predictions(spark, data_dir).select(*STUDENT_KEY, "timestamp", "id", "result")
    paired = with_previous(df, STUDENT_KEY, ["timestamp", "id"], ["result"])
    before, now = F.col("previous.result"), F.col("result")
    order_key = F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), F.col("id"))
    return (paired.groupBy(*STUDENT_KEY)
                  .agg(F.count(F.lit(1)).alias("predictions"),
                       F.count_if((before == "Fail") & (now == "Pass")).alias("fail_to_pass"),
                       F.count_if((before == "Pass") & (now == "Fail")).alias("pass_to_fail"),
                       F.min_by("result", order_key).alias("first_result"),
                       F.max_by("result", order_key).alias("last_result")))


RESULT_TRANSITIONS_SQL = """
WITH o AS (
  SELECT org_id, student_name, class_level, global_student_id, result,
         lag(result) OVER (PARTITION BY org_id, student_name, class_level, global_student_id
                           ORDER BY timestamp ASC NULLS FIRST, id) AS prev,
         row_number() OVER (PARTITION BY org_id, student_name, class_level, global_student_id
                            ORDER BY timestamp ASC NULLS FIRST, id) AS rn_first,
         row_number() OVER (PARTITION BY org_id, student_name, class_level, global_student_id
                            ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn_last
  FROM predictions)
SELECT org_id, student_name, class_level, global_student_id, count(*) AS predictions,
       count(*) FILTER (WHERE prev = 'Fail' AND result = 'Pass') AS fail_to_pass,
       count(*) FILTER (WHERE prev = 'Pass' AND result = 'Fail') AS pass_to_fail,
       max(result) FILTER (WHERE rn_first = 1) AS first_result,
       max(result) FILTER (WHERE rn_last = 1) AS last_result
FROM o GROUP BY org_id, student_name, class_level, global_student_id
"""


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school, the filter choices: teachers (most recently active first, ties by
    username) and class levels ascending, each numbered from 1."""
    from pyspark.sql import Window

    df = _predictions(spark, data_dir).filter(F.col("org_id").isNotNull())
    # Both sides are reduced to one row per (school, teacher) or (school, class)
    # before the per-school window, so the window sees small groups.
    teachers = (df.filter(F.col("username").isNotNull())
                  .groupBy("org_id", "username").agg(F.max("timestamp").alias("last_at")))
    tw = Window.partitionBy("org_id").orderBy(F.col("last_at").desc_nulls_last(),
                                              F.col("username").asc())
    teachers = teachers.select("org_id", F.lit("teacher").alias("kind"),
                               F.row_number().over(tw).alias("position"),
                               F.col("username").alias("value"))
    levels = (df.filter(F.col("class_level").isNotNull())
                .select("org_id", "class_level").distinct())
    lw = Window.partitionBy("org_id").orderBy("class_level")
    levels = levels.select("org_id", F.lit("class_level").alias("kind"),
                           F.row_number().over(lw).alias("position"),
                           F.col("class_level").cast("string").alias("value"))
    return teachers.unionByName(levels)


FILTER_FACETS_SQL = """
SELECT org_id, 'teacher' AS kind,
       CAST(row_number() OVER (PARTITION BY org_id ORDER BY last_at DESC NULLS LAST,
                               username COLLATE C) AS INTEGER) AS position,
       username AS value
FROM (SELECT org_id, username, max(timestamp) AS last_at FROM predictions
      WHERE org_id IS NOT NULL AND username IS NOT NULL GROUP BY org_id, username) t
UNION ALL
SELECT org_id, 'class_level' AS kind,
       CAST(row_number() OVER (PARTITION BY org_id ORDER BY class_level) AS INTEGER) AS position,
       CAST(class_level AS VARCHAR) AS value
FROM (SELECT DISTINCT org_id, class_level FROM predictions
      WHERE org_id IS NOT NULL AND class_level IS NOT NULL) c
"""


# --------------------------------------------------------------------------- integrity

def student_id_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities (school, name, class) with several global ids, and global ids with
    several identities; no row means the mapping is one to one."""
    from pyspark.sql import Window

    identity = ["org_id", "student_name", "class_level"]
    # Rows without a global id count toward neither check, and are left out before
    # the per-id window so they never form one large partition.
    pairs = (_predictions(spark, data_dir).filter(F.col("global_student_id").isNotNull())
             .groupBy(*identity, "global_student_id").agg(F.count(F.lit(1)).alias("rows")))
    # pairs holds one row per distinct (identity, id): counting within a window
    # over it counts distinct values, on a table already reduced by the aggregate.
    by_key = Window.partitionBy(*identity)
    by_id = Window.partitionBy("global_student_id")
    flagged = (pairs
               .withColumn("_ids", F.count("global_student_id").over(by_key))
               .withColumn("_keys", F.count(F.lit(1)).over(by_id)))
    cols = [*identity, "global_student_id", "rows"]
    many_ids = (flagged.filter((F.col("_ids") >= 2) & F.col("global_student_id").isNotNull())
                       .select(F.lit("key_with_many_ids").alias("kind"), *cols))
    many_keys = (flagged.filter(F.col("global_student_id").isNotNull() & (F.col("_keys") >= 2))
                        .select(F.lit("id_with_many_keys").alias("kind"), *cols))
    return many_ids.unionByName(many_keys)


STUDENT_ID_INTEGRITY_SQL = """
WITH pairs AS (
  SELECT org_id, student_name, class_level, global_student_id, count(*) AS rows
  FROM predictions GROUP BY ALL),
f AS (
  SELECT *, count(global_student_id) OVER (PARTITION BY org_id, student_name, class_level) AS ids,
         count(*) OVER (PARTITION BY global_student_id) AS keys
  FROM pairs)
SELECT 'key_with_many_ids' AS kind, org_id, student_name, class_level, global_student_id, rows
FROM f WHERE ids >= 2 AND global_student_id IS NOT NULL
UNION ALL
SELECT 'id_with_many_keys', org_id, student_name, class_level, global_student_id, rows
FROM f WHERE global_student_id IS NOT NULL AND keys >= 2
"""

DUPLICATE_WINDOW_SECONDS = 120
CONTENT_COLUMNS = ["org_id", "username", "student_name", "class_level", "global_student_id",
                   "input_json", "result", "probability"]


def saves(predictions: DataFrame) -> DataFrame:
    """(content, id, at) of every prediction with a time: a checksum of its content, in
    which NULL differs from every value, and the time in microseconds."""
    values = [F.col(c) + 0.0 if c == "probability" else F.col(c) for c in CONTENT_COLUMNS]  # -0 is 0
    content = F.to_json(F.struct(*[v.alias(c) for c, v in zip(CONTENT_COLUMNS, values)]))
    return predictions.where("timestamp is not null").select(
        F.unhex(F.sha2(content, 256)).alias("content"), "id", micros(F.col("timestamp")).alias("at"))


def duplicate_candidates(later: DataFrame, earlier: DataFrame,
                         window_seconds: int = DUPLICATE_WINDOW_SECONDS) -> DataFrame:
    """(id, original_id, seconds_after) for every pair of a ``later`` save and an
    ``earlier`` one (see :func:`saves`) with equal content, a smaller id, and a time from
    ``window_seconds`` before up to the same instant.

    A time-bucketed equi-join: each row meets only rows of equal content in its
    own or the previous time bucket, so the join emits close-in-time pairs and
    never all pairs of a content group that repeats over months.
    """
    width = window_seconds * 1_000_000

    late = later.withColumn("bucket", F.floor(F.col("at") / width))
    first = F.floor(F.col("at") / width)
    early = earlier.select(F.col("content").alias("same"), F.col("id").alias("original_id"),
                           F.col("at").alias("original_at"),
                           F.explode(F.array(first, first + 1)).alias("near"))
    after = F.col("at") - F.col("original_at")
    return late.join(early, (F.col("bucket") == F.col("near")) & (F.col("content") == F.col("same"))
                     & (F.col("original_id") < F.col("id")) & after.between(0, width)).select(
        "id", "original_id", F.floor(after / 1_000_000).cast("bigint").alias("seconds_after"))


def closest_original(pairs: DataFrame) -> DataFrame:
    """One row per duplicate: the largest earlier id, with its seconds_after."""
    return (pairs.groupBy("id")
                 .agg(F.max_by(F.struct("original_id", "seconds_after"), "original_id")
                       .alias("_o"))
                 .select("id", "_o.original_id", "_o.seconds_after"))


def duplicate_saves(spark: SparkSession, data_dir: str,
                    window_seconds: int = DUPLICATE_WINDOW_SECONDS) -> DataFrame:
    """Predictions saved again by a page replay: same content as a row with a smaller id
    stamped between ``window_seconds`` before and the same instant.

    In a burst of replays the row before, by id, is the original of each, which takes
    one look per row. Only rows whose predecessor lies outside the window are joined
    with the others.
    """
    every = checkpoint(saves(_predictions(spark, data_dir)))
    paired = with_previous(every, ["content"], ["id"], ["id", "at"]).filter(F.col("previous").isNotNull())
    after = F.col("at") - F.col("previous.at")
    replay = after.between(0, window_seconds * 1_000_000)
    direct = paired.filter(replay).select(
        "id", F.col("previous.id").alias("original_id"),
        F.floor(after / 1_000_000).cast("bigint").alias("seconds_after"))
    others = duplicate_candidates(paired.filter(~replay).drop("previous"), every, window_seconds)
    return direct.unionByName(closest_original(others))


DUPLICATE_SAVES_SQL = """
SELECT a.id, max(b.id) AS original_id,
       arg_max(CAST(floor((epoch_us(a.timestamp) - epoch_us(b.timestamp)) / 1000000.0)
                    AS BIGINT), b.id) AS seconds_after
FROM predictions a JOIN predictions b
  ON a.org_id IS NOT DISTINCT FROM b.org_id AND a.username IS NOT DISTINCT FROM b.username
 AND a.student_name IS NOT DISTINCT FROM b.student_name
 AND a.class_level IS NOT DISTINCT FROM b.class_level
 AND a.global_student_id IS NOT DISTINCT FROM b.global_student_id
 AND a.input_json IS NOT DISTINCT FROM b.input_json AND a.result IS NOT DISTINCT FROM b.result
 AND a.probability IS NOT DISTINCT FROM b.probability
 AND b.id < a.id AND b.timestamp <= a.timestamp
 AND b.timestamp >= a.timestamp - INTERVAL 120 SECOND
GROUP BY a.id
"""


# --------------------------------------------------------------------------- explanations

def _with_features(df: DataFrame) -> DataFrame:
    """Adds ``_f``: the stored features the rules read, parsed once per row."""
    return df.withColumn("_f", explained_struct(F.col("input_json")))


def certainty_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved prediction's probability classified as high, moderate or low certainty."""
    df = _predictions(spark, data_dir)
    return df.select("id", "probability", certainty_band(F.col("probability")).alias("band"))


CERTAINTY_BAND_SQL = """
SELECT id, probability,
       CASE WHEN probability IS NULL THEN NULL
            WHEN probability > 0.85 OR probability < 0.15 THEN 'high'
            WHEN probability BETWEEN 0.65 AND 0.85 OR probability BETWEEN 0.15 AND 0.35
              THEN 'moderate'
            ELSE 'low' END AS band
FROM predictions
"""


def reason_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered positive and negative reasons of each prediction, from its stored features."""
    df = _with_features(_predictions(spark, data_dir).select("id", "input_json"))
    positives, negatives = reason_columns(struct_features("_f"))
    return df.select("id", positives.alias("positives"), negatives.alias("negatives"))


def expected_explanations(df: DataFrame) -> DataFrame:
    """Adds ``expected``: the explanation the current rules write for each row with a
    result and a probability (NULL otherwise)."""
    df = _with_features(df)
    positives, negatives = reason_columns(struct_features("_f"))
    text = explanation_text(F.col("result") == "Pass", F.col("probability"), positives,
                            negatives)
    ok = F.col("result").isNotNull() & F.col("probability").isNotNull()
    return df.withColumn("expected", F.when(ok, text)).drop("_f")


def explanation_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain-language explanation of every prediction with a result and probability."""
    df = _predictions(spark, data_dir).filter(
        F.col("result").isNotNull() & F.col("probability").isNotNull())
    return expected_explanations(df.select("id", "result", "probability", "input_json")).select(
        "id", F.col("expected").alias("explanation"))


def explanation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions whose stored explanation differs from what the current rules write."""
    df = expected_explanations(_predictions(spark, data_dir).select(
        "id", "org_id", "timestamp", "result", "probability", "input_json", "explanation"))
    # The differing rows are emitted by exploding a zero-or-one element array in
    # the same projection that writes the text: a filter on ``expected`` would be
    # pushed below that projection and evaluate the whole text twice per row.
    row = F.struct("id", "org_id", "timestamp", F.col("explanation").alias("stored"),
                   "expected")
    differs = ~F.col("explanation").eqNullSafe(F.col("expected"))
    return (df.select(F.explode(F.when(differs, F.array(row)).otherwise(F.array()))
                       .alias("_r"))
              .select("_r.*"))


def subject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per prediction and stored subject mark: display name, mark, and whether
    it reaches the pass mark of 40."""
    df = _predictions(spark, data_dir)
    marks = df.select("id", F.explode(json_features(F.col("input_json"))).alias("key", "mark"))
    marks = marks.filter(F.col("key").endswith("_score"))
    name = F.regexp_replace(F.col("key"), "_score$", "")
    subject = F.concat(F.upper(F.substring(name, 1, 1)), F.substring(name, 2, 1 << 30))
    return marks.select("id", subject.alias("subject"), F.col("mark").cast("double").alias("mark"),
                        (F.col("mark") >= 40).alias("passed"))


def feature_profile_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average of each stored feature per class group and predicted result."""
    df = _predictions(spark, data_dir)
    kv = df.select("class_group", "result",
                   F.explode(json_features(F.col("input_json"))).alias("feature", "value"))
    return (kv.groupBy("class_group", "result", "feature")
              .agg(F.count("value").alias("rows"),
                   F.avg("value").alias("mean_value"),
                   F.count(F.when(F.col("value") == 0, 1)).alias("zero_rows")))
