"""Students over time: their way through the classes of a school, and sudden drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import with_previous
from ..session import checkpoint
from ..sources.tables import read_table
from .history import STUDENT_KEY

# Names that stand for no particular student, as matched.
NO_NAME = r"^(\s*|unnamed student|student_[0-9]+)$"


def student_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive classes in which a school has predictions for one name.

    Every class gives a student a new global id, so students are followed by name:
    lower-cased, without outer spaces and with single spaces inside. Namesakes merge,
    and a missing class starts a new journey. Predictions without a school, class, time
    or real name are left out. Rows are first reduced to one per name and class.
    """
    name = F.trim(F.regexp_replace(F.lower("student_name"), " +", " "))
    known = (read_table(spark, data_dir, "predictions")
             .select("org_id", name.alias("name"), "class_level", "global_student_id",
                     F.struct("timestamp", "id", "result").alias("at"))
             .where("org_id is not null and class_level is not null and at.timestamp is not null")
             .where(~F.col("name").rlike(NO_NAME)))
    classes = known.groupBy("org_id", "name", "class_level").agg(
        F.collect_set("global_student_id").alias("ids"), F.count("*").alias("rows"),
        F.min("at").alias("first"), F.max("at").alias("last"))
    by_class = Window.partitionBy("org_id", "name").orderBy("class_level")
    return (classes.withColumn("run", F.col("class_level") - F.row_number().over(by_class))
                   .groupBy("org_id", "name", "run")
                   .agg(F.min("class_level").alias("first_class"),
                        F.max("class_level").alias("last_class"),
                        F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids"))))
                         .alias("student_ids"),
                        F.sum("rows").alias("predictions"),
                        F.min("first")["result"].alias("first_result"),
                        F.max("last")["result"].alias("last_result"))
                   .drop("run"))


STUDENT_JOURNEYS_SQL = r"""
WITH named AS (
  SELECT *, trim(regexp_replace(lower(student_name), ' +', ' ', 'g'), ' ') AS name
  FROM predictions
  WHERE org_id IS NOT NULL AND class_level IS NOT NULL AND timestamp IS NOT NULL),
known AS (
  SELECT *, class_level - dense_rank() OVER (PARTITION BY org_id, name ORDER BY class_level) AS run
  FROM named WHERE NOT regexp_full_match(name, '\s*|unnamed student|student_[0-9]+'))
SELECT org_id, name, min(class_level) AS first_class, max(class_level) AS last_class,
       coalesce(list_sort(list(DISTINCT global_student_id)
                          FILTER (WHERE global_student_id IS NOT NULL)), []) AS student_ids,
       count(*) AS predictions,
       min(struct_pack(t := timestamp, i := id, r := result)).r AS first_result,
       max(struct_pack(t := timestamp, i := id, r := result)).r AS last_result
FROM known GROUP BY org_id, name, run
"""


def at_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and month, how many students are at risk at its end, and who joined or left.

    A student counts from the first prediction on, and is at risk while the latest one says
    Fail. That changes only in months with a prediction of the student, so changes are
    counted there and added up over the school's calendar. Late rows count by their time;
    predictions without a school or time are left out.
    """
    month = F.trunc("timestamp", "month").alias("month")
    states = (read_table(spark, data_dir, "predictions").where("org_id is not null and timestamp is not null")
              .groupBy(*STUDENT_KEY, month)
              .agg((F.max_by("result", F.struct("timestamp", "id")) == "Fail").alias("fails")))
    before = F.lag("risk").over(Window.partitionBy(*STUDENT_KEY).orderBy("month"))
    changes = (states.withColumn("risk", F.coalesce("fails", F.lit(False))).withColumn("before", before)
                     .groupBy("org_id", "month")
                     .agg(F.count_if(F.col("before").isNull()).alias("joined"),
                          F.count_if(F.col("risk") & ~F.coalesce("before", F.lit(False))).alias("newly_at_risk"),
                          F.count_if(~F.col("risk") & F.coalesce("before", F.lit(False))).alias("no_longer_at_risk")))
    changes = checkpoint(changes)       # a row for each school and month
    end = changes.agg(F.max("month")).first()[0]
    calendar = changes.groupBy("org_id").agg(F.min("month").alias("first")).select(
        "org_id", F.explode(F.sequence("first", F.lit(end), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("org_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(changes, ["org_id", "month"], "left").fillna(0)
                    .select("org_id", "month", F.sum("joined").over(so_far).alias("students"),
                            F.sum(F.col("newly_at_risk") - F.col("no_longer_at_risk")).over(so_far)
                             .alias("at_risk"), "newly_at_risk", "no_longer_at_risk"))


AT_RISK_TREND_SQL = """
WITH p AS (
  SELECT *, CAST(date_trunc('month', timestamp) AS DATE) AS month FROM predictions
  WHERE org_id IS NOT NULL AND timestamp IS NOT NULL),
months AS (
  SELECT org_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT org_id, min(month) AS first, (SELECT max(month) FROM p) AS last FROM p GROUP BY org_id)),
states AS (
  SELECT m.org_id, m.month, student_name, class_level, global_student_id,
         coalesce(max(struct_pack(t := timestamp, i := id, r := result)).r = 'Fail', false) AS risk
  FROM months m JOIN p ON p.org_id = m.org_id AND p.month <= m.month GROUP BY ALL),
steps AS (
  SELECT *, coalesce(lag(risk) OVER (PARTITION BY org_id, student_name, class_level, global_student_id
                                     ORDER BY month), false) AS before FROM states)
SELECT org_id, month, count(*) AS students, count(*) FILTER (risk) AS at_risk,
       count(*) FILTER (risk AND NOT before) AS newly_at_risk,
       count(*) FILTER (before AND NOT risk) AS no_longer_at_risk
FROM steps GROUP BY org_id, month
"""


def result_drops(predictions: DataFrame) -> DataFrame:
    """Predictions of Fail right after a Pass of the same student, by time, ties by id.
    Predictions without a time are left out."""
    timed = predictions.where("timestamp is not null").select(
        *STUDENT_KEY, "timestamp", "id", "result", "probability")
    paired = with_previous(timed, STUDENT_KEY, ["timestamp", "id"], ["id", "result", "probability"])
    return paired.where("result = 'Fail' and previous.result = 'Pass'").select(
        "id", F.col("previous.id").alias("previous_id"), *STUDENT_KEY, "timestamp",
        (F.col("previous.probability") - F.col("probability")).alias("probability_drop"))


RESULT_DROPS_SQL = """
WITH p AS (
  SELECT *, lag(id) OVER student AS previous_id, lag(result) OVER student AS previous_result,
         lag(probability) OVER student AS previous_probability
  FROM predictions WHERE timestamp IS NOT NULL
  WINDOW student AS (PARTITION BY org_id, student_name, class_level, global_student_id
                     ORDER BY timestamp, id))
SELECT id, previous_id, org_id, student_name, class_level, global_student_id, timestamp,
       previous_probability - probability AS probability_drop
FROM p WHERE result = 'Fail' AND previous_result = 'Pass'
"""
