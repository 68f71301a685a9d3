"""Model jobs: training, roster checks, scoring, saving to the history, re-scoring.

Models are trained by ``train_outcome_models`` or ``train_from_csv`` and kept under the
shared work folder (``<spark.checkpoint.dir>/gradewise/models/<data key>``). Every job that
scores loads them from there and fails where there are none.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.explain import explanation_text, json_features, reason_columns
from ..functions.features import (BOOLEAN_COLUMNS, CATEGORICAL_COLUMNS, GROUP_FEATURES, GROUPS,
                                  class_group, plain_number)
from ..functions.time import timestamp_ntz
from ..operators import forest as FO
from ..operators.history_store import HistoryStore
from ..operators.vocabulary import Vocabularies, fit_vocabularies
from ..session import checkpoint, run_dir, shared_dir, state_dir
from ..sources.csv import read_csv_table
from ..sources.roster import bind_roster, validate_roster
from ..sources.sinks import export_csv, write_table
from ..sources.tables import column_names, fingerprint, read_or_empty, read_table

ALL_FEATURES = list(dict.fromkeys(f for g in GROUPS for f in GROUP_FEATURES[g]))


def models_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the models of the training file as it is now are kept; a changed file has
    a folder of its own, so it is trained anew."""
    return f"{state_dir(spark, 'models', data_dir)}/{fingerprint(spark, data_dir, 'students')}"


def outcome_models(spark: SparkSession, data_dir: str) -> FO.OutcomeModels:
    """The published group models of a data folder. Fails where there are none."""
    found = FO.load(spark, models_dir(spark, data_dir))
    if found is None:
        raise RuntimeError(f"no models for the training file in {data_dir}; "
                           "run train_outcome_models first")
    return found[0]


def salt(spark: SparkSession) -> str:
    """Secret mixed into student ids, from ``spark.gradewise.studentIdSalt``.

    Without one, an id can be computed from a student's name, school and class. So where
    none is set, one is drawn at random and kept beside the histories, which hold names and
    ids anyway. Only a ``local[...]`` session, as in trials, does without.
    """
    secret = spark.conf.get("spark.gradewise.studentIdSalt", "")
    if secret or spark.sparkContext.master.startswith("local"):
        return secret
    return kept_secret(spark, f"{shared_dir(spark)}/gradewise/student-id-salt")


def kept_secret(spark: SparkSession, path: str) -> str:
    """The secret in the folder ``path``, drawn at random if there is none yet. Should two
    sessions draw one at once, the smaller one stays; ids given before that are kept."""
    def kept() -> str | None:
        return read_or_empty(spark, path, "secret string").agg(F.min("secret")).first()[0]

    if kept() is None:
        spark.createDataFrame([(secrets.token_hex(32),)], "secret string") \
             .coalesce(1).write.mode("append").parquet(path)
    return kept()


# --------------------------------------------------------------------------- training

TRAINING_REPORT = ("class_group string, training_rows bigint, pass_rows bigint, num_trees int, "
                   "features array<string>")


def train_outcome_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the three group forests and report, per group, the usable
    training rows, how many are labelled pass, the tree count and feature order.

    Training is deterministic, so models of the training file as it is now are not
    trained again.
    """
    folder = models_dir(spark, data_dir)
    found = FO.load(spark, folder) or FO.train(read_table(spark, data_dir, "students"), folder)
    return _training_report(spark, found[1])


def _training_report(spark: SparkSession, stats: list[dict]) -> DataFrame:
    columns = TRAINING_REPORT.replace(",", "").split()[::2]
    return spark.createDataFrame([[s[c] for c in columns] for s in stats], TRAINING_REPORT)


def train_from_csv(spark: SparkSession, files: str, store: str) -> DataFrame:
    """Train the group forests from labelled CSV files with a header, publish them in the
    folder ``store``, and report as :func:`train_outcome_models` does.

    Columns are found by name; further ones are ignored. The files are read once.
    """
    students = write_table(read_csv_table(spark, files, "students").select(*column_names("students")),
                           f"{run_dir(spark, 'train_from_csv')}/students")
    return _training_report(spark, FO.train(students, store)[1])


# --------------------------------------------------------------------------- rosters

def roster_validation(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """Every roster row that breaks an entry-form limit, with its list of problems.
    Rejected rows, with their cells, are written to a quarantine table."""
    bound = bind_roster(read_table(spark, data_dir, "roster_rows"),
                        read_table(spark, data_dir, "roster_batches"))
    rejected = validate_roster(bound).filter(F.col("problem_count") > 0)
    if store:
        rejected = write_table(rejected, f"{run_dir(spark, 'roster_validation')}/quarantine")
    return rejected.select("batch_id", "row_id", "problems", "problem_count")


def roster_features(bound: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Adds every model feature as a double: numeric cells parsed, categorical cells
    coded leniently (unseen, empty or NULL give 0); a column absent from the
    header is 0."""
    categories = [f for f in ALL_FEATURES if f in CATEGORICAL_COLUMNS]
    coded = vocabularies.encode(bound, categories, unknown=0)
    cols = [F.when(F.col(f"has_{f}"), F.col(f).cast("double") if f in categories
                   else plain_number(F.col(f))).otherwise(F.lit(0.0)).alias(f)
            for f in ALL_FEATURES]
    return coded.select(*[c for c in bound.columns if c not in ALL_FEATURES], *cols)


def features_json(group: Column) -> Column:
    """The group's features, in model order, as a JSON object."""
    out = None
    for g in GROUPS:
        js = F.to_json(F.struct(*[F.col(f) for f in GROUP_FEATURES[g]]),
                       {"ignoreNullFields": "false"})
        out = F.when(group == g, js) if out is None else out.when(group == g, js)
    return out


def explained(df: DataFrame, p: Column) -> Column:
    """Explanation of a scored roster row from its aligned, encoded features."""
    feats = {f: F.col(f) for f in ALL_FEATURES}
    positives, negatives = reason_columns(feats, with_hours=F.col("class_group") != "primary")
    return explanation_text(p > 0.5, p, positives, negatives)


def default_name() -> Column:
    """The name cell, or ``Student_<row_id + 1>`` when the header has no name column."""
    return (F.when(F.col("has_student_name"), F.coalesce(F.col("student_name"), F.lit("")))
             .otherwise(F.concat(F.lit("Student_"), (F.col("row_id") + 1).cast("string"))))


def history_store(spark: SparkSession, data_dir: str, kind: str) -> HistoryStore:
    """The history store of a data folder; ``kind`` keeps independent stores apart."""
    return HistoryStore(spark, state_dir(spark, kind, data_dir),
                        read_table(spark, data_dir, "predictions"), salt(spark),
                        fingerprint(spark, data_dir, "predictions"))


def _saved_at(saved_at: str | None) -> Column:
    when = saved_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return timestamp_ntz(when)


def scored_roster_rows(spark: SparkSession, data_dir: str, roster_rows: DataFrame,
                       folder: str, saved_at: str | None = None,
                       models: FO.OutcomeModels | None = None) -> DataFrame:
    """Bind, check, score and explain roster rows, ready to append to the history.

    Checked rows are stored in ``folder``/checked: a filter on the outcome of the checks would
    otherwise repeat them for each use of their results. Rows failing validation are written
    to ``folder``/quarantine. Scored rows are stored in ``folder``/scored before anything else
    is derived from them: forest scoring is the expensive step and is never recomputed, and
    the explanation plan starts from a plain scan.
    """
    models = models or outcome_models(spark, data_dir)
    bound = bind_roster(roster_rows, read_table(spark, data_dir, "roster_batches"))
    checked = write_table(validate_roster(bound), f"{folder}/checked")
    write_table(checked.filter(F.col("problem_count") > 0), f"{folder}/quarantine")
    valid = roster_features(checked.filter(F.col("problem_count") == 0), models.vocabularies)
    scored = write_table(
        FO.score(valid, models).select("batch_id", "row_id", "username", "has_student_name",
                                       "student_name", "class_level", "class_group", "org_id",
                                       *ALL_FEATURES, "pass_probability"),
        f"{folder}/scored")
    return _to_save(scored, default_name(), F.rint(F.col("pass_probability") * 1000) / 1000, saved_at)


def _to_save(scored: DataFrame, name: Column, probability: Column, saved_at: str | None) -> DataFrame:
    """Scored rows as the history stores them."""
    p = F.col("pass_probability")
    return scored.select(
        "batch_id", "row_id", "username", name.alias("student_name"), "class_level",
        "class_group", features_json(F.col("class_group")).alias("input_json"), "org_id",
        F.when(p > 0.5, F.lit("Pass")).otherwise(F.lit("Fail")).alias("result"),
        probability.alias("probability"), explained(scored, p).alias("explanation"),
        _saved_at(saved_at).alias("timestamp"))


SCORED_COLUMNS = ["batch_id", "row_id", "student_name", "global_student_id", "result",
                  "probability", "explanation"]


def score_roster_batches(spark: SparkSession, data_dir: str, saved_at: str | None = None,
                         export: bool = True) -> DataFrame:
    """Score every valid roster row with its class group's forest, explain it, give it
    a stable student id, append it to the history once, and export it as CSV.

    Rows failing validation go to a quarantine table instead. The probability is
    rounded to 3 places (halves to even on the scaled value); the result and the
    explanation use the unrounded probability.
    """
    folder = run_dir(spark, "score_roster_batches")
    rows = scored_roster_rows(spark, data_dir, read_table(spark, data_dir, "roster_rows"),
                              folder, saved_at)
    saved = history_store(spark, data_dir, "history").append(rows)
    out = saved.select(*SCORED_COLUMNS)
    if export:
        export_csv(out, f"{folder}/export")
    return out


STARTING_VALUES = {c: "True" for c in BOOLEAN_COLUMNS}  # of the entry form; all others are 0


def score_form_entries(spark: SparkSession, data_dir: str, entries: DataFrame,
                       saved_at: str | None = None) -> DataFrame:
    """Score students who were entered one at a time, explain each result and save it.

    ``entries`` holds (batch_id, row_id) as the entry's key, the school, teacher and class
    (org_id, username, class_level) and the form's fields as text; an untouched field is
    NULL and keeps its starting value. Entries are valid already: the form checks them.
    Unlike a roster's, the probability is not rounded, and a student without a name is
    ``Unnamed Student``. An entry is saved once, however often it is sent.
    """
    models, folder = outcome_models(spark, data_dir), run_dir(spark, "score_form_entries")
    entries = write_table(entries, f"{folder}/entries")
    filled = entries.dropDuplicates(["batch_id", "row_id"]).select(
        "batch_id", "row_id", "org_id", "username", "class_level", "student_name",
        class_group(F.col("class_level")).alias("class_group"),
        *[F.coalesce(F.col(f), F.lit(STARTING_VALUES.get(f))).alias(f) for f in ALL_FEATURES])
    flags = [F.col(f).isNotNull().alias(f"has_{f}") for f in ALL_FEATURES]
    features = write_table(roster_features(filled.select("*", *flags), models.vocabularies),
                           f"{folder}/features")
    scored = write_table(FO.score(features, models), f"{folder}/scored")
    name = F.coalesce(F.nullif("student_name", F.lit("")), F.lit("Unnamed Student"))
    rows = _to_save(scored, name, F.col("pass_probability"), saved_at)
    return history_store(spark, data_dir, "history-form").append(rows).select(*SCORED_COLUMNS)


PREVIEW_ROWS = 200


def batch_preview(spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` scored rows of every uploaded file, in file order, as
    :func:`score_roster_batches` would save them; a preview saves nothing to the history.
    Files without a scored row give none."""
    folder = run_dir(spark, "batch_preview")
    scored = write_table(
        scored_roster_rows(spark, data_dir, read_table(spark, data_dir, "roster_rows"), folder)
        .select("batch_id", "row_id", "student_name", "result", "probability", "explanation"),
        f"{folder}/preview")
    in_file = Window.partitionBy("batch_id").orderBy("row_id")
    return (scored.withColumn("position", F.row_number().over(in_file))
                  .where(F.col("position") <= rows)
                  .select("batch_id", "position", "row_id", "student_name", "result",
                          "probability", "explanation"))


def append_prediction_history(spark: SparkSession, data_dir: str,
                              saved_at: str | None = None) -> DataFrame:
    """Append every roster row to the history with a stand-in score, exercising the
    save path on its own: student ids reused or minted, ids above all existing
    ones in (batch_id, row_id) order, and nothing added twice on replay.

    Stand-in probability: ((row_id * 37) mod 201) / 200.
    """
    students = read_table(spark, data_dir, "students")
    vocab = Vocabularies(checkpoint(fit_vocabularies(students)))
    bound = bind_roster(read_table(spark, data_dir, "roster_rows"),
                        read_table(spark, data_dir, "roster_batches"))
    feats = roster_features(bound, vocab)
    p = ((F.col("row_id") * 37) % 201).cast("double") / 200
    rows = feats.select(
        "batch_id", "row_id", "username", default_name().alias("student_name"), "class_level",
        "class_group", features_json(F.col("class_group")).alias("input_json"), "org_id",
        F.when(p > 0.5, F.lit("Pass")).otherwise(F.lit("Fail")).alias("result"),
        p.alias("probability"), explained(feats, p).alias("explanation"),
        _saved_at(saved_at).alias("timestamp"))
    saved = history_store(spark, data_dir, "history-standin").append(rows)
    return saved.select("batch_id", "row_id", "id", "global_student_id", "student_name",
                        "org_id", "class_level", "result", "probability")


# --------------------------------------------------------------------------- history

def stored_features(df: DataFrame) -> DataFrame:
    """Adds every model feature from ``input_json`` (absent keys 0) and ``_parsed``."""
    m = json_features(F.col("input_json"))
    cols = [F.coalesce(F.try_element_at(m, F.lit(f)), F.lit(0.0)).alias(f)
            for f in ALL_FEATURES]
    return df.select(*df.columns, m.isNotNull().alias("_parsed"), *cols)


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-score each saved prediction's stored features with the current models and
    flag where the result would change. Unknown groups or unreadable features
    give NULL."""
    models = outcome_models(spark, data_dir)
    preds = read_table(spark, data_dir, "predictions").select("id", "class_group", "result",
                                                               "input_json")
    # Groups are chosen by the stored column, so each model's scan reads its own rows only.
    scored = FO.score(stored_features(preds), models)
    p = F.when(F.col("_parsed"), F.col("pass_probability"))
    new_result = F.when(p.isNotNull(), F.when(p > 0.5, F.lit("Pass")).otherwise(F.lit("Fail")))
    return scored.select("id", p.alias("new_probability"), new_result.alias("new_result"),
                         F.when(new_result.isNull(), F.lit(None).cast("boolean"))
                          .otherwise(~new_result.eqNullSafe(F.col("result"))).alias("changed"))
