"""The stored tables of the service and how to read them.

Every table is one Parquet dataset named ``<table>.parquet`` inside a data
folder. Reads go through ``spark.read.parquet`` so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Typed schemas of the stored tables (Spark DDL).
SCHEMAS = {
    "organizations": "id bigint, org_name string, org_code string, is_active boolean, "
                     "admin_email string",
    "users": "id bigint, username string, role string, subject string, org_id bigint",
    "students": "id bigint, first_name string, last_name string, email string, "
                "class_level int, class_group string, gender string, part_time_job string, "
                "extracurricular_activities string, career_aspiration string, "
                "absence_days int, weekly_self_study_hours int, math_score int, "
                "english_score int, physics_score int, biology_score int, "
                "chemistry_score int, history_score int, geography_score int",
    "roster_batches": "batch_id bigint, org_id bigint, username string, class_level int, "
                      "file_name string, header array<string>, uploaded_at timestamp_ntz",
    "roster_rows": "batch_id bigint, row_id bigint, student_name string, gender string, "
                   "part_time_job string, extracurricular_activities string, "
                   "career_aspiration string, absence_days string, "
                   "weekly_self_study_hours string, math_score string, english_score string, "
                   "physics_score string, biology_score string, chemistry_score string, "
                   "history_score string, geography_score string",
    "predictions": "id bigint, global_student_id string, username string, "
                   "student_name string, class_level int, class_group string, "
                   "input_json string, org_id bigint, result string, probability double, "
                   "explanation string, timestamp timestamp_ntz",
    "record_requests": "id bigint, requesting_org_id bigint, source_org_id bigint, "
                       "global_student_id string, status string, "
                       "requested_at timestamp_ntz, responded_at timestamp_ntz",
    "request_decisions": "decision_id bigint, request_id bigint, status string, "
                         "decided_by string, decided_at timestamp_ntz",
    "invites": "id bigint, invite_token string, email string, role string, subject string, "
               "org_id bigint, used int, expires_at timestamp_ntz, created_at timestamp_ntz",
    "signup_claims": "claim_id bigint, kind string, code string, email string, "
                     "username string, claimed_at timestamp_ntz",
    "org_withdraw_requests": "id bigint, org_id bigint, reason string, status string, "
                             "timestamp timestamp_ntz",
    "deactivated_organizations": "id bigint, org_name string, admin_email string, "
                                 "total_users bigint, total_predictions bigint, "
                                 "deactivated_at timestamp_ntz",
}

PREDICTION_COLUMNS = ["id", "global_student_id", "username", "student_name", "class_level",
                      "class_group", "input_json", "org_id", "result", "probability",
                      "explanation", "timestamp"]

REQUEST_COLUMNS = ["id", "requesting_org_id", "source_org_id", "global_student_id", "status",
                   "requested_at", "responded_at"]


def column_names(table: str) -> list[str]:
    return [field.split(" ", 1)[0] for field in SCHEMAS[table].split(", ")]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, with its columns in the documented order and types.

    Columns are bound by name, so files whose columns come in another order
    read the same; a column the file lacks is left out. Casting to the declared types is a no-op for files written
    with them and widens compatible ones (for example int ids to bigint).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    cols = []
    for field in schema.split(", "):
        col_name, col_type = field.split(" ", 1)
        if col_name in present:
            cols.append(df[col_name].cast(col_type).alias(col_name))
    return df.select(*cols)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_or_empty(spark: SparkSession, path: str, schema: str, kind: str = "parquet") -> DataFrame:
    """A table that a job may not have written yet: no rows while ``path`` does not
    exist. Any other failure is raised, so a storage fault never looks like no rows."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes whenever a file of the table is added, removed or written again."""
    files = spark.read.parquet(table_path(data_dir, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    total = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38, 0)"))).first()[0]
    return f"{int(total or 0) % (1 << 64):016x}"


def create_tables(spark: SparkSession, folder: str) -> list[str]:
    """Create every stored table as an empty Parquet dataset under ``folder`` unless it
    already exists; safe to repeat. Returns the tables created."""
    created = []
    for name in SCHEMAS:
        path = table_path(folder, name)
        try:
            spark.read.parquet(path).schema
            continue
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        empty_table(spark, name).write.mode("ignore").parquet(path)
        created.append(name)
    return created
