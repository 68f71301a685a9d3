"""Reports about schools and accounts: listings, access audit, footprints, the
platform dashboard, dangling school references and invitation status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import timestamp_ntz
from ..sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def list_users(spark: SparkSession, data_dir: str, org: int | None = None) -> DataFrame:
    """One school's users, or every user (NULL schools included), values unchanged."""
    df = _t(spark, data_dir, "users")
    if org is not None:
        df = df.filter(F.col("org_id") == F.lit(org))
    return df.select("id", "username", "role", "subject", "org_id")


LIST_USERS_SQL = "SELECT id, username, role, subject, org_id FROM users"


def list_organizations(spark: SparkSession, data_dir: str, own_org: int | None = 1) -> DataFrame:
    """Schools with id, name and code, without the caller's own school when given."""
    df = _t(spark, data_dir, "organizations")
    if own_org is not None:
        df = df.filter(F.col("id") != F.lit(own_org))
    return df.select("id", "org_name", "org_code")


LIST_ORGANIZATIONS_SQL = "SELECT id, org_name, org_code FROM organizations WHERE id <> 1"


def attach_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user with the name and admin email of their school (NULL when unknown)."""
    users = _t(spark, data_dir, "users")
    orgs = _t(spark, data_dir, "organizations").select(
        F.col("id").alias("_org"), "org_name", "admin_email")
    return (users.join(orgs, users["org_id"] == orgs["_org"], "left")
                 .select("id", "username", "role", "org_id", "org_name", "admin_email"))


ATTACH_ORG_SQL = """
SELECT u.id, u.username, u.role, u.org_id, o.org_name, o.admin_email
FROM users u LEFT JOIN organizations o ON u.org_id = o.id
"""


def account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access audit: super_admins are active; anyone else is deactivated when their
    school is missing or not active (false or NULL)."""
    users = _t(spark, data_dir, "users")
    orgs = _t(spark, data_dir, "organizations").select(F.col("id").alias("_org"), "is_active")
    joined = users.join(orgs, users["org_id"] == orgs["_org"], "left")
    status = (F.when(F.col("role") == "super_admin", F.lit("active"))
               .when(F.col("is_active").eqNullSafe(F.lit(True)), F.lit("active"))
               .otherwise(F.lit("deactivated")))
    return joined.select("id", "username", "role", "org_id", status.alias("status"))


ACCOUNT_STATUS_SQL = """
SELECT u.id, u.username, u.role, u.org_id,
       CASE WHEN u.role = 'super_admin' THEN 'active'
            WHEN o.is_active IS NOT DISTINCT FROM TRUE THEN 'active'
            ELSE 'deactivated' END AS status
FROM users u LEFT JOIN organizations o ON u.org_id = o.id
"""


def footprint(orgs: DataFrame, users: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per school: name, admin email, user count and prediction count.

    Each table is counted per school before joining, so the counts never
    multiply each other, and the shuffles carry one row per school.
    """
    user_counts = users.groupBy(F.col("org_id").alias("_u_org")).agg(
        F.count(F.lit(1)).alias("total_users"))
    pred_counts = predictions.groupBy(F.col("org_id").alias("_p_org")).agg(
        F.count(F.lit(1)).alias("total_predictions"))
    return (orgs.select(F.col("id").alias("org_id"), "org_name", "admin_email")
                .join(user_counts, F.col("org_id") == F.col("_u_org"), "left")
                .join(pred_counts, F.col("org_id") == F.col("_p_org"), "left")
                .select("org_id", "org_name", "admin_email",
                        F.coalesce("total_users", F.lit(0)).cast("bigint").alias("total_users"),
                        F.coalesce("total_predictions", F.lit(0)).cast("bigint")
                         .alias("total_predictions")))


def org_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: name, admin email, number of users and number of predictions."""
    return footprint(_t(spark, data_dir, "organizations"), _t(spark, data_dir, "users"),
                     _t(spark, data_dir, "predictions"))


ORG_FOOTPRINT_SQL = """
SELECT o.id AS org_id, o.org_name, o.admin_email,
       coalesce(u.n, 0) AS total_users, coalesce(p.n, 0) AS total_predictions
FROM organizations o
LEFT JOIN (SELECT org_id, count(*) n FROM users GROUP BY org_id) u ON u.org_id = o.id
LEFT JOIN (SELECT org_id, count(*) n FROM predictions GROUP BY org_id) p ON p.org_id = o.id
"""


def platform_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure as (section, label, org_id, value).

    totals: row counts of organizations, users and predictions; result and
    role: counts per value (NULL is its own label); org: predictions per
    school, 0 when none, schools sharing a name kept apart by id.

    Predictions, the largest table, are scanned once: one grouping-sets
    aggregate yields the total, the per-result and the per-school counts.
    """
    orgs = _t(spark, data_dir, "organizations")
    users = _t(spark, data_dir, "users")
    preds = _t(spark, data_dir, "predictions").select("result", "org_id")
    no_org = F.lit(None).cast("bigint")

    pred_counts = (preds.groupingSets([[], ["result"], ["org_id"]], "result", "org_id")
                        .agg(F.count(F.lit(1)).alias("value"),
                             F.grouping_id().alias("_set")))
    # grouping_id bits: result is bit 1, org_id bit 0; a set bit means "not grouped".
    section = (F.when(F.col("_set") == 3, F.lit("totals"))
                .when(F.col("_set") == 1, F.lit("result")).otherwise(F.lit("org")))
    pred_rows = pred_counts.select(
        section.alias("_section"),
        F.when(F.col("_set") == 3, F.lit("predictions")).otherwise(F.col("result"))
         .alias("_label"),
        F.when(F.col("_set") == 2, F.col("org_id")).alias("_org"), F.col("value").alias("_n"))
    # An empty table has no groups, not even a total; a zero added to the total gives one.
    none = spark.createDataFrame([("totals", "predictions", None, 0)], pred_rows.schema)
    pred_rows = (pred_rows.unionByName(none).groupBy("_section", "_label", "_org")
                          .agg(F.sum("_n").alias("_n")))
    # The aggregate is used once: per-school rows meet their school in a full outer
    # join (schools without predictions get 0; predictions of missing schools drop
    # out of the org section), and the other sections pass through unmatched.
    o = orgs.select(F.col("id").alias("_id"), "org_name")
    joined = pred_rows.join(o, (F.col("_section") == "org") & (F.col("_org") == F.col("_id")),
                            "full_outer")
    from_orgs = F.col("_id").isNotNull()
    pred_part = joined.filter(from_orgs | (F.col("_section") != "org")).select(
        F.when(from_orgs, F.lit("org")).otherwise(F.col("_section")).alias("section"),
        F.when(from_orgs, F.col("org_name")).otherwise(F.col("_label")).alias("label"),
        F.when(from_orgs, F.col("_id")).otherwise(no_org).alias("org_id"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("value"))

    def total(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("totals").alias("section"), F.lit(label).alias("label"),
            no_org.alias("org_id"), "value")

    roles = users.groupBy("role").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("role").alias("section"), F.col("role").alias("label"), no_org.alias("org_id"),
        "value")
    return (total(orgs, "organizations").unionByName(total(users, "users"))
            .unionByName(roles).unionByName(pred_part))


PLATFORM_DASHBOARD_SQL = """
SELECT 'totals' AS section, 'organizations' AS label, CAST(NULL AS BIGINT) AS org_id,
       count(*) AS value FROM organizations
UNION ALL SELECT 'totals', 'users', NULL, count(*) FROM users
UNION ALL SELECT 'totals', 'predictions', NULL, count(*) FROM predictions
UNION ALL SELECT 'result', result, NULL, count(*) FROM predictions GROUP BY result
UNION ALL SELECT 'role', role, NULL, count(*) FROM users GROUP BY role
UNION ALL
SELECT 'org', o.org_name, o.id, coalesce(p.n, 0)
FROM organizations o
LEFT JOIN (SELECT org_id, count(*) n FROM predictions GROUP BY org_id) p ON p.org_id = o.id
"""

# (table, column) pairs that hold a school id.
SCHOOL_REFERENCES = [
    ("users", "org_id"),
    ("predictions", "org_id"),
    ("record_requests", "requesting_org_id"),
    ("record_requests", "source_org_id"),
    ("invites", "org_id"),
    ("org_withdraw_requests", "org_id"),
    ("roster_batches", "org_id"),
]


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (table, column) holding a school id: rows and distinct values pointing at
    no existing school, and rows with NULL there; one row per pair, zeros included.

    Each table is read once and counted per school before it meets the schools, so
    the largest school is one row of that join.
    """
    known = _t(spark, data_dir, "organizations").select(F.col("id").alias("_known")).distinct()
    columns_of: dict[str, list[str]] = {}
    for table, column in SCHOOL_REFERENCES:
        columns_of.setdefault(table, []).append(column)
    parts = []
    for table, columns in columns_of.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("org"))
                          for c in columns])
        counts = (_t(spark, data_dir, table).select(F.inline(cells))
                  .groupBy("column_name", "org").agg(F.count(F.lit(1)).alias("n")))
        none = spark.createDataFrame([(c, None, 0) for c in columns], counts.schema)
        orphan = F.col("org").isNotNull() & F.col("_known").isNull()
        parts.append(counts.unionByName(none)
                     .join(known, F.col("org") == F.col("_known"), "left")
                     .groupBy("column_name")
                     .agg(F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"),
                          F.count(F.when(orphan, 1)).alias("orphan_ids"),
                          F.sum(F.when(F.col("org").isNull(), F.col("n")).otherwise(0))
                           .alias("null_rows"))
                     .select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE r.{c} IS NOT NULL AND o.id IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN r.{c} IS NOT NULL AND o.id IS NULL THEN r.{c} END) AS orphan_ids,
       count(*) FILTER (WHERE r.{c} IS NULL) AS null_rows
FROM {t} r LEFT JOIN (SELECT DISTINCT id FROM organizations) o ON r.{c} = o.id"""
    for t, c in SCHOOL_REFERENCES)


INVITE_SUMMARY_AS_OF = "2024-06-01 00:00:00"


def invite_status_summary(spark: SparkSession, data_dir: str,
                          as_of: str = INVITE_SUMMARY_AS_OF) -> DataFrame:
    """Per school: invitations created by ``as_of`` and how many are used, expired
    unused, or still valid at that time."""
    at = timestamp_ntz(as_of)
    inv = _t(spark, data_dir, "invites").filter(F.col("created_at") <= at)
    used = F.col("used") == 1
    expired = ~used.eqNullSafe(F.lit(True)) & (at > F.col("expires_at"))
    return (inv.groupBy("org_id")
               .agg(F.count(F.lit(1)).alias("issued"),
                    F.count(F.when(used, 1)).alias("used"),
                    F.count(F.when(expired, 1)).alias("expired"))
               .withColumn("valid", F.col("issued") - F.col("used") - F.col("expired")))


INVITE_STATUS_SUMMARY_SQL = """
SELECT org_id, count(*) AS issued,
       count(*) FILTER (WHERE used = 1) AS used,
       count(*) FILTER (WHERE used IS DISTINCT FROM 1
                        AND TIMESTAMP '2024-06-01 00:00:00' > expires_at) AS expired,
       count(*) FILTER (WHERE used IS DISTINCT FROM 1
                        AND NOT (TIMESTAMP '2024-06-01 00:00:00' > expires_at)) AS valid
FROM invites WHERE created_at <= TIMESTAMP '2024-06-01 00:00:00' GROUP BY org_id
"""


def pending_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending withdrawal requests with the school's name; missing schools drop out."""
    req = _t(spark, data_dir, "org_withdraw_requests").filter(F.col("status") == "pending")
    orgs = _t(spark, data_dir, "organizations").select(F.col("id").alias("_org"), "org_name")
    return (req.join(orgs, req["org_id"] == orgs["_org"], "inner")
               .select("id", "org_id", "org_name", "reason", "status", "timestamp"))


PENDING_WITHDRAWALS_SQL = """
SELECT w.id, w.org_id, o.org_name, w.reason, w.status, w.timestamp
FROM org_withdraw_requests w JOIN organizations o ON w.org_id = o.id
WHERE w.status = 'pending'
"""
