"""Ordered sign-up claims, decided as if handled one at a time, but computed in bulk.

Claims are handled in (claimed_at, claim_id) order, and each outcome depends
on what earlier claims did. Both jobs are written so no task ever walks the
claims one by one:

* Invites: an invite is used up by the first claim that finds it neither used
  nor expired; whether that claim creates an account depends only on whether
  its username was taken before, which is the first such claim per username.
  Two grouped minimums answer both.
* School admin seats: a claim takes a seat only if no earlier accepted claim
  took the same school or the same username. That is a greedy matching in
  claim order. It is found in rounds: a claim that comes first among the
  remaining claims of both its school and its username is certainly accepted;
  accepted claims remove the later claims they conflict with. Each round is two
  grouped minimums and two joins. A few rounds settle all but long chains, in
  which each claim hangs on the one before. These are split into groups that
  share no school and no username, and each group is settled in claim order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from .components import connected

ORDER = ["claimed_at", "claim_id"]
ROUNDS = 4


def _order_key(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c) for c in ORDER])


def invite_outcomes(claims: DataFrame, invites: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of each invite claim: no_match, used, expired, username_taken or added.

    ``claims`` are deduplicated claims of kind invite. A claim matches the invite
    whose token equals the trimmed, upper-cased code and whose email equals the
    trimmed claim email (case kept). Returns claim columns plus invite_id,
    invite role/subject/org and outcome.
    """
    inv = invites.select(F.col("id").alias("invite_id"), F.col("invite_token").alias("_token"),
                         F.col("email").alias("_inv_email"), F.col("used").alias("_used"),
                         "expires_at", F.col("role").alias("invite_role"),
                         F.col("subject").alias("invite_subject"),
                         F.col("org_id").alias("invite_org_id"))
    c = claims.withColumn("_code", F.upper(F.trim(F.col("code")))) \
              .withColumn("_email", F.trim(F.col("email")))
    matched = c.join(inv, (c["_code"] == inv["_token"]) & (c["_email"] == inv["_inv_email"]),
                     "left")
    fresh = (F.col("invite_id").isNotNull() & ~(F.col("_used") == 1).eqNullSafe(F.lit(True))
             & ~(F.col("claimed_at") > F.col("expires_at")).eqNullSafe(F.lit(True)))
    # The consumer of an invite: its first claim that finds it unused and unexpired.
    consumers = (matched.filter(fresh).groupBy(F.col("invite_id").alias("_cinv"))
                        .agg(F.min(_order_key()).alias("_consumer")))
    decided = matched.join(consumers, matched["invite_id"] == consumers["_cinv"], "left")
    me = _order_key()
    is_consumer = F.col("_consumer").isNotNull() & (me == F.col("_consumer"))
    after_consumer = F.col("_consumer").isNotNull() & (me > F.col("_consumer"))
    known_users = (users.select(F.col("username").alias("_existing"))
                        .filter(F.col("_existing").isNotNull()).distinct())
    decided = decided.join(known_users, decided["username"] == known_users["_existing"], "left")
    # Among consumers whose username is free, the first per username creates the account.
    free = is_consumer & F.col("_existing").isNull() & F.col("username").isNotNull()
    firsts = (decided.filter(free).groupBy(F.col("username").alias("_fu"))
                    .agg(F.min(_order_key()).alias("_first")))
    decided = decided.join(firsts, decided["username"] == firsts["_fu"], "left")
    added = is_consumer & (
        F.col("username").isNull()
        | (F.col("_existing").isNull() & (me == F.col("_first"))))
    outcome = (F.when(F.col("invite_id").isNull(), F.lit("no_match"))
                .when((F.col("_used") == 1) | after_consumer, F.lit("used"))
                .when(~is_consumer, F.lit("expired"))
                .when(added, F.lit("added"))
                .otherwise(F.lit("username_taken")))
    return decided.select(*claims.columns, "invite_id", "invite_role", "invite_subject",
                         "invite_org_id", outcome.alias("outcome"))


def admin_seat_outcomes(claims: DataFrame, orgs: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of each school-code claim: unknown_code, has_admin, username_taken or
    accepted. ``claims`` are deduplicated claims of kind org_code; the trimmed code
    must equal an org_code exactly. Returns claim columns plus org_id and outcome."""
    codes = orgs.select(F.col("id").alias("org_id"), F.col("org_code").alias("_code"))
    c = claims.withColumn("_trimmed", F.trim(F.col("code")))
    c = c.join(codes, c["_trimmed"] == codes["_code"], "left").drop("_code", "_trimmed")
    admins = (users.filter(F.col("role") == "admin").select(F.col("org_id").alias("_aorg"))
                   .filter(F.col("_aorg").isNotNull()).distinct())
    existing = (users.select(F.col("username").alias("_existing"))
                     .filter(F.col("_existing").isNotNull()).distinct())
    c = (c.join(admins, c["org_id"] == admins["_aorg"], "left")
          .join(existing, c["username"] == existing["_existing"], "left"))
    candidates = c.filter(F.col("org_id").isNotNull() & F.col("_aorg").isNull()
                          & F.col("_existing").isNull()).select("claim_id", "claimed_at",
                                                                  "org_id", "username")
    accepted = greedy_matching(candidates)
    acc = accepted.select(F.col("claim_id").alias("_acc_id"))
    # Reasons for the rest: the first rule that applies in claim order.
    by_org = accepted.select(F.col("org_id").alias("_ao"), F.struct(
        F.col("claimed_at"), F.col("claim_id")).alias("_ak"))
    by_user = accepted.select(F.col("username").alias("_au"), F.struct(
        F.col("claimed_at"), F.col("claim_id")).alias("_uk"))
    org_first = by_org.groupBy("_ao").agg(F.min("_ak").alias("_org_taken_at"))
    user_first = by_user.filter(F.col("_au").isNotNull()).groupBy("_au").agg(
        F.min("_uk").alias("_user_taken_at"))
    j = (c.join(acc, c["claim_id"] == acc["_acc_id"], "left")
          .join(org_first, c["org_id"] == org_first["_ao"], "left")
          .join(user_first, c["username"] == user_first["_au"], "left"))
    me = _order_key()
    outcome = (F.when(F.col("org_id").isNull(), F.lit("unknown_code"))
                .when(F.col("_acc_id").isNotNull(), F.lit("accepted"))
                .when(F.col("_aorg").isNotNull() | (F.col("_org_taken_at") < me),
                      F.lit("has_admin"))
                .otherwise(F.lit("username_taken")))
    return j.select(*claims.columns, "org_id", outcome.alias("outcome"))


def greedy_matching(candidates: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Claims accepted when taken in (claimed_at, claim_id) order, each needing a
    school and a username no earlier accepted claim holds (NULL usernames clash
    with nothing). See the module docstring."""
    remaining = checkpoint(candidates.withColumn("_k", _order_key()))
    accepted = []
    for _ in range(rounds):
        if remaining.isEmpty():
            break
        org_min = remaining.groupBy(F.col("org_id").alias("_o")).agg(F.min("_k").alias("_om"))
        user_min = (remaining.filter(F.col("username").isNotNull())
                             .groupBy(F.col("username").alias("_u"))
                             .agg(F.min("_k").alias("_um")))
        r = (remaining.join(org_min, remaining["org_id"] == org_min["_o"], "left")
                      .join(user_min, remaining["username"] == user_min["_u"], "left"))
        winners = checkpoint(
            r.filter((F.col("_k") == F.col("_om"))
                     & (F.col("_um").isNull() | (F.col("_k") == F.col("_um"))))
             .select("claim_id", "claimed_at", "org_id", "username", "_k"))
        accepted.append(winners.drop("_k"))
        taken_orgs = winners.select(F.col("org_id").alias("_to")).distinct()
        taken_users = (winners.filter(F.col("username").isNotNull())
                              .select(F.col("username").alias("_tu")).distinct())
        remaining = checkpoint(
            remaining.join(taken_orgs, remaining["org_id"] == taken_orgs["_to"], "left_anti")
                     .join(taken_users, remaining["username"] == taken_users["_tu"],
                           "left_anti"))
    else:
        if not remaining.isEmpty():
            accepted.append(_settled(remaining))
    return reduce(DataFrame.unionByName, accepted, candidates.limit(0))


def _settled(claims: DataFrame) -> DataFrame:
    """The accepted ones of ``claims``, each group of connected claims in its order.

    Rows pass through a task one after another; it remembers the schools and usernames
    taken in the group at hand.
    """
    school = F.xxhash64(F.lit("school"), "org_id")
    links = claims.select(school.alias("a"), F.when(F.col("username").isNotNull(), F.xxhash64(
        F.lit("username"), "username")).otherwise(school).alias("b"))
    roots = connected(links)
    grouped = (claims.withColumn("_school", school)
                     .join(roots, F.col("_school") == F.col("node"), "left")
                     .select("claim_id", "claimed_at", "org_id", "username",
                             F.coalesce("root", "_school").alias("_group")))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, schools, names = None, set(), set()
        for batch in batches:
            free = []
            for own, org, name in zip(*[batch[c].to_pylist() for c in ("_group", "org_id", "username")]):
                if own != group:
                    group, schools, names = own, set(), set()
                free.append(org not in schools and name not in names)
                if free[-1]:
                    schools.add(org)
                    names.update([name] if name is not None else [])
            yield batch.filter(pa.array(free, pa.bool_()))

    return (grouped.repartition("_group").sortWithinPartitions("_group", *ORDER)
                   .mapInArrow(settle, grouped.schema).drop("_group"))
