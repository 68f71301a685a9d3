import pytest
from pyspark.sql import functions as F
from gradewise.operators import claims, components
from gradewise.operators.claims import admin_seat_outcomes, greedy_matching, invite_outcomes


def _rows(spark, data_dir, name):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]


def _ordered_claims(claims, kind):
    seen, out = set(), []
    for c in sorted((c for c in claims if c["kind"] == kind),
                    key=lambda c: (c["claimed_at"], c["claim_id"])):
        key = tuple(sorted(c.items()))
        if key not in seen:
            seen.add(key)
            out.append(c)
    return out


def brute_invites(claims, invites, users):
    """One claim at a time, as the sign-up form handles them."""
    taken = {u["username"] for u in users if u["username"] is not None}
    used = {i["id"]: i["used"] == 1 for i in invites}
    out = {}
    for c in _ordered_claims(claims, "invite"):
        code = c["code"].strip(" ").upper() if c["code"] is not None else None
        email = c["email"].strip(" ") if c["email"] is not None else None
        inv = next((i for i in invites if i["invite_token"] == code and i["email"] == email),
                   None)
        if inv is None:
            out[c["claim_id"]] = (None, "no_match")
        elif used[inv["id"]]:
            out[c["claim_id"]] = (inv["id"], "used")
        elif c["claimed_at"] > inv["expires_at"]:
            out[c["claim_id"]] = (inv["id"], "expired")
        else:
            used[inv["id"]] = True
            if c["username"] is not None and c["username"] in taken:
                out[c["claim_id"]] = (inv["id"], "username_taken")
            else:
                taken.add(c["username"]) if c["username"] is not None else None
                out[c["claim_id"]] = (inv["id"], "added")
    return out


def brute_admins(claims, orgs, users):
    taken = {u["username"] for u in users if u["username"] is not None}
    with_admin = {u["org_id"] for u in users if u["role"] == "admin" and u["org_id"] is not None}
    out = {}
    for c in _ordered_claims(claims, "org_code"):
        code = c["code"].strip(" ") if c["code"] is not None else None
        org = next((o for o in orgs if o["org_code"] == code), None)
        if org is None:
            out[c["claim_id"]] = (None, "unknown_code")
        elif org["id"] in with_admin:
            out[c["claim_id"]] = (org["id"], "has_admin")
        elif c["username"] is not None and c["username"] in taken:
            out[c["claim_id"]] = (org["id"], "username_taken")
        else:
            with_admin.add(org["id"])
            if c["username"] is not None:
                taken.add(c["username"])
            out[c["claim_id"]] = (org["id"], "accepted")
    return out


def test_admin_seat_chain_of_conflicts(spark):
    # Claim 1 takes school 1 with name u; claim 2 wants school 2 with u (taken);
    # claim 3 then gets school 2; claim 4 wants school 1 (has admin now).
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    claims = spark.createDataFrame([
        (1, "org_code", "c1", "e", "u", t), (2, "org_code", " c2 ", "e", "u", t),
        (3, "org_code", "c2", "e", "v", t), (4, "org_code", "c1", "e", "w", t),
        (5, "org_code", "C1", "e", "x", t)],
        "claim_id bigint, kind string, code string, email string, username string, "
        "claimed_at timestamp_ntz")
    orgs = spark.createDataFrame([(1, "c1"), (2, "c2")], "id bigint, org_code string")
    users = spark.createDataFrame([], "username string, role string, org_id bigint")
    got = {r.claim_id: r.outcome for r in admin_seat_outcomes(claims, orgs, users).collect()}
    assert got == {1: "accepted", 2: "username_taken", 3: "accepted", 4: "has_admin",
                   5: "unknown_code"}


def test_a_long_chain_of_conflicts_takes_few_steps(spark, monkeypatch):
    """Each claim wants the school of the one before or its username, so every second one
    is accepted; two further groups are settled beside the chain."""
    length = 10_000
    school, name = F.floor((F.col("id") + 1) / 2), F.floor(F.col("id") / 2)
    chain = spark.range(length).select(
        F.col("id").alias("claim_id"), F.lit("2024-01-01").cast("timestamp_ntz").alias("claimed_at"),
        school.cast("bigint").alias("org_id"), F.concat(F.lit("u"), name).alias("username"))
    others = spark.sql("""select claim_id + 20000 as claim_id, timestamp_ntz'2024-01-01' as claimed_at,
        -1L - claim_id % 2 as org_id, cast(null as string) as username from range(6) t(claim_id)""")
    steps = []
    for module in (claims, components):
        monkeypatch.setattr(module, "checkpoint", lambda df, real=module.checkpoint: steps.append(1) or real(df))
    got = [r.claim_id for r in greedy_matching(chain.union(others)).collect()]
    assert sorted(got) == [*range(0, length, 2), 20_000, 20_001]
    assert len(steps) < 60


def test_expired_invite_is_not_used_up(spark):
    # Tokens, e-mail addresses and user names below are made up for the test.
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    invites = spark.createDataFrame([(7, "TOKEN1", "a@x.org", "teacher", None, 1, 0,
                                      t + dt.timedelta(hours=1))],
        "id bigint, invite_token string, email string, role string, subject string, "
        "org_id bigint, used int, expires_at timestamp_ntz")
    claims = spark.createDataFrame([
        (1, "invite", " token1 ", "a@x.org", "n1", t + dt.timedelta(hours=2)),   # expired
        (2, "invite", "TOKEN1", "a@x.org", "n2", t + dt.timedelta(hours=1)),     # equal: valid
        (3, "invite", "TOKEN1", "A@x.org", "n3", t)],                            # email case
        "claim_id bigint, kind string, code string, email string, username string, "
        "claimed_at timestamp_ntz")
    users = spark.createDataFrame([], "username string, role string, org_id bigint")
    got = {r.claim_id: r.outcome for r in invite_outcomes(claims, invites, users).collect()}
    assert got == {1: "used", 2: "added", 3: "no_match"}
