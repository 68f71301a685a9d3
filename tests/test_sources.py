"""CSV intake, exports and table creation round trips."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from gradewise.sources.csv import read_csv_table
from gradewise.sources.sinks import export_csv
from gradewise.sources.tables import SCHEMAS, create_tables, read_table


def test_csv_binds_by_header_name(spark, tmp_path):
    # Made-up roster for the test: columns in another order, one extra, one missing.
    text = ("notes,math_score,id,class_group,first_name\n"
            "hello,45,7,primary,Ann\n"
            "\"a, b\",n/a,8,middle,Bo\n")
    path = tmp_path / "students.csv"
    path.write_text(text, encoding="utf-8")
    df = read_csv_table(spark, str(path), "students")
    declared = [f.split(" ")[0] for f in SCHEMAS["students"].split(", ")]
    assert df.columns == declared + ["notes"]
    rows = {r.id: r for r in df.collect()}
    assert rows[7].math_score == 45 and rows[7].first_name == "Ann" and rows[7].notes == "hello"
    assert rows[8].math_score is None and rows[8].notes == "a, b"
    assert rows[7].english_score is None


@pytest.mark.parametrize("block", [7, 64, 1 << 20])
def test_csv_records_across_blocks(spark, tmp_path, block):
    """Line breaks in cells never split a record, wherever a file is cut into blocks."""
    draw = random.Random(block)
    # Made-up cells with everything that the format has to quote.
    parts = ["a", " ", ",", '"', "\n", "\r\n", "é", "x" * 20]
    want = []
    for k, names in enumerate((["id", "last_name", "own, column"], ["last_name", "id"])):
        with open(tmp_path / f"{k}.csv", "w", encoding="utf-8-sig" if k else "utf-8", newline="") as file:
            out = csv.writer(file, lineterminator="\r\n" if k else "\n")
            out.writerow(names)
            for i in range(60):
                row = {"id": i, "last_name": "".join(draw.choices(parts, k=draw.randint(0, 6))),
                       "own, column": draw.choice(["", "\n", "b"])}
                out.writerow([row[n] for n in names])
                want.append((i, row["last_name"] or None, (not k and row["own, column"]) or None))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = read_csv_table(spark, str(tmp_path), "students").select("id", "last_name", "`own, column`")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_export_and_read_back(spark, tmp_path, small_dir):
    df = read_table(spark, small_dir, "predictions").select("id", "explanation").limit(50)
    out = export_csv(df, str(tmp_path / "export"))
    back = spark.read.option("header", True).option("escape", '"').csv(out)
    assert back.columns == ["id", "explanation"]
    got = sorted((int(r.id), r.explanation) for r in back.collect())
    want = sorted((r.id, r.explanation) for r in df.collect())
    assert got == want


def test_create_tables_is_safe_to_repeat(spark, tmp_path):
    created = create_tables(spark, str(tmp_path))
    assert set(created) == set(SCHEMAS)
    spark.createDataFrame([(1, "x")], "id bigint, org_name string").select(
        "id", "org_name", F.lit("c").alias("org_code"), F.lit(True).alias("is_active"),
        F.lit(None).cast("string").alias("admin_email")
    ).write.mode("append").parquet(os.path.join(tmp_path, "organizations.parquet"))
    assert create_tables(spark, str(tmp_path)) == []
    assert read_table(spark, str(tmp_path), "organizations").count() == 1


def test_state_outlives_a_session(spark):
    """Saved state lies in the configured folder, not in the session's own subfolder."""
    from gradewise.session import state_dir
    assert state_dir(spark, "models", "/data").startswith(
        spark.conf.get("spark.checkpoint.dir").rstrip("/") + "/gradewise/")


def test_a_changed_table_has_another_fingerprint(spark, tmp_path):
    from gradewise.sources.tables import fingerprint
    spark.range(5).write.parquet(str(tmp_path / "students.parquet"))
    first = fingerprint(spark, str(tmp_path), "students")
    assert fingerprint(spark, str(tmp_path), "students") == first
    spark.range(5).write.mode("append").parquet(str(tmp_path / "students.parquet"))
    assert fingerprint(spark, str(tmp_path), "students") != first


def test_only_missing_tables_read_as_empty(spark, tmp_path):
    from gradewise.sources.tables import read_or_empty
    assert read_or_empty(spark, str(tmp_path / "none"), "id bigint").count() == 0
    (tmp_path / "bad.parquet").write_text("made up for the test: no Parquet file")
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path / "bad.parquet"), "id bigint").count()
