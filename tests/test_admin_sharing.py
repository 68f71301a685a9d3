import pytest


def _requests(spark, rows):
    schema = ("id bigint, requesting_org_id bigint, source_org_id bigint, "
              "global_student_id string, status string, requested_at timestamp_ntz, "
              "responded_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_dashboard_of_an_empty_history(spark, small_dir, tmp_path):
    import os

    for name in os.listdir(small_dir):
        if name != "predictions.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    spark.read.parquet(f"{small_dir}/predictions.parquet").limit(0).write.parquet(
        str(tmp_path / "predictions.parquet"))
    from gradewise.plans.admin import platform_dashboard
    totals = {r.label: r.value for r in platform_dashboard(spark, str(tmp_path))
              .where("section = 'totals'").collect()}
    assert totals["predictions"] == 0 and set(totals) == {"organizations", "users", "predictions"}
