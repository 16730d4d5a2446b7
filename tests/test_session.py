"""Test that truncating lineage keeps iterative plans cheap and preserves the session config."""

from __future__ import annotations

from orderloom.session import checkpointed, write_scratch_table, get_shared_dir


def test_iterative_self_joins_keep_plan_size_estimate_bounded(spark):
    df = spark.range(3)
    for _ in range(10):
        df = write_scratch_table(df, "pass")
        df = checkpointed(df.join(df.selectExpr("id + 0 AS id"), "id"))
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63
    assert df.count() == 3
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_scratch_table_uses_shared_dir_and_supports_empty_input(spark):
    df = spark.range(3).selectExpr("id", "array(id) AS ids")
    files = write_scratch_table(df, "some").inputFiles()
    assert files and all(f"{get_shared_dir(spark)}/" in file for file in files)
    empty_df = write_scratch_table(df.filter("id < 0"), "none")
    assert empty_df.isEmpty() and empty_df.dtypes == df.dtypes
