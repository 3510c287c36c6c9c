"""The live dashboard gives the same panels however its lines arrive, and a comparison of tables finds every difference."""

import shutil

from pyspark.sql import functions as F

from murmur.streaming.audit import compare_tables
from murmur.streaming.dashboard import live_dashboard
from tests.conftest import rows_of_spark, same_rows


def test_panels_are_the_same_in_parts_and_with_late_and_repeated_lines(spark, mid_dir, tmp_path):
    lines = spark.read.parquet(f"{mid_dir}/feed_lines.parquet").where("received_at > '2026-03-28'")
    expected = tmp_path / "whole"
    lines.coalesce(1).write.parquet(str(expected / "feed_lines.parquet"))
    at_once = rows_of_spark(live_dashboard(spark, str(expected)))
    assert next(r for r in at_once if r[0] == "hits")[3] > 0

    part = F.pmod(F.xxhash64("value"), F.lit(3))
    landed, out = str(tmp_path / "landed"), tmp_path / "out"
    # Lines land out of order, and the first part twice.
    for i in (0, 1, 0, 2):
        lines.where(part == i).coalesce(1).write.mode("append").parquet(f"{landed}/feed_lines.parquet")
        found = live_dashboard(spark, landed, out_dir=str(out))
    assert same_rows(rows_of_spark(found), at_once)

    # A refresh needs nothing older than the batch before it.
    shutil.move(out / "recent" / "batch=0", tmp_path / "set-aside")
    spark.createDataFrame([("no record", None)], lines.schema).write.mode("append").parquet(f"{landed}/feed_lines.parquet")
    assert same_rows(rows_of_spark(live_dashboard(spark, landed, out_dir=str(out))), at_once)


def test_comparison_counts_repeats_and_nulls(spark):
    one = spark.createDataFrame([(1, None), (1, None), (2, "b")], "a int, b string")
    other = spark.createDataFrame([("c", 3), (None, 1)], "b string, a int")
    assert tuple(compare_tables("t", one, other).first()) == ("t", 3, 2, 2, 1)
    assert tuple(compare_tables("t", one.limit(0), other.limit(0)).first()) == ("t", 0, 0, 0, 0)
