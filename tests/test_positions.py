"""Source positions of any size, absent columns, and submitted settings."""

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from vitrine.functions.positions import pack_position, unpack_file_id, unpack_line_no
from vitrine.operators.clean import clean_lines, clean_lines_without
from vitrine.operators.profile import schema_check
from vitrine.plans.jobs import MissingColumnsError, refresh
from vitrine.sources.catalogue import feed_lines, read_catalogue_rows


def test_large_positions_keep_value_and_order(spark):
    top = 2 ** 63 - 1
    pairs = [(0, 0), (0, top), (1, 0), (2 ** 31, 5), (3_000_000_000, 2 ** 33), (top, top)]
    df = spark.createDataFrame(pairs, "file_id long, line_no long").withColumn("p", pack_position())
    rows = df.select("p", unpack_file_id("p").alias("f"), unpack_line_no("p").alias("n")).orderBy("p").collect()
    assert [(r.f, r.n) for r in rows] == pairs


def test_cleaning_does_not_depend_on_the_size_of_file_ids(spark, small_dir):
    lines = feed_lines(read_catalogue_rows(spark, f"{small_dir}/catalogue_rows.parquet"))
    shift = 3_000_000_000
    plain = {(r.file_id, r.line_no) for r in clean_lines(lines).collect()}
    moved = clean_lines(lines.withColumn("file_id", F.col("file_id") + shift)).collect()
    assert {(r.file_id - shift, r.line_no) for r in moved} == plain


def test_absent_column_is_reported_and_stops_the_refresh(spark, small_dir, tmp_path):
    path = str(tmp_path / "rows.parquet")
    spark.read.parquet(f"{small_dir}/catalogue_rows.parquet").drop("rank").write.parquet(path)
    present = {r.column_name: r.present for r in schema_check(spark, read_catalogue_rows(spark, path)).collect()}
    assert not present["rank"] and present["brand"]
    with pytest.raises(MissingColumnsError):
        refresh(spark, path, str(tmp_path / "warehouse"))


def test_submitted_settings_survive():
    code = ("import os; os.environ['PYSPARK_SUBMIT_ARGS'] = '--master local[2] --conf spark.sql.shuffle.partitions=64 "
            "pyspark-shell'; from pyspark import SparkContext; SparkContext._ensure_initialized();"
            "from vitrine.session import build_session; s = build_session();"
            "print('GOT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert "GOT local[2] 64" in out.stdout, out.stderr[-800:]


def test_a_text_left_out_still_tells_listings_apart(spark):
    """Made-up lines: the text itself is not shuffled, yet each listing keeps its first line."""
    rows = [(1, i, "Serum", "B", "n", "10", "4.0", text, 1) for i, text in enumerate(["a, b", None, "", "a, b", None, "a, c"])]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, label string, brand string, name string, price string,"
                                        " rank string, ingredients string, sensitive long").withColumn("observed_at", F.current_timestamp())
    narrow = clean_lines_without(lines, "ingredients")
    assert sorted(r.line_no for r in narrow.collect()) == sorted(r.line_no for r in clean_lines(lines).collect()) == [0, 1, 2, 5]
    assert "ingredients" not in narrow.columns
