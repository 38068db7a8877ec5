"""Audits of the delivered catalogue files and of repeated listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.positions import pack_position, unpack_file_id, unpack_line_no
from vitrine.operators.clean import clean_lines, feed_columns

LATE_SECONDS = 3 * 24 * 3600


def _lines_per_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: distinct lines, lines present more than once and lines
    captured more than three days before the file was delivered.

    Copies of a line are collapsed by a partially aggregated group on the
    position; the delivery time comes from a join on the file id that the
    adaptive planner broadcasts only when the delivery log is measured
    small."""
    delivered = files.select("file_id", "delivered_at")
    per_line = (lines.select("file_id", "line_no", "observed_at")
                .join(delivered, "file_id")
                .groupBy("file_id", "line_no")
                .agg(F.count(F.lit(1)).alias("_copies"),
                     F.max((F.unix_micros("delivered_at") - F.unix_micros("observed_at"))
                           > LATE_SECONDS * 1_000_000).alias("_late")))
    return per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lignes_lues"),
        F.count_if(F.col("_copies") > 1).cast("long").alias("lignes_doublees"),
        F.count_if(F.col("_late")).cast("long").alias("lignes_tardives"))


def _kept_per_file(lines: DataFrame) -> DataFrame:
    return clean_lines(lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lignes_retenues"))


def feed_file_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file: lines read, lines read twice, lines kept by
    cleaning and whether the declared line count matches."""
    read = _lines_per_file(lines, files)
    kept = _kept_per_file(lines)
    out = files.join(read, "file_id", "left").join(kept, "file_id", "left")
    lues = F.coalesce("lignes_lues", F.lit(0)).cast("long")
    return out.select(
        "file_id", "source_name", "declared_rows", lues.alias("lignes_lues"),
        F.coalesce("lignes_doublees", F.lit(0)).cast("long").alias("lignes_doublees"),
        F.coalesce("lignes_retenues", F.lit(0)).cast("long").alias("lignes_retenues"),
        (F.col("declared_rows") == lues).alias("concorde"))


def source_quality_scorecard(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per retail source: files, distinct lines, share of lines rejected by
    cleaning and share captured late.  Lines are reduced to per-file counts
    before anything is grouped by source, so a source holding most of the
    feed adds no skew."""
    read = _lines_per_file(lines, files)
    kept = _kept_per_file(lines)
    per_file = (files.select("file_id", "source_name")
                .join(read, "file_id", "left").join(kept, "file_id", "left")
                .na.fill(0, ["lignes_lues", "lignes_tardives", "lignes_retenues"]))
    per_source = per_file.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("nb_fichiers"),
        F.sum("lignes_lues").cast("long").alias("nb_lignes"),
        F.sum(F.col("lignes_lues") - F.col("lignes_retenues")).alias("_rejected"),
        F.sum("lignes_tardives").alias("_late"))
    share = lambda c: F.when(F.col("nb_lignes") > 0, F.col(c) / F.col("nb_lignes")).otherwise(0.0)
    return per_source.select("source_name", "nb_fichiers", "nb_lignes",
                             share("_rejected").alias("part_rejetees"),
                             share("_late").alias("part_tardives"))


def duplicate_listing_groups(lines: DataFrame) -> DataFrame:
    """Listings that occur more than once: where each first appeared, how
    often and in how many files.  Lines are first reduced per (listing,
    file), so neither level moves a hot listing's lines into one task."""
    columns = feed_columns(lines)
    per_file = lines.groupBy(*columns, "file_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(pack_position()).alias("_first"))
    groups = per_file.groupBy(*columns).agg(
        F.sum("_n").cast("long").alias("nb_occurrences"),
        F.count(F.lit(1)).alias("nb_fichiers"),
        F.min("_first").alias("_first"))
    return groups.where(F.col("nb_occurrences") >= 2).select(
        unpack_file_id("_first").alias("first_file_id"),
        unpack_line_no("_first").alias("first_line_no"),
        "brand", "name", "nb_occurrences", "nb_fichiers")

