"""Delivery monitoring: how late each source delivers, and files with clearly
more faulty lines than their source usually sends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import parse_number
from vitrine.functions.ordering import with_sorted_position
from vitrine.operators.clean import has_keys, price_ok, rating_ok

DAY_MICROS = 86_400 * 1_000_000
HOUR_MICROS = 3_600 * 1_000_000
PERCENTILES = (50, 90, 99)
ALERT_DEVIATIONS = 3.0


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / DAY_MICROS).cast("int"))


def source_delivery_delays(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Hours between capture and delivery per source and UTC week of delivery.

    The percentiles are delays that lines really had.  Lines are numbered in
    order of delay across the cluster and picked by their number, so a source
    that sends a third of all lines is never sorted in one task."""
    keys = ["source_name", "semaine"]
    delivered = files.select("file_id", "source_name", "delivered_at",
                             F.date_trunc("week", _utc_day("delivered_at")).cast("date").alias("semaine"))
    delays = (lines.select("file_id", "line_no", "observed_at").distinct().join(delivered, "file_id")
              .select(*keys, (F.unix_micros("delivered_at") - F.unix_micros("observed_at")).alias("_delay"),
                      "file_id", "line_no"))
    numbered = with_sorted_position(delays, [*keys, "_delay", "file_id", "line_no"], "_pos")
    groups = numbered.groupBy(*keys).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("nb_lignes"), F.min("_delay").alias("_min"),
        F.avg("_delay").alias("_mean"), F.max("_delay").alias("_max"))
    wanted = groups.select("*", F.explode(F.array(*[
        F.struct(F.lit(p).alias("p"),
                 (F.col("_start") + F.floor((F.col("nb_lignes") * p + 99) / 100) - 1).alias("_pos"))
        for p in PERCENTILES])).alias("_at")).select("*", "_at.p", "_at._pos").drop("_at")
    picked = wanted.join(numbered.select("_pos", "_delay"), "_pos")
    hours = lambda c: c / F.lit(float(HOUR_MICROS))
    at = {p: hours(F.max(F.when(F.col("p") == p, F.col("_delay")))).alias(f"heures_p{p}") for p in PERCENTILES}
    return picked.groupBy(*keys, "nb_lignes", "_min", "_mean", "_max").agg(*at.values()).select(
        *keys, "nb_lignes", hours(F.col("_min")).alias("heures_min"), hours(F.col("_mean")).alias("heures_moyenne"),
        *[f"heures_p{p}" for p in PERCENTILES], hours(F.col("_max")).alias("heures_max"))


def delivery_quality_alerts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of faulty lines per delivered file, against the share in all
    earlier files of its source; an alert when it lies more than three
    standard deviations above.

    A line is faulty when it lacks a name or brand or has no valid price or
    rating.  Running totals are taken over the days of a source and over the
    files of one day, so no task holds all files of a large source."""
    good = has_keys() & price_ok(parse_number("price")) & rating_ok(parse_number("rank"))
    per_file = (lines.select("file_id", "line_no", (~good).alias("_faulty")).distinct()
                .groupBy("file_id").agg(F.count(F.lit(1)).alias("nb_lignes"),
                                        F.count_if("_faulty").cast("long").alias("nb_fautives")))
    per_file = (files.select("file_id", "source_name", "delivered_at", _utc_day("delivered_at").alias("_day"))
                .join(per_file, "file_id"))
    days = per_file.groupBy("source_name", "_day").agg(
        F.sum("nb_lignes").alias("_n"), F.sum("nb_fautives").alias("_f"))
    earlier = Window.partitionBy("source_name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("source_name").alias("_source"), F.col("_day").alias("_of"),
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"),
                       F.coalesce(F.sum("_f").over(earlier), F.lit(0)).alias("_f"))
    same_day = (Window.partitionBy("source_name", "_day").orderBy("delivered_at", "file_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    before = lambda total, c: F.col(total) + F.coalesce(F.sum(c).over(same_day), F.lit(0))
    joined = per_file.join(days, F.col("source_name").eqNullSafe(F.col("_source")) & (F.col("_day") == F.col("_of")))
    rated = (joined.withColumns({"_lines": before("_n", "nb_lignes"), "_faults": before("_f", "nb_fautives")})
             .withColumn("taux", F.col("nb_fautives") / F.col("nb_lignes"))
             .withColumn("taux_habituel", F.when(F.col("_lines") > 0, F.col("_faults") / F.col("_lines"))))
    usual = F.col("taux_habituel")
    limit = usual + ALERT_DEVIATIONS * F.sqrt(usual * (1 - usual) / F.col("nb_lignes"))
    return rated.select("file_id", "source_name", "delivered_at", "nb_lignes", "nb_fautives", "taux", "taux_habituel",
                        F.coalesce(F.col("taux") > limit, F.lit(False)).alias("alerte"))
