"""The full refresh run of the catalogue warehouse.

ingest -> profile -> clean and enrich -> load staging -> derive and load
dimensions and fact -> publish views -> quality checks -> gate.

Every table is replaced in full, so rerunning after a stop at any point
gives the same tables and views.  The run's load manifest and check
results are stored beside the tables.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import clean, features, quality, star
from vitrine.operators.profile import schema_valid
from vitrine.schemas import EXPECTED_COLUMNS, FEED_COLUMNS
from vitrine.plans.warehouse import Warehouse, layer_of
from vitrine.session import fresh_dir
from vitrine.sources.catalogue import feed_lines, named_fields, read_catalogue_rows, read_csv_records

SUMMARY_SCHEMA = ("nb_lignes_brutes bigint, nb_tables bigint, nb_modeles bigint, "
                  "tests_reussis bigint, tests_total bigint, succes boolean")
MALFORMED_TABLE = "lignes_malformees"
ABSENT_COLUMNS_TABLE = "colonnes_absentes"
PROFILE_SCHEMA = ("nb_lignes bigint, nb_colonnes bigint, doublons bigint, "
                  "valeurs_manquantes bigint, schema_valide boolean")


def listing_profile_metrics(columns: list[str]):
    """Feed profile figures computed from grouped listings and their counts."""
    n = F.col("nb_occurrences")
    nulls = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0).cast("long"))
    return [F.sum(n).alias("nb_lignes"), F.sum(n - 1).alias("doublons"),
            F.sum(nulls * n).alias("valeurs_manquantes")]


class MissingColumnsError(ValueError):
    """The feed lacks a column the cleaning cannot do without."""


@dataclass
class RefreshResult:
    summary: DataFrame
    manifest: DataFrame
    models: DataFrame
    checks: DataFrame
    profile: DataFrame
    seconds: float


def _require_columns(present: list[str]) -> None:
    missing = [c for c in EXPECTED_COLUMNS if c not in present]
    if missing:
        raise MissingColumnsError(f"catalogue lacks {missing}")


def refresh(spark: SparkSession, catalogue_path: str, root: str | None = None,
            threshold: int = 0) -> RefreshResult:
    """Refresh the warehouse from catalogue lines stored as Parquet."""
    return refresh_from(spark, read_catalogue_rows(spark, catalogue_path), root, threshold)


def refresh_csv(spark: SparkSession, folder: str, root: str | None = None,
                threshold: int = 0) -> tuple[RefreshResult, DataFrame]:
    """Refresh the warehouse from the CSV files in ``folder``.

    Columns are found by each file's own header.  The run stops before any
    table is touched when no file has a column that cleaning needs; the table
    ``staging.colonnes_absentes`` reports every column that a file lacks.
    Lines with more fields than the header go to the table
    ``staging.lignes_malformees`` and take no further part.  Returns the
    result of the run and, per file, nb_lignes (its data lines),
    nb_malformees (those set aside) and nb_retenues (its lines in the loaded
    staging table)."""
    wh = Warehouse(spark, root or fresh_dir(spark, "warehouse"))
    # The files are parsed once; a CSV time of capture is not known.
    parsed = os.path.join(wh.root, "_runs", uuid.uuid4().hex)
    records = read_csv_records(spark, folder).withColumn("observed_at", F.lit(None).cast("timestamp"))
    absent = F.when(F.col("line_no") == 1, F.array_except(F.lit(FEED_COLUMNS), "header"))
    named_fields(records.withColumn("absent", absent), "_corrupt_record", "absent").write.option("compression", "zstd").parquet(f"{parsed}/csv_lines")
    every = spark.read.parquet(f"{parsed}/csv_lines")
    headers, lines = every.where("line_no = 1"), every.where("line_no > 1").drop("absent")
    common = headers.agg(*[F.count_if(~F.array_contains("absent", c)).alias(c) for c in FEED_COLUMNS]).first()
    _require_columns([c for c in FEED_COLUMNS if common[c]])
    wh.create_layers()
    wh.full_refresh_load(headers.select("file_id", F.explode("absent").alias("colonne")), "staging", ABSENT_COLUMNS_TABLE)
    malformed = F.col("_corrupt_record").isNotNull()
    wh.full_refresh_load(lines.where(malformed).select("file_id", "line_no", F.col("_corrupt_record").alias("ligne")),
                         "staging", MALFORMED_TABLE)
    result = refresh_from(spark, lines.where(~malformed).drop("_corrupt_record"), wh.root, threshold)
    kept = spark.table("staging.stg_produits").groupBy("file_id").agg(F.count(F.lit(1)).alias("nb_retenues"))
    data = F.col("line_no") > 1
    per_file = every.groupBy("file_id").agg(F.count_if(data).cast("long").alias("nb_lignes"),
                                            F.count_if(data & malformed).cast("long").alias("nb_malformees"))
    return result, per_file.join(kept, "file_id", "left").na.fill(0, ["nb_retenues"])


def refresh_from(spark: SparkSession, raw: DataFrame, root: str | None = None,
                 threshold: int = 0) -> RefreshResult:
    """The run over catalogue lines from any source.  Skin-type flags may be
    absent; without another feed column it stops before any table is touched."""
    started = time.time()
    _require_columns(raw.columns)
    wh = Warehouse(spark, root or fresh_dir(spark, "warehouse"))
    lines = feed_lines(raw)
    # The feed profile is observed on the grouped listings while the staging
    # table is written, so the feed is scanned and shuffled once for both.
    listings = clean.first_of_listings(lines)
    feed_profile = Observation("feed_profile")
    listings = listings.observe(feed_profile, *listing_profile_metrics(clean.feed_columns(lines)))

    wh.create_layers()
    enriched = features.enrich(clean.clean_listings(listings))
    manifest = [("staging", "stg_produits",
                 wh.full_refresh_load(star.staging_table(enriched), "staging", "stg_produits"))]
    seen = feed_profile.get
    profile_row = (int(seen["nb_lignes"] or 0), len(clean.feed_columns(lines)), int(seen["doublons"] or 0),
                   int(seen["valeurs_manquantes"] or 0), schema_valid(raw))
    profile = spark.createDataFrame([profile_row], PROFILE_SCHEMA)
    built = star.split_star(spark.table("staging.stg_produits"))
    for name in ("dim_marques", "dim_categories", "fait_produits"):
        layer = layer_of(name)
        manifest.append((layer, name, wh.full_refresh_load(getattr(built, name), layer, name)))
    manifest_df = spark.createDataFrame(
        manifest, "layer string, table_name string, nb_lignes bigint")

    models = wh.publish_models()
    n_models = sum(1 for r in models.collect() if r["status"] == "ok")

    checks = quality.evaluate_checks(spark.table("mart.fait_produits"),
                                     spark.table("dimensions.dim_marques"), threshold)
    checks_df = spark.createDataFrame(checks, quality.RESULT_SCHEMA)
    n_pass = sum(1 for _, s, _ in checks if s == "PASS")
    success = not any(s == "FAIL" for _, s, _ in checks)

    run_dir = os.path.join(wh.root, "_runs", uuid.uuid4().hex)
    manifest_df.write.parquet(os.path.join(run_dir, "load_manifest"))
    checks_df.write.parquet(os.path.join(run_dir, "quality_results"))

    summary = spark.createDataFrame(
        [(profile_row[0], len(manifest), n_models, n_pass, len(checks), success)],
        SUMMARY_SCHEMA)
    return RefreshResult(summary, manifest_df, models, checks_df, profile,
                         time.time() - started)


def passed(result: RefreshResult) -> RefreshResult:
    """The result of a run; fails the job when the quality gate failed."""
    row = result.summary.first()
    if not row["succes"]:
        raise quality.QualityGateFailed(
            f"{row['tests_total'] - row['tests_reussis']} data-quality check(s) did not pass")
    return result


@dataclass
class Ingested:
    """A read feed and its profile: lines with tokens as nulls, the
    expected-column check, the one-row summary, missing values per column
    and inferred types.  All are lazy DataFrames."""
    lines: DataFrame
    schema_check: DataFrame
    summary: DataFrame
    nulls: DataFrame
    types: DataFrame


def ingest(spark: SparkSession, catalogue_path: str) -> Ingested:
    """Read catalogue lines with the declared schema and profile them."""
    from vitrine.operators import profile
    raw = read_catalogue_rows(spark, catalogue_path)
    lines = feed_lines(raw)
    return Ingested(lines, profile.schema_check(spark, raw), profile.profile_summary(lines),
                    profile.profile_nulls(lines), profile.profile_types(lines))
