"""Catalogue jobs over a data folder.

Each function takes a session and a folder holding the catalogue tables
(``catalogue_rows.parquet``, ``feed_files.parquet`` and
``product_facts.parquet``) and returns the job's result as a DataFrame.
Jobs that store tables write under a fresh folder of the session's
warehouse and return what they read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.bands import ingredient_count, premium_flag, price_segment, skin_type_count
from vitrine.functions.numbers import parse_number
from vitrine.operators import clean, features, models, profile, quality, reports, star
from vitrine.schemas import POSITION, SKIN_TYPES
from vitrine.session import fresh_dir
from vitrine.sources import catalogue as src

CATALOGUE = "catalogue_rows.parquet"
FEED_FILES = "feed_files.parquet"
PRODUCT_FACTS = "product_facts.parquet"
THRESHOLD_QUERY_VALUE = 25


# ---------------------------------------------------------------- inputs

def raw_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_catalogue_rows(spark, os.path.join(data_dir, CATALOGUE))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.feed_lines(raw_catalogue(spark, data_dir))


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_feed_files(spark, os.path.join(data_dir, FEED_FILES))


def product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_product_facts(spark, os.path.join(data_dir, PRODUCT_FACTS))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.enrich(clean.clean_lines(lines(spark, data_dir)))


def _store(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Load ``df`` into its warehouse layer by full refresh and return the
    stored table as read back."""
    from vitrine.plans.warehouse import layer_of
    wh = _warehouse(spark)
    layer = layer_of(table)
    wh.full_refresh_load(df, layer, table)
    return spark.table(f"{layer}.{table}")


def _published(spark: SparkSession, view: str, **tables: str) -> DataFrame:
    """Publish a model as a view over stored tables, or over Parquet files
    where they lie, and return the view."""
    from vitrine.plans.warehouse import layer_of
    _warehouse(spark)
    text, inputs = models.MODELS[view]
    bound = {t: f"{layer_of(t)}.{t}" for t in inputs} | tables
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {models.view_sql(text, **bound)}")
    return spark.table(view)


def _given_facts(data_dir: str) -> str:
    """The delivered fact table as a relation for SQL; reports read it in place
    and leave the warehouse's own fact table alone."""
    return f"parquet.`{os.path.join(data_dir, PRODUCT_FACTS)}`"


def _per_line(df: DataFrame, *cols) -> DataFrame:
    """Project first, then keep one row per position: copies of a line are
    identical, so a hash ``distinct`` over the narrow projection suffices."""
    return df.select(*POSITION, *cols).distinct()


# ------------------------------------------------------- ingest, profile

def csv_scan(spark, data_dir):
    return lines(spark, data_dir).drop("observed_at")


def schema_check(spark, data_dir):
    return profile.schema_check(spark, raw_catalogue(spark, data_dir))


def profile_shape(spark, data_dir):
    return profile.profile_shape(lines(spark, data_dir))


def profile_duplicates(spark, data_dir):
    return profile.profile_duplicates(lines(spark, data_dir))


def profile_nulls(spark, data_dir):
    return profile.profile_nulls(lines(spark, data_dir))


def profile_types(spark, data_dir):
    return profile.profile_types(lines(spark, data_dir))


COLUMN_PROFILE_TABLE = "profil_colonnes"


def catalogue_ingest(spark, data_dir):
    """The profile of the feed as a whole.  Missing values and value types of
    each column are stored in the table staging.profil_colonnes."""
    feed = lines(spark, data_dir)
    _store(spark, profile.profile_columns(feed), COLUMN_PROFILE_TABLE)
    return profile.profile_summary(feed)


# -------------------------------------------------------------- cleaning

def dedup_rows(spark, data_dir):
    return clean.dedup_rows(lines(spark, data_dir))


def drop_missing_keys(spark, data_dir):
    return clean.drop_missing_keys(lines(spark, data_dir)).select(*POSITION, "brand", "name")


def trim_text(spark, data_dir):
    df = clean.trim_text(lines(spark, data_dir))
    return _per_line(df, "label", "brand", "name")


def coerce_numeric(spark, data_dir):
    df = clean.coerce_numeric(lines(spark, data_dir))
    return _per_line(df, "price", "rank")


def filter_positive_price(spark, data_dir):
    df = clean.filter_positive_price(clean.coerce_numeric(lines(spark, data_dir)))
    return _per_line(df, "price")


def filter_rating_range(spark, data_dir):
    df = clean.filter_rating_range(clean.coerce_numeric(lines(spark, data_dir)))
    return _per_line(df, "rank")


def clean_catalogue(spark, data_dir):
    return clean.clean_catalogue(lines(spark, data_dir))


def cleaning_audit(spark, data_dir):
    return clean.cleaning_audit(lines(spark, data_dir))


QUARANTINE_TABLE = "lignes_rejetees"


def quarantine_rejected_lines(spark, data_dir):
    """Rejected lines with their reason, stored in the quarantine table."""
    return _store(spark, clean.quarantine_rejected_lines(lines(spark, data_dir)), QUARANTINE_TABLE)


# -------------------------------------------------------------- features

def price_segment_query(spark, data_dir):
    price = parse_number("price")
    return _per_line(lines(spark, data_dir), price.alias("price"),
                     price_segment(price).alias("segment_prix"))


def ingredient_count_query(spark, data_dir):
    return _per_line(lines(spark, data_dir),
                     ingredient_count("ingredients").alias("nb_ingredients"))


def popularity_score(spark, data_dir):
    rank = parse_number("rank")
    return _per_line(lines(spark, data_dir), rank.alias("rank"),
                     features.popularity_score(rank).alias("score_popularite"))


def premium_flag_query(spark, data_dir):
    price = parse_number("price")
    return _per_line(lines(spark, data_dir), price.alias("price"),
                     premium_flag(price).alias("est_premium"))


def skin_type_count_query(spark, data_dir):
    feed = lines(spark, data_dir)
    return _per_line(feed,
                     skin_type_count([c for c in SKIN_TYPES if c in feed.columns]).alias("nb_types_peau_compatibles"))


def enrich_catalogue(spark, data_dir):
    return enriched(spark, data_dir).drop("observed_at")


def mean_ingredient_count(spark, data_dir):
    return features.mean_ingredient_count(enriched(spark, data_dir))


# ------------------------------------------------------------------ star

def staging_table(spark, data_dir):
    """The staging table, stored as staging.stg_produits."""
    return _store(spark, star.staging_table(enriched(spark, data_dir)), "stg_produits")


def brand_dimension(spark, data_dir):
    """The brand dimension, stored as dimensions.dim_marques."""
    return _store(spark, star.brand_dimension(enriched(spark, data_dir)), "dim_marques")


def category_dimension(spark, data_dir):
    """The category dimension, stored as dimensions.dim_categories."""
    return _store(spark, star.category_dimension(enriched(spark, data_dir)), "dim_categories")


def product_fact(spark, data_dir):
    """The product fact table, stored as mart.fait_produits."""
    return _store(spark, star.product_fact(enriched(spark, data_dir)), "fait_produits")


def build(spark: SparkSession, data_dir: str) -> star.Star:
    """Clean, enrich and split the catalogue; the enriched rows are
    checkpointed once so the four tables do not each redo the cleaning."""
    from vitrine.session import checkpoint_dir
    checkpoint_dir(spark)
    rows = enriched(spark, data_dir).checkpoint(eager=True)
    return star.split_star(rows)


def build_star(spark, data_dir):
    return star.table_counts(build(spark, data_dir))


def warehouse_summary(spark, data_dir):
    s = build(spark, data_dir)
    return reports.warehouse_summary(s.fait_produits, s.dim_marques, s.dim_categories)


# ---------------------------------------------------------------- models

def staging_clean(spark, data_dir):
    return models.staging_clean(spark, star.staging_table(enriched(spark, data_dir)))


def brand_analysis(spark, data_dir):
    """Published as mart.analyse_marques over the stored brand dimension.
    The stored dimension is also what keeps the model's three reads of the
    brand rows from redoing the cleaning."""
    brand_dimension(spark, data_dir)
    return _published(spark, "mart.analyse_marques")


def top_brands(spark, data_dir):
    # The report shows no ranks, so it reads the brand rows and their tier
    # directly; the rank tables of the full model are not needed.
    from vitrine.functions.bands import brand_tier
    brands = star.brand_rows(enriched(spark, data_dir))
    return reports.top_brands(brands.withColumn("positionnement", brand_tier("prix_moyen")))


def category_analysis(spark, data_dir):
    """Published as mart.analyse_categories over the delivered fact table."""
    return _published(spark, "mart.analyse_categories",
                      fait_produits=_given_facts(data_dir))


def category_leaderboard(spark, data_dir):
    return reports.category_leaderboard(
        models.category_analysis(spark, product_facts(spark, data_dir)))


def top_products_per_category(spark, data_dir):
    """Published as mart.top_produits_par_categorie over the delivered fact table."""
    return _published(spark, "mart.top_produits_par_categorie",
                      fait_produits=_given_facts(data_dir))


def value_for_money(spark, data_dir):
    """Published as mart.matrice_prix_score over the delivered fact table,
    presented by rating descending, then price ascending."""
    from pyspark.sql import functions as F
    view = _published(spark, "mart.matrice_prix_score",
                      fait_produits=_given_facts(data_dir))
    return view.orderBy(F.col("score").desc_nulls_last(), F.col("prix").asc_nulls_last())


def value_profile_summary(spark, data_dir):
    vfm = models.value_for_money(spark, product_facts(spark, data_dir), presented=False)
    return reports.value_profile_summary(vfm)


def segment_distribution(spark, data_dir):
    return reports.segment_distribution(product_facts(spark, data_dir))


# --------------------------------------------------------------- quality

def _check(rule_index: int):
    def run(spark, data_dir):
        return quality.check(product_facts(spark, data_dir), quality.FACT_RULES[rule_index])
    return run


check_name_not_null = _check(0)
check_brand_not_null = _check(1)
check_price_not_null = _check(2)
check_price_positive = _check(3)
check_rating_range = _check(4)
check_popularity_range = _check(5)
check_segment_values = _check(6)
check_premium_binary = _check(7)
check_premium_implies_price = _check(8)


def check_dimension_not_empty(spark, data_dir):
    # Emptiness does not depend on the ids, so the id assignment is skipped.
    row = quality.evaluate_checks(lambda: None, lambda: star.brand_rows(enriched(spark, data_dir)), rules=[])
    return spark.createDataFrame(row, quality.RESULT_SCHEMA)


def quality_suite(spark, data_dir, threshold: int = 0):
    return quality.quality_suite(spark, lambda: product_facts(spark, data_dir),
                                 lambda: star.brand_rows(enriched(spark, data_dir)), threshold)


def check_with_threshold(spark, data_dir, threshold: int = THRESHOLD_QUERY_VALUE):
    return quality_suite(spark, data_dir, threshold)


def quality_report(spark, data_dir):
    return quality.quality_report(quality_suite(spark, data_dir))


def quality_gate(spark, data_dir):
    return quality.quality_gate(quality_suite(spark, data_dir))


# ------------------------------------------------------------- warehouse

def _warehouse(spark: SparkSession, root: str | None = None):
    from vitrine.plans.warehouse import Warehouse
    wh = Warehouse(spark, root or fresh_dir(spark, "warehouse"))
    wh.create_layers()
    return wh


def full_refresh_load(spark, data_dir, root: str | None = None, replace: bool = True):
    """Load the staging table by full refresh and return it as stored."""
    wh = _warehouse(spark, root)
    wh.full_refresh_load(star.staging_table(enriched(spark, data_dir)), "staging", "stg_produits",
                         replace=replace)
    return spark.table("staging.stg_produits")


def load_star(spark: SparkSession, data_dir: str, wh) -> DataFrame:
    """Load the four tables: staging first, then the dimensions and the fact
    derived from the stored staging table, so cleaning runs once."""
    from vitrine.plans.warehouse import layer_of
    manifest = [("staging", "stg_produits",
                 wh.full_refresh_load(star.staging_table(enriched(spark, data_dir)),
                                      "staging", "stg_produits"))]
    built = star.split_star(spark.table("staging.stg_produits"))
    for name in ("dim_marques", "dim_categories", "fait_produits"):
        layer = layer_of(name)
        manifest.append((layer, name, wh.full_refresh_load(getattr(built, name), layer, name)))
    return spark.createDataFrame(manifest, "layer string, table_name string, nb_lignes bigint")


def layered_load(spark, data_dir, root: str | None = None):
    return load_star(spark, data_dir, _warehouse(spark, root))


def load_row_counts(spark, data_dir, root: str | None = None):
    """Rows read back from each stored table after a layered load."""
    from vitrine.plans.warehouse import layer_of
    wh = _warehouse(spark, root)
    load_star(spark, data_dir, wh)
    counts = [(t, wh.load_row_count(layer_of(t), t))
              for t in ("stg_produits", "dim_marques", "dim_categories", "fait_produits")]
    return spark.createDataFrame(counts, "table_name string, nb_lignes bigint")


def publish_models(spark, data_dir, root: str | None = None):
    """Load the tables, then publish the five views over them."""
    wh = _warehouse(spark, root)
    load_star(spark, data_dir, wh)
    return wh.publish_models()


def catalogue_refresh(spark, data_dir, root: str | None = None):
    """The whole run: ingest and profile, build and load the four tables,
    publish the views, run the ten checks on the stored tables and gate.

    Returns the run summary; ``jobs.passed`` also ends the job as failed when
    a check fails."""
    from vitrine.plans.jobs import refresh
    return refresh(spark, os.path.join(data_dir, CATALOGUE), root).summary


# ------------------------------------------------------------ increments

def _monthly_runs(spark: SparkSession, data_dir: str) -> tuple[str, list[tuple]]:
    """A new warehouse brought up to date month by month; its folder and, per
    run, its number, month and lines."""
    from vitrine.plans import increments
    root, runs = fresh_dir(spark, "increments"), []
    for lot, batch in increments.monthly_batches(lines(spark, data_dir), feed_files(spark, data_dir)):
        runs.append((increments.apply_batch(spark, root, batch), lot, batch.select(*POSITION).distinct().count()))
    return root, runs


def incremental_refresh(spark, data_dir):
    """Rows added, replaced and stored by each month's deliveries."""
    from vitrine.plans import increments
    root, runs = _monthly_runs(spark, data_dir)
    given = spark.createDataFrame(runs, "batch long, lot date, nb_lignes long")
    if not runs:
        return given.selectExpr("lot", "nb_lignes", "0L AS nb_ajoutees", "0L AS nb_retirees", "0L AS nb_stockees")
    return given.join(increments.run_counts(spark, root), "batch").drop("batch")


def stable_key_star(spark, data_dir):
    """Every product with the ids that its brand and category keep for good."""
    from vitrine.plans import increments
    root, _ = _monthly_runs(spark, data_dir)
    return increments.keyed_facts(spark, root).select(*POSITION, "marque_id", "marque", "categorie_id", "categorie")


def withdraw_source(spark, data_dir):
    """Take out all files of the source that delivered last.  Returns the
    positions that leave the staging table and those that take their place."""
    from pyspark.sql import functions as F
    from vitrine.plans import increments
    root, files = fresh_dir(spark, "increments"), feed_files(spark, data_dir)
    increments.apply_batch(spark, root, lines(spark, data_dir))
    last = files.orderBy(F.desc("delivered_at"), F.desc("file_id")).select("source_name").limit(1)
    last = [r.source_name for r in last.collect()]
    run = increments.withdraw_files(spark, root, files.where(F.col("source_name").isin(last)))
    after = increments.current_tables(spark, root)
    _store(spark, quality.quality_suite(spark, after.fait_produits, after.dim_marques), "controles_qualite")
    return increments.run_changes(spark, root, run).select(*POSITION, "changement", "brand", "name")


# ------------------------------------------------------------- analytics

def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_catalogue(lines(spark, data_dir))


def brand_category_matrix(spark, data_dir):
    from vitrine.operators.catalogue_stats import brand_category_matrix as run
    return run(cleaned(spark, data_dir))


def segment_by_category(spark, data_dir):
    from vitrine.operators.catalogue_stats import segment_by_category as run
    return run(enriched(spark, data_dir))


def premium_share_by_brand(spark, data_dir):
    from vitrine.operators.catalogue_stats import premium_share_by_brand as run
    return run(enriched(spark, data_dir))


def skin_type_coverage(spark, data_dir):
    from vitrine.operators.catalogue_stats import skin_type_coverage as run
    return run(cleaned(spark, data_dir))


def brand_name_variants(spark, data_dir):
    from vitrine.operators.catalogue_stats import brand_name_variants as run
    return run(cleaned(spark, data_dir))


def feed_file_audit(spark, data_dir):
    from vitrine.operators.feeds import feed_file_audit as run
    return run(feed_files(spark, data_dir), lines(spark, data_dir))


def source_quality_scorecard(spark, data_dir):
    from vitrine.operators.feeds import source_quality_scorecard as run
    return run(feed_files(spark, data_dir), lines(spark, data_dir))


def duplicate_listing_groups(spark, data_dir):
    from vitrine.operators.feeds import duplicate_listing_groups as run
    return run(lines(spark, data_dir))


def ingredient_frequency(spark, data_dir):
    from vitrine.operators.ingredients import ingredient_frequency as run
    return run(cleaned(spark, data_dir))


def top_ingredients_per_category(spark, data_dir):
    from vitrine.operators.ingredients import top_ingredients_per_category as run
    return run(cleaned(spark, data_dir))


def ingredient_pair_support(spark, data_dir):
    from vitrine.operators.ingredients import ingredient_pair_support as run
    return run(cleaned(spark, data_dir))


def approx_top_ingredients(spark, data_dir):
    from vitrine.operators.ingredients import approx_top_ingredients as run
    return run(cleaned(spark, data_dir))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.valid_observations(lines(spark, data_dir))


def current_price_snapshot(spark, data_dir):
    from vitrine.operators.prices import current_price_snapshot as run
    return run(observations(spark, data_dir))


def price_change_events(spark, data_dir):
    from vitrine.operators.prices import price_change_events as run
    return run(observations(spark, data_dir))


def price_outliers(spark, data_dir):
    from vitrine.operators.prices import price_outliers as run
    return run(cleaned(spark, data_dir))


def approx_price_quantiles_by_category(spark, data_dir):
    from vitrine.operators.prices import approx_price_quantiles_by_category as run
    return run(cleaned(spark, data_dir))


def approx_distinct_products_by_brand(spark, data_dir):
    from vitrine.operators.prices import approx_distinct_products_by_brand as run
    return run(cleaned(spark, data_dir))


def near_duplicate_products(spark, data_dir):
    from vitrine.operators.similarity import near_duplicate_products as run
    return run(cleaned(spark, data_dir))


def product_match_components(spark, data_dir):
    from vitrine.operators.similarity import product_match_components as run
    return run(cleaned(spark, data_dir))


def product_history(spark, data_dir):
    """Every version of each product, stored as dimensions.dim_produits_historique."""
    from vitrine.operators.prices import product_history as run
    return _store(spark, run(observations(spark, data_dir)), "dim_produits_historique")


def overpriced_alternatives(spark, data_dir):
    from vitrine.operators.alternatives import overpriced_alternatives as run
    return run(current_price_snapshot(spark, data_dir), lines(spark, data_dir))


def brand_misspellings(spark, data_dir):
    from vitrine.operators.spelling import brand_misspellings as run
    return run(cleaned(spark, data_dir))


def source_price_gaps(spark, data_dir):
    from vitrine.operators.source_prices import source_price_gaps as run
    return run(observations(spark, data_dir), feed_files(spark, data_dir))


def price_followers(spark, data_dir):
    from vitrine.operators.source_prices import price_followers as run
    return run(observations(spark, data_dir), feed_files(spark, data_dir))


def consensus_prices(spark, data_dir):
    from vitrine.operators.source_prices import consensus_prices as run
    return run(observations(spark, data_dir), feed_files(spark, data_dir))


def lasting_price_levels(spark, data_dir):
    from vitrine.operators.price_levels import lasting_price_levels as run
    return run(observations(spark, data_dir))


def link_renamed_products(spark, data_dir):
    from vitrine.operators.renames import link_renamed_products as run
    return run(observations(spark, data_dir), lines(spark, data_dir))


def source_delivery_delays(spark, data_dir):
    from vitrine.operators.deliveries import source_delivery_delays as run
    return run(feed_files(spark, data_dir), lines(spark, data_dir))


def delivery_quality_alerts(spark, data_dir):
    from vitrine.operators.deliveries import delivery_quality_alerts as run
    return run(feed_files(spark, data_dir), lines(spark, data_dir))


REJECTED_FACTS_TABLE = "faits_rejetes"


def repair_fact_table(spark, data_dir):
    """Mend the delivered fact table, store it as mart.fait_produits_repares and
    the rows set aside, with their reason, as staging.faits_rejetes.  The job
    fails when the mended table breaks one of the nine checks."""
    from vitrine.operators.repair import judged_facts, mended_facts
    judged = judged_facts(product_facts(spark, data_dir))
    _store(spark, judged.where("reason IS NOT NULL"), REJECTED_FACTS_TABLE)
    mended = _store(spark, mended_facts(judged), "fait_produits_repares")
    broken = [test for test, status, _ in quality.evaluate_checks(mended, None) if status != "PASS"]
    if broken:
        raise quality.QualityGateFailed(f"the mended fact table breaks {broken}")
    return mended


# -------------------------------------------------------------- learning

def rating_model(spark, data_dir):
    from vitrine.operators.learning import rating_model as run
    return run(cleaned(spark, data_dir))


def category_from_name(spark, data_dir):
    from vitrine.operators.learning import category_from_name as run
    return run(cleaned(spark, data_dir))


def price_rating_clusters(spark, data_dir):
    from vitrine.operators.learning import price_rating_clusters as run
    return run(clean.clean_lines_without(lines(spark, data_dir), "ingredients"))


# ---------------------------------------------------------------- market

def brand_price_index(spark, data_dir):
    from vitrine.operators.market import brand_price_index as run
    return run(cleaned(spark, data_dir))


def listing_staleness(spark, data_dir):
    from vitrine.operators.market import listing_staleness as run
    return run(observations(spark, data_dir))


def source_price_divergence(spark, data_dir):
    from vitrine.operators.market import source_price_divergence as run
    return run(observations(spark, data_dir), feed_files(spark, data_dir))


def brand_assortment_changes(spark, data_dir):
    from vitrine.operators.market import brand_assortment_changes as run
    return run(observations(spark, data_dir))


def category_price_drift(spark, data_dir):
    from vitrine.operators.market import category_price_drift as run
    return run(observations(spark, data_dir))
