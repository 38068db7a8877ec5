"""Each catalogue job against an independent DuckDB statement of its result,
on the smallest tables and on a copy with nulls, repeats and odd values."""

import pytest

from tests.compare import assert_same, duck
from vitrine.plans import catalogue_jobs as J
from vitrine.plans import duckdb_sql as S

CASES = {
    "csv_scan": (J.csv_scan, S.CSV_SCAN_SQL),
    "schema_check": (J.schema_check, S.SCHEMA_CHECK_SQL),
    "profile_shape": (J.profile_shape, S.PROFILE_SHAPE_SQL),
    "profile_duplicates": (J.profile_duplicates, S.PROFILE_DUPLICATES_SQL),
    "profile_nulls": (J.profile_nulls, S.PROFILE_NULLS_SQL),
    "profile_types": (J.profile_types, S.PROFILE_TYPES_SQL),
    "catalogue_ingest": (J.catalogue_ingest, S.CATALOGUE_INGEST_SQL),
    "dedup_rows": (J.dedup_rows, S.DEDUP_ROWS_SQL),
    "drop_missing_keys": (J.drop_missing_keys, S.DROP_MISSING_KEYS_SQL),
    "trim_text": (J.trim_text, S.TRIM_TEXT_SQL),
    "coerce_numeric": (J.coerce_numeric, S.COERCE_NUMERIC_SQL),
    "filter_positive_price": (J.filter_positive_price, S.FILTER_POSITIVE_PRICE_SQL),
    "filter_rating_range": (J.filter_rating_range, S.FILTER_RATING_RANGE_SQL),
    "clean_catalogue": (J.clean_catalogue, S.CLEAN_CATALOGUE_SQL),
    "cleaning_audit": (J.cleaning_audit, S.CLEANING_AUDIT_SQL),
    "quarantine_rejected_lines": (J.quarantine_rejected_lines, S.QUARANTINE_REJECTED_LINES_SQL),
    "price_segment": (J.price_segment_query, S.PRICE_SEGMENT_SQL),
    "ingredient_count": (J.ingredient_count_query, S.INGREDIENT_COUNT_SQL),
    "popularity_score": (J.popularity_score, S.POPULARITY_SCORE_SQL),
    "premium_flag": (J.premium_flag_query, S.PREMIUM_FLAG_SQL),
    "skin_type_count": (J.skin_type_count_query, S.SKIN_TYPE_COUNT_SQL),
    "enrich_catalogue": (J.enrich_catalogue, S.ENRICH_CATALOGUE_SQL),
    "mean_ingredient_count": (J.mean_ingredient_count, S.MEAN_INGREDIENT_COUNT_SQL),
    "staging_table": (J.staging_table, S.STAGING_TABLE_SQL),
    "brand_dimension": (J.brand_dimension, S.BRAND_DIMENSION_SQL),
    "category_dimension": (J.category_dimension, S.CATEGORY_DIMENSION_SQL),
    "product_fact": (J.product_fact, S.PRODUCT_FACT_SQL),
    "build_star": (J.build_star, S.BUILD_STAR_SQL),
    "warehouse_summary": (J.warehouse_summary, S.WAREHOUSE_SUMMARY_SQL),
    "staging_clean": (J.staging_clean, S.STAGING_CLEAN_SQL),
    "brand_analysis": (J.brand_analysis, S.BRAND_ANALYSIS_SQL),
    "top_brands": (J.top_brands, S.TOP_BRANDS_SQL),
    "category_analysis": (J.category_analysis, S.CATEGORY_ANALYSIS_SQL),
    "category_leaderboard": (J.category_leaderboard, S.CATEGORY_LEADERBOARD_SQL),
    "top_products_per_category": (J.top_products_per_category, S.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "value_for_money": (J.value_for_money, S.VALUE_FOR_MONEY_SQL),
    "value_profile_summary": (J.value_profile_summary, S.VALUE_PROFILE_SUMMARY_SQL),
    "segment_distribution": (J.segment_distribution, S.SEGMENT_DISTRIBUTION_SQL),
    "check_name_not_null": (J.check_name_not_null, S.CHECK_SQL["not_null: nom_produit"]),
    "check_premium_implies_price": (J.check_premium_implies_price,
                                    S.CHECK_SQL["coherence: produit premium => prix > 60"]),
    "check_dimension_not_empty": (J.check_dimension_not_empty, S.CHECK_DIMENSION_NOT_EMPTY_SQL),
    "quality_suite": (J.quality_suite, S.QUALITY_SUITE_SQL),
    "check_with_threshold": (J.check_with_threshold, S.CHECK_WITH_THRESHOLD_SQL),
    "quality_report": (J.quality_report, S.QUALITY_REPORT_SQL),
    "quality_gate": (J.quality_gate, S.QUALITY_GATE_SQL),
    "brand_category_matrix": (J.brand_category_matrix, S.BRAND_CATEGORY_MATRIX_SQL),
    "segment_by_category": (J.segment_by_category, S.SEGMENT_BY_CATEGORY_SQL),
    "premium_share_by_brand": (J.premium_share_by_brand, S.PREMIUM_SHARE_BY_BRAND_SQL),
    "skin_type_coverage": (J.skin_type_coverage, S.SKIN_TYPE_COVERAGE_SQL),
    "brand_name_variants": (J.brand_name_variants, S.BRAND_NAME_VARIANTS_SQL),
    "feed_file_audit": (J.feed_file_audit, S.FEED_FILE_AUDIT_SQL),
    "source_quality_scorecard": (J.source_quality_scorecard, S.SOURCE_QUALITY_SCORECARD_SQL),
    "duplicate_listing_groups": (J.duplicate_listing_groups, S.DUPLICATE_LISTING_GROUPS_SQL),
    "ingredient_frequency": (J.ingredient_frequency, S.INGREDIENT_FREQUENCY_SQL),
    "top_ingredients_per_category": (J.top_ingredients_per_category,
                                     S.TOP_INGREDIENTS_PER_CATEGORY_SQL),
    "approx_top_ingredients": (J.approx_top_ingredients, S.APPROX_TOP_INGREDIENTS_SQL),
    "ingredient_pair_support": (J.ingredient_pair_support, S.INGREDIENT_PAIR_SUPPORT_SQL),
    "current_price_snapshot": (J.current_price_snapshot, S.CURRENT_PRICE_SNAPSHOT_SQL),
    "price_change_events": (J.price_change_events, S.PRICE_CHANGE_EVENTS_SQL),
    "price_outliers": (J.price_outliers, S.PRICE_OUTLIERS_SQL),
    "near_duplicate_products": (J.near_duplicate_products, S.NEAR_DUPLICATE_PRODUCTS_SQL),
    "full_refresh_load": (J.full_refresh_load, S.STAGING_TABLE_SQL),
    "layered_load": (J.layered_load, S.LAYERED_LOAD_SQL),
    "load_row_counts": (J.load_row_counts, S.BUILD_STAR_SQL),
    "publish_models": (J.publish_models, S.PUBLISH_MODELS_SQL),
    "catalogue_refresh": (J.catalogue_refresh, S.CATALOGUE_REFRESH_SQL),
    "brand_price_index": (J.brand_price_index, S.BRAND_PRICE_INDEX_SQL),
    "listing_staleness": (J.listing_staleness, S.LISTING_STALENESS_SQL),
    "source_price_divergence": (J.source_price_divergence, S.SOURCE_PRICE_DIVERGENCE_SQL),
    "brand_assortment_changes": (J.brand_assortment_changes, S.BRAND_ASSORTMENT_CHANGES_SQL),
    "category_price_drift": (J.category_price_drift, S.CATEGORY_PRICE_DRIFT_SQL),
}
ORDERED = {"top_brands", "category_leaderboard", "segment_distribution"}
# Brand means that land on a rounding half may round either way depending
# on summation order, so these compare within 0.01.
# Group means are exact means of the parsed values, and the statements in
# SQL compute them the same way, so every result compares exactly.
TOLERANT: dict[str, float] = {}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    job, sql = CASES[name]
    result = job(spark, data_dir)
    assert_same(result, duck(data_dir), sql, ordered=name in ORDERED,
                tol=TOLERANT.get(name, 0.0))


def test_brand_ranks(spark, odd_dir):
    """Ranks and tiers of brand_analysis equal SQL RANK() over the same
    brand dimension."""
    dim = J.brand_dimension(spark, odd_dir)
    got = J.models.brand_analysis(spark, dim)
    con = duck(odd_dir)
    con.register("dim_pd", dim.toPandas())
    sql = S.BRAND_ANALYSIS_SQL.split("analyse_marques AS (", 1)[1]
    sql = "WITH dim_marques AS (SELECT * FROM dim_pd), analyse_marques AS (" + sql
    assert_same(got, con, sql)
