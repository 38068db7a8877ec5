"""Physical plans: no Python on the core path, top-k limited before the
shuffle, one scan for the fused checks, pruned scans, and results that do
not depend on the number of partitions."""

import os

from pyspark.sql import functions as F

from vitrine.operators import clean, quality
from vitrine.plans import catalogue_jobs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark, small_dir):
    for job in (J.clean_catalogue, J.enrich_catalogue, J.category_analysis, J.quarantine_rejected_lines,
                J.top_products_per_category, J.cleaning_audit, J.feed_file_audit):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_top_k_per_category_is_limited_before_the_shuffle(spark, small_dir):
    df = J.top_products_per_category(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_fused_checks_scan_the_fact_once(spark, small_dir):
    fact = J.product_facts(spark, small_dir)
    aggs = [F.count_if(F.coalesce(r.violation(), F.lit(False))) for r in quality.FACT_RULES]
    plan = _plan(fact.agg(*aggs))
    assert plan.count("FileScan parquet") == 1


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(J.check_price_positive(spark, small_dir))
    assert "ReadSchema: struct<price:double>" in plan
    plan = _plan(J.profile_shape(spark, small_dir))
    assert "ingredients" not in plan


def test_dedup_is_hash_aggregated(spark, small_dir):
    plan = _plan(J.clean_catalogue(spark, small_dir))
    assert "SortAggregate" not in plan


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    lines = J.lines(spark, odd_dir)
    base = sorted(tuple(r) for r in clean.clean_catalogue(lines).collect())
    for n in (1, 13):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            again = sorted(tuple(r) for r in clean.clean_catalogue(lines.repartition(n)).collect())
            dims = sorted(tuple(r) for r in J.brand_dimension(spark, odd_dir).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert again == base
        assert dims == sorted(tuple(r) for r in J.brand_dimension(spark, odd_dir).collect())


def test_ids_are_dense_and_counts_add_up(spark, odd_dir):
    s = J.build(spark, odd_dir)
    ids = sorted(r[0] for r in s.dim_marques.select("marque_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    cats = sorted(r[0] for r in s.dim_categories.select("categorie_id").collect())
    assert cats == list(range(1, len(cats) + 1))
    n_fact = s.fait_produits.count()
    assert s.dim_marques.agg(F.sum("nb_produits")).first()[0] == n_fact
    assert s.stg_produits.count() == n_fact


def test_second_refresh_stores_the_same_tables(spark, small_dir, tmp_path):
    from vitrine.plans.jobs import refresh
    root = str(tmp_path / "wh")
    path = os.path.join(small_dir, "catalogue_rows.parquet")
    first = refresh(spark, path, root)
    snap = {t: sorted(tuple(r) for r in spark.table(t).collect())
            for t in ("staging.stg_produits", "dimensions.dim_marques",
                      "dimensions.dim_categories", "mart.fait_produits")}
    second = refresh(spark, path, root)
    for t, rows in snap.items():
        assert sorted(tuple(r) for r in spark.table(t).collect()) == rows, t
    assert first.summary.first() == second.summary.first()
    assert second.summary.first().succes
    views = spark.sql("SHOW VIEWS IN mart").collect()
    assert len(views) >= 4
