"""Each check counts its violations, passes under a threshold and reports
ERROR without stopping the others."""

from pyspark.sql import functions as F

from vitrine.operators import quality
from vitrine.plans import catalogue_jobs as J
from vitrine.schemas import PRODUCT_FACT_SCHEMA

VALID = dict(name="x", brand="b", label="Serum", price=10.0, rank=4.0, segment_prix="budget",
             score_popularite=0.8, est_premium=0, nb_ingredients=3, nb_types_peau_compatibles=1)
CHANGES = [dict(name=None), dict(brand=None), dict(price=None), dict(price=0.0),
           dict(rank=5.5), dict(score_popularite=1.1), dict(segment_prix="other"),
           dict(est_premium=2), dict(est_premium=1, price=60.0),
           dict(segment_prix=None, rank=None)]


def _fact(spark):
    rows = [VALID] + [{**VALID, **c} for c in CHANGES]
    return spark.createDataFrame([tuple(r[f.name] for f in PRODUCT_FACT_SCHEMA.fields)
                                  for r in rows], PRODUCT_FACT_SCHEMA)


def _empty_dim(spark):
    return spark.createDataFrame([], "marque string, nb_produits bigint")


def test_each_check_fails_once(spark):
    rows = quality.evaluate_checks(_fact(spark), _empty_dim(spark))
    assert [t for t, _, _ in rows] == quality.SUITE_ORDER
    assert all(s == "FAIL" and n == 1 for _, s, n in rows), rows


def test_threshold_turns_fail_into_pass(spark):
    rows = quality.evaluate_checks(_fact(spark), _empty_dim(spark), threshold=1)
    assert all(s == "PASS" for _, s, _ in rows)


def test_missing_column_is_error(spark):
    fact = _fact(spark).drop("score_popularite")
    rows = {t: (s, n) for t, s, n in quality.evaluate_checks(fact, _empty_dim(spark))}
    assert rows["range: score_popularite entre 0 et 1"] == ("ERROR", -1)
    assert rows["range: prix > 0"] == ("FAIL", 1)
    single = quality.check(fact, quality.FACT_RULES[5]).first()
    assert (single.statut, single.nb_erreurs) == ("ERROR", -1)


def test_empty_table_passes(spark):
    empty = spark.createDataFrame([], PRODUCT_FACT_SCHEMA)
    dim = spark.createDataFrame([("b", 1)], "marque string, nb_produits bigint")
    rows = quality.evaluate_checks(empty, dim)
    assert all(s == "PASS" and n == 0 for _, s, n in rows)


def test_report_and_gate(spark):
    results = quality.quality_suite(spark, _fact(spark).drop("score_popularite"), _empty_dim(spark))
    rep = quality.quality_report(results).first()
    assert (rep.total, rep["pass"], rep.fail, rep.error) == (10, 0, 9, 1)
    assert rep.taux_reussite == 0.0
    assert rep.tests_en_echec == [t for t in quality.SUITE_ORDER
                                  if t != "range: score_popularite entre 0 et 1"]
    gate = quality.quality_gate(results).first()
    assert (gate.succes, gate.nb_echecs) == (False, 9)
    ok = quality.quality_gate(results.where(F.col("statut") != "FAIL")).first()
    assert ok.succes


def test_unreadable_tables_give_error_rows(spark, small_dir, tmp_path):
    """A catalogue without brands breaks the dimension check only; without a
    fact table its nine checks break and the dimension is still judged."""
    J.raw_catalogue(spark, small_dir).drop("brand").write.parquet(f"{tmp_path}/a/catalogue_rows.parquet")
    J.product_facts(spark, small_dir).write.parquet(f"{tmp_path}/a/product_facts.parquet")
    whole = {r.test: tuple(r) for r in J.quality_suite(spark, small_dir).collect()}
    error = ("not_empty: dim_marques", "ERROR", -1)
    assert {r.test: tuple(r) for r in J.quality_suite(spark, f"{tmp_path}/a").collect()} == whole | {error[0]: error}
    assert [tuple(r) for r in J.check_dimension_not_empty(spark, f"{tmp_path}/a").collect()] == [error]
    assert J.quality_report(spark, f"{tmp_path}/a").first().error == 1
    J.raw_catalogue(spark, small_dir).write.parquet(f"{tmp_path}/b/catalogue_rows.parquet")
    rows = J.quality_suite(spark, f"{tmp_path}/b").collect()
    assert [r.statut for r in rows] == ["ERROR"] * 9 + ["PASS"]
