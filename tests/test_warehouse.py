"""Loading semantics: replace, refuse, layers, view publishing."""

import pytest

from vitrine.plans import catalogue_jobs as J
from vitrine.plans.warehouse import TableExistsError, Warehouse, layer_of


def test_layers_and_routing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert wh.create_layers() == ["staging", "dimensions", "mart"]
    assert wh.create_layers() == ["staging", "dimensions", "mart"]
    assert layer_of("fait_produits") == "mart"
    assert layer_of("anything_else") == "staging"


def test_full_refresh_replaces_and_refuses(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.create_layers()
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert wh.full_refresh_load(first, "staging", "t_refresh") == 2
    second = spark.createDataFrame([(3, "c")], "k long, v string")
    assert wh.full_refresh_load(second, "staging", "t_refresh") == 1
    assert wh.full_refresh_load(second, "staging", "t_refresh") == 1
    assert [tuple(r) for r in spark.table("staging.t_refresh").collect()] == [(3, "c")]
    with pytest.raises(TableExistsError):
        wh.full_refresh_load(first, "staging", "t_refresh", replace=False)
    assert [tuple(r) for r in spark.table("staging.t_refresh").collect()] == [(3, "c")]


def test_failed_view_does_not_stop_the_others(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.create_layers()
    for t in ("stg_produits", "dim_marques", "fait_produits", "dim_categories"):
        spark.sql(f"DROP TABLE IF EXISTS {layer_of(t)}.{t}")
    spark.sql("DROP VIEW IF EXISTS staging.stg_produits_clean")
    dim = spark.createDataFrame([("b", 2, 10.0, 4.0, 1)],
                                "marque string, nb_produits bigint, prix_moyen double, "
                                "score_moyen double, marque_id bigint")
    wh.full_refresh_load(dim, "dimensions", "dim_marques")
    status = dict(wh.publish_models().collect())
    assert status["mart.analyse_marques"] == "ok"
    assert status["staging.stg_produits_clean"] == "failed"
    assert status["mart.matrice_prix_score"] == "failed"
    row = spark.table("mart.analyse_marques").first()
    assert (row.positionnement, row.rang_score, row.rang_catalogue) == ("budget", 1, 1)


def test_a_feed_without_some_flags_runs_through(spark, small_dir, tmp_path):
    whole = J.raw_catalogue(spark, small_dir)
    for absent in (["oily"], ["combination", "dry", "normal", "oily", "sensitive"]):
        folder = f"{tmp_path}/{len(absent)}"
        whole.drop(*absent).write.parquet(f"{folder}/catalogue_rows.parquet")
        assert J.catalogue_refresh(spark, folder).first().succes
        stored = spark.table("staging.stg_produits")
        assert not set(absent) & set(stored.columns)
        if len(absent) == 1:
            count = stored.selectExpr("sum(nb_types_peau_compatibles)",
                                      "sum(coalesce(combination, 0) + coalesce(dry, 0) + coalesce(normal, 0) + coalesce(sensitive, 0))")
            assert len(set(count.first())) == 1
        assert J.skin_type_count_query(spark, folder).columns[-1] == "nb_types_peau_compatibles"


def test_ingest_stores_a_profile_of_each_column(spark, small_dir):
    total = J.catalogue_ingest(spark, small_dir).first()
    stored = {r.column_name: r for r in spark.table("staging.profil_colonnes").collect()}
    assert sum(r.nb_manquants for r in stored.values()) == total.valeurs_manquantes
    assert {c: r.inferred_type for c, r in stored.items()} == dict(J.profile_types(spark, small_dir).collect())
