"""A 20-line CSV catalogue that sits on every threshold, read from CSV and
built end to end.  The rows are made up for the test."""

import pytest

from vitrine.operators import clean, features, models, profile, reports, star
from vitrine.plans.jobs import MissingColumnsError, passed, refresh_csv
from vitrine.sources import feed_lines, read_catalogue_csv
from vitrine.sources.catalogue import read_csv_records

CSV = '''Label,Brand,Name,Price,Rank,Ingredients,Combination,Dry,Normal,Oily,Sensitive
Serum,Beta,p01,14.5,4.0,"a, b, c",1,1,1,1,1
Serum,Beta,p02,15,3.88,a,0,0,0,0,0
Serum,Beta,p03,30,4.0,"a,b,",1,,0,1,0
Serum,Alpha,p04,40,5,,1,0,0,0,0
Serum,Alpha,p05,60,4.0,"1,2-Hexanediol",1,0,0,0,0
Serum,Alpha,p06,60.01,2.9,a,1,0,0,0,0
Cream,Gamma,p07,80,3.0,NA,1,0,0,0,0
Cream,Gamma,p08,120,0,"a ""b"", c",1,0,0,0,0
Serum,Beta,p01,14.5,4.0,"a, b, c",1,1,1,1,1
Serum," Beta ",p01,14.5,4.0,"a, b, c",1,1,1,1,1
,Delta,p09,20,4.5,a,1,0,0,0,0
Cream,,p10,10,4,a,1,0,0,0,0
Cream,Delta,,10,4,a,1,0,0,0,0
Cream,Delta,p11,0,4,a,1,0,0,0,0
Cream,Delta,p12,free,4,a,1,0,0,0,0
Cream,Delta,p13,NaN,4,a,1,0,0,0,0
Cream,Delta,p14,10,5.1,a,1,0,0,0,0
Cream,Delta,p15,10,,a,1,0,0,0,0
Cream,None,p16,10,4,a,1,0,0,0,0
Cream,Delta," ",20,4.5,a,1,0,0,0,0
'''


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    (folder / "catalogue_test_20260101_000000_7.csv").write_text(CSV)
    return feed_lines(read_catalogue_csv(spark, str(folder))).cache()


@pytest.fixture(scope="module")
def enriched(lines):
    return features.enrich(clean.clean_lines(lines)).cache()


def test_csv_positions_and_quoting(lines):
    rows = lines.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(2, 22))
    assert {r.file_id for r in rows} == {7}
    assert rows[7].ingredients == 'a "b", c'
    assert rows[9].brand == " Beta "
    assert rows[19].name == " "


def test_profile(lines):
    s = profile.profile_summary(lines).first()
    assert (s.nb_lignes, s.nb_colonnes, s.doublons, s.valeurs_manquantes, s.schema_valide) == \
        (20, 11, 1, 9, True)
    nulls = dict(profile.profile_nulls(lines).collect())
    assert {k: v for k, v in nulls.items() if v} == {
        "label": 1, "brand": 2, "name": 1, "price": 1, "rank": 1, "ingredients": 2, "dry": 1}


def test_cleaning_audit(lines):
    audit = [(r.step, r.rows_left, r.rows_removed)
             for r in clean.cleaning_audit(lines).orderBy("position").collect()]
    assert audit == [("read", 20, 0), ("dedup", 19, 1), ("missing_keys", 16, 3),
                     ("price", 13, 3), ("rating", 11, 2)]


def test_features(enriched):
    got = {(r.line_no): (r.name, r.segment_prix, r.nb_ingredients, r.est_premium,
                         r.nb_types_peau_compatibles) for r in enriched.collect()}
    assert got == {
        2: ("p01", "budget", 3, 0, 5), 3: ("p02", "milieu_de_gamme", 1, 0, 0),
        4: ("p03", "milieu_de_gamme", 3, 0, 2), 5: ("p04", "premium", 0, 0, 1),
        6: ("p05", "premium", 2, 0, 1), 7: ("p06", "premium", 1, 1, 1),
        8: ("p07", "luxe", 0, 1, 1), 9: ("p08", "luxe", 2, 1, 1),
        11: ("p01", "budget", 3, 0, 5), 12: ("p09", "milieu_de_gamme", 1, 0, 1),
        21: ("", "milieu_de_gamme", 1, 0, 1)}
    labels = {r.line_no: r.label for r in enriched.collect()}
    assert labels[12] == "nan"


def test_brands_and_ranks(spark, enriched):
    dim = {r.marque: tuple(r)[1:] for r in star.brand_dimension(enriched).collect()}
    assert dim == {"Alpha": (3, 53.34, 3.97, 1), "Beta": (4, 18.5, 3.97, 2),
                   "Delta": (2, 20.0, 4.5, 3), "Gamma": (2, 100.0, 1.5, 4)}
    analysis = {r.marque: (r.positionnement, r.rang_score, r.rang_catalogue)
                for r in models.brand_analysis(spark, star.brand_rows(enriched)).collect()}
    assert analysis == {"Alpha": ("premium", 2, 2), "Beta": ("budget", 2, 1),
                        "Delta": ("milieu_de_gamme", 1, 3), "Gamma": ("luxe", 4, 3)}


def test_categories(spark, enriched):
    ids = dict(star.category_dimension(enriched).collect())
    assert ids == {"Serum": 1, "Cream": 2, "nan": 3}
    fact = star.product_fact(enriched)
    stats = {r.categorie: tuple(r)[1:] for r in models.category_analysis(spark, fact).collect()}
    assert stats["Serum"] == (7, 33.43, 3.97, 14.5, 60.01, 1, 14.3)
    assert stats["Cream"] == (3, 73.33, 2.5, 20.0, 120.0, 2, 66.7)
    assert stats["nan"] == (1, 20.0, 4.5, 20.0, 20.0, 0, 0.0)
    top = [(r.categorie, r.produit) for r in models.top_products_per_category(spark, fact)
           .orderBy("categorie", "rang_dans_categorie").collect()]
    assert top == [("Cream", ""), ("Cream", "p07"), ("Cream", "p08"), ("Serum", "p04"),
                   ("Serum", "p01"), ("Serum", "p01"), ("Serum", "p03"), ("Serum", "p05"),
                   ("nan", "p09")]


def test_value_profiles_and_reports(spark, enriched):
    fact = star.product_fact(enriched)
    vfm = {(r.produit, r.prix): r.profil_rapport_qualite_prix
           for r in models.value_for_money(spark, fact).collect()}
    assert vfm[("p01", 14.5)] == "bonne_affaire"
    assert vfm[("p03", 30.0)] == "standard"
    assert vfm[("p05", 60.0)] == "premium_justifie"
    assert vfm[("p06", 60.01)] == "surpaye"
    assert vfm[("p08", 120.0)] == "surpaye"
    segments = [tuple(r) for r in reports.segment_distribution(fact).collect()]
    assert segments == [("budget", 2, 14.5, 4.0), ("milieu_de_gamme", 4, 21.25, 4.22),
                        ("premium", 3, 53.34, 3.97), ("luxe", 2, 100.0, 1.5)]
    s = reports.warehouse_summary(fact, star.brand_dimension(enriched),
                                  star.category_dimension(enriched)).first()
    assert tuple(s) == (11, 4, 3, 43.09, 3.62)


def test_quarantine_reasons(lines):
    reasons = {r.line_no: r.reason for r in clean.quarantine_rejected_lines(lines).collect()}
    assert reasons == {10: "duplicate", 13: "missing_key", 14: "missing_key", 20: "missing_key",
                       15: "bad_price", 16: "bad_price", 17: "bad_price",
                       18: "bad_rating", 19: "bad_rating"}


def test_refresh_from_csv_files(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    (folder / "catalogue_test_20260101_000000_7.csv").write_text(CSV + "Serum,Beta,p99,5,4,a,1,1,1,1,1,surplus\n")
    result, per_file = refresh_csv(spark, str(folder))
    assert passed(result).summary.first().succes
    row = per_file.first()
    assert (row.file_id, row.nb_lignes, row.nb_malformees) == (7, 21, 1)
    assert row.nb_retenues == spark.table("staging.stg_produits").count() > 0
    assert spark.table("staging.lignes_malformees").first().line_no == 22


def test_refresh_without_a_column_touches_no_table(spark, tmp_path):
    before = spark.table("staging.stg_produits").inputFiles()
    (tmp_path / "catalogue_test_20260101_000000_8.csv").write_text("Label,Brand,Name,Price\nSerum,B,P,5\n")
    with pytest.raises(MissingColumnsError):
        refresh_csv(spark, str(tmp_path))
    assert spark.table("staging.stg_produits").inputFiles() == before


def test_csv_text_is_moved_only_once(spark, tmp_path):
    """Records are cut into fields after they were put in order, not before."""
    (tmp_path / "catalogue_1.csv").write_text(CSV)
    plan = read_csv_records(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "regexp_extract_all" not in plan[plan.index("Exchange"):]
