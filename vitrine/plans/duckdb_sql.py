"""Independent DuckDB statements of what the catalogue jobs return.

They are written against the tables ``catalogue_rows``, ``feed_files`` and
``product_facts`` registered as views, and are used to test the Spark jobs
on small data.  Each constant is named for the result it computes.
"""

from __future__ import annotations

from vitrine.functions.text import MISSING_TOKENS, WHITESPACE

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_NUM = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_INT = r"'[+-]?\d+'"
_TEXT = ["label", "brand", "name", "price", "rank", "ingredients"]
_FLAGS = ["combination", "dry", "normal", "oily", "sensitive"]
_FEED = ", ".join(f'"{c}"' for c in _TEXT + _FLAGS)


def _parse(col: str) -> str:
    s = f'trim({col}, {_WS})'
    return f"CASE WHEN regexp_full_match({s}, {_NUM}) THEN CAST({s} AS DOUBLE) END"


def _segment(price: str) -> str:
    return (f"CASE WHEN {price} IS NULL THEN 'inconnu' WHEN {price} < 15 THEN 'budget' "
            f"WHEN {price} < 40 THEN 'milieu_de_gamme' WHEN {price} < 80 THEN 'premium' "
            f"ELSE 'luxe' END")


def _ingredients(col: str) -> str:
    return (f"CAST(coalesce(length({col}) - length(replace({col}, ',', '')) + 1, 0) AS BIGINT)")


_SKIN = "CAST(" + " + ".join(f"coalesce({f}, 0)" for f in _FLAGS) + " AS BIGINT)"



def _exact_mean(col: str, digits: int, half_even: bool) -> str:
    """The mean of ``col`` rounded at ``digits`` decimals from its exact
    decimal sum, in integer arithmetic: half to even or half away from 0."""
    scaled = f"CAST(sum(CAST({col} AS DECIMAL(28,12))) * 1000000000000 AS HUGEINT)"
    num = f"(abs({scaled}) * {10 ** digits})"
    den = f"(count({col}) * CAST(1000000000000 AS HUGEINT))"
    q, r = f"({num} // {den})", f"({num} % {den})"
    tie = f"({q} % 2)" if half_even else "1"
    up = f"CASE WHEN 2 * {r} > {den} THEN 1 WHEN 2 * {r} < {den} THEN 0 ELSE {tie} END"
    return (f"CASE WHEN count({col}) = 0 THEN NULL ELSE "
            f"sign({scaled}) * CAST({q} + {up} AS DOUBLE) / {10 ** digits} END")

LINES = ("lines AS (SELECT file_id, line_no, observed_at, "
         + ", ".join(f'CASE WHEN "{c}" IN {_TOKENS} THEN NULL ELSE "{c}" END AS "{c}"'
                     for c in _TEXT)
         + ", " + ", ".join(_FLAGS) + " FROM catalogue_rows)")

CLEAN = LINES + f""",
dedup AS (SELECT *, row_number() OVER (PARTITION BY {_FEED} ORDER BY file_id, line_no) AS rn
          FROM lines),
norm AS (SELECT file_id, line_no, observed_at,
                trim(coalesce(label, 'nan'), {_WS}) AS label,
                trim(brand, {_WS}) AS brand, trim(name, {_WS}) AS name,
                {_parse('price')} AS price, {_parse('"rank"')} AS "rank",
                ingredients, {", ".join(_FLAGS)}
         FROM dedup WHERE rn = 1 AND name IS NOT NULL AND brand IS NOT NULL),
clean AS (SELECT * FROM norm WHERE price > 0 AND "rank" BETWEEN 0 AND 5)"""

ENRICHED = CLEAN + f""",
enriched AS (SELECT *, {_segment('price')} AS segment_prix,
                    {_ingredients('ingredients')} AS nb_ingredients,
                    "rank" / 5.0 AS score_popularite,
                    CAST(CASE WHEN price > 60 THEN 1 ELSE 0 END AS BIGINT) AS est_premium,
                    {_SKIN} AS nb_types_peau_compatibles
             FROM clean)"""

_CLEAN_COLS = ("file_id, line_no, label, brand, name, price, \"rank\", ingredients, "
               + ", ".join(_FLAGS))
_ENRICHED_COLS = (_CLEAN_COLS + ", segment_prix, nb_ingredients, score_popularite, "
                  "est_premium, nb_types_peau_compatibles")
_STAGING_COLS = ("file_id, line_no, observed_at, label, brand, name, price, \"rank\", "
                 "ingredients, " + ", ".join(_FLAGS) + ", segment_prix, nb_ingredients, "
                 "score_popularite, est_premium, nb_types_peau_compatibles")
_FACT_COLS = ("name, brand, label, price, \"rank\", segment_prix, score_popularite, "
              "est_premium, nb_ingredients, nb_types_peau_compatibles")

BRAND_DIM = ENRICHED + f""",
dim_marques AS (
  SELECT brand AS marque, count(name) AS nb_produits,
         {_exact_mean('price', 2, True)} AS prix_moyen,
         {_exact_mean('"rank"', 2, True)} AS score_moyen,
         CAST(row_number() OVER (ORDER BY brand) AS BIGINT) AS marque_id
  FROM enriched GROUP BY brand)"""

CATEGORY_DIM = ENRICHED + """,
dim_categories AS (
  SELECT label AS categorie,
         CAST(row_number() OVER (ORDER BY min(file_id * 0 + pos), label) AS BIGINT) AS categorie_id
  FROM (SELECT label, file_id, row_number() OVER (ORDER BY file_id, line_no) AS pos FROM enriched)
  GROUP BY label)"""

BRAND_ANALYSIS_CTE = BRAND_DIM + """,
analyse_marques AS (
  SELECT marque, nb_produits, prix_moyen, score_moyen,
         CASE WHEN prix_moyen < 20 THEN 'budget' WHEN prix_moyen < 50 THEN 'milieu_de_gamme'
              WHEN prix_moyen < 100 THEN 'premium' ELSE 'luxe' END AS positionnement,
         CAST(rank() OVER (ORDER BY score_moyen DESC) AS BIGINT) AS rang_score,
         CAST(rank() OVER (ORDER BY nb_produits DESC) AS BIGINT) AS rang_catalogue
  FROM dim_marques)"""

CATEGORY_ANALYSIS_CTE = """analyse_categories AS (
  SELECT label AS categorie, count(*) AS nb_produits,
         round(avg(price), 2) AS prix_moyen, round(avg("rank"), 2) AS score_moyen,
         round(min(price), 2) AS prix_min, round(max(price), 2) AS prix_max,
         CAST(count_if(est_premium = 1) AS BIGINT) AS nb_produits_premium,
         round(CAST(count_if(est_premium = 1) AS DOUBLE) * 100 / count(*), 1) AS pct_premium
  FROM product_facts GROUP BY label)"""

VALUE_FOR_MONEY_CTE = """matrice AS (
  SELECT name AS produit, brand AS marque, label AS categorie, price AS prix,
         "rank" AS score, segment_prix,
         CASE WHEN "rank" >= 4.0 AND price < 30 THEN 'bonne_affaire'
              WHEN "rank" >= 4.0 AND price >= 60 THEN 'premium_justifie'
              WHEN "rank" < 3.0 AND price >= 60 THEN 'surpaye'
              ELSE 'standard' END AS profil_rapport_qualite_prix
  FROM product_facts)"""


def _check_sql(test: str, predicate: str, threshold: int = 0) -> str:
    return (f"SELECT '{test}' AS test, CASE WHEN n <= {threshold} THEN 'PASS' ELSE 'FAIL' END "
            f"AS statut, n AS nb_erreurs FROM (SELECT CAST(count_if({predicate}) AS BIGINT) AS n "
            f"FROM product_facts)")


_FACT_CHECKS = [
    ("not_null: nom_produit", "name IS NULL"),
    ("not_null: marque", "brand IS NULL"),
    ("not_null: prix", "price IS NULL"),
    ("range: prix > 0", "price <= 0"),
    ("range: score entre 0 et 5", '"rank" < 0 OR "rank" > 5'),
    ("range: score_popularite entre 0 et 1", "score_popularite < 0 OR score_popularite > 1"),
    ("accepted_values: segment_prix",
     "segment_prix NOT IN ('budget', 'milieu_de_gamme', 'premium', 'luxe', 'inconnu')"),
    ("accepted_values: est_premium (0 ou 1)", "est_premium NOT IN (0, 1)"),
    ("coherence: produit premium => prix > 60", "est_premium = 1 AND price <= 60"),
]


def _suite_sql(threshold: int) -> str:
    parts = [f"SELECT {i} AS o, * FROM ({_check_sql(t, p, threshold)})"
             for i, (t, p) in enumerate(_FACT_CHECKS)]
    parts.append(
        f"SELECT 9 AS o, 'not_empty: dim_marques' AS test, CASE WHEN n <= {threshold} "
        "THEN 'PASS' ELSE 'FAIL' END AS statut, n AS nb_erreurs FROM (SELECT CAST(CASE WHEN "
        "count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS n FROM dim_marques)")
    return "WITH " + BRAND_DIM + ", suite AS (" + " UNION ALL ".join(parts) + ")"


CSV_SCAN_SQL = f"WITH {LINES} SELECT file_id, line_no, {_FEED} FROM lines"
PROFILE_SHAPE_SQL = f"WITH {LINES} SELECT count(*) AS nb_lignes, CAST(11 AS BIGINT) AS nb_colonnes FROM lines"
PROFILE_DUPLICATES_SQL = (f"WITH {LINES} SELECT CAST(count(*) - (SELECT count(*) FROM "
                          f"(SELECT DISTINCT {_FEED} FROM lines)) AS BIGINT) AS doublons FROM lines")
PROFILE_NULLS_SQL = f"WITH {LINES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if(\"{c}\" IS NULL) AS BIGINT) AS nb_manquants FROM lines"
    for c in _TEXT + _FLAGS)


def _type_sql(c: str) -> str:
    if c in _FLAGS:
        return (f"SELECT '{c}' AS column_name, CASE WHEN count({c}) = 0 THEN 'double' "
                f"ELSE 'bigint' END AS inferred_type FROM lines")
    v = f'trim("{c}", {_WS})'
    return (f"SELECT '{c}' AS column_name, CASE WHEN count(\"{c}\") = 0 THEN 'double' "
            f"WHEN bool_and(regexp_full_match({v}, {_INT})) THEN 'bigint' "
            f"WHEN bool_and(regexp_full_match({v}, {_NUM})) THEN 'double' ELSE 'string' END "
            f"AS inferred_type FROM lines")


PROFILE_TYPES_SQL = f"WITH {LINES} " + " UNION ALL ".join(_type_sql(c) for c in _TEXT + _FLAGS)
SCHEMA_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, true AS present" for c in _TEXT)
CATALOGUE_INGEST_SQL = (
    f"WITH {LINES} SELECT count(*) AS nb_lignes, CAST(11 AS BIGINT) AS nb_colonnes, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_FEED} FROM lines)) AS BIGINT) AS doublons, "
    "CAST(" + " + ".join(f'count_if("{c}" IS NULL)' for c in _TEXT + _FLAGS)
    + " AS BIGINT) AS valeurs_manquantes, true AS schema_valide FROM lines")

DEDUP_ROWS_SQL = f"WITH {CLEAN} SELECT file_id, line_no, {_FEED} FROM dedup WHERE rn = 1"
DROP_MISSING_KEYS_SQL = (f"WITH {LINES} SELECT file_id, line_no, brand, name FROM lines "
                         "WHERE name IS NOT NULL AND brand IS NOT NULL")
TRIM_TEXT_SQL = (f"WITH {LINES} SELECT DISTINCT file_id, line_no, "
                 + ", ".join(f"trim(coalesce({c}, 'nan'), {_WS}) AS {c}"
                             for c in ["label", "brand", "name"]) + " FROM lines")
COERCE_NUMERIC_SQL = (f"WITH {LINES} SELECT DISTINCT file_id, line_no, {_parse('price')} AS price, "
                      f"{_parse('\"rank\"')} AS \"rank\" FROM lines")
FILTER_POSITIVE_PRICE_SQL = (f"WITH {LINES} SELECT DISTINCT file_id, line_no, {_parse('price')} AS price "
                             f"FROM lines WHERE {_parse('price')} > 0")
FILTER_RATING_RANGE_SQL = (f"WITH {LINES} SELECT DISTINCT file_id, line_no, {_parse('\"rank\"')} AS \"rank\" "
                           f"FROM lines WHERE {_parse('\"rank\"')} BETWEEN 0 AND 5")
CLEAN_CATALOGUE_SQL = f"WITH {CLEAN} SELECT {_CLEAN_COLS} FROM clean"
CLEANING_AUDIT_SQL = f"""WITH {CLEAN},
c AS (SELECT (SELECT count(*) FROM lines) AS n_read,
             (SELECT count(*) FROM dedup WHERE rn = 1) AS n_dedup,
             (SELECT count(*) FROM norm) AS n_keys,
             (SELECT count(*) FROM norm WHERE price > 0) AS n_price,
             (SELECT count(*) FROM clean) AS n_rating)
SELECT 'read' AS step, CAST(1 AS BIGINT) AS position, CAST(n_read AS BIGINT) AS rows_left, CAST(0 AS BIGINT) AS rows_removed FROM c
UNION ALL SELECT 'dedup', 2, n_dedup, n_read - n_dedup FROM c
UNION ALL SELECT 'missing_keys', 3, n_keys, n_dedup - n_keys FROM c
UNION ALL SELECT 'price', 4, n_price, n_keys - n_price FROM c
UNION ALL SELECT 'rating', 5, n_rating, n_price - n_rating FROM c"""
QUARANTINE_REJECTED_LINES_SQL = f"""WITH {LINES},
d AS (SELECT DISTINCT * FROM lines),
r AS (SELECT *, row_number() OVER (PARTITION BY {_FEED} ORDER BY file_id, line_no) AS rn FROM d),
v AS (SELECT file_id, line_no,
             CASE WHEN rn > 1 THEN 'duplicate'
                  WHEN name IS NULL OR brand IS NULL THEN 'missing_key'
                  WHEN coalesce({_parse('price')} > 0, false) = false THEN 'bad_price'
                  WHEN coalesce({_parse('"rank"')} BETWEEN 0 AND 5, false) = false THEN 'bad_rating'
             END AS reason, label, brand, name, price, "rank" FROM r)
SELECT * FROM v WHERE reason IS NOT NULL"""

PRICE_SEGMENT_SQL = (f"WITH {LINES} SELECT DISTINCT file_id, line_no, {_parse('price')} AS price, "
                     f"{_segment(_parse('price'))} AS segment_prix FROM lines")
INGREDIENT_COUNT_SQL = (f"WITH {LINES} SELECT DISTINCT file_id, line_no, "
                        f"{_ingredients('ingredients')} AS nb_ingredients FROM lines")
POPULARITY_SCORE_SQL = (f"WITH {LINES} SELECT DISTINCT file_id, line_no, {_parse('\"rank\"')} AS \"rank\", "
                        f"{_parse('\"rank\"')} / 5.0 AS score_popularite FROM lines")
PREMIUM_FLAG_SQL = (f"WITH {LINES} SELECT DISTINCT file_id, line_no, {_parse('price')} AS price, "
                    f"CAST(CASE WHEN {_parse('price')} > 60 THEN 1 ELSE 0 END AS BIGINT) AS est_premium FROM lines")
SKIN_TYPE_COUNT_SQL = f"WITH {LINES} SELECT DISTINCT file_id, line_no, {_SKIN} AS nb_types_peau_compatibles FROM lines"
ENRICH_CATALOGUE_SQL = f"WITH {ENRICHED} SELECT {_ENRICHED_COLS} FROM enriched"
MEAN_INGREDIENT_COUNT_SQL = f"WITH {ENRICHED} SELECT avg(nb_ingredients) AS mean_nb_ingredients FROM enriched"
STAGING_TABLE_SQL = f"WITH {ENRICHED} SELECT {_STAGING_COLS} FROM enriched"
PRODUCT_FACT_SQL = f"WITH {ENRICHED} SELECT {_FACT_COLS} FROM enriched"
BRAND_DIMENSION_SQL = f"WITH {BRAND_DIM} SELECT * FROM dim_marques"
CATEGORY_DIMENSION_SQL = f"WITH {CATEGORY_DIM} SELECT * FROM dim_categories"
BUILD_STAR_SQL = f"""WITH {BRAND_DIM},
cats AS (SELECT DISTINCT label FROM enriched)
SELECT 'stg_produits' AS table_name, count(*) AS nb_lignes FROM enriched
UNION ALL SELECT 'dim_marques', count(*) FROM dim_marques
UNION ALL SELECT 'dim_categories', count(*) FROM cats
UNION ALL SELECT 'fait_produits', count(*) FROM enriched"""
WAREHOUSE_SUMMARY_SQL = f"""WITH {BRAND_DIM}
SELECT count(*) AS nb_produits, (SELECT count(*) FROM dim_marques) AS nb_marques,
       (SELECT count(DISTINCT label) FROM enriched) AS nb_categories,
       round(avg(price), 2) AS prix_moyen, round(avg("rank"), 2) AS score_moyen
FROM enriched"""
STAGING_CLEAN_SQL = (f"WITH {ENRICHED} SELECT name AS nom_produit, brand AS marque, label AS categorie, "
                     "price AS prix, \"rank\" AS score, segment_prix, score_popularite, est_premium, "
                     "nb_ingredients FROM enriched WHERE price IS NOT NULL AND \"rank\" IS NOT NULL "
                     "AND name IS NOT NULL")
BRAND_ANALYSIS_SQL = f"WITH {BRAND_ANALYSIS_CTE} SELECT * FROM analyse_marques"
TOP_BRANDS_SQL = (f"WITH {BRAND_ANALYSIS_CTE} SELECT marque, nb_produits, prix_moyen, score_moyen, "
                  "positionnement FROM analyse_marques ORDER BY score_moyen DESC, marque LIMIT 5")
CATEGORY_ANALYSIS_SQL = f"WITH {CATEGORY_ANALYSIS_CTE} SELECT * FROM analyse_categories"
CATEGORY_LEADERBOARD_SQL = (f"WITH {CATEGORY_ANALYSIS_CTE} SELECT categorie, nb_produits, prix_moyen, "
                            "score_moyen, pct_premium FROM analyse_categories "
                            "ORDER BY score_moyen DESC NULLS LAST, categorie NULLS LAST")
TOP_PRODUCTS_PER_CATEGORY_SQL = """SELECT label AS categorie, name AS produit, brand AS marque,
       price AS prix, "rank" AS score, segment_prix,
       CAST(row_number() OVER (PARTITION BY label ORDER BY "rank" DESC NULLS LAST,
            price ASC NULLS LAST, name ASC NULLS LAST, brand ASC NULLS LAST,
            segment_prix ASC NULLS LAST) AS BIGINT) AS rang_dans_categorie
FROM product_facts QUALIFY rang_dans_categorie <= 5"""
VALUE_FOR_MONEY_SQL = f"WITH {VALUE_FOR_MONEY_CTE} SELECT * FROM matrice ORDER BY score DESC NULLS LAST, prix ASC NULLS LAST"
VALUE_PROFILE_SUMMARY_SQL = f"""WITH {VALUE_FOR_MONEY_CTE}
SELECT categorie, profil_rapport_qualite_prix, count(*) AS nb_produits,
       count(*) / sum(count(*)) OVER (PARTITION BY categorie) AS part
FROM matrice GROUP BY categorie, profil_rapport_qualite_prix"""
SEGMENT_DISTRIBUTION_SQL = """SELECT segment_prix, count(*) AS nb_produits,
       round(avg(price), 2) AS prix_moyen, round(avg("rank"), 2) AS score_moyen
FROM product_facts GROUP BY segment_prix ORDER BY prix_moyen NULLS LAST, segment_prix NULLS LAST"""

CHECK_SQL = {t: _check_sql(t, p) for t, p in _FACT_CHECKS}
CHECK_DIMENSION_NOT_EMPTY_SQL = _suite_sql(0) + " SELECT test, statut, nb_erreurs FROM suite WHERE o = 9"
QUALITY_SUITE_SQL = _suite_sql(0) + " SELECT test, statut, nb_erreurs FROM suite"
CHECK_WITH_THRESHOLD_SQL = _suite_sql(25) + " SELECT test, statut, nb_erreurs FROM suite"
QUALITY_REPORT_SQL = _suite_sql(0) + """
SELECT count(*) AS total, count_if(statut = 'PASS') AS pass, count_if(statut = 'FAIL') AS fail,
       count_if(statut = 'ERROR') AS error,
       round(count_if(statut = 'PASS') * 100.0 / count(*), 1) AS taux_reussite,
       coalesce(list(test ORDER BY o) FILTER (WHERE statut = 'FAIL'), []) AS tests_en_echec
FROM suite"""
QUALITY_GATE_SQL = _suite_sql(0) + """
SELECT count_if(statut = 'FAIL') = 0 AS succes, CAST(count_if(statut = 'FAIL') AS BIGINT) AS nb_echecs
FROM suite"""

# ------------------------------------------------------------- analytics

BRAND_CATEGORY_MATRIX_SQL = f"""WITH {CLEAN}
SELECT brand AS marque, label AS categorie, count(*) AS nb_produits,
       {_exact_mean('price', 2, False)} AS prix_moyen,
       {_exact_mean('"rank"', 2, False)} AS score_moyen
FROM clean GROUP BY brand, label"""
SEGMENT_BY_CATEGORY_SQL = f"""WITH {ENRICHED}
SELECT label AS categorie, segment_prix, count(*) AS nb_produits,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS part
FROM enriched GROUP BY label, segment_prix"""
PREMIUM_SHARE_BY_BRAND_SQL = f"""WITH {ENRICHED}
SELECT brand AS marque, count(*) AS nb_produits,
       CAST(count_if(est_premium = 1) AS BIGINT) AS nb_produits_premium,
       round(count_if(est_premium = 1) * 100.0 / count(*), 1) AS pct_premium
FROM enriched GROUP BY brand"""
SKIN_TYPE_COVERAGE_SQL = f"WITH {CLEAN} " + " UNION ALL ".join(
    f"SELECT label AS categorie, '{t}' AS type_peau, count(*) AS nb_produits, "
    f"CAST(count_if({t} = 1) AS BIGINT) AS nb_compatibles, count_if({t} = 1) / count(*) AS part "
    f"FROM clean GROUP BY label" for t in _FLAGS)
BRAND_NAME_VARIANTS_SQL = f"""WITH {CLEAN},
s AS (SELECT brand AS variante, lower(brand) AS k, count(*) AS nb_lignes FROM clean GROUP BY brand),
g AS (SELECT *, count(*) OVER (PARTITION BY k) AS n,
             first(variante ORDER BY nb_lignes DESC, variante) OVER (PARTITION BY k) AS marque_canonique
      FROM s)
SELECT variante, marque_canonique, nb_lignes FROM g WHERE n >= 2"""

_PER_LINE = f"""{CLEAN},
per_line AS (SELECT l.file_id, l.line_no, count(*) AS copies,
                    bool_or(epoch_us(f.delivered_at) - epoch_us(l.observed_at) > 259200000000) AS late
             FROM lines l JOIN feed_files f USING (file_id) GROUP BY l.file_id, l.line_no),
per_file AS (SELECT file_id, count(*) AS lues, count_if(copies > 1) AS doublees,
                    count_if(late) AS tardives FROM per_line GROUP BY file_id),
kept AS (SELECT file_id, count(*) AS retenues FROM clean GROUP BY file_id)"""
FEED_FILE_AUDIT_SQL = f"""WITH {_PER_LINE}
SELECT f.file_id, f.source_name, f.declared_rows,
       CAST(coalesce(p.lues, 0) AS BIGINT) AS lignes_lues,
       CAST(coalesce(p.doublees, 0) AS BIGINT) AS lignes_doublees,
       CAST(coalesce(k.retenues, 0) AS BIGINT) AS lignes_retenues,
       f.declared_rows = coalesce(p.lues, 0) AS concorde
FROM feed_files f LEFT JOIN per_file p USING (file_id) LEFT JOIN kept k USING (file_id)"""
SOURCE_QUALITY_SCORECARD_SQL = f"""WITH {_PER_LINE},
pf AS (SELECT f.source_name, coalesce(p.lues, 0) AS lues, coalesce(p.tardives, 0) AS tardives,
              coalesce(k.retenues, 0) AS retenues
       FROM feed_files f LEFT JOIN per_file p USING (file_id) LEFT JOIN kept k USING (file_id))
SELECT source_name, count(*) AS nb_fichiers, CAST(sum(lues) AS BIGINT) AS nb_lignes,
       CASE WHEN sum(lues) > 0 THEN sum(lues - retenues) / sum(lues) ELSE 0.0 END AS part_rejetees,
       CASE WHEN sum(lues) > 0 THEN sum(tardives) / sum(lues) ELSE 0.0 END AS part_tardives
FROM pf GROUP BY source_name"""
DUPLICATE_LISTING_GROUPS_SQL = f"""WITH {LINES},
g AS (SELECT brand, name, count(*) AS nb_occurrences, count(DISTINCT file_id) AS nb_fichiers,
             arg_min(file_id, (file_id, line_no)) AS first_file_id,
             arg_min(line_no, (file_id, line_no)) AS first_line_no
      FROM lines GROUP BY {_FEED})
SELECT first_file_id, first_line_no, brand, name, nb_occurrences, nb_fichiers
FROM g WHERE nb_occurrences >= 2"""

_PIECES = f"""pieces AS (
  SELECT file_id, line_no, label, unnest(list_distinct(list_filter(
           list_transform(string_split(ingredients, ','), lambda x: trim(x, {_WS})),
           lambda x: x <> ''))) AS ingredient
  FROM clean WHERE ingredients IS NOT NULL)"""
INGREDIENT_FREQUENCY_SQL = f"""WITH {CLEAN}, {_PIECES}
SELECT ingredient, count(*) AS nb_produits FROM pieces GROUP BY ingredient"""
TOP_INGREDIENTS_PER_CATEGORY_SQL = f"""WITH {CLEAN}, {_PIECES},
c AS (SELECT label, ingredient, count(*) AS nb_produits FROM pieces GROUP BY label, ingredient)
SELECT label AS categorie,
       CAST(row_number() OVER (PARTITION BY label ORDER BY nb_produits DESC, ingredient) AS BIGINT) AS rang,
       ingredient, nb_produits
FROM c QUALIFY rang <= 10"""
APPROX_TOP_INGREDIENTS_SQL = f"""WITH {CLEAN}, {_PIECES}
SELECT ingredient, count(*) AS nb_produits_approx FROM pieces GROUP BY ingredient
ORDER BY nb_produits_approx DESC, ingredient LIMIT 20"""
INGREDIENT_PAIR_SUPPORT_SQL = f"""WITH {CLEAN}, {_PIECES},
n AS (SELECT count(*) AS n FROM clean),
pairs AS (SELECT a.ingredient AS ingredient_a, b.ingredient AS ingredient_b, count(*) AS nb_produits
          FROM pieces a JOIN pieces b ON a.file_id = b.file_id AND a.line_no = b.line_no
               AND a.ingredient < b.ingredient
          GROUP BY 1, 2)
SELECT ingredient_a, ingredient_b, nb_produits, nb_produits / n.n AS support
FROM pairs, n WHERE nb_produits >= 0.01 * n.n"""

_OBSERVATIONS = f"""{LINES},
obs AS (SELECT DISTINCT file_id, line_no, observed_at,
               trim(coalesce(label, 'nan'), {_WS}) AS label,
               trim(brand, {_WS}) AS brand, trim(name, {_WS}) AS name,
               {_parse('price')} AS price, {_parse('"rank"')} AS "rank"
        FROM lines WHERE name IS NOT NULL AND brand IS NOT NULL),
valid AS (SELECT * FROM obs WHERE price > 0 AND "rank" BETWEEN 0 AND 5)"""
CURRENT_PRICE_SNAPSHOT_SQL = f"""WITH {_OBSERVATIONS}
SELECT brand, name, label, price, "rank", observed_at, file_id, line_no, nb_observations
FROM (SELECT *, row_number() OVER (PARTITION BY brand, name
                                   ORDER BY observed_at DESC, file_id DESC, line_no DESC) AS rn,
             count(*) OVER (PARTITION BY brand, name) AS nb_observations FROM valid)
WHERE rn = 1"""
PRICE_CHANGE_EVENTS_SQL = f"""WITH {_OBSERVATIONS}
SELECT brand, name, file_id, line_no, observed_at, ancien_prix, price AS nouveau_prix
FROM (SELECT *, lag(price) OVER (PARTITION BY brand, name
                                 ORDER BY observed_at, file_id, line_no) AS ancien_prix FROM valid)
WHERE ancien_prix IS NOT NULL AND ancien_prix <> price"""
PRICE_OUTLIERS_SQL = f"""WITH {CLEAN},
m AS (SELECT brand, label, median(price) AS mediane FROM clean GROUP BY brand, label HAVING count(*) >= 5)
SELECT c.file_id, c.line_no, c.brand, c.label, c.price, m.mediane
FROM clean c JOIN m USING (brand, label)
WHERE c.price > 3 * m.mediane OR c.price < m.mediane / 3"""

LAYERED_LOAD_SQL = f"""WITH {BRAND_DIM},
cats AS (SELECT DISTINCT label FROM enriched)
SELECT 'staging' AS layer, 'stg_produits' AS table_name, count(*) AS nb_lignes FROM enriched
UNION ALL SELECT 'dimensions', 'dim_marques', count(*) FROM dim_marques
UNION ALL SELECT 'dimensions', 'dim_categories', count(*) FROM cats
UNION ALL SELECT 'mart', 'fait_produits', count(*) FROM enriched"""

# Every pair of rows sharing a piece, with its exact Jaccard similarity.
NEAR_DUPLICATE_PRODUCTS_SQL = f"""WITH {CLEAN}, {_PIECES},
sized AS (SELECT file_id, line_no, ingredient, count(*) OVER (PARTITION BY file_id, line_no) AS n
          FROM pieces),
big AS (SELECT * FROM sized WHERE n >= 5),
inter AS (SELECT a.file_id AS fa, a.line_no AS la, b.file_id AS fb, b.line_no AS lb,
                 count(*) AS k, any_value(a.n) AS na, any_value(b.n) AS nb
          FROM big a JOIN big b ON a.ingredient = b.ingredient
               AND (a.file_id < b.file_id OR (a.file_id = b.file_id AND a.line_no < b.line_no))
          GROUP BY 1, 2, 3, 4)
SELECT fa AS file_id_a, la AS line_no_a, fb AS file_id_b, lb AS line_no_b,
       k / (na + nb - k) AS jaccard
FROM inter WHERE k / (na + nb - k) >= 0.9"""

PUBLISH_MODELS_SQL = " UNION ALL ".join(
    f"SELECT '{v}' AS model, 'ok' AS status" for v in [
        "staging.stg_produits_clean", "mart.analyse_marques", "mart.analyse_categories",
        "mart.top_produits_par_categorie", "mart.matrice_prix_score"])

_FACT_CHECKS_ON_BUILD = " UNION ALL ".join(
    f"SELECT CAST(count_if({p}) AS BIGINT) AS n FROM enriched" for _, p in _FACT_CHECKS)
CATALOGUE_REFRESH_SQL = f"""WITH {BRAND_DIM},
checks AS ({_FACT_CHECKS_ON_BUILD}
           UNION ALL SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM dim_marques)
SELECT (SELECT count(*) FROM lines) AS nb_lignes_brutes, CAST(4 AS BIGINT) AS nb_tables,
       CAST(5 AS BIGINT) AS nb_modeles, CAST(count_if(n <= 0) AS BIGINT) AS tests_reussis,
       CAST(count(*) AS BIGINT) AS tests_total, count_if(n > 0) = 0 AS succes
FROM checks"""

BRAND_PRICE_INDEX_SQL = f"""WITH {CLEAN},
cat AS (SELECT label, avg(price) AS m FROM clean GROUP BY label),
b AS (SELECT brand, count(*) AS n, avg(price) AS mean, avg(cat.m) AS expected,
             {_exact_mean('price', 2, False)} AS prix_moyen
      FROM clean JOIN cat USING (label) GROUP BY brand)
SELECT brand AS marque, n AS nb_produits, prix_moyen,
       round(expected, 2) AS prix_attendu, round(mean / expected, 3) AS indice_prix FROM b"""
LISTING_STALENESS_SQL = f"""WITH {_OBSERVATIONS},
mx AS (SELECT max(epoch_us(observed_at)) AS m FROM valid)
SELECT brand, name, max(observed_at) AS derniere_observation, count(*) AS nb_observations,
       CAST(floor(((SELECT m FROM mx) - epoch_us(max(observed_at))) / 86400000000) AS BIGINT)
         AS jours_sans_observation
FROM valid GROUP BY brand, name"""
SOURCE_PRICE_DIVERGENCE_SQL = f"""WITH {_OBSERVATIONS},
cur AS (SELECT brand, name, source_name,
               arg_max(price, (observed_at, v.file_id, line_no)) AS price
        FROM valid v JOIN feed_files f ON v.file_id = f.file_id
        GROUP BY brand, name, source_name)
SELECT brand, name, count(*) AS nb_sources, min(price) AS prix_min, max(price) AS prix_max,
       max(price) / min(price) AS ecart_relatif
FROM cur GROUP BY brand, name HAVING max(price) > min(price)"""
BRAND_ASSORTMENT_CHANGES_SQL = f"""WITH {_OBSERVATIONS},
span AS (SELECT brand, name, min(observed_at) AS f, max(observed_at) AS l FROM valid GROUP BY 1, 2),
ev AS (SELECT brand, date_trunc('month', CAST(f AT TIME ZONE 'UTC' AS DATE)) AS mois, 1 AS nw, 0 AS gone FROM span
       UNION ALL
       SELECT brand, date_trunc('month', CAST(l AT TIME ZONE 'UTC' AS DATE)), 0, 1 FROM span)
SELECT brand AS marque, CAST(mois AS DATE) AS mois, CAST(sum(nw) AS BIGINT) AS nb_nouveaux,
       CAST(sum(gone) AS BIGINT) AS nb_derniers
FROM ev GROUP BY 1, 2"""
CATEGORY_PRICE_DRIFT_SQL = f"""WITH {_OBSERVATIONS}
SELECT label AS categorie, CAST(date_trunc('week', CAST(observed_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS semaine,
       count(*) AS nb_observations, median(price) AS prix_median
FROM valid GROUP BY 1, 2"""
