"""The five analytic models of the warehouse.

Each model is one Spark SQL query over named inputs.  ``run_model`` binds
the names to DataFrames; ``view_sql`` binds them to stored tables so the
same text becomes a persistent view.  Ranks over the whole brand table are
computed from counts per distinct value (at most 501 rounded ratings) and a
join, never from a window that orders every brand in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.numbers import mean_round_away_sql

STAGING_CLEAN = """
SELECT name AS nom_produit, brand AS marque, label AS categorie,
       price AS prix, `rank` AS score, segment_prix, score_popularite,
       est_premium, nb_ingredients
FROM {stg_produits}
WHERE price IS NOT NULL AND `rank` IS NOT NULL AND name IS NOT NULL
"""

BRAND_ANALYSIS = """
WITH dim AS (
  SELECT marque, nb_produits, prix_moyen, score_moyen FROM {dim_marques}
),
score_ranks AS (
  SELECT score_moyen,
         1 + COALESCE(SUM(n) OVER (ORDER BY score_moyen DESC NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rang_score
  FROM (SELECT score_moyen, COUNT(*) AS n FROM dim GROUP BY score_moyen)
),
size_ranks AS (
  SELECT nb_produits,
         1 + COALESCE(SUM(n) OVER (ORDER BY nb_produits DESC NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rang_catalogue
  FROM (SELECT nb_produits, COUNT(*) AS n FROM dim GROUP BY nb_produits)
)
SELECT d.marque, d.nb_produits, d.prix_moyen, d.score_moyen,
       CASE WHEN d.prix_moyen < 20 THEN 'budget'
            WHEN d.prix_moyen < 50 THEN 'milieu_de_gamme'
            WHEN d.prix_moyen < 100 THEN 'premium'
            ELSE 'luxe' END AS positionnement,
       CAST(s.rang_score AS BIGINT) AS rang_score,
       CAST(c.rang_catalogue AS BIGINT) AS rang_catalogue
FROM dim d
JOIN score_ranks s ON d.score_moyen <=> s.score_moyen
JOIN size_ranks c ON d.nb_produits <=> c.nb_produits
"""

CATEGORY_ANALYSIS = f"""
SELECT label AS categorie,
       COUNT(*) AS nb_produits,
       {mean_round_away_sql("price", 2)} AS prix_moyen,
       {mean_round_away_sql("`rank`", 2)} AS score_moyen,
       ROUND(MIN(price) * 100, 0) / 100 AS prix_min,
       ROUND(MAX(price) * 100, 0) / 100 AS prix_max,
       COUNT_IF(est_premium = 1) AS nb_produits_premium,
       ROUND(CAST(COUNT_IF(est_premium = 1) AS DOUBLE) * 100 / COUNT(*) * 10, 0) / 10
         AS pct_premium
FROM {{fait_produits}}
GROUP BY label
"""

TOP_PRODUCTS_PER_CATEGORY = """
SELECT categorie, produit, marque, prix, score, segment_prix,
       CAST(rang_dans_categorie AS BIGINT) AS rang_dans_categorie
FROM (
  SELECT label AS categorie, name AS produit, brand AS marque, price AS prix,
         `rank` AS score, segment_prix,
         ROW_NUMBER() OVER (PARTITION BY label
                            ORDER BY `rank` DESC NULLS LAST, price ASC NULLS LAST,
                                     name ASC NULLS LAST, brand ASC NULLS LAST,
                                     segment_prix ASC NULLS LAST) AS rang_dans_categorie
  FROM {fait_produits}
)
WHERE rang_dans_categorie <= 5
"""

VALUE_FOR_MONEY = """
SELECT name AS produit, brand AS marque, label AS categorie, price AS prix,
       `rank` AS score, segment_prix,
       CASE WHEN `rank` >= 4.0 AND price < 30 THEN 'bonne_affaire'
            WHEN `rank` >= 4.0 AND price >= 60 THEN 'premium_justifie'
            WHEN `rank` < 3.0 AND price >= 60 THEN 'surpaye'
            ELSE 'standard' END AS profil_rapport_qualite_prix
FROM {fait_produits}
"""

# View name -> (model text, tables it reads).
MODELS = {
    "staging.stg_produits_clean": (STAGING_CLEAN, ("stg_produits",)),
    "mart.analyse_marques": (BRAND_ANALYSIS, ("dim_marques",)),
    "mart.analyse_categories": (CATEGORY_ANALYSIS, ("fait_produits",)),
    "mart.top_produits_par_categorie": (TOP_PRODUCTS_PER_CATEGORY, ("fait_produits",)),
    "mart.matrice_prix_score": (VALUE_FOR_MONEY, ("fait_produits",)),
}


def run_model(spark: SparkSession, text: str, **inputs: DataFrame) -> DataFrame:
    """Evaluate a model over DataFrames bound to its input names."""
    return spark.sql(text, **inputs)


def view_sql(text: str, **tables: str) -> str:
    """Model text bound to stored table names, for a persistent view."""
    return text.format(**tables)


def staging_clean(spark: SparkSession, stg: DataFrame) -> DataFrame:
    return run_model(spark, STAGING_CLEAN, stg_produits=stg)


def brand_analysis(spark: SparkSession, dim_marques: DataFrame) -> DataFrame:
    return run_model(spark, BRAND_ANALYSIS, dim_marques=dim_marques)


def category_analysis(spark: SparkSession, fact: DataFrame) -> DataFrame:
    return run_model(spark, CATEGORY_ANALYSIS, fait_produits=fact)


def top_products_per_category(spark: SparkSession, fact: DataFrame) -> DataFrame:
    return run_model(spark, TOP_PRODUCTS_PER_CATEGORY, fait_produits=fact)


def value_for_money(spark: SparkSession, fact: DataFrame, presented: bool = True) -> DataFrame:
    """Value-for-money class of every fact row; ``presented`` sorts by
    rating descending, then price ascending."""
    from pyspark.sql import functions as F
    df = run_model(spark, VALUE_FOR_MONEY, fait_produits=fact)
    if presented:
        df = df.orderBy(F.col("score").desc_nulls_last(), F.col("prix").asc_nulls_last())
    return df
