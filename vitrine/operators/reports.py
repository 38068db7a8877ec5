"""Reports over the analytic models and the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import mean_round_away

TOP_BRANDS = 5


def top_brands(brand_analysis: DataFrame, k: int = TOP_BRANDS) -> DataFrame:
    """The k brands with the best rounded mean rating, ties by brand name.
    A sorted limit plans as a distributed top-k, not a full sort."""
    return (brand_analysis
            .orderBy(F.col("score_moyen").desc_nulls_last(), F.col("marque").asc_nulls_last())
            .limit(k)
            .select("marque", "nb_produits", "prix_moyen", "score_moyen", "positionnement"))


def category_leaderboard(category_analysis: DataFrame) -> DataFrame:
    """Categories by mean rating, best first."""
    return (category_analysis
            .select("categorie", "nb_produits", "prix_moyen", "score_moyen", "pct_premium")
            .orderBy(F.col("score_moyen").desc_nulls_last(), F.col("categorie").asc_nulls_last()))


def segment_distribution(fact: DataFrame) -> DataFrame:
    """Count, mean price and mean rating per stored price segment, cheapest
    first; invalid segment values form their own groups."""
    return (fact.groupBy("segment_prix")
            .agg(F.count(F.lit(1)).alias("nb_produits"),
                 mean_round_away("price", 2).alias("prix_moyen"),
                 mean_round_away("rank", 2).alias("score_moyen"))
            .orderBy(F.col("prix_moyen").asc_nulls_last(), F.col("segment_prix").asc_nulls_last()))


def warehouse_summary(fact: DataFrame, dim_marques: DataFrame,
                      dim_categories: DataFrame) -> DataFrame:
    """Headline counts and means of a build, in one job: the three tables
    are unioned with indicator columns and aggregated once."""
    none = F.lit(None).cast("double")
    rows = (fact.select(F.lit(1).alias("p"), F.lit(0).alias("m"), F.lit(0).alias("c"),
                        F.col("price").alias("x"), F.col("rank").alias("y"))
            .unionByName(dim_marques.select(F.lit(0).alias("p"), F.lit(1).alias("m"),
                                            F.lit(0).alias("c"), none.alias("x"), none.alias("y")))
            .unionByName(dim_categories.select(F.lit(0).alias("p"), F.lit(0).alias("m"),
                                               F.lit(1).alias("c"), none.alias("x"),
                                               none.alias("y"))))
    return rows.agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("nb_produits"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("nb_marques"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("nb_categories"),
        mean_round_away("x", 2).alias("prix_moyen"),
        mean_round_away("y", 2).alias("score_moyen"))


def share_within(df: DataFrame, group: str, count: str = "nb_produits",
                 name: str = "part") -> DataFrame:
    """``count`` divided by its total within ``group``, on already
    aggregated rows (a handful per group)."""
    return df.withColumn(name, F.col(count) / F.sum(count).over(Window.partitionBy(group)))


def value_profile_summary(value_for_money: DataFrame) -> DataFrame:
    """Products per category and value-for-money profile, with each
    profile's share of its category."""
    counts = value_for_money.groupBy("categorie", "profil_rapport_qualite_prix").agg(
        F.count(F.lit(1)).alias("nb_produits"))
    return share_within(counts, "categorie")
