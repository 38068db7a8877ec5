"""Breakdowns of the cleaned catalogue by brand, category, price segment
and skin type.  Each is a single grouped aggregate with map-side partial
aggregation, so a brand or category holding a large share of the lines
does not concentrate rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.numbers import mean_round_away, round_away
from vitrine.operators.reports import share_within
from vitrine.schemas import SKIN_TYPES


def brand_category_matrix(cleaned: DataFrame) -> DataFrame:
    """Count, mean price and mean rating per (brand, category) pair."""
    return cleaned.groupBy(F.col("brand").alias("marque"), F.col("label").alias("categorie")).agg(
        F.count(F.lit(1)).alias("nb_produits"),
        mean_round_away("price", 2).alias("prix_moyen"),
        mean_round_away("rank", 2).alias("score_moyen"))


def segment_by_category(enriched: DataFrame) -> DataFrame:
    """Products per (category, price segment) and their share of the
    category."""
    counts = enriched.groupBy(F.col("label").alias("categorie"), "segment_prix").agg(
        F.count(F.lit(1)).alias("nb_produits"))
    return share_within(counts, "categorie")


def premium_share_by_brand(enriched: DataFrame) -> DataFrame:
    """Premium-flagged products per brand and their percentage."""
    n = F.count(F.lit(1))
    premium = F.count_if(F.col("est_premium") == 1)
    return enriched.groupBy(F.col("brand").alias("marque")).agg(
        n.alias("nb_produits"), premium.cast("long").alias("nb_produits_premium"),
        round_away(premium.cast("double") * 100 / n, 1).alias("pct_premium"))


def skin_type_coverage(cleaned: DataFrame) -> DataFrame:
    """For each category and skin type: products, suitable products (flag
    equal to 1) and their share."""
    types = [t for t in SKIN_TYPES if t in cleaned.columns]
    per_label = cleaned.groupBy(F.col("label").alias("categorie")).agg(
        F.count(F.lit(1)).alias("nb_produits"),
        *[F.count_if(F.col(t) == 1).cast("long").alias(t) for t in types])
    long = per_label.unpivot(["categorie", "nb_produits"], types, "type_peau",
                             "nb_compatibles")
    return long.withColumn("part", F.col("nb_compatibles") / F.col("nb_produits")).select(
        "categorie", "type_peau", "nb_produits", "nb_compatibles", "part")


def brand_name_variants(cleaned: DataFrame) -> DataFrame:
    """Brand spellings that differ only by letter case.

    Spellings are counted first; only the handful of spellings of one
    lower-cased name meet in a window, never the lines themselves."""
    spellings = cleaned.groupBy(F.col("brand").alias("variante")).agg(
        F.count(F.lit(1)).alias("nb_lignes")).withColumn("_key", F.lower("variante"))
    group = Window.partitionBy("_key")
    best = Window.partitionBy("_key").orderBy(F.col("nb_lignes").desc(), F.col("variante").asc())
    return (spellings
            .withColumn("_n", F.count(F.lit(1)).over(group))
            .where(F.col("_n") >= 2)
            .withColumn("marque_canonique", F.first("variante").over(
                best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("variante", "marque_canonique", "nb_lignes"))
