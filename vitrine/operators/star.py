"""Staging, dimension and fact tables built from the enriched catalogue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numbers import mean_round_even
from vitrine.functions.ordering import dense_ids
from vitrine.functions.positions import pack_position
from vitrine.schemas import FACT_COLUMNS

STAGING_COLUMNS = ["file_id", "line_no", "observed_at", "label", "brand", "name",
                   "price", "rank", "ingredients", "combination", "dry", "normal",
                   "oily", "sensitive", "segment_prix", "nb_ingredients",
                   "score_popularite", "est_premium", "nb_types_peau_compatibles"]


def staging_table(enriched: DataFrame) -> DataFrame:
    """Every cleaned and enriched line with all its columns."""
    return enriched.select(*[c for c in STAGING_COLUMNS if c in enriched.columns])


def brand_rows(enriched: DataFrame) -> DataFrame:
    """Per brand: product count (rows with a name) and the mean price and
    mean rating rounded half to even at 2 decimals; no id."""
    return enriched.groupBy(F.col("brand").alias("marque")).agg(
        F.count("name").alias("nb_produits"),
        mean_round_even("price", 2).alias("prix_moyen"),
        mean_round_even("rank", 2).alias("score_moyen"))


def brand_dimension(enriched: DataFrame) -> DataFrame:
    """The brand rows with an id 1..n in code-point order of the brand."""
    per_brand = brand_rows(enriched)
    return dense_ids(per_brand, [F.col("marque").asc_nulls_last()], "marque_id").select(
        "marque", "nb_produits", "prix_moyen", "score_moyen", "marque_id")


def category_dimension(enriched: DataFrame) -> DataFrame:
    """One row per label with an id 1..n in order of first appearance, the
    smallest source position (file_id, line_no) at which the label occurs."""
    first = enriched.groupBy(F.col("label").alias("categorie")).agg(
        F.min(pack_position()).alias("_first"))
    order = [F.col("_first").asc_nulls_last(), F.col("categorie").asc_nulls_last()]
    return dense_ids(first, order, "categorie_id").select("categorie", "categorie_id")


def product_fact(enriched: DataFrame) -> DataFrame:
    """The ten analytic columns of each product, those that exist."""
    return enriched.select(*[c for c in FACT_COLUMNS if c in enriched.columns])


@dataclass
class Star:
    """The four warehouse tables of one build."""
    stg_produits: DataFrame
    dim_marques: DataFrame
    dim_categories: DataFrame
    fait_produits: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"stg_produits": self.stg_produits, "dim_marques": self.dim_marques,
                "dim_categories": self.dim_categories, "fait_produits": self.fait_produits}


def split_star(enriched: DataFrame) -> Star:
    """Split enriched rows into the staging, dimension and fact tables."""
    return Star(staging_table(enriched), brand_dimension(enriched),
                category_dimension(enriched), product_fact(enriched))


def table_counts(star: Star) -> DataFrame:
    """Row count of each table of a build, in one job without joins."""
    parts = [df.select(F.lit(name).alias("table_name"))
             for name, df in star.tables().items()]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned.groupBy("table_name").agg(F.count(F.lit(1)).alias("nb_lignes"))
