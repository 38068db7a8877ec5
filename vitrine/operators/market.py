"""Market views across brands, sources and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numbers import mean_round_away, round_away

DAY_MICROS = 86_400 * 1_000_000


def brand_price_index(cleaned: DataFrame) -> DataFrame:
    """How expensive each brand is within the categories it sells in.

    prix_attendu is what the brand's products would cost on average at the
    mean price of their own categories; indice_prix = prix_moyen /
    prix_attendu, so 1.2 means 20% above its categories.  Category means
    are one row per category; the planner broadcasts them once measured."""
    cat = cleaned.groupBy("label").agg(F.avg("price").alias("_cat_mean"))
    rows = cleaned.join(cat, "label")
    per_brand = rows.groupBy(F.col("brand").alias("marque")).agg(
        F.count(F.lit(1)).alias("nb_produits"), mean_round_away("price", 2).alias("prix_moyen"),
        F.avg("price").alias("_mean"), F.avg("_cat_mean").alias("_expected"))
    return per_brand.select(
        "marque", "nb_produits", "prix_moyen",
        round_away("_expected", 2).alias("prix_attendu"),
        round_away(F.col("_mean") / F.col("_expected"), 3).alias("indice_prix"))


def listing_staleness(observations: DataFrame) -> DataFrame:
    """Per product: last capture, observations, and whole days between its
    last capture and the latest capture of the whole feed.  The feed's
    latest capture is one scalar aggregate."""
    latest = observations.agg(F.max(F.unix_micros("observed_at"))).first()[0]
    per_product = observations.groupBy("brand", "name").agg(
        F.max("observed_at").alias("derniere_observation"),
        F.count(F.lit(1)).alias("nb_observations"))
    age = F.floor((F.lit(latest) - F.unix_micros("derniere_observation")) / DAY_MICROS)
    return per_product.withColumn("jours_sans_observation", age.cast("long"))


def source_price_divergence(observations: DataFrame, files: DataFrame) -> DataFrame:
    """Products whose current price differs between retail sources.

    Each source's current price of a product is its latest observation;
    products whose sources ask different prices get the lowest and highest
    current price and their ratio."""
    with_source = observations.join(files.select("file_id", "source_name"), "file_id")
    latest = F.max(F.struct("observed_at", "file_id", "line_no", "price"))
    current = (with_source.groupBy("brand", "name", "source_name")
               .agg(latest.alias("_l")).select("brand", "name", "source_name", "_l.price"))
    spread = current.groupBy("brand", "name").agg(
        F.count(F.lit(1)).alias("nb_sources"), F.min("price").alias("prix_min"),
        F.max("price").alias("prix_max"))
    return (spread.where(F.col("prix_max") > F.col("prix_min"))
            .withColumn("ecart_relatif", F.col("prix_max") / F.col("prix_min")))


def brand_assortment_changes(observations: DataFrame) -> DataFrame:
    """Per brand and calendar month (UTC) of capture: products captured for
    the first time, and products captured for the last time, in that month.

    Each product's first and last capture come from one grouped min/max;
    the two events are then counted per brand and month."""
    span = observations.groupBy("brand", "name").agg(
        F.min("observed_at").alias("_first"), F.max("observed_at").alias("_last"))

    def month(c: str) -> F.Column:
        day = F.date_from_unix_date(F.floor(F.unix_micros(c) / DAY_MICROS).cast("int"))
        return F.trunc(day, "month")

    events = (span.select(F.col("brand").alias("marque"), month("_first").alias("mois"),
                          F.lit(1).alias("_new"), F.lit(0).alias("_gone"))
              .unionByName(span.select(F.col("brand").alias("marque"), month("_last").alias("mois"),
                                       F.lit(0).alias("_new"), F.lit(1).alias("_gone"))))
    return events.groupBy("marque", "mois").agg(
        F.sum("_new").cast("long").alias("nb_nouveaux"),
        F.sum("_gone").cast("long").alias("nb_derniers"))


def category_price_drift(observations: DataFrame) -> DataFrame:
    """Median price of valid observations per category and UTC week of
    capture (weeks start on Monday), with the number of observations.

    Medians are exact (mean of the two middle prices for an even count) and
    are computed by numbering prices across the cluster, so a large
    category-week is never held in one task."""
    from vitrine.operators.prices import group_medians
    day = F.date_from_unix_date(F.floor(F.unix_micros("observed_at") / DAY_MICROS).cast("int"))
    weekly = observations.select(F.col("label").alias("categorie"),
                                 F.date_trunc("week", day).cast("date").alias("semaine"), "price",
                                 "file_id", "line_no")
    med = group_medians(weekly, ["categorie", "semaine"], "price", ties=["file_id", "line_no"])
    return med.select("categorie", "semaine", F.col("nb").alias("nb_observations"),
                      F.col("mediane").alias("prix_median"))
