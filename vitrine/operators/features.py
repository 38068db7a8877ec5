"""Features derived from each cleaned catalogue line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.bands import (ingredient_count, premium_flag, price_segment,
                                     skin_type_count)
from vitrine.schemas import SKIN_TYPES

RATING_SCALE = 5.0
FEATURE_COLUMNS = ["segment_prix", "nb_ingredients", "score_popularite", "est_premium",
                   "nb_types_peau_compatibles"]


def popularity_score(rank) -> "F.Column":
    """Rating on a fixed 0-1 scale (rating / 5), unrounded."""
    c = F.col(rank) if isinstance(rank, str) else rank
    return c / RATING_SCALE


def enrich(df: DataFrame) -> DataFrame:
    """Append the five features, skipping those whose input is absent."""
    cols = set(df.columns)
    new = {"segment_prix": price_segment("price")}
    if "ingredients" in cols:
        new["nb_ingredients"] = ingredient_count("ingredients")
    if "rank" in cols:
        new["score_popularite"] = popularity_score("rank")
    new["est_premium"] = premium_flag("price")
    flags = [f for f in SKIN_TYPES if f in cols]
    if flags:
        new["nb_types_peau_compatibles"] = skin_type_count(flags)
    return df.withColumns(new)


def mean_ingredient_count(enriched: DataFrame) -> DataFrame:
    """Mean number of ingredient pieces per product, zeros included."""
    return enriched.agg(F.avg(F.col("nb_ingredients").cast("double"))
                        .alias("mean_nb_ingredients"))
