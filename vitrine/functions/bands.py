"""Banding and feature expressions: price segments, brand tiers, value
profiles, the premium flag and the ingredient and skin-type counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product price segments: [upper bound, label] in ascending order; a price
# at or above the last bound is 'luxe', a missing price 'inconnu'.
PRICE_SEGMENTS = [(15.0, "budget"), (40.0, "milieu_de_gamme"), (80.0, "premium")]
TOP_SEGMENT = "luxe"
UNKNOWN_SEGMENT = "inconnu"
SEGMENT_LABELS = ["budget", "milieu_de_gamme", "premium", "luxe", "inconnu"]

# Brand tiers from the rounded mean price of a brand.
BRAND_TIERS = [(20.0, "budget"), (50.0, "milieu_de_gamme"), (100.0, "premium")]
TOP_TIER = "luxe"

# A product is flagged premium above this price.
PREMIUM_PRICE = 60.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bands(value: Column, bands: Sequence[tuple[float, str]], top: str) -> Column:
    expr = None
    for bound, label in bands:
        expr = (F.when(value < bound, label) if expr is None
                else expr.when(value < bound, label))
    return expr.otherwise(top)


def price_segment(price: Column | str) -> Column:
    """'inconnu' for a missing price, else the band of the price."""
    p = _col(price)
    return F.when(p.isNull(), UNKNOWN_SEGMENT).otherwise(
        _bands(p, PRICE_SEGMENTS, TOP_SEGMENT))


def brand_tier(mean_price: Column | str) -> Column:
    """Positioning of a brand from its rounded mean price."""
    return _bands(_col(mean_price), BRAND_TIERS, TOP_TIER)


def premium_flag(price: Column | str, threshold: float = PREMIUM_PRICE) -> Column:
    """1 when the price is above the threshold, else 0 (also for no price)."""
    return F.when(_col(price) > threshold, 1).otherwise(0).cast("long")


def ingredient_count(ingredients: Column | str) -> Column:
    """Number of comma-separated pieces: commas + 1, or 0 without a list."""
    s = _col(ingredients)
    return F.when(s.isNull(), 0).otherwise(F.size(F.split(s, ",", -1))).cast("long")


def skin_type_count(flags: Sequence[str]) -> Column:
    """Row-wise sum of the skin-type flags present, a null flag adding 0."""
    total = F.lit(0).cast("long")
    for f in flags:
        total = total + F.coalesce(F.col(f).cast("long"), F.lit(0))
    return total


def value_profile(rank: Column | str, price: Column | str) -> Column:
    """Value-for-money class of a product; the first rule that holds wins,
    and a comparison with a missing value is false."""
    r, p = _col(rank), _col(price)
    return (F.when((r >= 4.0) & (p < 30), "bonne_affaire")
            .when((r >= 4.0) & (p >= 60), "premium_justifie")
            .when((r < 3.0) & (p >= 60), "surpaye")
            .otherwise("standard"))
