"""Mending a product fact table that an earlier loader left faulty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.bands import premium_flag, price_segment
from vitrine.functions.text import strip_ws, to_text
from vitrine.operators.clean import has_keys, price_ok, rating_ok
from vitrine.operators.features import popularity_score
from vitrine.schemas import FACT_COLUMNS


def judged_facts(fact: DataFrame) -> DataFrame:
    """Distinct fact rows, NaN as null, with the ``reason`` why a row cannot be
    mended ('missing_key', 'bad_price' or 'bad_rating'; null when it can)."""
    numbers = {c: F.when(~F.isnan(c), F.col(c)) for c in ("price", "rank", "score_popularite")}
    reason = (F.when(~has_keys(), "missing_key").when(~price_ok(F.col("price")), "bad_price")
              .when(~rating_ok(F.col("rank")), "bad_rating"))
    return fact.select(*FACT_COLUMNS).withColumns(numbers).distinct().withColumn("reason", reason)


def mended_facts(judged: DataFrame) -> DataFrame:
    """The rows that can be mended: text stripped, and segment, popularity and
    premium flag derived anew from price and rating."""
    return judged.where(F.col("reason").isNull()).withColumns({
        "name": strip_ws("name"), "brand": strip_ws("brand"), "label": to_text("label"),
        "segment_prix": price_segment("price"), "score_popularite": popularity_score("rank"),
        "est_premium": premium_flag("price")}).select(*FACT_COLUMNS)
