"""Declared schemas of the catalogue feed and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven catalogue columns delivered by retail sources, in feed order.
FEED_COLUMNS = ["label", "brand", "name", "price", "rank", "ingredients",
                "combination", "dry", "normal", "oily", "sensitive"]
TEXT_COLUMNS = ["label", "brand", "name", "price", "rank", "ingredients"]
SKIN_TYPES = ["combination", "dry", "normal", "oily", "sensitive"]
# Columns a usable feed must carry (the skin-type flags are optional).
EXPECTED_COLUMNS = ["label", "brand", "name", "price", "rank", "ingredients"]
POSITION = ["file_id", "line_no"]

CATALOGUE_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()),
     T.StructField("line_no", T.LongType()),
     T.StructField("observed_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.LongType()) for c in SKIN_TYPES])

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
])

PRODUCT_FACT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("rank", T.DoubleType()),
    T.StructField("segment_prix", T.StringType()),
    T.StructField("score_popularite", T.DoubleType()),
    T.StructField("est_premium", T.LongType()),
    T.StructField("nb_ingredients", T.LongType()),
    T.StructField("nb_types_peau_compatibles", T.LongType()),
])

FACT_COLUMNS = [f.name for f in PRODUCT_FACT_SCHEMA.fields]
