"""Scalar vectors for rounding, number parsing, stripping and banding, and
features on inputs that lack some columns."""

import pytest
from pyspark.sql import functions as F

from vitrine.functions import numbers, text
from vitrine.functions.bands import ingredient_count, price_segment
from vitrine.operators import features


@pytest.mark.parametrize("x,even,away", [(0.125, 0.12, 0.13), (1.005, 1.0, 1.0),
                                         (1.015, 1.01, 1.01), (2.665, 2.66, 2.67)])
def test_roundings(spark, x, even, away):
    row = spark.range(1).select(numbers.round_even(F.lit(x), 2).alias("e"),
                                numbers.round_away(F.lit(x), 2).alias("a")).first()
    assert (row.e, row.a) == (even, away)


def test_exact_mean_rounds_halves_the_same_way(spark):
    # 4.395 is a true half at 2 decimals; the exact mean rounds it to even.
    df = spark.createDataFrame([(4.3,), (4.4,), (4.5,), (4.38,)], "v double")
    row = df.agg(numbers.mean_round_even("v", 2).alias("e"),
                 numbers.mean_round_away("v", 2).alias("a")).first()
    assert (row.e, row.a) == (4.4, 4.4)


@pytest.mark.parametrize("raw,value", [
    (" 12 ", 12.0), ("1e2", 100.0), ("+18", 18.0), (".99", 0.99), (" 24.50　", 24.5),
    ("-3.50", -3.5), ("5.5", 5.5), ("1.", 1.0),
    ("$5", None), ("1,000", None), ("12,50", None), ("1d", None), ("0x1p3", None),
    ("NaN", None), ("Infinity", None), ("free", None), ("", None), (None, None)])
def test_parse_number(spark, raw, value):
    row = spark.createDataFrame([(raw,)], "s string").select(numbers.parse_number("s")).first()
    assert row[0] == value


def test_strip_and_missing(spark):
    df = spark.createDataFrame([("\t a b\n",), (" x　",), (" ",), (None,), ("NA",)], "s string")
    got = [r[0] for r in df.select(text.to_text(text.missing_to_null("s"))).collect()]
    assert got == ["a b", "x", "", "nan", "nan"]
    twice = df.select(text.strip_ws(text.strip_ws("s"))).collect()
    once = df.select(text.strip_ws("s")).collect()
    assert twice == once


def test_bands_and_counts(spark):
    df = spark.createDataFrame([(None, None), (-1.0, "a,b,"), (15.0, "1,2-Hexanediol"),
                                (40.0, ""), (80.0, "No Info")], "p double, i string")
    got = df.select(price_segment("p"), ingredient_count("i")).collect()
    assert [tuple(r) for r in got] == [("inconnu", 0), ("budget", 3), ("milieu_de_gamme", 2),
                                       ("premium", 1), ("luxe", 1)]


def test_enrich_with_missing_columns(spark):
    df = spark.createDataFrame([(10.0, 4.0, 1, None)], "price double, rank double, dry long, oily long")
    out = features.enrich(df)
    assert "nb_ingredients" not in out.columns
    assert out.first().nb_types_peau_compatibles == 1
    none = features.enrich(spark.createDataFrame([(10.0, 4.0)], "price double, rank double"))
    assert "nb_types_peau_compatibles" not in none.columns
