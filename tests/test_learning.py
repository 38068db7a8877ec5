"""Held-out quality of the catalogue models on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators import learning
from vitrine.plans import catalogue_jobs as J


@pytest.fixture(scope="module")
def cleaned(spark, data_root):
    return J.cleaned(spark, os.path.join(data_root, "sf0.01")).cache()


def test_rating_model_beats_mean(cleaned):
    pred = learning.rating_model(cleaned)
    train = cleaned.where(~learning.is_holdout())
    mean = train.agg(F.avg("rank")).first()[0]
    err = pred.agg(F.sqrt(F.avg((F.col("rank") - F.col("prediction")) ** 2)).alias("m"),
                   F.sqrt(F.avg((F.col("rank") - F.lit(mean)) ** 2)).alias("b"),
                   F.min("prediction"), F.max("prediction"), F.count("*")).first()
    assert err[4] == cleaned.where(learning.is_holdout()).count()
    assert 0.0 <= err[2] and err[3] <= 5.0
    bar = 0.95 if train.count() >= 5000 else 1.0
    assert err[0] <= bar * err[1]


def test_category_from_name_accuracy(cleaned):
    out = learning.category_from_name(cleaned)
    held = out.where("holdout").join(cleaned.select("file_id", "line_no", "label"),
                                     ["file_id", "line_no"])
    acc = held.agg(F.avg((F.col("label") == F.col("categorie_predite")).cast("double"))).first()[0]
    assert acc >= 0.9
    missing = cleaned.where(F.col("label").isin("nan", "")).count()
    assert out.where(~F.col("holdout")).count() == missing


def test_clusters_cover_every_row(cleaned):
    out = learning.price_rating_clusters(cleaned)
    assert out.count() == cleaned.count()
    assert out.select("file_id", "line_no").distinct().count() == cleaned.select(
        "file_id", "line_no").distinct().count()
    assert out.select("cluster").distinct().count() == learning.CLUSTERS


@pytest.mark.parametrize("learn", [learning.category_from_name, learning.price_rating_clusters])
def test_catalogue_is_cleaned_once(spark, learn):
    """Made-up products: training passes over them often, but computes them once."""
    rows = [(1, i, "Brand", f"{'cream serum mask'.split()[i % 3]} of day", "CSM"[i % 3], 10.0 + i % 7, 3.0 + i % 3) for i in range(200)]
    given = spark.createDataFrame(rows, "file_id long, line_no long, brand string, name string, label string, price double, rank double")
    seen = spark.sparkContext.accumulator(0)

    def passing(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    assert learn(given.mapInArrow(passing, given.schema)).count() > 0
    assert seen.value == 200
