"""Models learned from the cleaned catalogue with Spark ML.

Training and scoring run as Spark jobs: features are assembled with ML
transformers and the estimators fit on the distributed rows.  Holdout rows
are chosen by a fixed rule on the source position, so a run is
reproducible and its quality can be checked on rows the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IndexToString, OneHotEncoder, RegexTokenizer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.schemas import SKIN_TYPES
from vitrine.session import stored_rows

HOLDOUT_MODULUS = 5
MIN_CLASS_SHARE = 0.01
NAME_FEATURES = 1 << 16
CLUSTERS = 5
SEED = 7


def is_holdout() -> F.Column:
    """Rows kept out of training: (file_id + line_no) divisible by 5."""
    return ((F.col("file_id") + F.col("line_no")) % HOLDOUT_MODULUS) == 0


BRAND_SHRINK = 5.0
PRODUCT_SHRINK = 2.0


def _shrunk_effect(rows: DataFrame, keys: list[str], resid: str, shrink: float,
                   name: str) -> DataFrame:
    """Mean residual per key, pulled toward 0 by ``shrink`` pseudo-rows, so a
    key seen once moves the prediction only a little."""
    return rows.groupBy(*keys).agg(
        (F.sum(resid) / (F.count(F.lit(1)) + shrink)).alias(name))


def rating_model(cleaned: DataFrame) -> DataFrame:
    """Predict each holdout row's rating; the model never sees a holdout
    rating.

    A linear model on the skin-type flags, log price and one-hot category
    gives a base rating.  The training residuals then give a brand effect
    and, on what remains, a product (brand and name) effect, each shrunk
    toward zero for keys with few rows.  Brands and products unseen in
    training add nothing.  Predictions are clipped to 0..5."""
    flags = [t for t in SKIN_TYPES if t in cleaned.columns]
    rows = cleaned.select("file_id", "line_no", "brand", "name", "label", "rank",
                          *[F.coalesce(F.col(t), F.lit(0)).cast("double").alias(t)
                            for t in flags],
                          F.log1p("price").alias("log_price"),
                          is_holdout().alias("_holdout"))
    train = rows.where(~F.col("_holdout"))
    test = rows.where(F.col("_holdout"))
    base = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="_label_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_label_i"], outputCols=["_label_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_label_v", "log_price", *flags], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="rank", regParam=0.01, maxIter=50),
    ]).fit(train)
    fitted = base.transform(train).withColumn("_r", F.col("rank") - F.col("prediction"))
    brand = _shrunk_effect(fitted, ["brand"], "_r", BRAND_SHRINK, "_b")
    fitted = (fitted.join(brand, "brand", "left")
              .withColumn("_r2", F.col("_r") - F.coalesce("_b", F.lit(0.0))))
    product = _shrunk_effect(fitted, ["brand", "name"], "_r2", PRODUCT_SHRINK, "_p")
    scored = (base.transform(test).join(brand, "brand", "left")
              .join(product, ["brand", "name"], "left"))
    pred = F.col("prediction") + F.coalesce("_b", F.lit(0.0)) + F.coalesce("_p", F.lit(0.0))
    return scored.select("file_id", "line_no", "rank",
                         F.least(F.greatest(pred, F.lit(0.0)), F.lit(5.0)).alias("prediction"))


def category_from_name(cleaned: DataFrame) -> DataFrame:
    """Learn the category from the product name and fill in missing ones.

    Classes are the labels held by at least 1% of rows (missing and empty
    labels excluded).  A multinomial naive Bayes model on hashed lower-case
    name words is trained on labelled rows outside the holdout; it scores
    the holdout rows and the rows whose label is missing ('nan') or empty."""
    # Training passes over the rows several times; the catalogue is cleaned once.
    cleaned = stored_rows(cleaned.select("file_id", "line_no", "name", "label"))
    total = cleaned.count()
    counts = cleaned.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    classes = counts.where((F.col("_n") >= MIN_CLASS_SHARE * total)
                           & ~F.col("label").isin("nan", "")).select("label")
    labelled = cleaned.join(classes, "label", "left_semi")
    missing = cleaned.where(F.col("label").isin("nan", ""))
    train = labelled.where(~is_holdout())
    holdout = labelled.where(is_holdout())
    indexer = StringIndexer(inputCol="label", outputCol="_y").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="name", outputCol="_words", pattern=r"[^\p{L}]+",
                       toLowercase=True),
        HashingTF(inputCol="_words", outputCol="features", numFeatures=NAME_FEATURES),
        indexer,
        NaiveBayes(featuresCol="features", labelCol="_y", modelType="multinomial",
                   smoothing=0.5),
    ])
    model = pipeline.fit(train)
    to_label = IndexToString(inputCol="prediction", outputCol="categorie_predite",
                             labels=indexer.labels)
    targets = (holdout.withColumn("holdout", F.lit(True))
               .unionByName(missing.withColumn("holdout", F.lit(False))))
    scored = to_label.transform(model.transform(targets))
    return scored.select("file_id", "line_no", "name", "holdout", "categorie_predite")


def price_rating_clusters(cleaned: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Cluster products by log price and rating into k market positions.

    Both features are standardised so neither dominates; each row gets its
    cluster and the cluster's centre as a price (back from the log scale)
    and a rating, plus the cluster's size."""
    rows = stored_rows(cleaned.select("file_id", "line_no", "brand", "label", "price", "rank",
                                      F.log("price").alias("log_price")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["log_price", "rank"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=40),
    ])
    assigned = pipeline.fit(rows).transform(rows)
    centres = assigned.groupBy("cluster").agg(
        F.exp(F.avg("log_price")).alias("prix_centre"),
        F.avg("rank").alias("score_centre"),
        F.count(F.lit(1)).alias("nb_produits_cluster"))
    return (assigned.join(centres, "cluster")
            .select("file_id", "line_no", "brand", "label", "price", "rank",
                    F.col("cluster").cast("long").alias("cluster"),
                    "prix_centre", "score_centre", "nb_produits_cluster"))
