"""Ingredient analytics over the cleaned catalogue.

An ingredient list is split at every comma; pieces are stripped of outer
white space, empty pieces are dropped and a piece repeated within a row
counts once for that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import strip_ws

PAIR_MIN_SUPPORT = 0.01
TOP_PER_CATEGORY = 10
TOP_OVERALL = 20


def ingredient_set(ingredients: Column | str) -> Column:
    """Distinct stripped, non-empty pieces of a comma-separated list."""
    c = F.col(ingredients) if isinstance(ingredients, str) else ingredients
    pieces = F.transform(F.split(c, ",", -1), lambda x: strip_ws(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def ingredient_pieces(cleaned: DataFrame, *keep: str) -> DataFrame:
    """One row per (row, distinct piece) for rows with an ingredient list."""
    return (cleaned.where(F.col("ingredients").isNotNull())
            .select(*keep, F.explode(ingredient_set("ingredients")).alias("ingredient")))


def ingredient_frequency(cleaned: DataFrame) -> DataFrame:
    """Rows containing each piece; partial aggregation absorbs common
    pieces such as water before the shuffle."""
    return ingredient_pieces(cleaned).groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("nb_produits"))


def top_ingredients_per_category(cleaned: DataFrame, k: int = TOP_PER_CATEGORY) -> DataFrame:
    """The k most used pieces of each category, ties by piece name.  The
    row-number filter lets Spark keep only k candidates per category in
    each task before the shuffle."""
    counts = ingredient_pieces(cleaned, "label").groupBy("label", "ingredient").agg(
        F.count(F.lit(1)).alias("nb_produits"))
    order = Window.partitionBy("label").orderBy(F.col("nb_produits").desc(),
                                                F.col("ingredient").asc())
    return (counts.withColumn("rang", F.row_number().over(order))
            .where(F.col("rang") <= k)
            .select(F.col("label").alias("categorie"), F.col("rang").cast("long"),
                    "ingredient", "nb_produits"))


def approx_top_ingredients(cleaned: DataFrame, k: int = TOP_OVERALL) -> DataFrame:
    """The k pieces used in most rows, with their counts.

    The counts are exact: a grouped count with partial aggregation already
    holds no more than one counter per distinct piece in each task, so a
    sketch would save nothing, and exact counts meet any error bound.  The
    sorted limit runs as a distributed top-k."""
    return (ingredient_frequency(cleaned)
            .orderBy(F.col("nb_produits").desc(), F.col("ingredient").asc())
            .limit(k)
            .select("ingredient", F.col("nb_produits").alias("nb_produits_approx")))


def ingredient_pair_support(cleaned: DataFrame, min_support: float = PAIR_MIN_SUPPORT) -> DataFrame:
    """Pairs of pieces found together in at least ``min_support`` of rows.

    A pair is never more frequent than either of its pieces, so only
    frequent pieces are paired (the first pass of Apriori).  Frequent
    pieces are at most 1/min_support times the mean pieces per row, a
    figure that does not grow with the number of rows; the semi-join that
    applies them is still left to the adaptive planner's measured size."""
    from vitrine.session import checkpoint_dir
    checkpoint_dir(cleaned.sparkSession)
    # The row sets feed three passes (row count, piece counts, pairs), so
    # they are computed once and kept in reliable storage.
    rows = cleaned.select("file_id", "line_no", ingredient_set("ingredients").alias("_set"))
    rows = rows.checkpoint(eager=True)
    n_rows = rows.count()
    threshold = min_support * n_rows
    pieces = rows.select("file_id", "line_no", F.explode("_set").alias("ingredient"))
    # Frequent pieces get integer ids so the pair count is a hash aggregate
    # over two longs; names come back only for the pairs that are kept.
    frequent = (pieces.groupBy("ingredient").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= threshold)
                .select("ingredient", F.monotonically_increasing_id().alias("_id"))
                .checkpoint(eager=True))
    per_row = (pieces.join(frequent, "ingredient")
               .groupBy("file_id", "line_no")
               .agg(F.array_sort(F.collect_list("_id")).alias("items")))
    pairs = F.flatten(F.transform(
        "items",
        lambda x, i: F.transform(F.slice("items", i + 2, F.size("items") - i - 1),
                                 lambda y: F.struct(x.alias("_a"), y.alias("_b")))))
    counts = (per_row.select(F.explode(pairs).alias("p"))
              .groupBy("p._a", "p._b")
              .agg(F.count(F.lit(1)).alias("nb_produits"))
              .where(F.col("nb_produits") >= threshold))
    names_a = frequent.select(F.col("_id").alias("_a"), F.col("ingredient").alias("_na"))
    names_b = frequent.select(F.col("_id").alias("_b"), F.col("ingredient").alias("_nb"))
    named = counts.join(names_a, "_a").join(names_b, "_b")
    return (named.select(F.least("_na", "_nb").alias("ingredient_a"),
                         F.greatest("_na", "_nb").alias("ingredient_b"), "nb_produits")
            .withColumn("support", F.col("nb_produits") / F.lit(float(n_rows))))
