"""Brand names that are probably typing errors of a much more common brand.

Two names within two edits of each other become equal when at most two
characters are deleted from each.  So names meet on what deletions leave of
them, and only such pairs are compared in full.  Deletions of a long name are
many; names of over 100 characters meet on parts instead, one of which two
edits must leave alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir

MOST_EDITS = 2
LETTERS_PER_EDIT = 5
TIMES_MORE_COMMON = 10
LONG_NAME = 100
PART = 30


def _deletions(name: Column) -> Column:
    """A name without each one of its characters."""
    return F.transform(F.sequence(F.lit(1), F.length(name)),
                       lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _meeting_points(brands: DataFrame, shifts: list[int]) -> DataFrame:
    """One row per brand and text on which it meets its neighbours.  ``shifts``
    moves the middle part of long names, which an edit before it may have moved."""
    name, n = F.col("nom"), F.length("nom")
    short = brands.where(n <= LONG_NAME + MOST_EDITS).withColumn("at", F.explode(F.array_append(_deletions(name), name)))
    short = short.select("*", F.explode(F.when(F.col("at") == "", F.array(F.lit(""))).otherwise(
        F.array_append(_deletions(F.col("at")), F.col("at")))).alias("point")).drop("at")
    part = lambda start: F.substring(name, F.lit(start), F.lit(PART))
    long = brands.where(n > LONG_NAME - MOST_EDITS).withColumn("point", F.explode(F.array(
        F.concat(F.lit("first "), part(1)), F.concat(F.lit("last "), F.right(name, F.lit(PART))),
        *[F.concat(F.lit("middle "), part(PART + 5 + s)) for s in shifts])))
    return short.unionByName(long).withColumn("point", F.xxhash64("point")).distinct()


def brand_misspellings(cleaned: DataFrame) -> DataFrame:
    """Brands that lie within two edits of one with ten times as many rows, one
    edit for each five of their characters at most.  Names are compared in lower
    case; of several candidates the closest wins, then the most common."""
    checkpoint_dir(cleaned.sparkSession)
    brands = (cleaned.groupBy(F.lower("brand").alias("nom")).agg(F.count(F.lit(1)).alias("rows"))
              .where("nom != ''").checkpoint())
    wrong = _meeting_points(brands.where(F.length("nom") >= LETTERS_PER_EDIT), [0]).select(
        F.col("nom").alias("variante"), F.col("rows").alias("nb_lignes"), "point")
    right = _meeting_points(brands.where(F.col("rows") >= TIMES_MORE_COMMON), [-1, 0, 1])
    met = (wrong.join(right, "point").where(F.col("rows") >= TIMES_MORE_COMMON * F.col("nb_lignes"))
           .select("variante", "nb_lignes", "nom", "rows").distinct())
    distance = F.levenshtein("variante", "nom").cast("long")
    near = met.withColumn("distance", distance).where(
        (F.col("distance") <= MOST_EDITS) & (LETTERS_PER_EDIT * F.col("distance") <= F.length("variante")))
    best = F.min(F.struct("distance", (-F.col("rows")).alias("_r"), "nom")).alias("best")
    return (near.groupBy("variante", "nb_lignes").agg(best)
            .select("variante", "nb_lignes", F.col("best.nom").alias("marque_probable"), "best.distance"))
