"""Price history and price statistics of catalogue products.

A product is identified by its trimmed brand and name.  Observations are
the distinct lines that pass every cleaning filter, repeats included, so a
re-sent listing is a new observation of the same product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ordering import with_sorted_position

QUARTILES = [0.25, 0.5, 0.75, 0.9]
QUANTILE_ACCURACY = 10_000
OUTLIER_FACTOR = 3.0
OUTLIER_MIN_GROUP = 5


def current_price_snapshot(observations: DataFrame) -> DataFrame:
    """Latest observation of each product (latest capture time, then the
    greatest position) and the number of observations.  A ``max`` over a
    struct is an ordinary partial aggregate, so a product observed very
    often is still reduced on the map side."""
    latest = F.max(F.struct("observed_at", "file_id", "line_no", "label", "price", "rank"))
    return (observations.groupBy("brand", "name")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("nb_observations"))
            .select("brand", "name", "_l.label", "_l.price", "_l.rank", "_l.observed_at",
                    "_l.file_id", "_l.line_no", "nb_observations"))


def price_change_events(observations: DataFrame) -> DataFrame:
    """Each observation whose price differs from the product's previous one.

    Observations are numbered in (brand, name, time, position) order by a
    range-partitioned sort, and each is joined to the one numbered just
    before it.  That join key is unique and evenly spread, so a product
    with a very long history is split across tasks instead of landing in
    one window partition."""
    numbered = with_sorted_position(
        observations.select("brand", "name", "observed_at", "file_id", "line_no", "price"),
        ["brand", "name", "observed_at", "file_id", "line_no"], "_pos")
    prev = numbered.select(F.col("_pos").alias("_prev_pos"), F.col("brand").alias("_pb"),
                           F.col("name").alias("_pn"), F.col("price").alias("ancien_prix"))
    joined = numbered.join(prev, numbered["_pos"] == prev["_prev_pos"] + 1)
    return (joined.where((F.col("brand") == F.col("_pb")) & (F.col("name") == F.col("_pn"))
                         & (F.col("price") != F.col("ancien_prix")))
            .select("brand", "name", "file_id", "line_no", "observed_at", "ancien_prix",
                    F.col("price").alias("nouveau_prix")))


def product_history(observations: DataFrame) -> DataFrame:
    """Every version of each product with the time span in which it held.

    A version starts where category, price or rating differ from the product's
    observation just before.  Observations, and then versions, are numbered
    across the cluster and joined with their neighbours by number, so a
    product with a very long history is split over many tasks."""
    state = ["label", "price", "rank"]
    order = ["brand", "name", "observed_at", "file_id", "line_no"]
    numbered = with_sorted_position(observations.select(*order, *state), order, "_pos")
    prev = numbered.select((F.col("_pos") + 1).alias("_pos"),
                           F.struct("brand", "name", *state).alias("_prev"))
    starts = (numbered.join(prev, "_pos", "left")
              .where(~F.struct("brand", "name", *state).eqNullSafe(F.col("_prev"))).drop("_pos", "_prev"))
    versions = with_sorted_position(starts, order, "_pos")
    first = versions.groupBy("brand", "name").agg(F.min("_pos").alias("_first"))
    following = versions.select((F.col("_pos") - 1).alias("_pos"), F.struct("brand", "name").alias("_of"),
                                F.col("observed_at").alias("_until"))
    follows = F.coalesce(F.struct("brand", "name") == F.col("_of"), F.lit(False))
    return (versions.join(following, "_pos", "left").join(first, ["brand", "name"])
            .select("brand", "name", (F.col("_pos") - F.col("_first") + 1).alias("version"), *state,
                    "file_id", "line_no", F.col("observed_at").alias("valide_de"),
                    F.when(follows, F.col("_until")).alias("valide_jusqua"), (~follows).alias("courant")))


def group_medians(rows: DataFrame, keys: list[str], value: str,
                  numbered: DataFrame | None = None, ties: Sequence[str] = ()) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values
    for an even count) and the group size.

    Rows are numbered in (keys, value) order across the cluster; a group's
    first number and size come from a grouped aggregate, and only the one
    or two middle rows of each group are averaged.  No group is ever held
    in one task's memory; columns in ``ties`` let the sort split rows of one
    value as well.  ``numbered`` may pass rows already numbered in
    that order in a ``_pos`` column."""
    if numbered is None:
        numbered = with_sorted_position(rows.select(*keys, value, *ties), [*keys, value, *ties], "_pos")
    bounds = numbered.groupBy(*keys).agg(F.min("_pos").alias("_start"),
                                         F.count(F.lit(1)).alias("_n"))
    rank = F.col("_pos") - F.col("_start")
    middle = (numbered.join(bounds, keys)
              .where((rank == F.floor((F.col("_n") - 1) / 2)) | (rank == F.floor(F.col("_n") / 2))))
    return middle.groupBy(*keys).agg(F.avg(value).alias("mediane"), F.first("_n").alias("nb"))


def price_outliers(cleaned: DataFrame, factor: float = OUTLIER_FACTOR,
                   min_group: int = OUTLIER_MIN_GROUP) -> DataFrame:
    """Rows priced above ``factor`` times, or below 1/``factor`` of, the
    median of their (brand, category) group; groups of at least
    ``min_group`` rows only."""
    keys = ["brand", "label"]
    numbered = with_sorted_position(cleaned.select(*keys, "price", "file_id", "line_no"),
                                    [*keys, "price", "file_id", "line_no"], "_pos")
    medians = group_medians(cleaned, keys, "price", numbered).where(F.col("nb") >= min_group)
    flagged = numbered.join(medians, keys).where(
        (F.col("price") > factor * F.col("mediane"))
        | (F.col("price") < F.col("mediane") / factor))
    return flagged.select("file_id", "line_no", "brand", "label", "price", "mediane")


def approx_price_quantiles_by_category(cleaned: DataFrame) -> DataFrame:
    """Approximate price quartiles and 90th percentile per category, from
    Spark's mergeable quantile summaries (rank error 1/10,000)."""
    q = F.percentile_approx("price", QUARTILES, QUANTILE_ACCURACY)
    return (cleaned.groupBy(F.col("label").alias("categorie"))
            .agg(F.count(F.lit(1)).alias("nb_produits"), q.alias("_q"))
            .select("categorie", "nb_produits",
                    *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUARTILES)]))


def approx_distinct_products_by_brand(cleaned: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct product names per brand from theta sketches.

    A sketch keeps exact hashes until it holds 2**lg_k distinct names, so
    small brands are counted exactly; beyond that it samples, with a
    relative standard error near 1/sqrt(2**lg_k) (1.6%).  Sketches merge
    across tasks and never grow past their fixed size."""
    # Sketches skip empty strings, but a blank name is a distinct name here;
    # a fixed prefix keeps every name non-empty without merging any two.
    keyed = F.concat(F.lit("n:"), F.col("name"))
    est = F.theta_sketch_estimate(F.theta_sketch_agg(keyed, lg_k))
    return cleaned.groupBy(F.col("brand").alias("marque")).agg(
        est.cast("long").alias("nb_noms_approx"))
