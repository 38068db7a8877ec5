"""Cheaper products with similar ingredients: a top-k set-similarity join.

The best matches often share few pieces, so almost every pair of a category may
count and none can be ruled out beforehand.  The pairs are never written down:
each category is cut into blocks, every block of asking products meets every
block of offered ones in one task, and only the k best of each product leave it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ingredients import ingredient_set
from vitrine.session import checkpoint_dir

MIN_PIECES = 5
ALTERNATIVES = 5
OVERPRICED_MAX_RATING, OVERPRICED_MIN_PRICE = 3.0, 60.0
BARGAIN_MIN_RATING, BARGAIN_MAX_PRICE = 4.0, 30.0
#: Sets in a block, about.  A task holds one block of either side.
ASKING_BLOCK, OFFERED_BLOCK = 20_000, 25_000
PAIR = "a long, b long, jaccard double"


def _flat(sets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, sizes and all codes in a row."""
    codes = sets["codes"].combine_chunks()
    return sets["id"].to_numpy(), codes.value_lengths().to_numpy(), codes.flatten().to_numpy()


def _best_of_blocks(asking: pa.Table, offered: pa.Table, k: int) -> pa.Table:
    """The k most similar offered sets of each asking set, ties by id."""
    asking, offered = asking.sort_by("id"), offered.sort_by("id")
    a, a_sizes, a_codes = _flat(asking)
    b, b_sizes, b_codes = _flat(offered)
    # For each code of the offered sets, the sets that hold it.
    order = np.argsort(b_codes, kind="stable")
    holders = np.repeat(np.arange(len(b)), b_sizes)[order]
    first, last = (np.searchsorted(b_codes[order], a_codes, side) for side in ("left", "right"))
    ends = np.cumsum(a_sizes)
    found = []
    for i, (start, end) in enumerate(zip(ends - a_sizes, ends)):
        met = [holders[x:y] for x, y in zip(first[start:end], last[start:end])]
        shared = np.bincount(np.concatenate(met), minlength=len(b)) if met else np.zeros(len(b))
        jaccard = shared / (a_sizes[i] + b_sizes - shared)
        least = np.partition(jaccard, len(b) - k)[len(b) - k] if len(b) > k else 0.0
        near = np.flatnonzero((jaccard >= least) & (shared > 0))
        near = near[np.argsort(-jaccard[near], kind="stable")[:k]]
        found.append((np.full(len(near), a[i]), b[near], jaccard[near]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in ("int64", "int64", "float64")]
    return pa.table(dict(zip(("a", "b", "jaccard"), columns)))


def _in_blocks(sets: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Sets with the ``block`` of their label, and the number of ``blocks`` of each label."""
    blocks = sets.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    return sets.join(blocks, "label").withColumn("block", F.pmod(F.hash("id"), "blocks")).drop("blocks"), blocks


def most_similar(asking: DataFrame, offered: DataFrame, k: int) -> DataFrame:
    """The k most similar ``offered`` sets (b) of every ``asking`` set (a) with
    the same label: a, b, jaccard and ``rang``.  Both have id, label and codes,
    the distinct numbers of their pieces."""
    asking, asking_blocks = _in_blocks(asking, ASKING_BLOCK)
    offered, offered_blocks = _in_blocks(offered, OFFERED_BLOCK)
    # Both sides may stem from one table, so the columns of each are named anew.
    every = lambda sets, own, other, met: (
        sets.withColumnRenamed("block", own).join(other, "label")
        .select(*[F.col(c).alias(c) for c in ("id", "codes", "label", own)],
                F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(met)))
    group = ["label", "asking_block", "offered_block"]
    pairs = (every(asking, "asking_block", offered_blocks, "offered_block").groupBy(*group)
             .cogroup(every(offered, "offered_block", asking_blocks, "asking_block").groupBy(*group))
             .applyInArrow(partial(_best_of_blocks, k=k), PAIR))
    best = Window.partitionBy("a").orderBy(F.desc("jaccard"), "b")
    return pairs.withColumn("rang", F.row_number().over(best).cast("long")).where(F.col("rang") <= k)


def overpriced_alternatives(snapshot: DataFrame, lines: DataFrame, k: int = ALTERNATIVES) -> DataFrame:
    """For each expensive product with a poor rating the ``k`` cheap and
    well-rated ones of its category whose ingredients are most alike.

    ``snapshot`` has the current state of each product, ``lines`` the catalogue
    lines with their ingredients.  Lists of fewer than five pieces don't count."""
    checkpoint_dir(snapshot.sparkSession)
    overpriced = (F.col("rank") < OVERPRICED_MAX_RATING) & (F.col("price") >= OVERPRICED_MIN_PRICE)
    bargain = (F.col("rank") >= BARGAIN_MIN_RATING) & (F.col("price") < BARGAIN_MAX_PRICE)
    wanted = snapshot.where(overpriced | bargain).select("file_id", "line_no", "brand", "name", "label", "price", overpriced.alias("asking"))
    pieces = lines.select("file_id", "line_no", ingredient_set("ingredients").alias("pieces")).where(F.size("pieces") >= MIN_PIECES)
    codes = F.transform("pieces", lambda p: F.xxhash64(p)).alias("codes")
    goods = (wanted.join(pieces.select("file_id", "line_no", codes), ["file_id", "line_no"]).distinct()
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    pairs = most_similar(goods.where("asking"), goods.where("NOT asking"), k)
    own = goods.select(F.col("id").alias("a"), F.col("brand").alias("marque"), F.col("name").alias("produit"), F.col("price").alias("prix"))
    other = goods.select(F.col("id").alias("b"), F.col("brand").alias("marque_alternative"),
                         F.col("name").alias("produit_alternative"), F.col("price").alias("prix_alternative"))
    return (pairs.join(own, "a").join(other, "b")
            .select("marque", "produit", "prix", "rang", "marque_alternative", "produit_alternative", "prix_alternative", "jaccard"))
