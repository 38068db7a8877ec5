"""Near-identical ingredient lists: an exact set-similarity join and the
connected components of its graph.

Two sets that reach the threshold differ in few pieces, at most d for their
sizes.  Their pieces are dealt by hash into d + 1 parts, so at least one part
is the same in both.  Sets meet only on equal parts: several pieces at once,
not a single common one such as water.  A part can still be empty or hold common
pieces only, and the sets that share it grow with the table.  Such a crowd
is dealt again, in another way, before its sets are compared.  Identical sets are collapsed first,
and every candidate is verified with its exact Jaccard similarity.  Rows that
share one identical set are paired with each other directly: every such
pair is part of the answer, so that step is bounded by the output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.positions import pack_position, unpack_file_id, unpack_line_no
from vitrine.operators.ingredients import ingredient_set
from vitrine.session import checkpoint_dir, stored_rows

JACCARD_THRESHOLD = 0.9
MIN_PIECES = 5
#: More sets than this with one equal part are dealt again, this many times at most.
CROWD = 50
MORE_DEALS = 3


def set_rows(cleaned: DataFrame, min_pieces: int = MIN_PIECES,
             block: Sequence[Column] = ()) -> DataFrame:
    """Rows whose ingredient set has at least ``min_pieces`` pieces, with a
    packed position ``node`` and an optional blocking key ``_block``."""
    block_col = (F.concat_ws("\u0000", *block) if block else F.lit(""))
    return (cleaned.where(F.col("ingredients").isNotNull())
            .select(pack_position().alias("node"), block_col.alias("_block"),
                    ingredient_set("ingredients").alias("_set"))
            .where(F.size("_set") >= min_pieces))


def _most_differing(size: Column, threshold: float) -> Column:
    """How many pieces two similar sets of at most ``size`` pieces can differ in."""
    return F.floor(2 * size * (1 - threshold) / (1 + threshold) + 1e-9).cast("int")


def _dealt(codes: str, parts: Column, deal: int, *key: Column) -> Column:
    """One hash per part, over ``key`` and the codes that fall into the part.
    Each deal goes by other bits of the codes."""
    place = lambda c: F.pmod(F.shiftright(c, 12 * deal), parts)
    hashes = lambda bound: F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.xxhash64(
        *key, p, F.filter(bound, lambda c: place(c) == p)))
    # Within an array of one the codes are worked out once, not again for every part.
    return F.flatten(F.transform(F.array(codes), hashes))


def _codes() -> Column:
    return F.array_sort(F.transform("_set", lambda x: F.xxhash64(x))).alias("_codes")


def _first_parts(rows: DataFrame, threshold: float) -> DataFrame:
    """Each row's node, set size ``_n`` and the hashes ``_hashes`` of its parts.

    Sizes fall into classes whose bounds grow by 1 / threshold, so similar
    sets lie in the same class or in neighbouring ones.  Each set is dealt once
    for its own class and once for the next, into as many parts as the largest
    sets of that class need."""
    growth = 1 / threshold
    own = F.floor(F.log(F.size("_set").cast("double")) / math.log(growth)).cast("int")
    most = F.pow(F.lit(growth), F.col("_class") + 1)
    return (rows.select("node", "_block", F.size("_set").alias("_n"), _codes(), F.explode(F.array(own, own + 1)).alias("_class"))
            .withColumn("_parts", _most_differing(most, threshold) + 1)
            .select("node", "_n", _dealt("_codes", F.col("_parts"), 0, F.col("_block"), F.col("_class")).alias("_hashes")))


def _shared(parts: DataFrame) -> DataFrame:
    """The parts that several sets have, with the number of these sets and the
    size of the largest.  Most parts belong to one set alone and end here."""
    same = Window.partitionBy("_part")
    return stored_rows(parts.select("*", F.count(F.lit(1)).over(same).alias("_sets"), F.max("_n").over(same).alias("_most"))
                       .where("_sets > 1"))


def _candidates(rows: DataFrame, ids: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Of the different sets, those with a part in common: the sets, and the
    pairs (set_a, set_b) that have to be compared."""
    parts = _first_parts(rows, threshold).join(ids, "node", "left_semi")
    # No set is without parts; a plain explode would look for such sets and work out all hashes again.
    shared = _shared(parts.select(F.col("node").alias("set_id"), "_n", F.explode_outer("_hashes").alias("_part")))
    # Only sets that share a part are looked at again.
    sets = stored_rows(rows.join(shared.select(F.col("set_id").alias("node")).distinct(), "node", "left_semi")
                       .withColumnRenamed("node", "set_id"))
    meeting = shared.where(F.col("_sets") <= CROWD)
    for deal in range(1, MORE_DEALS + 1):
        crowded = shared.where(F.col("_sets") > CROWD)
        if crowded.isEmpty():
            break
        again = _dealt("_codes", _most_differing(F.col("_most"), threshold) + 1, deal, F.col("_part"))
        shared = _shared(crowded.join(sets.select("set_id", _codes()), "set_id")
                         .select("set_id", "_n", F.explode(again).alias("_part")))
        meeting = meeting.unionByName(shared.where(F.col("_sets") <= CROWD))
    meeting = meeting.unionByName(shared.where(F.col("_sets") > CROWD))

    a, b = (meeting.select("_part", F.col("set_id").alias(f"set_{x}"), F.col("_n").alias(f"_n{x}")) for x in "ab")
    pairs = (a.join(b, "_part").where(F.col("set_a") < F.col("set_b"))
             .where(F.least("_na", "_nb") >= threshold * F.greatest("_na", "_nb") - 1e-9)
             .select("set_a", "set_b").distinct())
    return sets, pairs


def similar_sets(rows: DataFrame, threshold: float = JACCARD_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Distinct (block, set) pairs, and the pairs of distinct sets in one
    block whose Jaccard similarity is at least ``threshold`` (below 1).

    Returns (members, pairs): members maps each row's node to its set_id, the
    smallest node with that set; pairs holds (set_a, set_b, jaccard) with
    set_a < set_b."""
    rows = stored_rows(rows.select("node", "_block", "_set"))
    # Pieces hold no comma, so block length, block and joined pieces stand for both.
    digest = F.unhex(F.sha2(F.concat_ws(",", F.length("_block"), "_block", F.array_sort("_set")), 256))
    digests = rows.select("node", digest.alias("_digest"))
    firsts = digests.groupBy("_digest").agg(F.min("node").alias("set_id"))
    members = digests.join(firsts, "_digest").select("node", "set_id").checkpoint()

    sets, ids = _candidates(rows, members.where("node = set_id").select("node"), threshold)
    side = lambda x: sets.select(F.col("set_id").alias(f"set_{x}"), "_block", F.col("_set").alias(f"_s{x}"))
    inter = F.size(F.array_intersect("_sa", "_sb"))
    union = F.size("_sa") + F.size("_sb") - inter
    pairs = (ids.join(side("a"), "set_a").join(side("b"), ["set_b", "_block"])
             .select("set_a", "set_b", (inter / union).alias("jaccard"))
             .where(F.col("jaccard") >= threshold))
    return members, pairs


def near_duplicate_rows(rows: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Pairs of rows (node_a < node_b) whose sets have Jaccard similarity at
    least ``threshold``, with that similarity."""
    members, pairs = similar_sets(rows, threshold)
    ma = members.select(F.col("node").alias("node_a"), F.col("set_id").alias("set_a"))
    mb = members.select(F.col("node").alias("node_b"), F.col("set_id").alias("set_b"))
    across = (pairs.join(ma, "set_a").join(mb, "set_b")
              .select(F.least("node_a", "node_b").alias("node_a"),
                      F.greatest("node_a", "node_b").alias("node_b"), "jaccard"))
    same = (ma.join(mb, ma["set_a"] == mb["set_b"])
            .where(F.col("node_a") < F.col("node_b"))
            .select("node_a", "node_b", F.lit(1.0).alias("jaccard")))
    return across.unionByName(same)


def near_duplicate_products(cleaned: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Pairs of cleaned rows with at least five ingredient pieces whose
    ingredient sets are at least ``threshold`` similar (Jaccard)."""
    pairs = near_duplicate_rows(set_rows(cleaned), threshold)
    return pairs.select(
        unpack_file_id("node_a").alias("file_id_a"), unpack_line_no("node_a").alias("line_no_a"),
        unpack_file_id("node_b").alias("file_id_b"), unpack_line_no("node_b").alias("line_no_b"),
        "jaccard")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of the component of every node that has an edge.

    Labels start at each node's smallest neighbour and are repeatedly
    lowered along edges and through the label of the label (pointer
    jumping), which shortens long chains quickly, until nothing changes.
    Every iteration is checkpointed, so lineage stays short and a lost
    executor costs one iteration.  ``edges`` has columns src and dst."""
    checkpoint_dir(edges.sparkSession)
    both = edges.where(F.col("src") != F.col("dst")).select(
        F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"),
                                                           F.col("src").alias("dst")))).alias("e"))
    both = both.select("e.*").distinct().checkpoint(eager=True)
    labels = (both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("label"))
              .withColumnRenamed("src", "node").checkpoint(eager=True))
    # An unchanged checksum over all labels means that none has fallen.
    total = F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))
    before = labels.agg(total).first()[0]
    while True:
        spread = (both.join(labels.withColumnRenamed("node", "src"), "src")
                  .groupBy("dst").agg(F.min("label").alias("_via"))
                  .withColumnRenamed("dst", "node"))
        lowered = (labels.join(spread, "node")
                   .select("node", F.least("label", "_via").alias("label")))
        jump = lowered.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        labels = (lowered.join(jump, "label")
                  .select("node", F.least("label", "_next").alias("label")).checkpoint(eager=True))
        after = labels.agg(total).first()[0]
        if after == before:
            return labels
        before = after


def product_match_components(cleaned: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Rows linked by chains of near-identical ingredient lists within one
    brand (compared after lower-casing): each row of a component of two or
    more rows, with the component's smallest position."""
    members, pairs = similar_sets(set_rows(cleaned, block=[F.lower("brand")]), threshold)
    # Components are found over distinct sets; a set's id is its first row.
    linked = connected_components(pairs.select(F.col("set_a").alias("src"), F.col("set_b").alias("dst")))
    groups = (members.groupBy("set_id").agg(F.count(F.lit(1)).alias("rows"))
              .join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
              .where(F.col("label").isNotNull() | (F.col("rows") > 1))
              .select("set_id", F.coalesce("label", "set_id").alias("label")))
    return members.join(groups, "set_id").select(
        unpack_file_id("node").alias("file_id"), unpack_line_no("node").alias("line_no"),
        unpack_file_id("label").alias("groupe_file_id"),
        unpack_line_no("label").alias("groupe_line_no"))


__all__ = ["near_duplicate_products", "product_match_components", "connected_components",
           "similar_sets", "set_rows"]
