"""Products that vanish from the feed and return under a new name.

A vanished product and a later new one of the same brand and category are a
possible pair when their ingredient lists are nearly the same.  Each product has
at most one successor and one predecessor, and the best pairs come first: the most
similar, then those with the least time between them, then by name.

Possible pairs are never listed.  Products with the same list pair up like
brackets in order of time, all at once.  For the rest, each side asks every similar
list for its nearest free product in time; pairs that choose each other are taken,
and the others ask again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ordering import dense_ids, with_latest_before, with_running_sum
from vitrine.functions.positions import pack_position
from vitrine.operators.ingredients import ingredient_set
from vitrine.operators.similarity import similar_sets
from vitrine.session import checkpoint_dir, stored_rows

THRESHOLD = 0.9
MIN_PIECES = 5


def _end_lines(observations: DataFrame) -> DataFrame:
    """The lines of each product's last and first observation, which are often one:
    the line's ``node``, position and category, and ``sides``, true for the last."""
    at = F.struct("observed_at", "file_id", "line_no", "label")
    products = observations.where("name != ''").groupBy("brand", "name").agg(F.max(at).alias("last"), F.min(at).alias("first"))
    side = lambda old, end: F.when(F.col("at") == F.col(end), F.lit(old))
    return (products.select("*", F.explode(F.array_distinct(F.array("last", "first"))).alias("at"))
            .select("brand", "name", "at.*", F.array_compact(F.array(side(True, "last"), side(False, "first"))).alias("sides"))
            .withColumn("node", pack_position()))


def _with_lists(ends: DataFrame, lines: DataFrame) -> DataFrame:
    """Node, brand and category, and list of every end with enough ingredients."""
    lists = lines.select("file_id", "line_no", "ingredients").where("ingredients IS NOT NULL").dropDuplicates(["file_id", "line_no"])
    return (ends.join(lists, ["file_id", "line_no"])
            .select("node", F.concat_ws("\u0000", "brand", "label").alias("_block"), ingredient_set("ingredients").alias("_set"))
            .where(F.size("_set") >= MIN_PIECES))


def _ends(end_lines: DataFrame, members: DataFrame, links: DataFrame) -> DataFrame:
    """A row per end that has another line with the same list or a similar one: ``old``
    for a last observation.  ``nr`` numbers products by name and ``t`` is the time in
    microseconds."""
    met = (members.groupBy("set_id").agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1").select("set_id")
           .unionByName(links.select("set_id")).distinct())
    ends = stored_rows(end_lines.join(stored_rows(members.join(met, "set_id", "left_semi")), "node"))
    numbers = dense_ids(ends.select("brand", "name").distinct(), ["brand", "name"], "nr")
    return (ends.join(numbers, ["brand", "name"])
            .select("nr", F.explode("sides").alias("old"), F.unix_micros("observed_at").alias("t"), "set_id", "brand", "name", "observed_at"))


def _same_lists(ends: DataFrame) -> DataFrame:
    """Pairs (a, b) with equal lists.  In order of time a vanished product opens a
    bracket and a new one closes the last that is open; brackets of one depth
    take turns, so each closing one belongs to the opening one just before it."""
    # At equal times new products come first: they are no successors.
    line = ends.select("set_id", "t", F.col("old").alias("_late"), F.when(F.col("old"), -F.col("nr")).otherwise(F.col("nr")).alias("_tie"),
                       "nr", "old")
    order = ["set_id", "t", "_late", "_tie"]
    deep = with_running_sum(line, order, F.when(F.col("old"), 1).otherwise(-1), "depth").withColumn(
        "depth", F.col("depth") + F.when(F.col("old"), 0).otherwise(1))
    deep = deep.withColumn("_open", F.when(F.col("old"), F.col("nr")))
    return (with_latest_before(deep, ["set_id", "depth"], order[1:], "_open", "a")
            .where("NOT old AND a IS NOT NULL").select("a", F.col("nr").alias("b"), F.lit(1.0).alias("jaccard")))


def _free(ends: DataFrame, taken: DataFrame) -> DataFrame:
    """Ends that are in no pair yet."""
    used = taken.select(F.explode(F.array(F.struct(F.col("a").alias("nr"), F.lit(True).alias("old")),
                                          F.struct(F.col("b").alias("nr"), F.lit(False).alias("old")))).alias("u")).select("u.*")
    return ends.join(used, ["nr", "old"], "left_anti")


def _mutual_choices(ends: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (a, b, jaccard) of free ends that are each other's best choice."""
    # Vanished products look ahead in time and new ones back; both read towards the asker.
    way = F.when(F.col("old"), -F.col("t")).otherwise(F.col("t"))
    asks = (ends.join(links, "set_id")
            .select(F.col("other").alias("set_id"), F.col("old").alias("ahead"), way.alias("way"), F.lit(0).alias("_kind"),
                    F.lit(0).cast("long").alias("_tie"), F.struct("nr", "t", "jaccard").alias("ask")))
    offers = ends.select("set_id", (~F.col("old")).alias("ahead"), (-way).alias("way"), F.lit(1).alias("_kind"),
                         (-F.col("nr")).alias("_tie"), F.struct("nr", "t").alias("offer"))
    answered = with_latest_before(asks.unionByName(offers, allowMissingColumns=True), ["set_id", "ahead"],
                                  ["way", "_kind", "_tie"], "offer", "found").where("ask IS NOT NULL AND found IS NOT NULL")
    best = (answered.groupBy("ahead", "ask.nr")
            .agg(F.min(F.struct((-F.col("ask.jaccard")).alias("j"), F.abs(F.col("ask.t") - F.col("found.t")).alias("gap"),
                                F.col("found.nr").alias("other"))).alias("c")).checkpoint())
    chosen = lambda ahead, own, other: best.where(F.col("ahead") == ahead).select(
        F.col("nr").alias(own), F.col("c.other").alias(other), (-F.col("c.j")).alias("jaccard"))
    return chosen(True, "a", "b").join(chosen(False, "b", "a").select("a", "b"), ["a", "b"])


def link_renamed_products(observations: DataFrame, lines: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Vanished products with the name under which each returned.

    ``observations`` are the valid ones, ``lines`` the catalogue lines with their
    ingredients.  Lists of fewer than five pieces and products without a name
    don't count.  A product can be new in one row and vanished in another."""
    checkpoint_dir(observations.sparkSession)
    end_lines = _end_lines(observations).checkpoint()
    members, pairs = similar_sets(_with_lists(end_lines, lines), threshold)
    links = pairs.select(F.explode(F.array(F.struct(F.col("set_a").alias("set_id"), F.col("set_b").alias("other"), "jaccard"),
                                           F.struct(F.col("set_b").alias("set_id"), F.col("set_a").alias("other"), "jaccard"))).alias("l")
                         ).select("l.*").checkpoint()
    ends = _ends(end_lines, members, links).checkpoint()
    taken = [_same_lists(ends).checkpoint()]
    free = _free(ends, taken[0]).join(links.select("set_id").distinct(), "set_id", "left_semi").checkpoint()
    while True:
        now = _mutual_choices(free, links).checkpoint()
        if now.isEmpty():
            break
        taken.append(now)
        free = _free(free, now).checkpoint()
    found = taken[0]
    for more in taken[1:]:
        found = found.unionByName(more)
    old = ends.where("old").select(F.col("nr").alias("a"), "brand", F.col("name").alias("ancien_nom"), F.col("observed_at").alias("vu_jusqua"))
    new = ends.where("NOT old").select(F.col("nr").alias("b"), F.col("name").alias("nouveau_nom"), F.col("observed_at").alias("vu_des"))
    return (found.join(old, "a").join(new, "b")
            .select("brand", "ancien_nom", "nouveau_nom", "vu_jusqua", "vu_des", "jaccard"))
