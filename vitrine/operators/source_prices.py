"""Prices of the same product at different retail sources.

A source's price for a product holds from the observation that brings it until
its next observation of that product with another price.  To compare two
sources, each event on one side is read against the other side's time line as
of that moment, so no product's events are paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ordering import with_latest_before, with_sorted_position
from vitrine.session import checkpoint_dir

PRODUCT = ["brand", "name"]
SERIES = [*PRODUCT, "source_name"]
TIME = ["observed_at", "file_id", "line_no"]
MAX_ROUNDS = 100
SAME_WEIGHT = 1e-9


def source_observations(observations: DataFrame, files: DataFrame) -> DataFrame:
    """Observations with their source; those of unlogged files are left out."""
    return observations.join(files.select("file_id", "source_name").where("source_name IS NOT NULL"), "file_id")


def price_levels(observed: DataFrame) -> DataFrame:
    """Each price that a source asked for a product, with the time it began
    (``observed_at``), when the next one began (``fin``, null for the last) and
    whether it ``follows`` an earlier price."""
    numbered = with_sorted_position(observed.select(*SERIES, *TIME, "price"), [*SERIES, *TIME], "_pos")
    before = numbered.select((F.col("_pos") + 1).alias("_pos"), F.struct(*SERIES).alias("_of"), F.col("price").alias("_was"))
    same = F.coalesce(F.struct(*SERIES) == F.col("_of"), F.lit(False))
    starts = (numbered.join(before, "_pos", "left").where(~same | (F.col("price") != F.col("_was")))
              .select(*SERIES, *TIME, "price", same.alias("follows")))
    starts = with_sorted_position(starts, [*SERIES, *TIME], "_pos")
    after = starts.select((F.col("_pos") - 1).alias("_pos"), F.struct(*SERIES).alias("_of"), F.col("observed_at").alias("_next"))
    return (starts.join(after, "_pos", "left")
            .withColumn("fin", F.when(F.struct(*SERIES) == F.col("_of"), F.col("_next"))).drop("_pos", "_of", "_next"))


def _against_others(events: DataFrame, levels: DataFrame, strictly: bool) -> DataFrame:
    """Every event with each other source of its product whose price is known by
    then: ``autre`` names that source, ``etat`` is its price level.

    ``strictly``: levels that begin at the very time of the event don't count;
    otherwise the position in the feed decides."""
    sources = levels.select(*PRODUCT, F.col("source_name").alias("autre")).distinct()
    asked = (events.join(sources, PRODUCT).where("autre != source_name")
             .select(*PRODUCT, "autre", *TIME, F.struct(*events.columns).alias("event"), F.lit(0).alias("_kind")))
    known = levels.select(*PRODUCT, F.col("source_name").alias("autre"), *TIME, F.lit(1).alias("_kind"),
                          F.struct("price", "observed_at", "fin").alias("level"))
    order = ["observed_at", "_kind", *TIME[1:]] if strictly else [*TIME, "_kind"]
    line = asked.unionByName(known, allowMissingColumns=True)
    return (with_latest_before(line, [*PRODUCT, "autre"], order, "level", "etat")
            .where("event IS NOT NULL AND etat IS NOT NULL").select("event.*", "autre", "etat"))


def source_price_gaps(observations: DataFrame, files: DataFrame) -> DataFrame:
    """Every span of time in which two sources asked different prices for the
    same product.  Two levels that overlap are found where the later begins."""
    levels = price_levels(source_observations(observations, files)).checkpoint()
    met = _against_others(levels, levels, strictly=False)
    first = F.col("source_name") < F.col("autre")
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    end = F.least("fin", "etat.fin")  # ignores nulls: a level without an end
    return (met.where((F.col("price") != F.col("etat.price")) & (end.isNull() | (end > F.col("observed_at"))))
            .select(*PRODUCT, pick("source_name", "autre").alias("source_a"), pick("autre", "source_name").alias("source_b"),
                    pick("price", "etat.price").alias("prix_a"), pick("etat.price", "price").alias("prix_b"),
                    F.col("observed_at").alias("debut"), end.alias("fin")))


def price_followers(observations: DataFrame, files: DataFrame) -> DataFrame:
    """How often each source changes a price to what another asks already, and
    how many hours after the other began to ask it."""
    levels = price_levels(source_observations(observations, files)).checkpoint()
    met = _against_others(levels.where("follows"), levels, strictly=True)
    copied = F.col("price") == F.col("etat.price")
    hours = (F.unix_micros("observed_at") - F.unix_micros("etat.observed_at")) / 3_600_000_000
    return (met.groupBy(F.col("autre").alias("meneur"), F.col("source_name").alias("suiveur"))
            .agg(F.count(F.lit(1)).alias("nb_changements"), F.count_if(copied).alias("nb_suivis"),
                 F.avg(F.when(copied, hours)).alias("heures_moyennes"))
            .select("meneur", "suiveur", "nb_changements", "nb_suivis",
                    (F.col("nb_suivis") / F.col("nb_changements")).alias("part_suivie"), "heures_moyennes"))


def _shares(claims: DataFrame, kept: DataFrame) -> DataFrame:
    """Per source the share of its claims that equal the retained price."""
    return (claims.join(kept, PRODUCT).groupBy("source_name")
            .agg((F.count_if(F.col("price") == F.col("prix_retenu")) / F.count(F.lit(1))).alias("weight")))


def consensus_prices(observations: DataFrame, files: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The most likely current price of products that several sources list.

    Each product retains the price with the most weight behind it; each source
    then weighs as much as the share of its prices that were retained, and so
    on until no price changes.  Prices of almost equal weight tie, and the one
    observed last wins."""
    checkpoint_dir(observations.sparkSession)
    latest = F.max(F.struct(*TIME, "price"))
    claims = (source_observations(observations, files).groupBy(*SERIES).agg(latest.alias("_l"))
              .select(*SERIES, F.struct(*[f"_l.{t}" for t in TIME]).alias("seen"), "_l.price"))
    several = claims.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("nb_sources")).where("nb_sources > 1")
    claims = claims.join(several, PRODUCT).checkpoint()
    weights = claims.select("source_name").distinct().withColumn("weight", F.lit(1.0))

    def retain(weights: DataFrame) -> DataFrame:
        prices = (claims.join(weights, "source_name").groupBy(*PRODUCT, "price")
                  .agg(F.sum("weight").alias("w"), F.max("seen").alias("seen")))
        best = prices.groupBy(*PRODUCT).agg(F.max("w").alias("most"))
        return (prices.join(best, PRODUCT).where(F.col("w") >= F.col("most") - SAME_WEIGHT)
                .groupBy(*PRODUCT).agg(F.max_by("price", "seen").alias("prix_retenu")))

    kept = retain(weights).checkpoint()
    weights = _shares(claims, kept).checkpoint()
    for _ in range(max_rounds - 1):
        now = retain(weights).checkpoint()
        changed = not now.join(kept, [*PRODUCT, "prix_retenu"], "left_anti").isEmpty()
        kept, weights = now, _shares(claims, now).checkpoint()
        if not changed:
            break
    behind = F.sum(F.when(F.col("price") == F.col("prix_retenu"), F.col("weight")).otherwise(0.0))
    return (claims.join(kept, PRODUCT).join(weights, "source_name").groupBy(*PRODUCT)
            .agg(F.first("nb_sources").alias("nb_sources"), F.first("prix_retenu").alias("prix_retenu"),
                 (behind / F.sum("weight")).alias("confiance")))
