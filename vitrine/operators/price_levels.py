"""Lasting price levels: real price changes apart from short promotions.

A product's observations are cut into levels so that the distance of all prices
from the median of their level, plus a penalty per level, is least.

Equal prices in a row are one run, and only runs are compared.  Within a long
run no other level can pay off, whatever lies before and after it: such a run is
an anchor, and the history is cut there into pieces that are solved on their own.
A product observed without end is thus spread over many tasks, and the levels
are those of the whole history.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.ordering import with_running_sum, with_sorted_position

PRODUCT = ["brand", "name"]
TIME = ["observed_at", "file_id", "line_no"]
PENALTY = 0.2
SAME_TOTAL = 1e-9
#: Anchors need prices that differ by more than rounding errors can hide.
LEAST_GAP = 1e-6


def _split_run(length: int) -> list[int]:
    """Levels begin and end at most two observations from the ends of a run."""
    return [1] * length if length <= 5 else [1, 1, length - 4, 1, 1]


def _lower_median(prices: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(prices, kind="stable")
    reached = np.cumsum(counts[order])
    return float(prices[order][np.searchsorted(reached, (reached[-1] + 1) // 2)])


def best_levels(prices: list[float], lengths: list[int], penalty: float = PENALTY) -> list[tuple[int, float]]:
    """Levels of one sequence of runs: the observations before each, and its price.

    Works from the end: for each price a level can have, it is known what the rest
    costs when that level goes on.  Time grows with runs times different prices.
    Of equal totals the one with the fewest levels wins, then the latest cuts."""
    parts = [(p, w) for p, n in zip(prices, lengths) for w in _split_run(int(n))]
    price, weight = np.array([p for p, _ in parts]), np.array([w for _, w in parts])
    before = np.concatenate([[0], np.cumsum(weight)])
    size = len(parts)
    if before[-1] < 2:
        return [(0, float(price[0]))]
    logs = np.log(price)
    values = np.unique(logs)
    # The rest from i on: total, levels and first cut when a new level begins there.
    rest, levels, cut = np.full(size + 1, math.inf), np.zeros(size + 1, int), np.full(size + 1, size)
    rest[size] = 0.0
    # The same from i on, for each value of a level that has begun before.
    on, on_levels, on_cut = np.full(len(values), math.inf), np.zeros(len(values), int), np.full(len(values), size)
    for i in range(size - 1, -1, -1):
        here = weight[i] * np.abs(logs[i] - values)
        # One observation alone is no level: the next belongs to it as well.
        long_on, long_levels, long_cut = here + on, on_levels, on_cut
        end = here + rest[i + 1]
        ends = (end < long_on - SAME_TOTAL) | ((end <= long_on + SAME_TOTAL) & (levels[i + 1] < long_levels))
        on, on_levels, on_cut = np.where(ends, end, long_on), np.where(ends, levels[i + 1], long_levels), np.where(ends, i + 1, long_cut)
        new = (on, on_levels, on_cut) if weight[i] > 1 else (long_on, long_levels, long_cut)
        least = new[0].min()
        if least < math.inf:
            tied = np.flatnonzero(new[0] <= least + SAME_TOTAL)
            best = tied[np.lexsort((-new[2][tied], new[1][tied]))[0]]
            rest[i], levels[i], cut[i] = new[0][best] + penalty, new[1][best] + 1, new[2][best]
    found, i = [], 0
    while i < size:
        found.append((int(before[i]), _lower_median(price[i:cut[i]], weight[i:cut[i]])))
        i = cut[i]
    return found


def _levels_of_runs(runs: pd.Series) -> pd.Series:
    return pd.Series([[{"after": a, "prix": p} for a, p in best_levels([r["price"] for r in piece], [r["length"] for r in piece])]
                      for piece in runs])


def _price_runs(numbered: DataFrame) -> DataFrame:
    """Runs of equal prices: ``_pos`` of the first observation and ``length``."""
    before = numbered.select((F.col("_pos") + 1).alias("_pos"), F.struct(*PRODUCT, "price").alias("_was"))
    starts = (numbered.select(*PRODUCT, "price", "_pos").join(before, "_pos", "left")
              .where(~F.struct(*PRODUCT, "price").eqNullSafe(F.col("_was"))).drop("_was"))
    return _with_length(starts, numbered, "length")


def _with_length(starts: DataFrame, numbered: DataFrame, name: str) -> DataFrame:
    """How many observations lie between each start and the next one."""
    ordered = with_sorted_position(starts, ["_pos"], "_nr")
    after = ordered.select((F.col("_nr") - 1).alias("_nr"), F.col("_pos").alias("_next"))
    return (ordered.join(after, "_nr", "left")
            .withColumn(name, F.coalesce("_next", F.lit(numbered.count())) - F.col("_pos")).drop("_next"))


def _pieces(runs: DataFrame, penalty: float) -> DataFrame:
    """Runs with the number of their ``piece``.  An anchor ends one piece and begins
    the next (``again``)."""
    prices = runs.select(*PRODUCT, "price").distinct()
    near = Window.partitionBy(*PRODUCT).orderBy("price")  # different prices only
    gap = F.least(F.log(F.col("price") / F.lag("price").over(near)), F.log(F.lead("price").over(near) / F.col("price")))
    runs = runs.join(prices.withColumn("_gap", gap), [*PRODUCT, "price"])
    anchor = (F.col("_gap") > LEAST_GAP) & ((F.col("length") - 2) * F.col("_gap") > 2 * penalty + LEAST_GAP)
    runs = runs.withColumn("_anchor", F.coalesce(anchor, F.lit(False)))
    counted = with_running_sum(runs, ["_pos"], F.col("_anchor").cast("long"), "_anchors")
    ends = F.struct((F.col("_anchors") - 1).alias("piece"), F.lit(False).alias("again"))
    begins = F.struct(F.col("_anchors").alias("piece"), F.lit(True).alias("again"))
    plain = F.struct(F.col("_anchors").alias("piece"), F.lit(False).alias("again"))
    return (counted.withColumn("_in", F.explode(F.when(F.col("_anchor"), F.array(ends, begins)).otherwise(F.array(plain))))
            .select(*PRODUCT, "price", "length", "_pos", "_in.*"))


def lasting_price_levels(observations: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each lasting price level of every product with two observations or more.

    Levels have at least two observations, so a single deviating price among
    equal ones starts none.  ``prix`` is the lower median of the level."""
    # Products seen once have no level, so they are left out before anything is sorted.
    several = observations.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("_seen")).where("_seen > 1")
    observations = observations.join(several, PRODUCT, "left_semi")
    numbered = with_sorted_position(observations.select(*PRODUCT, *TIME, "price"), [*PRODUCT, *TIME], "_pos").checkpoint()
    runs = _pieces(_price_runs(numbered), penalty)
    pieces = (runs.groupBy(*PRODUCT, "piece")
              .agg(F.array_sort(F.collect_list(F.struct("_pos", "price", "length"))).alias("runs"), F.max("again").alias("again")))
    solved = pieces.withColumn("levels", F.when(F.size("runs") == 1, F.array(F.struct(
        F.lit(0).cast("long").alias("after"), F.col("runs")[0]["price"].alias("prix")))))
    solve = F.pandas_udf(_levels_of_runs, "array<struct<after:long,prix:double>>")
    solved = solved.where("levels IS NOT NULL").unionByName(
        solved.where("levels IS NULL").withColumn("levels", solve("runs")))
    # The first level after an anchor is the last one before it.
    levels = (solved.select(*PRODUCT, "again", F.col("runs")[0]["_pos"].alias("_first"), F.posexplode("levels").alias("_i", "_l"))
              .where("NOT again OR _i > 0")
              .select(*PRODUCT, (F.col("_first") + F.col("_l.after")).alias("_pos"), "_l.prix"))
    levels = _with_length(levels, numbered, "nb_observations").checkpoint()
    firsts = levels.groupBy(*PRODUCT).agg(F.min("_nr").alias("_before"))
    return (levels.where("nb_observations > 1").join(firsts, PRODUCT).join(numbered.select("_pos", *TIME), "_pos")
            .select(*PRODUCT, (F.col("_nr") - F.col("_before") + 1).alias("niveau"), "prix", "nb_observations",
                    "file_id", "line_no", "observed_at"))
