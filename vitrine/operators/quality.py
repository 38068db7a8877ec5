"""Declarative data-quality checks.

A rule names the columns it needs and a violation predicate.  Rules on the
same table are fused into a single aggregate, so the fact table is scanned
once for all of them.  A predicate that is null is no violation, and
``count_if`` of an empty table is 0, so an empty table passes.  A rule
whose column is missing, or whose evaluation fails, gives an ERROR row with
count -1 and does not stop the other rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.bands import PREMIUM_PRICE, SEGMENT_LABELS

RESULT_SCHEMA = T.StructType([
    T.StructField("test", T.StringType()),
    T.StructField("statut", T.StringType()),
    T.StructField("nb_erreurs", T.LongType()),
])


@dataclass(frozen=True)
class Rule:
    """A check over one table: ``violation`` marks rows that break it."""
    test: str
    columns: tuple[str, ...]
    violation: Callable[[], Column]


def not_null(test: str, column: str) -> Rule:
    return Rule(test, (column,), lambda: F.col(column).isNull())


def in_range(test: str, column: str, low: float | None, high: float | None,
             low_inclusive: bool = True, high_inclusive: bool = True) -> Rule:
    """Violation when the value is outside [low, high] (or open bounds)."""
    def violation() -> Column:
        c = F.col(column)
        parts = []
        if low is not None:
            parts.append(c < low if low_inclusive else c <= low)
        if high is not None:
            parts.append(c > high if high_inclusive else c >= high)
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return out
    return Rule(test, (column,), violation)


def accepted_values(test: str, column: str, values: Sequence) -> Rule:
    return Rule(test, (column,), lambda: ~F.col(column).isin(list(values)))


def implication(test: str, columns: Sequence[str], when: Callable[[], Column],
                then: Callable[[], Column]) -> Rule:
    """Violation when ``when`` holds and ``then`` does not."""
    return Rule(test, tuple(columns), lambda: when() & ~then())


# The nine checks on the product fact table, in suite order.
FACT_RULES = [
    not_null("not_null: nom_produit", "name"),
    not_null("not_null: marque", "brand"),
    not_null("not_null: prix", "price"),
    in_range("range: prix > 0", "price", 0, None, low_inclusive=False),
    in_range("range: score entre 0 et 5", "rank", 0, 5),
    in_range("range: score_popularite entre 0 et 1", "score_popularite", 0, 1),
    accepted_values("accepted_values: segment_prix", "segment_prix", SEGMENT_LABELS),
    accepted_values("accepted_values: est_premium (0 ou 1)", "est_premium", [0, 1]),
    implication("coherence: produit premium => prix > 60", ["est_premium", "price"],
                lambda: F.col("est_premium") == 1, lambda: F.col("price") > PREMIUM_PRICE),
]
DIMENSION_TEST = "not_empty: dim_marques"
SUITE_ORDER = [r.test for r in FACT_RULES] + [DIMENSION_TEST]


def _status(count: Column, threshold: int) -> Column:
    return F.when(count <= threshold, "PASS").otherwise("FAIL")


def _error_row(spark: SparkSession, test: str) -> DataFrame:
    return spark.createDataFrame([(test, "ERROR", -1)], RESULT_SCHEMA)


def check(fact: DataFrame, rule: Rule, threshold: int = 0) -> DataFrame:
    """One rule as a lazy one-row result (test, statut, nb_erreurs)."""
    if not set(rule.columns) <= set(fact.columns):
        return _error_row(fact.sparkSession, rule.test)
    n = F.count_if(F.coalesce(rule.violation(), F.lit(False))).cast("long")
    return fact.agg(n.alias("nb_erreurs")).select(
        F.lit(rule.test).alias("test"), _status(F.col("nb_erreurs"), threshold).alias("statut"),
        "nb_erreurs")


def check_not_empty(dim: DataFrame, test: str = DIMENSION_TEST, threshold: int = 0) -> DataFrame:
    """1 violation when the table has no row; reads at most one row."""
    n = F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("long")
    return dim.select(F.lit(1).alias("_one")).limit(1).agg(n.alias("nb_erreurs")).select(
        F.lit(test).alias("test"), _status(F.col("nb_erreurs"), threshold).alias("statut"),
        "nb_erreurs")


def _fused_counts(fact: DataFrame, rules: Sequence[Rule]) -> list[int]:
    aggs = [F.count_if(F.coalesce(r.violation(), F.lit(False))).cast("long").alias(f"c{i}")
            for i, r in enumerate(rules)]
    row = fact.agg(*aggs).first()
    return [int(row[f"c{i}"]) for i in range(len(rules))]


def _unless_broken(step: Callable):
    """What ``step`` returns, or None when it fails."""
    try:
        return step()
    except Exception:
        return None


#: A table, or a function that reads or builds it when its checks run.
Table = DataFrame | Callable[[], DataFrame]


def evaluate_checks(fact: Table, dim: Table | None, threshold: int = 0,
                    rules: Sequence[Rule] = FACT_RULES) -> list[tuple[str, str, int]]:
    """Run the suite and return its rows in suite order.

    Rules whose columns resolve are fused into one aggregate (one scan).  If
    that job fails, each rule is rerun on its own so only the broken ones
    report ERROR.  A table that cannot be read or built gives ERROR for its own
    checks only, when it is passed as a function."""
    fact = _unless_broken(fact) if callable(fact) else fact
    present = set(fact.columns) if fact is not None else set()
    runnable = [r for r in rules if set(r.columns) <= present]
    counts: dict[str, int | None] = {r.test: None for r in rules}
    if runnable:
        fused = _unless_broken(lambda: _fused_counts(fact, runnable))
        if fused is not None:
            counts.update({r.test: c for r, c in zip(runnable, fused)})
        else:
            for r in runnable:
                counts[r.test] = _unless_broken(lambda r=r: _fused_counts(fact, [r])[0])
    if dim is not None:
        counts[DIMENSION_TEST] = _unless_broken(
            lambda: int(check_not_empty(dim() if callable(dim) else dim).first()["nb_erreurs"]))
    rows = []
    for test, n in counts.items():
        if n is None:
            rows.append((test, "ERROR", -1))
        else:
            rows.append((test, "PASS" if n <= threshold else "FAIL", n))
    return rows


def quality_suite(spark: SparkSession, fact: Table, dim: Table | None,
                  threshold: int = 0) -> DataFrame:
    """The ten checks as a result table, one row per check."""
    return spark.createDataFrame(evaluate_checks(fact, dim, threshold), RESULT_SCHEMA)


def quality_report(results: DataFrame) -> DataFrame:
    """Totals by status, pass rate (%, 1 decimal) and the failing checks in
    suite order."""
    order = F.array_position(F.array(*[F.lit(t) for t in SUITE_ORDER]), F.col("test"))
    failing = F.filter(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("statut") == "FAIL",
                                                       F.struct(order.alias("o"), F.col("test"))))),
                    lambda s: s["test"]),
        lambda t: t.isNotNull())
    total = F.count(F.lit(1))
    n_pass = F.count_if(F.col("statut") == "PASS")
    return results.agg(
        total.cast("long").alias("total"),
        n_pass.cast("long").alias("pass"),
        F.count_if(F.col("statut") == "FAIL").cast("long").alias("fail"),
        F.count_if(F.col("statut") == "ERROR").cast("long").alias("error"),
        (F.round(n_pass / total * 1000, 0) / 10).alias("taux_reussite"),
        failing.alias("tests_en_echec"),
    )


class QualityGateFailed(RuntimeError):
    """Raised by a job whose data-quality gate does not pass."""


def quality_gate(results: DataFrame) -> DataFrame:
    """One row: the number of FAIL checks and whether the run succeeds.
    ERROR checks do not fail the run."""
    n_fail = F.count_if(F.col("statut") == "FAIL").cast("long")
    return results.agg((n_fail == 0).alias("succes"), n_fail.alias("nb_echecs"))


def enforce_gate(gate_row) -> None:
    """End a job as failed when its gate row says the run did not succeed."""
    if not gate_row["succes"]:
        raise QualityGateFailed(f"{gate_row['nb_echecs']} data-quality check(s) failed")
