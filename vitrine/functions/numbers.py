"""Number parsing and the two decimal roundings used by the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import WHITESPACE

# A plain number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.  NaN, infinity, currency signs and
# thousands separators do not match.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"

_WS_CLASS = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]*"
# The same number with optional white space around it; group 1 is the
# number itself, so one regular-expression pass both checks and strips.
PADDED_NUMBER_PATTERN = (
    "^" + _WS_CLASS + r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)" + _WS_CLASS + "$")


def parse_number(col: Column | str) -> Column:
    """Double value of a text that is a plain number once stripped, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c.cast("string"), PADDED_NUMBER_PATTERN, 1).try_cast("double")


def round_even(col: Column | str, digits: int) -> Column:
    """Round ``value * 10**digits`` to the nearest integer, halves to even,
    then scale back; this rounds the binary double, not its decimal form."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def round_away(col: Column | str, digits: int) -> Column:
    """Round ``value * 10**digits`` half away from zero, then scale back."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.round(c * scale, 0) / scale


# Grouped means are summed as decimals: a double sum depends on the order in
# which partial sums are merged, so a mean on a rounding half could round
# differently from one run to the next.  Values beyond the decimal range fall
# back to the double mean.
_MEAN_DECIMAL = "decimal(28,12)"


def _exact_mean_parts(col: Column | str):
    c = F.col(col) if isinstance(col, str) else col
    dec = c.try_cast(_MEAN_DECIMAL)
    total = F.try_sum(dec)
    exact_ok = (F.count(dec) == F.count(c)) & total.isNotNull()
    return c, total / F.count(c), exact_ok


def mean_round_even(col: Column | str, digits: int) -> Column:
    """Mean of a group rounded half to even at ``digits`` decimals."""
    c, exact, ok = _exact_mean_parts(col)
    return F.when(ok, F.bround(exact, digits).cast("double")).otherwise(
        round_even(F.avg(c), digits))


def mean_round_away(col: Column | str, digits: int) -> Column:
    """Mean of a group rounded half away from zero at ``digits`` decimals."""
    c, exact, ok = _exact_mean_parts(col)
    return F.when(ok, F.round(exact, digits).cast("double")).otherwise(
        round_away(F.avg(c), digits))


def mean_sums(col: Column | str, sign: Column | None = None) -> Column:
    """The sums behind a rounded mean, for totals that are kept and corrected.

    They add up field by field over groups; rows with ``sign`` -1 are taken away."""
    c = F.col(col) if isinstance(col, str) else col
    sign = F.lit(1) if sign is None else sign
    dec = c.try_cast(_MEAN_DECIMAL)
    return F.struct(F.coalesce(F.sum(F.when(c.isNotNull(), sign)), F.lit(0)).cast("long").alias("n"),
                    F.coalesce(F.sum(F.when(dec.isNotNull(), sign)), F.lit(0)).cast("long").alias("exact"),
                    F.coalesce(F.try_sum(dec * sign).cast("decimal(38,12)"), F.lit(0).cast("decimal(38,12)")).alias("total"),
                    F.coalesce(F.sum(c * sign), F.lit(0.0)).alias("double"))


def round_even_of_sums(sums: str, digits: int) -> Column:
    """Mean of a group rounded half to even, from the ``mean_sums`` of its parts."""
    n, exact = F.sum(f"{sums}.n"), F.sum(f"{sums}.exact")
    total = F.try_sum(F.col(f"{sums}.total"))
    return F.when((n == exact) & total.isNotNull(), F.bround(total / n, digits).cast("double")).otherwise(
        round_even(F.sum(f"{sums}.double") / n, digits))


def mean_round_away_sql(col: str, digits: int) -> str:
    """``mean_round_away`` as Spark SQL text, for the SQL models."""
    dec = f"TRY_CAST({col} AS DECIMAL(28,12))"
    scale = 10 ** digits
    return (f"CASE WHEN COUNT({dec}) = COUNT({col}) AND TRY_SUM({dec}) IS NOT NULL "
            f"THEN CAST(ROUND(TRY_SUM({dec}) / COUNT({col}), {digits}) AS DOUBLE) "
            f"ELSE ROUND(AVG({col}) * {scale}, 0) / {scale} END")
