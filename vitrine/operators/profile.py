"""Profile of a raw catalogue feed: shape, repeats, missing values and the
value type each column's content supports.

All per-column figures come from one aggregate over the feed columns.  The
repeat count groups identical lines first, so it is one partially
aggregated shuffle whatever the number of copies of a listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from vitrine.functions.text import strip_ws
from vitrine.schemas import EXPECTED_COLUMNS, FEED_COLUMNS


def schema_check(spark: SparkSession, df: DataFrame,
                 expected: Sequence[str] = EXPECTED_COLUMNS) -> DataFrame:
    """Whether each expected column exists, by exact name; reads no data."""
    present = set(df.columns)
    return spark.createDataFrame([(c, c in present) for c in expected],
                                 "column_name string, present boolean")


def schema_valid(df: DataFrame, expected: Sequence[str] = EXPECTED_COLUMNS) -> bool:
    return set(expected) <= set(df.columns)


def profile_shape(lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Number of lines and of catalogue columns."""
    n_cols = len([c for c in columns if c in lines.columns])
    return lines.agg(F.count(F.lit(1)).cast("long").alias("nb_lignes"),
                     F.lit(n_cols).cast("long").alias("nb_colonnes"))


def _groups(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    return lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))


def profile_duplicates(lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Lines minus distinct tuples of the feed columns (null equals null)."""
    cols = [c for c in columns if c in lines.columns]
    return _groups(lines, cols).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("doublons"))


def profile_nulls(lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Missing values per column (tokens must already be nulls)."""
    cols = [c for c in columns if c in lines.columns]
    counts = lines.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "nb_manquants")


def profile_summary(lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS,
                    expected: Sequence[str] = EXPECTED_COLUMNS) -> DataFrame:
    """One row: lines, columns, surplus copies, missing fields in total and
    whether the expected columns exist.  One shuffle of grouped lines."""
    cols = [c for c in columns if c in lines.columns]
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))
    grouped = lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("nb_lignes"),
        F.lit(len(cols)).cast("long").alias("nb_colonnes"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("doublons"),
        F.coalesce(F.sum(nulls * F.col("_n")), F.lit(0)).cast("long").alias("valeurs_manquantes"),
        F.lit(schema_valid(lines, expected)).alias("schema_valide"))


def _inferred_types(lines: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """An aggregate per column that names the type its content supports."""
    types = dict(lines.dtypes)
    inferred = {}
    for c in cols:
        if isinstance(lines.schema[c].dataType, T.StringType):
            s = strip_ws(F.col(c))
            is_int = F.bool_and(F.coalesce(s.rlike(INTEGER_PATTERN), F.lit(True)))
            is_num = F.bool_and(F.coalesce(s.rlike(NUMBER_PATTERN), F.lit(True)))
        elif types[c] in ("bigint", "int", "smallint", "tinyint"):
            is_int = is_num = F.lit(True)
        elif types[c] in ("double", "float") or types[c].startswith("decimal"):
            is_int, is_num = F.lit(False), F.lit(True)
        else:
            is_int = is_num = F.lit(False)
        present = F.count(F.col(c)) > 0
        inferred[c] = (F.when(~present, "double")
                       .when(F.coalesce(is_int, F.lit(True)), "bigint")
                       .when(F.coalesce(is_num, F.lit(True)), "double")
                       .otherwise("string"))
    return inferred


def profile_types(lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Inferred type per column: 'bigint' when every present value is an
    integer, else 'double' when every one is a number, else 'string'; a
    column with no present value is 'double'."""
    cols = [c for c in columns if c in lines.columns]
    types = [t.alias(c) for c, t in _inferred_types(lines, cols).items()]
    return lines.agg(*types).unpivot([], cols, "column_name", "inferred_type")


def profile_columns(lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Missing values and inferred type per column, from one pass over the feed."""
    cols = [c for c in columns if c in lines.columns]
    figures = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).cast("long").alias("nb_manquants"),
                        t.alias("inferred_type")) for c, t in _inferred_types(lines, cols).items()]
    return lines.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))
