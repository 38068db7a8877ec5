"""Cleaning of raw catalogue lines.

The steps run in this order: (1) drop repeated listings, keeping the first
line by source position; (2) drop lines without a name or brand; (3) strip
white space from label, brand and name, a missing label becoming 'nan';
(4) parse price and rating; (5) keep positive prices; (6) keep ratings in
0..5.  Steps 2-6 depend only on a line's feed columns, so every copy of a
listing gets the same verdict: the filters can run before the repeat
removal without changing the result, and Catalyst pushes them below the
aggregate.  Repeats are removed with a grouped ``min`` whose partial
aggregation collapses a hot listing on the map side, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.numbers import parse_number
from vitrine.functions.positions import pack_position, unpack_file_id, unpack_line_no
from vitrine.functions.text import strip_ws, to_text
from vitrine.schemas import FEED_COLUMNS, POSITION

RATING_MIN, RATING_MAX = 0.0, 5.0


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per source position; a line read twice is kept once.

    Lines sharing a position are full copies, so a plain ``distinct``
    gives one row per position and stays a hash aggregate (dropping
    duplicates on the position alone would keep a ``first`` buffer per
    text column and fall back to a sort-based aggregate)."""
    return lines.distinct()


def has_keys() -> Column:
    """A line has both a product name and a brand (blank text counts)."""
    return F.col("name").isNotNull() & F.col("brand").isNotNull()


def price_ok(price: Column) -> Column:
    """Parsed price is strictly positive (null is not)."""
    return F.coalesce(price > 0, F.lit(False))


def rating_ok(rank: Column) -> Column:
    """Parsed rating lies in 0..5, both bounds included (null is not)."""
    return F.coalesce(rank.between(RATING_MIN, RATING_MAX), F.lit(False))


def feed_columns(lines: DataFrame) -> list[str]:
    """The feed columns that are there; sources may leave out skin-type flags."""
    return [c for c in FEED_COLUMNS if c in lines.columns]


def listing_digest(lines: DataFrame) -> Column:
    """Equal for lines with equal feed columns, null being equal to null."""
    return F.sha2(F.to_json(F.struct(*feed_columns(lines))), 256)


def first_of_listings(lines: DataFrame) -> DataFrame:
    """One row per distinct listing (equal feed columns, null equal to null)
    with the first position at which it occurs and how often it occurs.

    The position is packed into one long so the aggregate stays hash-based;
    its partial aggregation reduces a listing repeated many times to one row
    per task before the shuffle."""
    pos = pack_position()
    columns = feed_columns(lines)
    return (lines.groupBy(*columns)
            .agg(F.min(pos).alias("_first"), F.min_by("observed_at", pos).alias("observed_at"),
                 F.count(F.lit(1)).alias("nb_occurrences"))
            .select(unpack_file_id("_first").alias("file_id"),
                    unpack_line_no("_first").alias("line_no"), "observed_at",
                    *columns, "nb_occurrences"))


def dedup_rows(lines: DataFrame) -> DataFrame:
    """Keep the first line, by (file_id, line_no), of every set of lines with
    equal feed columns.  Columns are unchanged."""
    return first_of_listings(lines).select("file_id", "line_no", *feed_columns(lines))


def drop_missing_keys(lines: DataFrame) -> DataFrame:
    """Lines that have both a name and a brand; repeats are kept."""
    return lines.where(has_keys())


def trim_text(df: DataFrame, columns=("label", "brand", "name")) -> DataFrame:
    """Label, brand and name as stripped text; a null becomes 'nan'."""
    return df.withColumns({c: to_text(c) for c in columns if c in df.columns})


def coerce_numeric(df: DataFrame, columns=("price", "rank")) -> DataFrame:
    """Price and rating parsed into doubles; unparsable text becomes null."""
    return df.withColumns({c: parse_number(c) for c in columns if c in df.columns})


def filter_positive_price(df: DataFrame) -> DataFrame:
    return df.where(price_ok(F.col("price")))


def filter_rating_range(df: DataFrame) -> DataFrame:
    return df.where(rating_ok(F.col("rank")))


def normalise(df: DataFrame) -> DataFrame:
    """Steps 3 and 4 on lines that still have raw text fields."""
    return df.withColumns({
        "label": to_text("label"),
        "brand": strip_ws("brand"),
        "name": strip_ws("name"),
        "price": parse_number("price"),
        "rank": parse_number("rank"),
    })


def clean_lines(lines: DataFrame) -> DataFrame:
    """All six cleaning steps; keeps ``observed_at`` of the kept line."""
    return clean_listings(first_of_listings(lines))


def clean_lines_without(lines: DataFrame, column: str) -> DataFrame:
    """``clean_lines`` without one long text column.  Lines that differ only there are
    still different listings, but its digest is all that is moved to tell them apart."""
    if column not in lines.columns:
        return clean_lines(lines)
    # A null has no digest, so it stays apart from every text.
    return clean_lines(lines.withColumn(column, F.unhex(F.sha2(column, 256)))).drop(column)


def clean_listings(listings: DataFrame) -> DataFrame:
    """Steps 2-6 on the first line of each listing (``first_of_listings``)."""
    kept = listings.where(has_keys())
    cleaned = normalise(kept)
    cleaned = filter_rating_range(filter_positive_price(cleaned))
    return cleaned.select("file_id", "line_no", "observed_at", *feed_columns(cleaned))


def clean_catalogue(lines: DataFrame) -> DataFrame:
    """The cleaned catalogue, one row per surviving line."""
    return clean_lines(lines).drop("observed_at")


def valid_observations(lines: DataFrame) -> DataFrame:
    """Steps 2-6 without the repeat removal: every distinct line with a
    name, brand, positive price and in-range rating, trimmed and parsed.
    Ingredients and skin types are left out, so they are never shuffled."""
    obs = normalise(drop_missing_keys(lines))
    obs = filter_rating_range(filter_positive_price(obs))
    return distinct_lines(obs.select(*POSITION, "observed_at", "label", "brand", "name", "price", "rank"))


def verdicts(df: DataFrame) -> DataFrame:
    price = parse_number("price")
    rank = parse_number("rank")
    return df.withColumns({
        "_keys_ok": has_keys(),
        "_price_ok": price_ok(price),
        "_rating_ok": rating_ok(rank),
    })


CLEANING_STEPS = ["read", "dedup", "missing_keys", "price", "rating"]


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Rows left and removed by each cleaning step, in step order.

    Identical lines are grouped with a count first, so the whole audit is
    one partially aggregated shuffle and one tiny final aggregate."""
    groups = verdicts(first_of_listings(lines))
    k, p, r = F.col("_keys_ok"), F.col("_price_ok"), F.col("_rating_ok")
    totals = groups.agg(
        F.coalesce(F.sum("nb_occurrences"), F.lit(0)).alias("n_read"),
        F.coalesce(F.sum(F.col("nb_occurrences") - 1), F.lit(0)).alias("n_dedup"),
        F.count_if(~k).alias("n_keys"),
        F.count_if(k & ~p).alias("n_price"),
        F.count_if(k & p & ~r).alias("n_rating"),
    )
    left = {
        "read": F.col("n_read"),
        "dedup": F.col("n_read") - F.col("n_dedup"),
        "missing_keys": F.col("n_read") - F.col("n_dedup") - F.col("n_keys"),
        "price": F.col("n_read") - F.col("n_dedup") - F.col("n_keys") - F.col("n_price"),
    }
    left["rating"] = left["price"] - F.col("n_rating")
    removed = {"read": F.lit(0), "dedup": F.col("n_dedup"), "missing_keys": F.col("n_keys"),
               "price": F.col("n_price"), "rating": F.col("n_rating")}
    steps = [F.struct(F.lit(s).alias("step"), F.lit(i + 1).cast("long").alias("position"),
                      left[s].cast("long").alias("rows_left"),
                      removed[s].cast("long").alias("rows_removed"))
             for i, s in enumerate(CLEANING_STEPS)]
    return totals.select(F.explode(F.array(*steps)).alias("s")).select("s.*")


def quarantine_rejected_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line that cleaning removes, with the first step that
    removes it: 'duplicate', 'missing_key', 'bad_price' or 'bad_rating'.

    The first line of each listing gets the verdict of the filters.  The
    other lines are found by an anti-join on the narrow, evenly spread
    position key rather than by joining back on the wide feed columns."""
    firsts = verdicts(first_of_listings(lines))
    reason = (F.when(~F.col("_keys_ok"), "missing_key")
              .when(~F.col("_price_ok"), "bad_price")
              .when(~F.col("_rating_ok"), "bad_rating"))
    out_cols = ["file_id", "line_no", "reason", "label", "brand", "name", "price", "rank"]
    rejected_firsts = (firsts.withColumn("reason", reason)
                       .where(F.col("reason").isNotNull()).select(*out_cols))
    later = (distinct_lines(lines)
             .join(firsts.select(*POSITION), POSITION, "left_anti")
             .withColumn("reason", F.lit("duplicate")).select(*out_cols))
    return rejected_firsts.unionByName(later)
