"""A warehouse that is brought up to date by each delivery, not rebuilt.

What a run adds, takes back or replaces is appended to tables under one folder
(see ``sources.batches``); reading them together gives the present state.  A
run compares the digests and positions of its own listings with those stored
before, reads no earlier file and copies no earlier row:

* ``lines``: listing digest, position and time of every valid line;
* ``added``, ``retired``: staging rows that a run put in, positions it took out;
* ``brand_sums``: what a run changes in the sums behind the brand dimension;
* ``withdrawn``: files whose lines no longer count;
* ``dim_marques``, ``dim_categories``: both dimensions as the run left them;
* ``category_firsts``: the first position of each category as the run left it;
* ``brand_keys``, ``category_keys``: ids that never change once given.

Running a batch again finds all its lines known and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numbers import mean_sums, round_even_of_sums
from vitrine.functions.ordering import dense_ids
from vitrine.functions.positions import pack_position, unpack_file_id, unpack_line_no
from vitrine.operators import clean, features, star
from vitrine.schemas import POSITION
from vitrine.session import checkpoint_dir, stored_rows
from vitrine.sources.batches import new_attempt, read_batches, read_if_written, write_batch, write_rows


def month_of(when: Column) -> Column:
    """First day of the UTC month, whatever the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(when) / 86_400_000_000).cast("int")), "month")


def monthly_batches(lines: DataFrame, files: DataFrame) -> Iterator[tuple[date | None, DataFrame]]:
    """Catalogue lines by the month in which their file was delivered, in order;
    lines of files that the delivery log lacks come last, under None."""
    months = files.groupBy("file_id").agg(F.min(month_of(F.col("delivered_at"))).alias("lot"))
    known = (lines.select("file_id").distinct().join(months, "file_id", "left")).checkpoint()
    for lot in sorted((r.lot for r in known.select("lot").distinct().collect()), key=lambda d: (d is None, d)):
        yield lot, lines.join(known.where(F.col("lot").eqNullSafe(F.lit(lot))), "file_id", "left_semi")


def _unless_later(spark: SparkSession, root: str, rows: DataFrame, taken: str, keys: list[str]) -> DataFrame:
    """Rows without those that a later batch of the table ``taken`` names."""
    out = read_batches(spark, root, taken)
    if out is None:
        return rows
    out = out.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("batch").alias("_batch"))
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    return rows.join(out, [*same, F.col("batch") < F.col("_batch")], "left_anti")


def _valid_lines(lines: DataFrame) -> DataFrame:
    """Every valid line, enriched, with the digest of its listing; copies are kept."""
    digest = F.unhex(clean.listing_digest(lines))  # half as long as its text, and moved often
    valid = clean.normalise(lines.withColumn("listing", digest).where(clean.has_keys()))
    return features.enrich(clean.filter_rating_range(clean.filter_positive_price(valid)))


def _brand_sums(rows: DataFrame, sign: int) -> DataFrame:
    s = F.lit(sign)
    return rows.groupBy(F.col("brand").alias("marque")).agg(
        F.sum(s).cast("long").alias("rows"), F.coalesce(F.sum(F.when(F.col("name").isNotNull(), s)), F.lit(0)).cast("long").alias("names"),
        mean_sums("price", s).alias("price"), mean_sums("rank", s).alias("rank"))


def _brand_dimension(sums: DataFrame) -> DataFrame:
    brands = (sums.groupBy("marque").agg(F.sum("rows").alias("_rows"), F.sum("names").alias("nb_produits"),
                                         round_even_of_sums("price", 2).alias("prix_moyen"),
                                         round_even_of_sums("rank", 2).alias("score_moyen"))
              .where("_rows > 0").drop("_rows"))
    return dense_ids(brands, [F.col("marque")], "marque_id")


def _new_keys(texts: DataFrame, order: Column, given: DataFrame | None, text: str, key: str) -> DataFrame:
    """Ids for texts that have none yet: the next free integers, in ``order``."""
    last = 0
    if given is not None:
        texts = texts.join(given.select(text), text, "left_anti")
        last = given.agg(F.max(key)).first()[0] or 0
    return dense_ids(texts, [order], key).select(text, (F.col(key) + last).alias(key))


def _next_run(spark: SparkSession, root: str) -> int:
    done = read_if_written(spark, f"{root}/finished")
    return 0 if done is None else done.agg(F.max("batch")).first()[0] + 1


def _first_positions(staging: DataFrame) -> DataFrame:
    return staging.groupBy(F.col("label").alias("categorie")).agg(F.min(pack_position()).alias("_first"))


def _commit(spark: SparkSession, root: str, number: int, attempt: str, added: DataFrame, retired: DataFrame, sums: DataFrame,
            firsts: DataFrame, **more: DataFrame) -> int:
    """Store a run's changes with both dimensions as they leave them.  ``added``
    is stored already; ``firsts`` has the first position of each category."""
    given, all_sums = (read_batches(spark, root, t) for t in ("brand_keys", "brand_sums"))
    keep = lambda table, rows: write_rows(spark, root, number, attempt, table, rows)
    sums, firsts = keep("brand_sums", sums), keep("category_firsts", firsts)
    all_sums = sums if all_sums is None else all_sums.drop("batch").unionByName(sums)
    write_batch(
        spark, root, number, attempt, retired=retired, dim_marques=_brand_dimension(all_sums),
        dim_categories=dense_ids(firsts, [F.col("_first")], "categorie_id").select("categorie", "categorie_id"),
        brand_keys=_new_keys(sums.select("marque"), F.col("marque"), given, "marque", "marque_id"),
        category_keys=_new_keys(_first_positions(added), F.col("_first"), read_batches(spark, root, "category_keys"),
                                "categorie", "categorie_id"),
        **more)
    return number


def apply_batch(spark: SparkSession, root: str, lines: DataFrame) -> int:
    """Bring the warehouse under ``root`` up to date with newly delivered lines.

    A listing that is already stored gives its place to an equal line with a
    smaller position, however late that arrives.  Returns the run's number."""
    checkpoint_dir(spark)
    number, attempt, before = _next_run(spark, root), new_attempt(), current_tables(spark, root)
    known, firsts = (read_batches(spark, root, t) for t in ("lines", "category_firsts"))
    keep = lambda table, rows: write_rows(spark, root, number, attempt, table, rows)
    # Long texts are moved once, for the rows that go in; all else needs only digests and positions.
    valid = _valid_lines(lines)
    heads = keep("lines", valid.select("listing", *POSITION, "observed_at").distinct()
                 .withColumn("listing", F.lower(F.hex("listing"))))
    arrived = heads.groupBy(F.unhex("listing").alias("listing")).agg(F.min(pack_position()).alias("_now"))
    if known is None:
        changed = arrived.withColumn("_before", F.lit(None).cast("decimal(38,0)"))
    else:
        known = _unless_later(spark, root, known, "withdrawn", ["file_id"]).withColumn("listing", F.unhex("listing"))
        earlier = (known.join(arrived, "listing", "left_semi").groupBy("listing")
                   .agg(F.min(pack_position()).alias("_before")))
        changed = arrived.join(earlier, "listing", "left").where("_before IS NULL OR _now < _before")
    changed = changed.select(unpack_file_id("_now").alias("file_id"), unpack_line_no("_now").alias("line_no"), "_before").checkpoint()
    rows = valid.drop("listing").join(changed, POSITION).distinct()
    added = keep("added", rows.select(*star.staging_table(rows).columns, F.col("_before").isNull().alias("is_new")))
    retired = changed.where("_before IS NOT NULL").select(
        unpack_file_id("_before").alias("file_id"), unpack_line_no("_before").alias("line_no"))
    # A line only gives way to an equal one before it, so a category's first position never rises.
    firsts_now = _first_positions(added)
    if before is not None:
        last = (_first_positions(before.stg_produits) if firsts is None
                else firsts.where(F.col("batch") == number - 1).drop("batch"))
        firsts_now = last.unionByName(firsts_now).groupBy("categorie").agg(F.min("_first").alias("_first"))
    # A replaced listing has the same brand, price and rating: only new ones change the sums.
    return _commit(spark, root, number, attempt, added, retired, _brand_sums(added.where("is_new"), 1), firsts_now)


def withdraw_files(spark: SparkSession, root: str, files: DataFrame) -> int:
    """Take the lines of ``files`` (file_id) out, as though they had never come.

    Where such a line stood for a listing, the next equal line takes its place.
    Returns the run's number."""
    checkpoint_dir(spark)
    files = files.select("file_id").distinct().withColumn("_gone", F.lit(True)).checkpoint()
    known = _unless_later(spark, root, read_batches(spark, root, "lines"), "withdrawn", ["file_id"])
    known = known.join(files, "file_id", "left")
    touched = known.where("_gone").select("listing").distinct()
    place = F.struct(*POSITION, "observed_at")
    changed = (known.join(touched, "listing", "left_semi").groupBy("listing")
               .agg(F.min(place).alias("_before"), F.min(F.when(F.col("_gone").isNull(), place)).alias("_now"))
               .where("_now IS NULL OR _before.file_id != _now.file_id OR _before.line_no != _now.line_no")
               .select("_before.file_id", "_before.line_no", "_now").checkpoint())
    rows = stored_rows(current_tables(spark, root).stg_produits.join(changed, POSITION))
    moved = rows.where("_now IS NOT NULL").withColumns({c: F.col(f"_now.{c}") for c in (*POSITION, "observed_at")})
    number, attempt, before = _next_run(spark, root), new_attempt(), current_tables(spark, root).stg_produits
    added = write_rows(spark, root, number, attempt, "added", star.staging_table(moved))
    staging = before.select("label", *POSITION).join(changed, POSITION, "left_anti").unionByName(added.select("label", *POSITION))
    return _commit(spark, root, number, attempt, added, changed.select(*POSITION), _brand_sums(rows.where("_now IS NULL"), -1),
                   _first_positions(staging), withdrawn=files.select("file_id"))


def current_tables(spark: SparkSession, root: str) -> star.Star | None:
    """The four warehouse tables as the last finished run left them; None
    before the first.

    Don't compare tables of two states in one query: Spark takes reads of the
    same folders for the same data.  ``run_changes`` tells what a run changed."""
    added = read_batches(spark, root, "added")
    if added is None:
        return None
    staging = _unless_later(spark, root, added, "retired", POSITION).drop("batch", "is_new")
    last = read_if_written(spark, f"{root}/finished").agg(F.max("batch")).first()[0]
    dimension = lambda t: read_batches(spark, root, t).where(F.col("batch") == last).drop("batch")
    return star.Star(staging, dimension("dim_marques"), dimension("dim_categories"), star.product_fact(staging))


def keyed_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with position and the lasting ids of brand and category."""
    facts = current_tables(spark, root).stg_produits
    brands, categories = (read_batches(spark, root, t).drop("batch") for t in ("brand_keys", "category_keys"))
    return (facts.withColumnsRenamed({"brand": "marque", "label": "categorie"})
            .join(brands, "marque").join(categories, "categorie"))


def run_changes(spark: SparkSession, root: str, number: int) -> DataFrame:
    """Positions that left the staging table in a run ('retiree') and those that
    joined it ('revenue'), with brand and name."""
    added, retired = (read_batches(spark, root, t) for t in ("added", "retired"))
    rows = added.select(*POSITION, "brand", "name", "batch")
    leaving = (rows.where(F.col("batch") < number).drop("batch").distinct()
               .join(retired.where(F.col("batch") == number).select(*POSITION), POSITION, "left_semi")
               .withColumn("changement", F.lit("retiree")))
    joining = rows.where(F.col("batch") == number).drop("batch").withColumn("changement", F.lit("revenue"))
    return leaving.unionByName(joining)


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per finished run its rows added and retired, and the staging rows after it."""
    counts = [read_batches(spark, root, t).groupBy("batch").agg(F.count(F.lit(1)).alias(name))
              for t, name in (("added", "nb_ajoutees"), ("retired", "nb_retirees"))]
    runs = read_if_written(spark, f"{root}/finished").select("batch")
    for c in counts:
        runs = runs.join(c, "batch", "left")
    runs = runs.na.fill(0)
    earlier = runs.select(F.col("batch").alias("_b"), (F.col("nb_ajoutees") - F.col("nb_retirees")).alias("_gain"))
    return (runs.join(earlier, F.col("_b") <= F.col("batch")).groupBy("batch", "nb_ajoutees", "nb_retirees")
            .agg(F.sum("_gain").alias("nb_stockees")))
