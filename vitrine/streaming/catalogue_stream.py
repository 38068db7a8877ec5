"""Structured Streaming jobs over arriving catalogue files.

Files land in a folder as Parquet with the declared catalogue schema.  The
delivery log gives each file its delivery time; lines arrive file by file
in order of (delivered_at, file_id) and within a file by line number.

* ``start_load`` cleans each micro-batch, appends the surviving lines to the
  ``staging`` table and the rejected ones to ``quarantine``.
* ``category_stats_stream`` and ``daily_listings_stream`` read ``staging`` as a
  stream and keep running aggregates in checkpointed state.
* ``current_prices_stream`` keeps the latest observation per product.

Readers see finished micro-batches only (see ``sources.batches``), so one that
was cut off and runs again is neither lost nor counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from vitrine.functions.numbers import mean_round_away
from vitrine.operators import clean, features
from vitrine.operators.star import STAGING_COLUMNS
from vitrine.schemas import CATALOGUE_SCHEMA, POSITION
from vitrine.session import settings, stored_rows
from vitrine.sources.batches import is_finished, read_batches, write_batch
from vitrine.sources.catalogue import feed_lines

ALLOWED_LATENESS = "45 days"
#: Files that the delivery log does not list yet come last in their batch.
UNLOGGED = "9999-01-01"
#: Landed files are read in micro-batches of about this size.  Each has a fixed
#: cost, so their number should follow the amount of data, not of files.
BATCH_BYTES = 1 << 30
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving catalogue files, oldest first, up to ``BATCH_BYTES`` per
    micro-batch or, when given, a fixed number of files."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(CATALOGUE_SCHEMA).option(*limit).parquet(landing_dir)


def read_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table that a stream appends to, such as ``staging`` or ``quarantine``."""
    return read_batches(spark, out_dir, table).drop("batch")


def read_keyed(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """A table that a stream updates by key: for each key its latest row."""
    rows = read_batches(spark, out_dir, "changes")
    rest = [c for c in rows.columns if c not in (*keys, "batch")]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_latest"))
            .select(*keys, "_latest.*"))


def mark_arrivals(lines: DataFrame, feed_files: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """New lines with a digest of their ``listing`` and whether they are its first arrival.

    ``earlier`` holds file_id, line_no, listing and is_first of all lines that
    arrived before; lines that arrive again are dropped.  Only digests and
    positions are compared with it, never texts."""
    # Dealt by position once, which also serves both joins with the texts.
    lines = clean.distinct_lines(lines.repartition(*POSITION)).withColumn("listing", clean.listing_digest(lines))
    if earlier is not None:
        lines = lines.join(earlier.select(*POSITION), POSITION, "left_anti")
    delivered = feed_files.groupBy("file_id").agg(F.min("delivered_at").alias("delivered_at"))
    when = F.coalesce("delivered_at", F.lit(UNLOGGED).cast("timestamp")).alias("delivered_at")
    firsts = (lines.select("listing", *POSITION).join(delivered, "file_id", "left")
              .groupBy("listing").agg(F.min(F.struct(when, *POSITION)).alias("first")))
    if earlier is not None:
        firsts = firsts.join(earlier.where("is_first").select("listing"), "listing", "left_anti")
    firsts = firsts.select("first.file_id", "first.line_no", F.lit(True).alias("is_first"))
    return lines.join(firsts, POSITION, "left").withColumn("is_first", F.coalesce("is_first", F.lit(False)))


def staging_rows(arrived: DataFrame) -> DataFrame:
    """Cleaned and enriched rows among arrived lines: first arrivals that
    pass every cleaning filter, with the kept line's position and time."""
    firsts = arrived.where(F.col("is_first")).where(clean.has_keys())
    cleaned = clean.filter_rating_range(clean.filter_positive_price(clean.normalise(firsts)))
    return features.enrich(cleaned).select(*STAGING_COLUMNS)


def quarantine_rows(arrived: DataFrame) -> DataFrame:
    """Arrived lines that cleaning rejects, with the reason."""
    reason = (F.when(~F.col("is_first"), "duplicate")
              .when(~F.col("_keys_ok"), "missing_key")
              .when(~F.col("_price_ok"), "bad_price")
              .when(~F.col("_rating_ok"), "bad_rating"))
    return (clean.verdicts(arrived).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_id", "line_no", "reason", "label", "brand", "name", "price", "rank"))


def start_load(spark: SparkSession, landing_dir: str, feed_files: DataFrame,
               out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Load landed files into the tables ``staging`` and ``quarantine`` of
    ``out_dir``, each line once.  ``arrivals`` remembers what has arrived."""
    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if is_finished(session, out_dir, batch_id):
            return
        arrived = mark_arrivals(feed_lines(batch), feed_files, read_batches(session, out_dir, "arrivals"))
        arrived = stored_rows(arrived)
        write_batch(session, out_dir, batch_id, staging=staging_rows(arrived), quarantine=quarantine_rows(arrived),
                     arrivals=arrived.select(*POSITION, "listing", "is_first"))

    return (read_landing(spark, landing_dir, files_per_batch).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(load).trigger(availableNow=True).start())


def _staged_stream(spark: SparkSession, load_dir: str) -> DataFrame:
    """The staging table as a stream.  A batch that was cut off and written
    again holds the same lines twice, so each position counts once."""
    schema = spark.read.parquet(f"{load_dir}/staging").schema
    return spark.readStream.schema(schema).parquet(f"{load_dir}/staging").dropDuplicates(POSITION)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings of a stream with state, which hold from its first start on.

    Every partition of the state is opened and saved in each micro-batch, so there are
    as many as tasks can run at once; they lie on disk, whatever their size.  Old state
    goes with the next data, not in a micro-batch of its own."""
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
            "spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def _publish_changes(changed: DataFrame, out_dir: str, checkpoint: str, mode: str) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        if not is_finished(batch.sparkSession, out_dir, batch_id):
            write_batch(batch.sparkSession, out_dir, batch_id, changes=batch)

    with settings(changed.sparkSession, _state_settings(changed.sparkSession)):
        return (changed.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                .foreachBatch(publish).trigger(availableNow=True).start())


def category_stats_stream(spark: SparkSession, load_dir: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Running product count, mean price and mean rating per category of the
    staging table in ``load_dir``; keyed by categorie."""
    stats = _staged_stream(spark, load_dir).groupBy(F.col("label").alias("categorie")).agg(
        F.count(F.lit(1)).alias("nb_produits"),
        mean_round_away("price", 2).alias("prix_moyen"),
        mean_round_away("rank", 2).alias("score_moyen"))
    return _publish_changes(stats, out_dir, checkpoint, "update")


def daily_listings_stream(spark: SparkSession, load_dir: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Listings per UTC day of capture and category, keyed by both.  The
    watermark trails the latest capture time by the allowed lateness."""
    counts = (_staged_stream(spark, load_dir).withWatermark("observed_at", ALLOWED_LATENESS)
              .groupBy(F.window("observed_at", "1 day"), F.col("label").alias("categorie"))
              .agg(F.count(F.lit(1)).alias("nb_lignes")))
    # The UTC day from epoch time, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("window.start")) / 86_400_000_000).cast("int"))
    return _publish_changes(counts.select(day.alias("jour"), "categorie", "nb_lignes"), out_dir, checkpoint, "update")


def current_prices_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Latest valid observation per (brand, name), keyed by both.  Positions
    already seen are dropped by a stateful de-duplication, so replaying a file
    changes nothing; the latest row and count per product live in state."""
    lines = feed_lines(read_landing(spark, landing_dir, files_per_batch))
    obs = clean.filter_rating_range(clean.filter_positive_price(
        clean.normalise(clean.drop_missing_keys(lines))))
    latest = F.max(F.struct("observed_at", "file_id", "line_no", "label", "price", "rank"))
    products = (obs.dropDuplicates(POSITION).groupBy("brand", "name")
                .agg(latest.alias("_l"), F.count(F.lit(1)).alias("nb_observations"))
                .select("brand", "name", "_l.label", "_l.price", "_l.rank",
                        "_l.observed_at", "_l.file_id", "_l.line_no", "nb_observations"))
    return _publish_changes(products, out_dir, checkpoint, "update")


def finish(query: StreamingQuery) -> None:
    """Wait until a stream has processed what is there; raise what stopped it."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def load_all(spark: SparkSession, landing_dir: str, feed_files: DataFrame, out_dir: str,
             checkpoint: str, files_per_batch: int | None = None) -> None:
    """Load newly landed files, then bring all running results up to date:
    ``catalogue``, ``category_stats``, ``daily_listings`` and ``current_prices``
    under ``out_dir``."""
    catalogue = f"{out_dir}/catalogue"
    place = lambda name: (f"{out_dir}/{name}", f"{checkpoint}/{name}")
    finish(start_load(spark, landing_dir, feed_files, *place("catalogue"), files_per_batch))
    finish(category_stats_stream(spark, catalogue, *place("category_stats")))
    finish(daily_listings_stream(spark, catalogue, *place("daily_listings")))
    finish(current_prices_stream(spark, landing_dir, *place("current_prices"), files_per_batch))
