"""Global ordering without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  ``with_sorted_position`` instead range-partitions the rows, sorts
each partition, numbers rows inside it, checkpoints that result so it is
stable, and adds to each partition the number of rows in the partitions
before it.  Only one count per partition reaches the broadcast side, so its
size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir

_PART, _LOCAL, _OFFSET, _COUNT = "_pos_part", "_pos_local", "_pos_offset", "_pos_count"


def with_sorted_position(df: DataFrame, order: Sequence[Column | str],
                         name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    Positions are dense and unique; rows that tie on ``order`` get
    consecutive positions in an unspecified order, so pass a unique order
    where the result must be reproducible."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_id = F.spark_partition_id().cast("long")
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PART, part_id)
              .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(part_id, 33)))
    # Numbering depends on the shuffle's row order, so freeze it once in
    # reliable storage before the counts and the rows are read again.
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0))
                           .cast("long").alias(_OFFSET))
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL))
            .drop(_PART, _LOCAL, _OFFSET))


def dense_ids(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Ids 1..n in ``order``; the order should be unique per row."""
    return with_sorted_position(df, order, name).withColumn(name, F.col(name) + 1)


def with_latest_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: of the rows with equal ``keys``, the last ``value`` that is
    not null in the rows up to this one in ``order``.

    This is how a time line is read as of some moment.  Rows are sorted across
    the cluster, so a key with a very long time line is split over many tasks;
    each task works on its own stretch and takes up what the stretches before
    left.  Only one row per task reaches the broadcast side."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort = [*keys, *order]
    ranged = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *sort)
              .withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True))
    own = Window.partitionBy(_PART, *keys).orderBy(*order)
    filled = ranged.withColumn(_LOCAL, F.last(value, ignorenulls=True).over(own))

    key = F.struct(*keys)
    place = F.struct(*sort)
    ends = ranged.groupBy(_PART).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    left = (ranged.join(F.broadcast(ends), _PART).where((key == F.col("_last")) & F.col(value).isNotNull())
            .groupBy(_PART, "_last").agg(F.max_by(value, place).alias("_left")))
    earlier = left.select(F.col(_PART).alias("_before"), F.col("_last").alias("_first"), "_left")
    carried = (ends.join(earlier, "_first").where(F.col("_before") < F.col(_PART))
               .groupBy(_PART, "_first").agg(F.max_by("_left", "_before").alias(_OFFSET)))
    return (filled.join(F.broadcast(carried), (filled[_PART] == carried[_PART]) & (key == F.col("_first")), "left")
            .select(*df.columns, F.coalesce(_LOCAL, _OFFSET).alias(name)))


def with_running_sum(df: DataFrame, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and with this one in
    ``order``, which should be unique.  Tasks add up their own stretch of the
    sorted rows and then the sums of the stretches before, one number per task."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    ranged = (df.withColumn(_COUNT, value.cast("long"))
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(_PART).agg(F.sum(_COUNT).alias(_LOCAL)).select(
        _PART, F.coalesce(F.sum(_LOCAL).over(before), F.lit(0)).alias(_OFFSET))
    so_far = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(_LOCAL, F.sum(_COUNT).over(so_far)).join(F.broadcast(offsets), _PART)
            .select(*df.columns, (F.col(_LOCAL) + F.col(_OFFSET)).alias(name)))
