"""Tables that grow batch by batch.

Every batch writes to folders of its own and is then marked as finished by a
single file.  Readers see finished batches only, so a batch that was cut off
and runs again is neither lost nor counted twice, and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def is_finished(spark: SparkSession, folder: str, batch: int) -> bool:
    done = read_if_written(spark, f"{folder}/finished")
    return done is not None and not done.where(F.col("batch") == batch).isEmpty()


def new_attempt() -> str:
    """A name for one attempt at writing a batch."""
    return f"a{uuid.uuid4().hex}"


def write_rows(spark: SparkSession, folder: str, batch: int, attempt: str, table: str, rows: DataFrame) -> DataFrame:
    """Store a table's rows of a batch that is not finished yet and return them as
    stored, so that what follows from them needs no second copy."""
    path = f"{folder}/{table}/batch={batch}/attempt={attempt}"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_batch(spark: SparkSession, folder: str, batch: int, attempt: str | None = None, **tables: DataFrame) -> None:
    """Append one batch to each table, then mark it as finished.  ``attempt`` names
    the attempt whose rows were stored in part before."""
    attempt = attempt or new_attempt()
    for name, rows in tables.items():
        write_rows(spark, folder, batch, attempt, name, rows)
    (spark.range(1, numPartitions=1).select(F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt"))
     .write.mode("append").parquet(f"{folder}/finished"))


def read_batches(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """Rows of all finished batches with their ``batch``; None before the first."""
    done = read_if_written(spark, f"{folder}/finished")
    rows = None if done is None else read_if_written(spark, f"{folder}/{table}")
    return None if rows is None else rows.join(done, ["batch", "attempt"], "left_semi").drop("attempt")
