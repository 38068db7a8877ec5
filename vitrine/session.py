"""Session helpers: a sensible session for local runs and tests, and the
storage folders (checkpoints, warehouse) that jobs read from the session."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "vitrine") -> SparkSession:
    """The session of a command or a test.

    What was submitted with the application (master, memory, partitions, any
    other setting) stays as it is; settings for small local runs fill in only
    what nothing else sets.  Arguments override both."""
    submitted = SparkConf()
    local = (master or submitted.get("spark.master", "local[*]")).startswith("local")
    defaults = {"spark.master": "local[*]", "spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    if local:
        defaults |= {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    chosen = {k: v for k, v in defaults.items() if not submitted.contains(k)}
    if master:
        chosen["spark.master"] = master
    if shuffle_partitions:
        chosen["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return SparkSession.builder.appName(app_name).config(map=chosen).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """The session with other settings, for a stream that is started inside and keeps them."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``
    (or set on the SparkContext).  Only a local session without one gets a
    private folder of its own."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can read")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-ckpt-"))
    return sc.getCheckpointDir()


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under the checkpoint folder.

    Like ``checkpoint``, but compressed by column, which takes a fraction of the
    space for rows with long texts, and later steps read only their columns."""
    path = f"{checkpoint_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_dir(spark: SparkSession) -> str:
    """The folder for what outlasts a run: ``vitrine.warehouse.dir`` when set,
    else the session's ``spark.sql.warehouse.dir``."""
    root = spark.conf.get("vitrine.warehouse.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.removeprefix("file:")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder in ``stored_dir`` for one run's tables or streaming state."""
    path = os.path.join(stored_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=False)
    return path
