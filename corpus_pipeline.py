"""From raw documents to packed training windows.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark items go, secrets are blotted out, and what
remains is packed into token windows.  Each stage takes the documents that
the one before it kept; all but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontaminate, near_dedup, packing, secrets, toxicity
from vitrine.llm.queries import tokenizer_path
from vitrine.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model does not call toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest doc_id of every group of near-duplicates.

    Documents may lack a doc_id or share one, so each row gets a key of its
    own, stored with the row: a key computed again could differ."""
    folder = f"{checkpoint_dir(spark)}/keyed-{uuid.uuid4().hex[:12]}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    classes = near_dedup.near_duplicate_classes(keyed.select(F.col("_row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (classes.select(F.col("doc_id").alias("_row"), "component_id").join(keyed.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(first.alias("first")).select(F.col("first._row").alias("_row")))
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return decontaminate.without_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets blotted out and n_chars brought up to date."""
    return secrets.redacted(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of token windows."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``.  The result of
    each stage is stored as Parquet in the shared checkpoint folder, so a lost
    executor never costs more than the present stage."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
