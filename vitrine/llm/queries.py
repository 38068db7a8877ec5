"""The corpus operators as jobs over a data folder.

Each function takes (spark, data_dir), reads the whole documents or pages
table there and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (decontaminate, exact_dedup, filter_audit, main_text, near_dedup, packing, pii, quality_network,
                         quality_rules, secrets, toxicity, whitening)
from vitrine.session import stored_dir

#: The vocabulary that token windows are counted in.
TOKENIZER_FILE = "word_bpe_49k.json"
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item."""
    return decontaminate.contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def token_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into windows of 4,096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.toxicity(docs, toxicity.train(docs, _table(spark, data_dir, "labels")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document; contents that an earlier run has
    scanned are not scanned again."""
    return secrets.secret_report(_table(spark, data_dir, "documents"), f"{stored_dir(spark)}/secret_ledger")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    return pii.personal_data_report(_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules on every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents by runs of four words."""
    return near_dedup.near_duplicate_classes(_table(spark, data_dir, "documents"), width=4)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the byte network.  A fifth of the labels,
    chosen by a checksum of doc_id, is held out from training."""
    docs = _table(spark, data_dir, "documents")
    network = quality_network.train_network(docs, _table(spark, data_dir, "labels").where(~_held_out()))
    return quality_network.quality_scores(docs, network).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that are equal but for white space."""
    return exact_dedup.exact_copies(_table(spark, data_dir, "documents"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove in every order, per source."""
    return filter_audit.filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four strongest components, without correlation."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
