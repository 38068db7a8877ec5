"""Exact copies of documents, whatever their white space.

Contents are compared by a 128-bit hash first.  Only contents whose hash
occurs more than once are then grouped by their bytes as well, so texts that
merely collide stay apart.  Equal texts are folded inside each task before
they are shuffled, so a text held by a third of all rows costs no more than
one copy per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Rows at most of the broadcast table that spares most unique texts the shuffle.
BUCKETS = 1 << 20


def content(text: Column) -> Column:
    """A text without its white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def hash_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = hash_128) -> DataFrame:
    """Class of equal contents of every document.

    ``docs`` needs a unique doc_id and text; other columns are ignored.  Of
    equal contents the row with the longest text stays, ties going to the
    smallest doc_id.  Returns doc_id, keep_id (doc_id of the row that stays),
    group_size, kept and text_sha256 (of the content).  Null, empty and blank
    texts are equal to each other.  A row given twice is counted twice, and
    both copies are marked alike.  An empty table gives no rows."""
    checkpoint_dir(docs.sparkSession)
    hashed = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
                         content(F.col("text")).alias("content")).withColumn("digest", digest(F.col("content")))
    rows = hashed.select("doc_id", "digest", F.sha2("content", 256).alias("text_sha256")).checkpoint()

    bucket = F.pmod(F.xxhash64("digest"), F.lit(BUCKETS))
    repeated = (rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select(bucket.alias("bucket")).distinct())
    groups = (hashed.withColumn("bucket", bucket).join(F.broadcast(repeated), "bucket", "left_semi")
              .groupBy("digest", "content")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("chars"), "doc_id")).alias("first"))
              .where("group_size > 1")
              .select("digest", F.sha2("content", 256).alias("text_sha256"), "group_size",
                      F.col("first.doc_id").alias("keep_id")))
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.join(groups, ["digest", "text_sha256"], "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


#: The same classes as SQL over a ``documents`` table.
EXACT_COPIES_SQL = r"""
WITH contents AS (
    SELECT doc_id, coalesce(length(text), 0) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER longest AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER longest AS kept,
       sha256(content) AS text_sha256
FROM contents
WINDOW longest AS (PARTITION BY content ORDER BY chars DESC, doc_id)
"""
