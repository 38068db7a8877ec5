"""How corpus filters interact: what each removes in every order of use.

The filters on words read a sparse document-term matrix.  Each shard of it
holds some megabytes of text as compressed sparse rows, and words get ids from
one dictionary over the whole corpus.  A row's sum is the number of its words,
its stored entries are its different words.  With the other verdicts attached,
documents are counted by the set of filters that they fail.  These counts, at
most 32 for each part, answer every order.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Words, text_slices, utf8_bytes
from vitrine.session import checkpoint_dir

#: Text in one shard of the matrix; a longer document is a shard of its own.
SHARD_BYTES = 8 << 20
#: Words, counted once per shard, that one task gives their ids.
BUCKET_WORDS = 1 << 20
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
MARKS = "#$%&*|"

_SHARD = ("shard long, about array<{about}>, chars array<int>, capitals array<int>, marks array<int>, "
          "starts array<int>, numbers array<int>, counts array<int>, words array<string>")


def compressed_rows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The different words of some texts, in the order of their hashes, and the
    texts' sparse matrix: row starts, word numbers and counts.  Words are
    maximal runs without ASCII white space."""
    split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    found, text = split.flatten(), np.asarray(pc.list_parent_indices(split))
    real = pc.not_equal(found, "")
    coded = found.filter(real).dictionary_encode()
    order = np.argsort(Words(coded.dictionary).hashes, kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    size = max(len(order), 1)
    cells, counts = np.unique(text[np.asarray(real)] * size + number[np.asarray(coded.indices)], return_counts=True)
    return coded.dictionary.take(pa.array(order)), np.searchsorted(cells, np.arange(len(texts) + 1) * size), cells % size, counts


def _characters(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text the number of its characters, of its capitals A-Z and of marks."""
    raw, ends = utf8_bytes(texts)
    byte = np.arange(256)
    for kind in ((byte & 0xC0) != 0x80, (byte >= 65) & (byte <= 90), np.isin(byte, list(MARKS.encode()))):
        yield np.diff(np.concatenate([[0], np.cumsum(kind[raw], dtype=np.int64)])[ends])


def _local_shards(docs: DataFrame) -> DataFrame:
    """Shards of the matrix, with statistics on characters.  Word numbers refer
    to a shard's own list of words."""
    about = docs.schema["about"].dataType.simpleString()
    row = lambda values, kind=pa.int32(): pa.array([values], pa.list_(kind))
    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, slice_bytes=SHARD_BYTES):
            words, *matrix = compressed_rows(part.column("text"))
            columns = [pa.array([uuid.uuid4().int >> 65]), whole(part.column("about")),
                       *map(row, _characters(part.column("text"))), *map(row, matrix), whole(words.cast(pa.string()))]
            yield pa.RecordBatch.from_arrays(
                columns, ["shard", "about", "chars", "capitals", "marks", "starts", "numbers", "counts", "words"])

    return docs.select("about", "text").mapInArrow(build, _SHARD.format(about=about))


def _word_ids(shards: DataFrame) -> DataFrame:
    """Ids of the words of every shard, the same word having one id everywhere.

    Words are dealt into buckets by ranges of their hash.  The words of a shard
    lie in hash order, so its slices, in the order of the buckets, line up with
    its list.  A bucket numbers its words in one task; there are as many buckets
    as keep that task's share bounded."""
    listed = shards.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    buckets = max(1, math.ceil(listed / BUCKET_WORDS))
    edges = np.array([k * 2 ** 64 // buckets for k in range(1, buckets)], np.uint64)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words in zip(batch.column("shard"), batch.column("words")):
                cuts = np.searchsorted(Words(words.values).hashes, edges)
                cuts = np.concatenate([[0], cuts, [len(words.values)]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(buckets)), pa.array([shard.as_py()] * buckets),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words.values)], ["bucket", "shard", "words"])

    def number(key: tuple, table: pa.Table) -> pa.Table:
        words = table.column("words").combine_chunks()
        ids = words.flatten().dictionary_encode().indices.cast(pa.int64())
        sizes = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(words)))])
        return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "word_ids": pa.ListArray.from_arrays(
            pa.array(sizes, pa.int32()), pc.add(ids, key[0].as_py() << 40))})

    return (shards.select("shard", "words").mapInArrow(deal, "bucket long, shard long, words array<string>")
            .groupBy("bucket").applyInArrow(number, "shard long, bucket long, word_ids array<long>"))


def term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored document-term matrix of ``docs`` (about, text).

    Returns (shards, word_ids).  A shard has ``about`` (one entry per document,
    as given), ``chars``, ``capitals`` and ``marks`` (characters of each),
    ``starts``, ``numbers`` and ``counts``: document i has the entries from
    starts[i] up to starts[i + 1], and numbers point into the shard's ``words``.
    The second table has the ids of these words in the dictionary of the whole
    corpus: per shard and bucket a slice, in the order of the buckets."""
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/terms-{uuid.uuid4().hex[:12]}"
    _local_shards(docs).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    _word_ids(shards).write.parquet(f"{folder}/word_ids")
    return shards, spark.read.parquet(f"{folder}/word_ids")


def row_totals(shards: DataFrame) -> DataFrame:
    """Per document its ``about`` and character statistics, n_words (the sum of
    its row) and n_distinct (the entries of its row)."""
    about = shards.schema["about"].dataType.elementType.simpleString()
    given = ["about", "chars", "capitals", "marks"]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                starts, counts = (np.asarray(batch.column(c)[i].values, np.int64) for c in ("starts", "counts"))
                sums = np.concatenate([[0], np.cumsum(counts)])[starts]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[i].values for c in given), pa.array(np.diff(sums)), pa.array(np.diff(starts))],
                    [*given, "n_words", "n_distinct"])

    return shards.select(*given, "starts", "counts").mapInArrow(
        add, f"about {about}, chars int, capitals int, marks int, n_words long, n_distinct long")


def failed_filters(docs: DataFrame) -> DataFrame:
    """Per document its doc_id, part and ``fails``, the filters it fails as bits.

    A: fewer than 200 words; B: under half of the words are different; C: over
    2% of the characters are capitals A-Z; D: holds one of the marks #$%&*|;
    E: the text is that of a document with a smaller doc_id.  A null text is
    an empty one, a null source is the part ''."""
    text = F.coalesce("text", F.lit(""))
    known = docs.select(F.struct("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                                 F.unhex(F.sha2(text, 256)).alias("digest")).alias("about"), text.alias("text"))
    shards, _ = term_matrix(known)
    rows = row_totals(shards).select("about.*", "chars", "capitals", "marks", "n_words", "n_distinct").checkpoint()
    repeated = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    verdicts = [F.col("n_words") < LEAST_WORDS, 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
                100 * F.col("capitals").cast("long") > MOST_CAPITALS_PERCENT * F.col("chars").cast("long"),
                F.col("marks") > 0, F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))]
    bits = sum((v.cast("int") * 2 ** k for k, v in enumerate(verdicts)), F.lit(0))
    return rows.join(repeated, "digest", "left").select("doc_id", "part", bits.alias("fails"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, per part.

    ``docs`` needs doc_id, text and source, ``labels`` doc_id, quality and
    toxic (null: not marked).  Returns per part, filter_order (120) and step
    (1-5): kept after the step, removed by it, redundant (fail its filter but
    were removed earlier), unique_fails (fail its filter only), good_lost and
    toxic_lost among the removed, and shapley, its filter's removals over all
    orders.  A row given twice is counted twice.  An empty table gives no rows."""
    marked = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    cells = (failed_filters(docs).join(marked, "doc_id", "left").groupBy("part", "fails")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
                  F.count_if(F.col("toxic") == 1).alias("toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells")))
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = (cells.withColumn("filter_order", F.explode(F.lit(orders)))
             .withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1))))))
    place = [F.instr("filter_order", letter) for letter in FILTERS]
    bits_where = lambda test: sum((test(p).cast("int") * 2 ** k for k, p in enumerate(place)), F.lit(0))
    steps = steps.withColumns({"own": bits_where(lambda p: p == F.col("step")),
                               "before": bits_where(lambda p: p < F.col("step"))})

    def total(where: Callable[[Column], Column], count: Callable[[Column], Column] = lambda c: c["n"]) -> Column:
        return F.aggregate(F.filter("cells", where), F.lit(0).cast("long"), lambda s, c: s + count(c))

    fails = lambda c, bits: c["fails"].bitwiseAND(F.col(bits)) != 0
    removed = lambda c: fails(c, "own") & ~fails(c, "before")
    # Of the orders, each filter that a document fails comes first in an equal share.
    share = lambda c: (c["n"] * len(orders) / F.bit_count(c["fails"])).cast("long")
    return steps.select(
        "part", "filter_order", "step", total(lambda c: ~fails(c, "own") & ~fails(c, "before")).alias("kept"),
        total(removed).alias("removed"), total(lambda c: fails(c, "own") & fails(c, "before")).alias("redundant"),
        total(lambda c: c["fails"] == F.col("own")).alias("unique_fails"),
        total(removed, lambda c: c["good"]).alias("good_lost"), total(removed, lambda c: c["toxic"]).alias("toxic_lost"),
        total(lambda c: fails(c, "own"), share).alias("shapley"))
