"""Near-duplicate documents: HyperMinHash sketches, exact confirmation, classes.

Each document's distinct word shingles are hashed; the hash range is divided
into buckets, and a bucket keeps the smallest value in it as a leading-zero
count with ten mantissa bits (16 bits instead of 64).  Bands of registers
propose links, the share of equal registers, corrected for chance, estimates
the similarity, and each proposed link is confirmed on the full shingle sets.

No step emits all pairs of a group.  Equal sets are folded first.  Members of
a band then meet its most central document; only where documents of different
classes still share a band after that are they all compared, by parities of
their sets that rule out exactly what differs too much.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Words, mix, text_slices
from vitrine.operators.similarity import connected_components
from vitrine.session import checkpoint_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: 26 bands of 5 registers miss a pair at similarity 0.8 three times in 100,000.
BANDS, ROWS = 26, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Large sets are compared in full unless their estimate is this far below the
#: threshold, four standard errors of an estimate from 130 registers.
MARGIN = 0.14
#: Central documents that each document is compared with at first.
PARTNERS = 4
#: Documents compared with one copy of a common partner's text.
MEMBERS_PER_COPY = 48

PARITIES = 1024
ID_BUCKETS = 1 << 20

_SKETCH = "doc_id long, n_shingles long, set_low long, set_high long, registers array<smallint>, parities array<long>"
#: Different minima of equally many values fall into the same cell this often.
CHANCE = 0.18 / 2 ** MANTISSA_BITS
_EDGES = np.arange(REGISTERS, dtype=np.uint64) * np.uint64(2 ** 64 // REGISTERS)


def _probe_order() -> np.ndarray:
    """For each bucket, the order in which it borrows from the others."""
    rng = np.random.default_rng(7)
    return np.array([rng.permutation(REGISTERS) for _ in range(REGISTERS)])


def registers(shingles: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Compressed register of every bucket of a non-empty sorted hash set; an
    empty bucket copies the first filled one in its probe order."""
    first = np.searchsorted(shingles, _EDGES)
    full = first < np.append(first[1:], len(shingles))
    value = (shingles[first[full]] - _EDGES[full]).astype(np.float64) * REGISTERS + 1.0
    part, exponent = np.frexp(value)
    packed = np.zeros(REGISTERS, np.uint16)
    packed[full] = ((64 - np.minimum(exponent, 64)) << MANTISSA_BITS) + (
        (part - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)
    if not full.all():
        packed = packed[np.where(full, np.arange(REGISTERS),
                                 probes[np.arange(REGISTERS), full[probes].argmax(1)])]
    return packed


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of PARITIES cells, whether it holds an odd number of hashes.
    Two sets differ in at least as many elements as their parities do."""
    odd = np.bincount((shingles & np.uint64(PARITIES - 1)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit digest of the set and the registers per document.
    Documents without words have size 0 and nulls."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = _probe_order()
        for part in text_slices(batches):
            rows = []
            for s in Words(part.column("text")).shingles(width):
                digests = (s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                rows.append((len(s), *(int(d.astype(np.int64)) for d in digests), registers(s, probes).view(np.int16), parities(s))
                            if len(s) else (0, None, None, None, None))
            size, low, high, packed, odd = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(size, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(high, pa.int64()), pa.array(packed, pa.list_(pa.int16())),
                 pa.array(odd, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_low", "set_high", "registers", "parities"])

    return docs.select("doc_id", "text").mapInArrow(sketch, _SKETCH)


def similarity(a: str, b: str) -> Column:
    """Estimated Jaccard similarity from two register columns: the share of
    equal registers, less those that different minima share by chance."""
    equal = F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> int(x = y)), 0, (n, e) -> n + e)")
    return (equal / REGISTERS - CHANCE) / (1 - CHANCE)


def may_reach(threshold: float) -> Column:
    """Whether sketches (ra, pa, na) and (rb, pb, nb) leave it possible that two
    sets reach the threshold: they then differ in at most (1 - t) / (1 + t) of
    their added sizes.  Large sets, where parities say little, also need a high
    enough estimate."""
    apart = F.expr("aggregate(zip_with(pa, pb, (x, y) -> bit_count(x ^ y)), 0, (n, e) -> n + e)")
    most = (1 - threshold) / (1 + threshold) * (F.col("na") + F.col("nb")) + 1e-6
    return (apart <= most) & ((F.least("na", "nb") < PARITIES) | (similarity("ra", "rb") >= threshold - MARGIN))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` joined with ``ids`` on doc_id.

    A table of hashed ids, never more than ID_BUCKETS rows, is broadcast first
    and spares most other texts the shuffle."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS))
    wanted = ids.select(bucket.alias("bucket")).distinct()
    return (docs.select("doc_id", "text", bucket.alias("bucket")).join(F.broadcast(wanted), "bucket", "left_semi")
            .drop("bucket").join(ids, "doc_id"))


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach ``threshold``.

    Each b's text is sent once per 48 partners, so a document that thousands
    are compared with is spread over many tasks."""
    salts = F.ceil(F.col("members") / MEMBERS_PER_COPY).cast("int")
    hubs = pairs.groupBy("b").agg(F.count(F.lit(1)).alias("members")).select("b", salts.alias("salts"))
    sent = (pairs.join(hubs, "b")
            .select(F.col("a").alias("doc_id"), "b", F.expr("pmod(xxhash64(a), salts)").cast("int").alias("salt"),
                    F.lit(1).alias("role"))
            .unionByName(hubs.select(F.col("b").alias("doc_id"), "b",
                                     F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
                                     F.lit(0).alias("role"))))
    percent = round(threshold * 100)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for part in text_slices(batches):
            out = []
            for a, b, role, own in zip(*(part.column(c).to_pylist() for c in ("doc_id", "b", "role")),
                                       Words(part.column("text")).shingles(width)):
                if role == 0:
                    hub, hub_set = b, own
                elif b == hub:
                    shared = len(np.intersect1d(own, hub_set, assume_unique=True))
                    if 100 * shared >= percent * (len(own) + len(hub_set) - shared):
                        out.append((a, b))
            a, b = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (texts_of(docs, sent)
            .repartition("b", "salt").sortWithinPartitions("b", "salt", "role")
            .mapInArrow(compare, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, width: int = SHINGLE_WORDS,
                           threshold: float = THRESHOLD) -> DataFrame:
    """Class of near-duplicates of every document.

    ``docs`` needs a unique doc_id and text; other columns are ignored.
    Returns doc_id, n_shingles (distinct runs of ``width`` lower-cased words),
    component_id (smallest doc_id reachable over links of similarity
    ``threshold`` or more) and kept (true for that smallest document).  A text
    with fewer words is one shingle; one without words, or null, is linked
    with nothing.  An empty table gives no rows."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    all_sets = sketches(docs, width).checkpoint()
    key = ["set_low", "set_high", "n_shingles"]
    reps = (all_sets.where("n_shingles > 0").groupBy(*key)
            .agg(F.min("doc_id").alias("rep"), F.first("registers").alias("registers"), F.first("parities").alias("parities")).checkpoint())
    bands = reps.select("rep", F.posexplode(F.expr(
        f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, slice(registers, i * {ROWS} + 1, {ROWS})))"
    )).alias("at", "band"))
    crowds = bands.groupBy("band").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    bands = bands.join(crowds, "band").checkpoint()

    side = lambda x: reps.select(F.col("rep").alias(x), *_sketch_columns(x))
    scored = (_central_partners(bands).join(side("a"), "a").join(side("b"), "b").where(may_reach(threshold))
              .select("a", "b", similarity("ra", "rb").alias("estimate")))
    best = F.slice(F.sort_array(F.collect_list(F.struct("estimate", "b")), asc=False), 1, PARTNERS)
    pairs = scored.groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b"))
    links = confirmed(pairs.checkpoint(), docs, width, threshold).checkpoint()
    pairs = _across_classes(bands, _labels(reps, links), reps, threshold)
    links = links.unionByName(confirmed(pairs.checkpoint(), docs, width, threshold)).checkpoint()
    classes = _labels(reps, links)

    found = reps.join(classes, "rep").select(*key, "label")
    component = F.coalesce("label", "doc_id")
    return (all_sets.select("doc_id", *key).join(found, key, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept")))


def _sketch_columns(side: str) -> list[Column]:
    return [F.col("registers").alias("r" + side), F.col("parities").alias("p" + side), F.col("n_shingles").alias("n" + side)]


def _central_partners(bands: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of each document with the most central document of
    each of its bands: the one whose bands hold the most documents.  In a
    group of edited copies that is the one closest to their common source."""
    central = bands.groupBy("rep").agg(F.sum("crowd").alias("weight"))
    hubs = bands.join(central, "rep").groupBy("band").agg(F.max(F.struct("weight", "rep")).alias("hub"))
    return (bands.join(hubs, "band").where("rep != hub.rep")
            .select(F.col("rep").alias("a"), F.col("hub.rep").alias("b")).distinct())


def _across_classes(bands: DataFrame, classes: DataFrame, reps: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different classes that share a band and may reach the
    threshold.  The parities rule out nearly all others inside the join, so a
    large group that stays just below the threshold gives no pairs."""
    labelled = bands.select("band", "rep").join(classes, "rep")
    mixed = (labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low != high").select("band"))
    labelled = labelled.join(mixed, "band").join(reps, "rep")
    a, b = (labelled.select("band", F.col("rep").alias(x), F.col("label").alias("l" + x), *_sketch_columns(x))
            for x in "ab")
    return (a.join(b, "band").where((F.col("la") < F.col("lb")) & may_reach(threshold))
            .select("a", "b").distinct())


def _labels(reps: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest linked document of each set, itself if it has no link."""
    labels = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return (reps.select("rep").join(labels.withColumnRenamed("node", "rep"), "rep", "left")
            .select("rep", F.coalesce("label", "rep").alias("label")))
