"""Secrets in every version of every document, scanned once per content.

A version is addressed by the hash of its content.  The ledger remembers
which contents were scanned under which version of the rules, so a run scans
only pairs of content and rules that are new, however many paths and
historical versions share them, and joins the findings back to all paths.
Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.spans import SPAN, count_kind, digest_text, matches
from vitrine.sources.batches import read_batches, read_if_written, write_batch

#: Changes whenever a rule below does, so that old contents are scanned again.
RULES_VERSION = 1
KINDS = ("assign", "access", "hex")

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
# Any assignment holds one of these; the test is cheaper than the full pattern.
ASSIGNMENT_HINT = r"(?i)(?:passw|secret|token|api_?key)"


def secret_spans(text: Column) -> Column:
    """Assigned credentials of 12 characters or more, access keys of 18 or
    more, and runs of 16 or more hexadecimal digits."""
    none = F.array().cast(f"array<{SPAN}>")
    assign = F.when(text.rlike(ASSIGNMENT_HINT),
                    matches(text, ASSIGNMENT, 0, "assign", lambda s: F.length(s["part"]) >= 12, group=2))
    access = F.when(text.contains("AKIA"), matches(text, "AKIA[A-Z0-9]{14,}+", 1, "access", lambda s: F.lit(True)))
    hexes = F.when(text.rlike("[0-9a-f]{16}"), matches(text, "[0-9a-f]{16,}+", 2, "hex", lambda s: F.lit(True)))
    return F.concat(*(F.coalesce(x, none) for x in (assign, access, hexes)))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows (blob, rules_version, spans) of contents not scanned yet
    under the present rules.  ``versions`` has blob and text."""
    blobs = versions.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is not None:
        seen = ledger.where(F.col("rules_version") == RULES_VERSION).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    return blobs.select("blob", F.lit(RULES_VERSION).alias("rules_version"), secret_spans(F.col("text")).alias("spans"))


def _findings(addressed: DataFrame, ledger: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """New ledger rows, and the spans of all contents that hold secrets."""
    fresh = scan_unseen(addressed, ledger)
    known = fresh if ledger is None else fresh.unionByName(
        ledger.where(F.col("rules_version") == RULES_VERSION).select(fresh.columns))
    return fresh, known.where(F.size("spans") > 0).select("blob", "spans")


def find_secrets(versions: DataFrame, key: str = "doc_id",
                 ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Secrets of every version, and the new ledger rows to store.

    ``versions`` has one row per path and historical version: ``key`` and
    text; other columns are ignored.  The first result has one row per input
    row: the key and ``spans``, an array of kind, start, end (code points, end
    exclusive) and value.  Null and empty texts have none; repeated rows are
    scanned once and all returned; an empty table gives no rows."""
    text = F.coalesce("text", F.lit(""))
    addressed = versions.select(F.col(key), F.sha2(text, 256).alias("blob"), text.alias("text"))
    fresh, findings = _findings(addressed, ledger)
    none = F.array().cast(f"array<{SPAN}>")
    return (addressed.select(key, "blob").join(findings, "blob", "left")
            .select(key, F.coalesce("spans", none).alias("spans"))), fresh


def updated_ledger(versions: DataFrame, folder: str) -> DataFrame:
    """The ledger stored in ``folder``, after scanning what it lacks of ``versions``
    (text).  It holds the places of secrets, never the secrets."""
    spark = versions.sparkSession
    ledger, done = read_batches(spark, folder, "scanned"), read_if_written(spark, f"{folder}/finished")
    text = F.coalesce("text", F.lit(""))
    places = F.transform("spans", lambda s: F.struct(*[s[c].alias(c) for c in ("rank", "kind", "start", "end")]))
    fresh = scan_unseen(versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")), ledger)
    write_batch(spark, folder, 0 if done is None else done.count(), scanned=fresh.withColumn("spans", places))
    return read_batches(spark, folder, "scanned")


def secret_report(docs: DataFrame, folder: str) -> DataFrame:
    """Per document: the number of secrets of each kind, the digest of their
    places and the places themselves, ordered by start, then kind.

    The ledger in ``folder`` spares contents that an earlier run scanned."""
    ledger = updated_ledger(docs, folder).where((F.col("rules_version") == RULES_VERSION) & (F.size("spans") > 0))
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = (docs.select("doc_id", blob.alias("blob"))
             .join(ledger.select("blob", "spans").dropDuplicates(["blob"]), "blob", "left")
             .withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<rank:int,kind:string,start:int,end:int>>"))))
    places = digest_text(F.col("spans"), "start", "rank")
    return found.select("doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))


def redacted(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret replaced by ``<secret>``; all rows and columns
    are kept, and texts without secrets stay as they are."""
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    _, findings = _findings(docs.select(blob.alias("blob"), F.coalesce("text", F.lit("")).alias("text")), ledger)
    cuts = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    hit = findings.select(F.col("blob").alias("_blob"), cuts.alias("_cuts"))

    def cut(s: Column, x: Column) -> Column:
        gap = F.col("text").substr(s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0)))
        mark = F.when(x["start"] >= s["at"], "<secret>").otherwise("")
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["done"], gap, mark).alias("done"))

    clean = F.aggregate("_cuts", F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), cut,
                        lambda s: F.concat(s["done"], F.col("text").substr(s["at"] + 1, F.length("text"))))
    return (docs.withColumn("_blob", blob).join(hit, "_blob", "left")
            .withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(clean))
            .select(*docs.columns))
