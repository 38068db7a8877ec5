"""Quality rules for texts, run as a short-circuit cascade.

A document leaves the corpus with the first rule that rejects it, so rules
that reject many documents for little work should run first.  Their cost and
selectivity are measured on a sample, and the rules are ordered by rejections
per second.  The order changes the running time, never the verdict.
Everything is built-in column expressions.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
LEAST_WORDS = 10
#: Documents on which rules are timed; enough to rank them.
SAMPLE_ROWS = 2000

WORD = r"[^ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for texts that the rule removes."""
    name: str
    rejects: Column


def _occurrences(part: str) -> Column:
    return (F.length("text") - F.length(F.replace("text", F.lit(part), F.lit("")))) / len(part)


def default_rules() -> list[Rule]:
    """Rules on whole texts.  Shares are of the characters of the text."""
    size = F.length("text")
    return [
        Rule("symbols", F.size(F.regexp_extract_all("text", F.lit(SYMBOLS), 0)) > 0.03 * size),
        Rule("exclamation", _occurrences("!!") > 0.03 * size),
        Rule("table", _occurrences(" | ") > 0.02 * size),
        Rule("stutter", size - F.length(F.regexp_replace("text", r"(?<!\S)(\S++) (?=\1(?!\S))", "")) > 0.2 * size),
        Rule("capitals", (size > 200) & (F.length(F.regexp_replace("text", r"\p{Lu}+", "")) < 0.6 * size)),
        Rule("long_words", F.regexp_like("text", F.lit(r"[^\s]{1000}"))),
    ]


def measured_order(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample, best first."""
    # Taking the first rows reads only as many partitions as they fill.
    rows = docs.select("text").take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, "text string").persist()
    sample.count()
    rates = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.sum(F.coalesce(rule.rejects, F.lit(False)).cast("int"))).first()[0] or 0
        rates.append(rejected / (time.perf_counter() - began))
    sample.unpersist()
    return [rule for _, rule in sorted(zip(rates, rules), key=lambda x: -x[0])]


def cascade(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the text, null if none does.  Rules
    after it are not evaluated."""
    verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return verdict


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with counts over the whole text: n_words,
    word_chars, n_symbols, n_dup_lines and n_repeat_words, the words that
    stand in a five-word window found more than once."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(WORD))
    docs = docs.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.regexp_extract_all("text", F.lit(SYMBOLS), 0)).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    window = F.transform(F.sequence(F.lit(0), F.size("codes") - WINDOW_WORDS),
                         lambda i: F.xxhash64(*(F.get("codes", i + k) for k in range(WINDOW_WORDS))))
    docs = docs.select("doc_id", "text", "n_words", "word_chars", "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.when(F.size("codes") >= WINDOW_WORDS, window).alias("windows"))
    # Only texts with a repeated window are sorted; equal windows are then neighbours.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    again = F.filter("placed", lambda x, i: (x["h"] == F.get("placed", i + 1)["h"])
                     | (x["h"] == F.get("placed", i - 1)["h"]))
    starts = F.sort_array(F.transform(again, lambda x: x["i"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                          lambda s, p: F.struct((p + WINDOW_WORDS).alias("end"),
                                                (s["n"] + p + WINDOW_WORDS - F.greatest(p, s["end"])).alias("n")),
                          lambda s: s["n"])
    return docs.select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Statistics and verdict of every document.

    ``docs`` needs doc_id and text; other columns are ignored.  base_failed is
    true for texts of fewer than ten words or with more than a fifth of their
    words in repeated windows; these are never kept.  ``rejected_by`` names the
    rule that removed any other document.  A null text counts as empty, a
    repeated row is judged once per row, an empty table gives no rows."""
    ordered = measured_order(docs, default_rules() if rules is None else rules)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), "base").otherwise(cascade(ordered))
    return (text_statistics(docs).withColumn("base_failed", failed).withColumn("rejected_by", verdict)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.col("rejected_by").isNull().alias("kept"), "rejected_by"))
