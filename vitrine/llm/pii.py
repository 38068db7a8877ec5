"""Personal data: known forms, and identifiers found through their context.

Emails, addresses of machines, payment cards and phone numbers have forms of
their own.  They are the seeds of a bootstrap: the two words before a seed are
a lexical pattern.  Patterns and all words that follow them anywhere in the
corpus form a graph, and scores pass between both sides for a few rounds.  What
follows a pattern of high confidence is personal data too, whatever its form,
unless it is an ordinary word, used more often elsewhere.  Everything is built-in
column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.near_dedup import texts_of
from vitrine.llm.spans import SPAN, bound, count_kind, digest_text, matches
from vitrine.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: A pattern needs this many different seeds and this confidence.
LEAST_SEEDS = 5
#: Words that seeds follow by chance are no pattern: this share of all their uses must come before seeds.
LEAST_SHARE = 0.2
#: Uses are counted in one of so many parts of the corpus first.
PARTS = 32
CONFIDENCE = 0.6

# A match begins where its run of characters does, or where the last match ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A word begins and ends with a letter or digit; white space and the punctuation around it part words.
WORD = r"[\p{L}\p{N}]\S*(?<=[\p{L}\p{N}])"
BETWEEN = r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]*?\s[^\p{L}\p{N}]*+"
#: A pattern is two words of letters, no longer than this.
PATTERN = r"^\p{L}+ \p{L}+$"
PATTERN_CHARS = 50
#: Patterns, or identifiers, up to this number are sent to all tasks; more are joined by shuffling.
SENT = 200_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Every second digit from the right counts double, less 9 above 9; the
    sum of a valid card number ends in 0."""
    figures = F.split(F.reverse(_digits(value)), "")
    weighted = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighted, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) % 10 == 0


def _octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                    & (F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255))


def known_forms(text: Column) -> Column:
    """Spans of emails, IPv4 addresses, card numbers of 13 to 19 digits with a
    valid check digit, and international phone numbers of 9 to 15 digits."""
    none = F.array().cast(f"array<{SPAN}>")
    size = lambda s: F.length(_digits(s["value"]))
    email = F.when(text.contains("@"), matches(text, EMAIL, 0, "email", lambda s: F.lit(True)))
    ip = F.when(text.rlike(r"[0-9]\.[0-9]"), matches(text, IP, 1, "ip", lambda s: _octets(s["value"])))
    card = F.when(text.rlike("[0-9][ -]?[0-9]"), matches(
        text, CARD, 2, "card", lambda s: size(s).between(13, 19) & _luhn(s["value"])))
    phone = F.when(text.contains("+"), matches(text, PHONE, 3, "phone", lambda s: size(s).between(9, 15)))
    return F.concat(*(F.coalesce(x, none) for x in (email, ip, card, phone)))


def occurrences(docs: DataFrame) -> DataFrame:
    """Per document its ``seeds``, the spans of known forms."""
    return docs.select("doc_id", known_forms(F.coalesce("text", F.lit(""))).alias("seeds"))


def _split_words(text: Column) -> Column:
    """Lower-case words, with an empty one at either end."""
    return F.split(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), BETWEEN, -1)


def _context(before: Column) -> Column:
    """The two words before the word that begins at the end of ``before``."""
    words = F.split(F.concat(F.lit(" "), F.lower(before)), BETWEEN, -1)
    return bound(words, lambda w: F.concat_ws(" ", F.get(w, F.size(w) - 3), F.get(w, F.size(w) - 2)))


def _uses(docs: DataFrame) -> DataFrame:
    """Every word of every text with the two words before it (``context``)."""
    placed = bound(_split_words(F.col("text")), lambda w: F.transform(w, lambda x, i: F.struct(
        F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1)).alias("context"), x.alias("word"))))
    return docs.select("doc_id", F.explode(placed).alias("u")).select("doc_id", "u.*").where("word != ''")


def _sent(few: DataFrame) -> DataFrame:
    """A checkpointed table for a join with all words: broadcast if it is small."""
    return F.broadcast(few) if few.count() <= SENT else few


def _possible_patterns(rich: DataFrame, docs: DataFrame) -> DataFrame:
    """Contexts that can still reach ``LEAST_SHARE``, given how many ``times`` seeds follow them.

    The larger the corpus, the more common word pairs stand before some seeds by
    chance.  Their uses in one part of the corpus are already too many for all their
    seeds, and the other parts can only add to them, so they need not be counted there."""
    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) == 0)
    common = (_uses(part).join(_sent(rich), "context").groupBy("context", "times").agg(F.count(F.lit(1)).alias("uses"))
              .where(F.col("times") < LEAST_SHARE * F.col("uses")))
    return rich.join(common, "context", "left_anti").select("context")


def confident_patterns(found: DataFrame, docs: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Patterns that announce personal data, and the words after all patterns.

    A word counts fully if it is a seed, else as much as the other patterns before it
    do, so that no pattern confirms itself.  The confidence of a pattern is the mean over
    all its uses in the corpus, those in texts without personal data included.  Returns (context, confidence) and
    (context, word, n, seed)."""
    seeds = (found.select(F.explode("seeds").alias("s"))
             .select(_context(F.col("s.before")).alias("context"), F.lower(F.regexp_extract("s.value", r"^\+?(\S+)", 1)).alias("word"),
                     F.lower("s.value").alias("value"))
             .where(F.col("context").rlike(PATTERN) & (F.length("context") <= PATTERN_CHARS))
             .groupBy("context", "word", "value").agg(F.count(F.lit(1)).alias("times")).checkpoint())
    rich = (seeds.groupBy("context").agg(F.count_distinct("value").alias("seeds"), F.sum("times").alias("times"))
            .where(F.col("seeds") >= LEAST_SEEDS).select("context", "times").checkpoint())
    possible = _possible_patterns(rich, docs).checkpoint()
    known = seeds.select("context", "word").distinct().withColumn("seed", F.lit(1.0))
    edges = (_uses(docs).join(_sent(possible), "context", "left_semi").groupBy("context", "word").agg(F.count(F.lit(1)).alias("n"))
             .join(known, ["context", "word"], "left").fillna(0.0, ["seed"]).checkpoint())
    share = edges.groupBy("context").agg((F.sum(F.col("n") * F.col("seed")) / F.sum("n")).alias("share"))
    edges = edges.join(share.where(F.col("share") >= LEAST_SHARE), "context", "left_semi").checkpoint()
    scored = edges.withColumn("score", F.col("seed"))
    for step in range(rounds):
        patterns = scored.groupBy("context").agg((F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("confidence"))
        if step < rounds - 1:
            edge = edges.join(patterns, "context").withColumn("part", F.col("n") * F.col("confidence"))
            words = edge.groupBy("word").agg(F.sum("part").alias("parts"), F.sum("n").alias("uses"))
            scored = edge.join(words, "word").withColumn("score", F.greatest("seed", (F.col("parts") - F.col("part")) / F.col("uses")))
    return patterns.where(F.col("confidence") >= CONFIDENCE), edges


def discovered(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Identifiers without a known form, as (context, word): they follow a confident
    pattern, and at least half of all their uses do."""
    patterns, edges = confident_patterns(found, docs)
    after = edges.where("seed = 0").join(patterns, "context", "left_semi").select("context", "word", "n").checkpoint()
    if after.isEmpty():
        return after.select("context", "word")
    candidates = after.groupBy("word").agg(F.sum("n").alias("here")).checkpoint()
    everywhere = _uses(docs).join(_sent(candidates), "word").groupBy("word", "here").agg(F.count(F.lit(1)).alias("n"))
    return after.join(everywhere.where("2 * here >= n").select("word"), "word").select("context", "word").checkpoint()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    ``docs`` needs a unique doc_id and text; other columns are ignored.
    Returns doc_id and ``spans``: kind (email, ip, card, phone, or id for an
    identifier known by its context), start and end in code points.  Null and
    empty texts have none; a row given twice comes out twice, each with the same
    spans; an empty table gives no rows."""
    checkpoint_dir(docs.sparkSession)
    found = occurrences(docs).checkpoint()
    unseen = discovered(found, docs)
    if unseen.isEmpty():
        return found.select("doc_id", F.col("seeds").alias("spans"))
    unseen = _sent(unseen)
    holders = _uses(docs).join(unseen, ["context", "word"], "left_semi").select("doc_id").distinct()
    words = F.explode(matches(F.col("text"), WORD, 4, "id", lambda s: F.lit(True)))
    added = (texts_of(docs, holders).select("doc_id", words.alias("s"))
             .select("doc_id", "s", _context(F.col("s.before")).alias("context"), F.lower("s.value").alias("word"))
             .join(unseen, ["context", "word"]).groupBy("doc_id").agg(F.collect_set("s").alias("added")))
    apart = F.filter("added", lambda o: ~F.exists("seeds", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"])))
    return (found.join(added, "doc_id", "left")
            .select("doc_id", F.when(F.col("added").isNull(), F.col("seeds")).otherwise(F.concat("seeds", apart)).alias("spans")))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of spans of each known form, the digest of
    their places, and all places, ordered by kind, then start."""
    found = find_personal_data(docs)
    known = F.filter("spans", lambda s: s["kind"] != "id")
    return found.select("doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(digest_text(known, "rank", "start"), 256).alias("base_sha256"),
                        digest_text(F.col("spans"), "rank", "start").alias("spans"))
