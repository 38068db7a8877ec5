"""Exact copies, the filter audit and whitening against brute force.

All texts and vectors here are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import defaultdict
from itertools import permutations

import duckdb
import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import exact_dedup, filter_audit, queries, whitening

ODD = [None, "", " \n\t ", "one", "one", "o n\x0be", "é\U0001f600 x", "é\U0001f600 x", "w" * 30000]


def documents(spark, texts, sources=("a",)):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, sources[i % len(sources)], i, "x", "y") for i, t in enumerate(texts)],
        "doc_id long, text string, source string, n long, digest string, part string")


def random_texts(rng, n, words="Ab c# dé é e f g".split(" ")):
    return [None if rng.random() < .05 else
            "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\x0b"]) for _ in range(rng.choice([0, 1, 2, 3, 150, 230, 400])))
            for _ in range(n)]


def brute_copies(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(c.encode()).hexdigest())
            for c, g in groups.items() for _, i in g}


def test_exact_copies_equal_brute_force(spark):
    texts = ODD + random_texts(random.Random(1), 150)
    # A digest of one hex digit makes different contents collide all the time.
    for digest in (exact_dedup.hash_128, lambda text: F.left(F.md5(text), F.lit(1))):
        rows = exact_dedup.exact_copies(documents(spark, texts), digest).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == brute_copies(texts)
        assert len(rows) == len(texts)


def test_exact_copies_equal_sql(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        expected = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
        assert sorted(map(tuple, queries.copy_classes(spark, folder).collect())) == sorted(expected)


def test_copies_of_no_and_repeated_rows(spark):
    assert exact_dedup.exact_copies(documents(spark, ["x"]).limit(0)).count() == 0
    twice = documents(spark, ["x", "y"])
    rows = exact_dedup.exact_copies(twice.union(twice)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == [(0, 0, 2, True)] * 2 + [(1, 1, 2, True)] * 2


def brute_audit(texts, sources, labels):
    """Runs the five filters one after another, in every order."""
    fails, seen = {}, set()
    for i, t in enumerate(t or "" for t in texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails[i] = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w),
                    "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": bool(re.search(r"[#$%&*|]", t)), "E": t in seen}
        seen.add(t)
    out = {}
    for part in {s or "" for s in sources}:
        ids = [i for i in fails if (sources[i % len(sources)] or "") == part]
        removals = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = list(ids)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                removals[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(fails[i][f] for i in ids) - len(gone),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_interactions_equal_brute_force(spark):
    rng = random.Random(2)
    texts, sources = ODD + random_texts(rng, 120), ["a", None, "b", "", "c", "a"]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)}
    table = spark.createDataFrame([(i, *v, 1) for i, v in labels.items()], "doc_id long, quality int, toxic int, n int")
    rows = filter_audit.filter_interactions(documents(spark, texts, sources), table).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == brute_audit(texts, sources, labels)
    assert len(rows) == 4 * 600


def test_filters_on_no_documents(spark):
    docs = documents(spark, ["x"])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
    assert filter_audit.filter_interactions(docs, labels).count() == 600


def test_term_matrix_holds_every_word(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 2000)
    monkeypatch.setattr(filter_audit, "BUCKET_WORDS", 5)
    texts = ODD + random_texts(random.Random(4), 40)
    docs = documents(spark, texts).select(F.struct("doc_id").alias("about"), "text")
    shards, ids = filter_audit.term_matrix(docs)
    coded = defaultdict(list)
    for r in sorted(ids.collect(), key=lambda r: r.bucket):
        coded[r.shard] += r.word_ids
    assert ids.select("bucket").distinct().count() > 3 and len(coded) > 3
    dictionary, found = {}, {}
    for s in shards.collect():
        assert len(s.words) == len(coded[s.shard])
        for word, k in zip(s.words, coded[s.shard]):
            assert dictionary.setdefault(k, word) == word
        for i, about in enumerate(s.about):
            cells = slice(s.starts[i], s.starts[i + 1])
            found[about.doc_id] = {s.words[k]: c for k, c in zip(s.numbers[cells], s.counts[cells])}
    assert len(set(dictionary.values())) == len(dictionary)
    expected = {i: defaultdict(int) for i in range(len(texts))}
    for i, t in enumerate(texts):
        for w in re.findall(r"[^\x20\x09-\x0D]+", t or ""):
            expected[i][w] += 1
    assert found == expected


def brute_whitening(rows, k=4):
    vectors = {i: [math.floor(256 * c) for c in v] for i, v in rows.items()
               if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(sorted(set(map(tuple, vectors.values()))), float)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    best = [i for i in np.argsort(-values)[:k] if values[i] > 1e-9]
    sums = [int(s) for s in fit.sum(0)]
    return {(i, c + 1): (len(fit), sum((len(fit) * a - s) ** 2 for a, s in zip(v, sums)),
                         (np.array(v) - fit.mean(0)) @ axes[:, j] / np.sqrt(values[j]), values[j] / values.sum())
            for i, v in vectors.items() for c, j in enumerate(best)}


def check_whitening(rows, expected):
    assert {(r.vec_id, r.component) for r in rows} == set(expected)
    sign = {}
    for r in sorted(rows, key=lambda r: -abs(r.whitened)):
        n, deviation, whitened, explained = expected[r.vec_id, r.component]
        s = sign.setdefault(r.component, 1 if r.whitened * whitened > 0 else -1)
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(s * r.whitened - whitened) < 1e-8 and abs(r.explained - explained) < 1e-10
        assert r.identity_error < 1e-9


def embeddings(spark, vectors):
    return spark.createDataFrame([(i, v, i) for i, v in vectors.items()], "vec_id long, embedding array<float>, n int")


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 7)) * [3, 2.5, 1, .5, .4, .1, 0] @ rng.normal(size=(7, 7))
    vectors = {i: [float(np.float32(c)) for c in v] for i, v in enumerate(data)}
    vectors |= {300 + i: vectors[0] for i in range(200)}
    vectors |= {600: None, 601: [None] * 7, 602: [math.nan] + [0.0] * 6, 603: [0.0] * 6 + [math.inf]}
    check_whitening(whitening.whiten(embeddings(spark, vectors)).collect(), brute_whitening(vectors))
    # Vectors of another length, or of none, are no embeddings of this kind.
    strange = embeddings(spark, vectors | {700: [], 701: [1.0]})
    assert whitening.whiten(strange).where("vec_id >= 600").count() == 0


def test_whitening_of_few_directions(spark):
    assert whitening.whiten(embeddings(spark, {0: [1.0]}).limit(0)).count() == 0
    assert whitening.whiten(embeddings(spark, {0: None})).count() == 0
    assert whitening.whiten(embeddings(spark, {0: [1.0, 2.0], 1: [1.0, 2.0]})).count() == 0
    line = {0: [0.0, 0.0], 1: [1.0, 2.0], 2: [3.0, 6.0]}
    check_whitening(whitening.whiten(embeddings(spark, line)).collect(), brute_whitening(line))


def test_whitening_of_the_test_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    check_whitening(queries.whitened_embeddings(spark, folder).collect(),
                    brute_whitening({r.vec_id: r.embedding for r in table}))
