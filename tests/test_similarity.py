"""Connected components of near-identical ingredient lists against a
brute-force union-find over all pairs, on small rows built here."""

import itertools
import random

from pyspark.sql import functions as F

from vitrine.operators.similarity import _candidates, connected_components, product_match_components, similar_sets
from vitrine.schemas import SKIN_TYPES

BASE = [f"i{k}" for k in range(20)]


def _rows(spark):
    # Made-up catalogue rows: a chain a~b~c inside one brand (a and c are
    # not directly similar), a same-brand twin with different letter case,
    # a look-alike in another brand, a short list and a null list.
    a = BASE[:18]
    b = BASE[:18] + ["x1", "x2"]
    c = BASE[:18] + ["x1", "x2", "x3", "x4"]
    data = [
        (1, 2, "Alpha", ", ".join(a)),
        (1, 3, "ALPHA", ", ".join(b)),
        (1, 4, "aLpha", ", ".join(c)),
        (2, 2, "Beta", ", ".join(a)),
        (2, 3, "Beta", ", ".join(a) + ","),
        (2, 4, "Beta", "a, b"),
        (2, 5, "Beta", None),
        (3, 2, "Gamma", ", ".join(BASE[5:20])),
    ]
    rows = [(f, l, "Serum", brand, f"p{f}{l}", 10.0, 4.0, ing, *([1] * len(SKIN_TYPES)))
            for f, l, brand, ing in data]
    cols = "file_id long, line_no long, label string, brand string, name string, price double, " \
           "rank double, ingredients string, " + ", ".join(f"{t} long" for t in SKIN_TYPES)
    return spark.createDataFrame(rows, cols)


def _jaccard(x, y):
    sx = {p.strip() for p in x.split(",") if p.strip()}
    sy = {p.strip() for p in y.split(",") if p.strip()}
    return len(sx & sy) / len(sx | sy), len(sx), len(sy)


def _brute(rows):
    nodes = [(r.file_id, r.line_no, r.brand.strip().lower(), r.ingredients) for r in rows
             if r.ingredients and len({p.strip() for p in r.ingredients.split(",") if p.strip()}) >= 5]
    parent = {(n[0], n[1]): (n[0], n[1]) for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    linked = set()
    for p, q in itertools.combinations(nodes, 2):
        j, _, _ = _jaccard(p[3], q[3])
        if p[2] == q[2] and j >= 0.9:
            ra, rb = find(p[:2]), find(q[:2])
            parent[max(ra, rb)] = min(ra, rb)
            linked.update([p[:2], q[:2]])
    return {(n[0], n[1], *find(n[:2])) for n in nodes if n[:2] in linked}


def test_components_match_brute_force(spark):
    rows = _rows(spark)
    got = {tuple(r) for r in product_match_components(rows).collect()}
    assert got == _brute(rows.collect())
    # The chain joins a and c through b, although a and c differ more.
    assert (1, 4, 1, 2) in got


def test_connected_components_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)], "src long, dst long")
    labels = connected_components(edges)
    assert labels.select(F.countDistinct("label")).first()[0] == 1
    assert labels.agg(F.min("label"), F.count("*")).first() == (1, 60)


def test_similar_sets_match_brute_force(spark):
    # Made-up sets of 5 to 120 pieces, each followed by copies with a few pieces changed.
    rng = random.Random(5)
    sets = []
    for size in [5, 6, 9, 10, 11, 18, 19, 20, 21, 38, 40, 57, 120] * 3:
        pool = [f"p{k}" for k in range(size * 2)]
        base = rng.sample(pool, size)
        sets.append(base)
        for changed in range(1, 2 + size // 9):
            sets.append(base[changed:] + rng.sample([x for x in pool if x not in base], rng.randint(0, changed)))
    rows = spark.createDataFrame([(i, f"b{i % 2}" if i % 7 == 0 else "b", s) for i, s in enumerate(sets)],
                                 "node long, _block string, _set array<string>")
    members, pairs = similar_sets(rows)
    name = dict(members.collect())
    got = {(a, b): j for a, b, j in pairs.collect()}
    want = {}
    for a, b in itertools.combinations(rows.collect(), 2):
        x, y = set(a._set), set(b._set)
        if a._block == b._block and x != y and 10 * len(x & y) >= 9 * len(x | y):
            want[tuple(sorted((name[a.node], name[b.node])))] = len(x & y) / len(x | y)
    assert got == want and len(want) > 30


def test_sets_that_share_only_common_pieces_are_not_compared(spark):
    # Made-up lists of ten pieces, of which a few are in every list; each tenth list has a near copy.
    rng = random.Random(8)
    sets = []
    for i in range(6000):
        sets.append([f"common{k}" for k in range(7)] + [f"p{rng.randrange(10**9)}" for _ in range(3 + i % 2 * 9)])
        if i % 10 == 1:
            sets.append([*sets[-1], "one more"])
    rows = spark.createDataFrame(list(enumerate(sets)), "node long, _set array<string>").withColumn("_block", F.lit(""))
    assert similar_sets(rows)[1].count() == 600
    _, compared = _candidates(rows, rows.select("node"), 0.9)
    assert compared.count() < 2 * len(sets)
