"""Most similar bargains and misspelt brands, against brute force."""

import random
from collections import Counter, defaultdict

from vitrine.operators import alternatives
from vitrine.operators.spelling import brand_misspellings
from vitrine.plans import catalogue_jobs as J


def test_alternatives_equal_brute_force(spark, data_root, odd_dir):
    for folder in (odd_dir, f"{data_root}/sf0.01"):
        lists = {(r.file_id, r.line_no): {p.strip() for p in (r.ingredients or "").split(",")} - {""}
                 for r in J.lines(spark, folder).select("file_id", "line_no", "ingredients").collect()}
        asking, bargains = [], defaultdict(list)
        for r in J.current_price_snapshot(spark, folder).collect():
            pieces = lists[r.file_id, r.line_no]
            if len(pieces) >= 5 and r["rank"] < 3 and r.price >= 60:
                asking.append((r, pieces))
            if len(pieces) >= 5 and r["rank"] >= 4 and r.price < 30:
                bargains[r.label].append((r.brand, r.name, r.price, pieces))
        got = defaultdict(list)
        for r in J.overpriced_alternatives(spark, folder).collect():
            got[r.marque, r.produit].append(r)
        assert asking and set(got) <= {(r.brand, r.name) for r, _ in asking}
        for r, pieces in asking:
            rows = sorted(got[r.brand, r.name], key=lambda x: x.rang)
            scores = {(b, n, p): len(pieces & s) / len(pieces | s) for b, n, p, s in bargains[r.label]}
            best = sorted((s for s in scores.values() if s > 0), reverse=True)[:5]
            assert [x.rang for x in rows] == list(range(1, len(best) + 1)) and [x.jaccard for x in rows] == best
            named = {(x.marque_alternative, x.produit_alternative, x.prix_alternative): x.jaccard for x in rows}
            assert len(named) == len(rows) and all(scores[k] == j for k, j in named.items())


def test_blocks_hand_on_only_their_best(spark, monkeypatch):
    """Made-up sets that all share a piece: every pair counts, yet each block
    of offered sets passes on k pairs per asking set at most."""
    monkeypatch.setattr(alternatives, "ASKING_BLOCK", 10)
    monkeypatch.setattr(alternatives, "OFFERED_BLOCK", 100)
    rng = random.Random(5)
    sets = {i: {0} | set(rng.sample(range(1, 40), rng.randint(4, 9))) for i in range(430)}
    table = spark.createDataFrame([(i, "Serum", sorted(s)) for i, s in sets.items()], "id long, label string, codes array<long>")
    found = alternatives.most_similar(table.where("id < 30"), table.where("id >= 30"), 3)
    got = defaultdict(list)
    for r in found.orderBy("a", "rang").collect():
        got[r.a].append((-r.jaccard, r.b))
    assert got == {a: sorted((-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b) for b in range(30, 430))[:3] for a in range(30)}
    pairs = alternatives.most_similar(table.where("id < 30"), table.where("id >= 30"), 1000)
    assert pairs.count() == 30 * 400


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def misspelt(counts):
    out = {}
    for a, n in counts.items():
        near = [(edits(a, b), -m, b) for b, m in counts.items() if a != b and m >= 10 * n and abs(len(a) - len(b)) <= 2]
        near = [x for x in near if x[0] <= 2 and 5 * x[0] <= len(a)]
        if near:
            out[a] = (n, min(near)[2], min(near)[0])
    return out


def test_misspellings_equal_brute_force(spark, data_root, odd_dir):
    """Made-up brands with random typing errors, long ones included, and both test tables."""
    rng = random.Random(8)
    names = ["abcd", "abcde", "Élan & Co", "Glow", "x" * 101] + ["".join(rng.choice("abé d") for _ in range(n)).strip()
                                                               for n in (6, 9, 10, 11, 25, 97, 98, 100, 102, 130)]
    rows = []
    for name in names:
        rows += [(name,)] * rng.choice([9, 10, 25])
        for _ in range(12):
            typo = list(name)
            for _ in range(rng.choice([1, 1, 2, 2, 3])):
                at = rng.randrange(len(typo))
                typo[at:at + rng.choice([0, 1])] = rng.choice(["", "a", "z"])
            rows.append(("".join(typo).upper(),))
    tables = [spark.createDataFrame(rows, "brand string")] + [J.cleaned(spark, f) for f in (odd_dir, f"{data_root}/sf0.01")]
    for table in tables:
        counts = Counter(r.b for r in table.selectExpr("lower(brand) AS b").collect() if r.b)
        got = {r.variante: tuple(r)[1:] for r in brand_misspellings(table).collect()}
        assert got == misspelt(counts)
    assert len(misspelt(Counter(r[0].lower() for r in rows))) > 30
