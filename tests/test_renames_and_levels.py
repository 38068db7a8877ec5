"""Renamed products and lasting price levels, against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from vitrine.operators import price_levels, renames
from vitrine.operators.price_levels import best_levels, lasting_price_levels
from vitrine.operators.renames import link_renamed_products
from vitrine.plans import catalogue_jobs as J

EPOCH = dt.datetime(2026, 1, 1)
OBSERVED = "brand string, name string, label string, observed_at timestamp, file_id long, line_no long, price double"


def levels_by_brute_force(prices, penalty=0.2):
    """(first observation, median, observations) of each level; every cut is tried."""
    n = len(prices)
    rest = {n: (0.0, 0, ())}
    for i in range(n - 2, -1, -1):
        options = []
        for j in range(i + 2, n + 1):
            if j in rest:
                median = sorted(prices[i:j])[(j - i - 1) // 2]
                total, levels, cuts = rest[j]
                options.append((sum(abs(math.log(p / median)) for p in prices[i:j]) + penalty + total, levels + 1, (j, *cuts)))
        least = min(o[0] for o in options)
        rest[i] = min((o for o in options if o[0] <= least + 1e-9), key=lambda o: (o[1], [-c for c in o[2]]))
    bounds = [0, *rest[0][2]]
    return [(a, sorted(prices[a:b])[(b - a - 1) // 2], b - a) for a, b in zip(bounds, bounds[1:])]


def test_best_levels_of_random_sequences():
    rng = random.Random(3)
    for _ in range(400):
        prices = [p for _ in range(rng.randrange(1, 9)) for p in [rng.choice([10.0, 11.0, 12.0, 20.0, 40.0])] * rng.choice([1, 1, 2, 3, 9])]
        runs = []
        for p in prices:
            if runs and runs[-1][0] == p:
                runs[-1][1] += 1
            else:
                runs.append([p, 1])
        if len(prices) > 1:
            got = best_levels([p for p, _ in runs], [n for _, n in runs])
            assert got == [(a, m) for a, m, _ in levels_by_brute_force(prices)], prices


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_levels_equal_brute_force(spark, odd_dir, source):
    if source == "odd":
        obs = J.observations(spark, odd_dir)
    else:  # one product with long runs between short ones, and many small products
        rng = random.Random(4)
        prices = [p for _ in range(60) for p in [rng.choice([10.0, 11.0, 15.0, 30.0])] * rng.choice([1, 2, 3, 15])]
        rows = [("A", "much seen", "x", EPOCH + dt.timedelta(hours=i // 2), i // 50, i, p) for i, p in enumerate(prices)]
        rows += [("A", f"n{rng.randrange(60)}", "x", EPOCH, 99, i, rng.choice([5.0, 8.0, 9.0])) for i in range(200)]
        obs = spark.createDataFrame(rows, OBSERVED)
    series = defaultdict(list)
    for r in sorted(obs.collect(), key=lambda r: (r.observed_at, r.file_id, r.line_no)):
        series[r.brand, r.name].append(r)
    expected = {(b, n, k + 1, median, size, rows[at].file_id, rows[at].line_no, rows[at].observed_at)
                for (b, n), rows in series.items() if len(rows) > 1
                for k, (at, median, size) in enumerate(levels_by_brute_force([r.price for r in rows]))}
    got = [tuple(r) for r in lasting_price_levels(obs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert source == "odd" or any(r[2] > 1 for r in got)


@pytest.mark.parametrize("source", ["made up", "odd", "sf0.01"])
def test_renames_equal_brute_force(spark, data_root, odd_dir, source):
    if source == "made up":  # many products share one list, at equal times too; others differ by a piece or two
        rng = random.Random(6)
        base = [f"i{k}" for k in range(30)]
        rows = []
        for i in range(150):
            pieces = base if i % 3 else [p for p in base if p not in rng.sample(base, rng.choice([1, 2]))]
            start = rng.randrange(40)
            for day in (start, start + rng.randrange(3)):
                rows.append(("AB"[i % 2], f"n{i}" if i else "", "xxxy"[i % 4], EPOCH + dt.timedelta(days=day), 1, len(rows), 1.0, ", ".join(pieces)))
        df = spark.createDataFrame(rows, OBSERVED + ", ingredients string")
        obs, lines = df.drop("ingredients"), df
    else:
        folder = odd_dir if source == "odd" else f"{data_root}/sf0.01"
        obs, lines = J.observations(spark, folder), J.lines(spark, folder)
    lists = {(r.file_id, r.line_no): frozenset(p.strip() for p in (r.ingredients or "").split(",")) - {""}
             for r in lines.select("file_id", "line_no", "ingredients").collect()}
    series = defaultdict(list)
    for r in sorted(obs.collect(), key=lambda r: (r.observed_at, r.file_id, r.line_no)):
        if r.name:
            series[r.brand, r.name].append((r.observed_at, r.label, lists[r.file_id, r.line_no]))
    groups = defaultdict(lambda: ([], []))
    for (brand, name), seen in series.items():
        for side, (at, label, pieces) in enumerate((seen[-1], seen[0])):
            if len(pieces) >= 5:
                groups[brand, label][side].append((name, at, pieces))
    pairs = defaultdict(list)
    for (brand, _), (olds, news) in groups.items():
        for a, until, pa in olds:
            for b, since, pb in news:
                if until < since and len(pa & pb) / len(pa | pb) >= 0.9:
                    pairs[brand].append((-len(pa & pb) / len(pa | pb), since - until, a, b, until, since))
    expected = set()
    for brand, options in pairs.items():
        olds, news = set(), set()
        for j, _, a, b, until, since in sorted(options):
            if a not in olds and b not in news:
                olds.add(a), news.add(b)
                expected.add((brand, a, b, until, since, -j))
    got = [tuple(r) for r in link_renamed_products(obs, lines).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert expected or source == "odd"


def _counted(monkeypatch, module, name):
    """How many rows each call of a sorting helper gets."""
    seen, run = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda df, *args: seen.append(df.count()) or run(df, *args))
    return seen


def test_products_without_a_like_list_are_not_sorted(spark, monkeypatch):
    # Made-up products with lists of their own, and one that returns under a new name.
    rows = [("A", f"n{i}", "x", EPOCH + dt.timedelta(days=i), 1, i, 1.0, ", ".join(f"i{max(i, 1)}-{k}" for k in range(6))) for i in range(50)]
    df = spark.createDataFrame(rows, OBSERVED + ", ingredients string")
    seen = _counted(monkeypatch, renames, "dense_ids")
    got = link_renamed_products(df.drop("ingredients"), df).collect()
    assert [(r.ancien_nom, r.nouveau_nom) for r in got] == [("n0", "n1")] and seen == [2]


def test_products_seen_once_are_not_sorted(spark, monkeypatch):
    # Made-up products, of which one is seen twice.
    rows = [("A", f"n{max(i, 1)}", "x", EPOCH, 1, i, 5.0) for i in range(50)]
    seen = _counted(monkeypatch, price_levels, "with_sorted_position")
    got = lasting_price_levels(spark.createDataFrame(rows, OBSERVED)).collect()
    assert [(r.name, r.nb_observations) for r in got] == [("n1", 2)] and seen[0] == 2
