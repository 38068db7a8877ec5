"""Prices compared between sources, against plain Python over small rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from vitrine.operators import source_prices as sp
from vitrine.plans import catalogue_jobs as J

EPOCH = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module", params=["made up", "odd"])
def observed(request, spark, odd_dir):
    """Observations, files and both as rows.  The made-up ones are few products
    seen very often, with equal times and prices that go back and forth."""
    if request.param == "odd":
        obs, files = J.observations(spark, odd_dir), J.feed_files(spark, odd_dir)
    else:
        rng = random.Random(5)
        rows = [("A", rng.choice("xxxxxyz"), EPOCH + dt.timedelta(hours=rng.randrange(60)), f, n, rng.choice([1.0, 2.0, 3.0]))
                for f in range(9) for n in range(40)]
        obs = spark.createDataFrame(rows, "brand string, name string, observed_at timestamp, file_id long, line_no long, price double")
        files = spark.createDataFrame([(f, "stuv"[f % 4]) for f in range(8)], "file_id long, source_name string")
    obs = obs.select("brand", "name", "observed_at", "file_id", "line_no", "price").checkpoint()
    source = dict(files.select("file_id", "source_name").collect())
    rows = sorted((r for r in obs.collect() if source.get(r.file_id)), key=lambda r: (r.observed_at, r.file_id, r.line_no))
    series = defaultdict(lambda: defaultdict(list))
    for r in rows:
        series[r.brand, r.name][source[r.file_id]].append(r)
    return obs, files, series


def levels(rows):
    """(price, start, end) of one source's rows."""
    out = []
    for r in rows:
        if not out or out[-1][0] != r.price:
            if out:
                out[-1][2] = r.observed_at
            out.append([r.price, r.observed_at, None])
    return out


def test_gaps_equal_brute_force(spark, observed):
    obs, files, series = observed
    expected = []
    for (brand, name), sources in series.items():
        for a in sources:
            for b in sources:
                for pa, da, fa in levels(sources[a]) if a < b else ():
                    for pb, db, fb in levels(sources[b]):
                        end = min([f for f in (fa, fb) if f], default=None)
                        if pa != pb and (end is None or max(da, db) < end):
                            expected.append((brand, name, a, b, pa, pb, max(da, db), end))
    got = [tuple(r) for r in sp.source_price_gaps(obs, files).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and expected


def test_followers_equal_brute_force(spark, observed):
    obs, files, series = observed
    pairs = defaultdict(list)
    for sources in series.values():
        for s, rows in sources.items():
            for before, now in zip(rows, rows[1:]):
                for leader in sources if before.price != now.price else ():
                    seen = [r for r in sources[leader] if r.observed_at < now.observed_at]
                    if leader != s and seen:
                        price, start, _ = levels(seen)[-1]
                        pairs[leader, s].append((now.observed_at - start).total_seconds() / 3600 if price == now.price else None)
    got = {(r.meneur, r.suiveur): r for r in sp.price_followers(obs, files).collect()}
    assert got.keys() == pairs.keys() and pairs
    for key, hours in pairs.items():
        r, copied = got[key], [h for h in hours if h is not None]
        assert (r.nb_changements, r.nb_suivis, r.part_suivie) == (len(hours), len(copied), len(copied) / len(hours))
        assert r.heures_moyennes == pytest.approx(sum(copied) / len(copied)) if copied else r.heures_moyennes is None


def test_consensus_equals_brute_force(spark, observed):
    obs, files, series = observed
    claims = {p: {s: rows[-1] for s, rows in sources.items()} for p, sources in series.items() if len(sources) > 1}
    weights, kept = defaultdict(lambda: 1.0), None
    for _ in range(100):
        now = {}
        for p, c in claims.items():
            behind = defaultdict(float)
            for s, r in c.items():
                behind[r.price] += weights[s]
            top = [x for x, w in behind.items() if w >= max(behind.values()) - 1e-9]
            now[p] = max((r for r in c.values() if r.price in top), key=lambda r: (r.observed_at, r.file_id, r.line_no)).price
        for s in {s for c in claims.values() for s in c}:
            own = [c[s].price == now[p] for p, c in claims.items() if s in c]
            weights[s] = sum(own) / len(own)
        if now == kept:
            break
        kept = now
    got = {(r.brand, r.name): r for r in sp.consensus_prices(obs, files).collect()}
    assert got.keys() == claims.keys() and claims
    for p, c in claims.items():
        total = sum(weights[s] for s in c)
        assert (got[p].nb_sources, got[p].prix_retenu) == (len(c), kept[p])
        assert got[p].confiance == pytest.approx(sum(weights[s] for s, r in c.items() if r.price == kept[p]) / total)
