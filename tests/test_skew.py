"""Hot keys: one listing copied across a third of the lines and one
product with a long price history.  Results must equal brute force, and
the plans must reduce hot keys before the shuffle instead of gathering
them in one window partition."""

import datetime as dt
import statistics

from pyspark.sql import functions as F

from vitrine.operators import clean, prices
from vitrine.schemas import CATALOGUE_SCHEMA
from vitrine.sources import feed_lines

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _lines(spark):
    # Made-up feed: 300 copies of one listing over 3 files, a product whose
    # price alternates over 200 captures, and 400 ordinary listings.
    rows = []
    for i in range(300):
        rows.append((1 + i % 3, 10 + i, T0, "Serum", "Hot", "Same", "20", "4", "a, b", 1, 0, 0, 0, 0))
    for i in range(200):
        rows.append((4, 100 + i, T0 + dt.timedelta(hours=i), "Serum", "Hot", "Moving",
                     str(10 + (i // 3) % 2), "4", "a, b, c", 1, 0, 0, 0, 0))
    for i in range(400):
        rows.append((5, 1000 + i, T0, "Toner", f"B{i % 7}", f"P{i}", str(5 + i % 50), "3.5",
                     "x, y", 0, 1, 0, 0, 0))
    return feed_lines(spark.createDataFrame(rows, CATALOGUE_SCHEMA))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_listing_is_reduced_before_the_shuffle(spark):
    lines = _lines(spark)
    out = clean.clean_catalogue(lines)
    same = out.where(F.col("name") == "Same").collect()
    assert [(r.file_id, r.line_no) for r in same] == [(1, 10)]
    # The moving product's lines repeat two feed tuples, so two listings stay.
    assert out.count() == 1 + 2 + 400
    plan = _plan(clean.first_of_listings(lines))
    assert "partial_min" in plan and "SortAggregate" not in plan


def test_long_history_changes_and_median(spark):
    lines = _lines(spark)
    obs = clean.valid_observations(lines)
    changes = prices.price_change_events(obs)
    moving = sorted((r.line_no, r.ancien_prix, r.nouveau_prix)
                    for r in changes.where(F.col("name") == "Moving").collect())
    expected = []
    hist = [10 + (i // 3) % 2 for i in range(200)]
    for i in range(1, 200):
        if hist[i] != hist[i - 1]:
            expected.append((100 + i, float(hist[i - 1]), float(hist[i])))
    assert moving == expected
    # The only window orders the per-partition counts, never the products.
    assert "windowspecdefinition(brand" not in _plan(changes)
    med = {(r.brand, r.label): (r.mediane, r.nb) for r in
           prices.group_medians(obs, ["brand", "label"], "price").collect()}
    hot = [20.0] * 300 + [float(p) for p in hist]
    assert med[("Hot", "Serum")] == (statistics.median(hot), 500)
    assert "percentile" not in _plan(prices.group_medians(obs, ["brand", "label"], "price"))
