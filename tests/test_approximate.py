"""Approximate statistics against exact brute-force values on the sf0.01
tables, within the stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators import prices
from vitrine.plans import catalogue_jobs as J


@pytest.fixture(scope="module")
def cleaned(spark, data_root):
    return J.cleaned(spark, os.path.join(data_root, "sf0.01")).cache()


def test_distinct_names_per_brand(cleaned):
    approx = dict(prices.approx_distinct_products_by_brand(cleaned).collect())
    exact = dict(cleaned.groupBy("brand").agg(F.countDistinct("name")).collect())
    assert approx.keys() == exact.keys()
    errors = [abs(approx[b] - n) / n for b, n in exact.items()]
    assert all(approx[b] == n for b, n in exact.items() if n <= 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles_by_category(cleaned):
    approx = {r.categorie: r for r in prices.approx_price_quantiles_by_category(cleaned).collect()}
    per_label = {}
    for r in cleaned.select("label", "price").collect():
        per_label.setdefault(r.label, []).append(r.price)
    assert approx.keys() == per_label.keys()
    for label, values in per_label.items():
        values.sort()
        n = len(values)
        row = approx[label]
        assert row.nb_produits == n
        qs = [row.p25, row.p50, row.p75, row.p90]
        assert qs == sorted(qs)
        for q, v in zip([0.25, 0.5, 0.75, 0.9], qs):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (label, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (label, q)
