"""Delivery delays, delivery alerts, product history and fact repair against
plain Python over the same lines."""

import math
from collections import defaultdict

import pytest

from vitrine.operators import clean, quality
from vitrine.plans import catalogue_jobs as J


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _files(spark, folder):
    return {f.file_id: f for f in J.feed_files(spark, folder).collect()}


def _hours(later, earlier):
    gap = later - earlier
    return ((gap.days * 86400 + gap.seconds) * 10**6 + gap.microseconds) / 3.6e9


def test_delays_are_exact_order_statistics(spark, folder):
    files = _files(spark, folder)
    groups = defaultdict(list)
    for r in J.lines(spark, folder).select("file_id", "line_no", "observed_at").distinct().collect():
        if r.file_id in files:
            f = files[r.file_id]
            day = f.delivered_at.date()
            groups[f.source_name, day.toordinal() - day.weekday()].append(_hours(f.delivered_at, r.observed_at))
    rows = J.source_delivery_delays(spark, folder).collect()
    assert {(r.source_name, r.semaine.toordinal()) for r in rows} == set(groups)
    for r in rows:
        delays = sorted(groups[r.source_name, r.semaine.toordinal()])
        at = lambda p: delays[-(-len(delays) * p // 100) - 1]
        assert r.nb_lignes == len(delays)
        assert (r.heures_min, r.heures_p50, r.heures_p90, r.heures_p99, r.heures_max) == pytest.approx(
            (delays[0], at(50), at(90), at(99), delays[-1]))
        assert r.heures_moyenne == pytest.approx(sum(delays) / len(delays))


def test_alerts_compare_with_earlier_files_of_the_source(spark, folder):
    files = _files(spark, folder)
    good = {(r.file_id, r.line_no) for r in clean.valid_observations(J.lines(spark, folder)).collect()}
    seen = {(r.file_id, r.line_no) for r in J.lines(spark, folder).select("file_id", "line_no").collect()}
    counts = defaultdict(lambda: [0, 0])
    for position in seen:
        counts[position[0]][0] += 1
        counts[position[0]][1] += position not in good
    totals, expected = defaultdict(lambda: [0, 0]), {}
    for f in sorted(files.values(), key=lambda f: (f.delivered_at, f.file_id)):
        if f.file_id not in counts:
            continue
        n, faulty = counts[f.file_id]
        before = totals[f.source_name]
        usual = before[1] / before[0] if before[0] else None
        alert = usual is not None and faulty / n > usual + 3 * math.sqrt(usual * (1 - usual) / n)
        expected[f.file_id] = (n, faulty, usual, alert)
        before[0] += n
        before[1] += faulty
    rows = J.delivery_quality_alerts(spark, folder).collect()
    assert {r.file_id: (r.nb_lignes, r.nb_fautives, r.taux_habituel, r.alerte) for r in rows} == expected


def test_many_files_of_one_source_on_few_days(spark):
    import datetime as dt
    from vitrine.operators.deliveries import delivery_quality_alerts
    from vitrine.schemas import CATALOGUE_SCHEMA, FEED_FILES_SCHEMA
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up deliveries: 40 files of 20 lines, three a day; file 30 lacks half of its prices.
    files = [(i, f"f{i}", None, start + dt.timedelta(hours=8 * i), 20) for i in range(40)]
    lines = [(i, n, start, "Serum", "B", "P", "x" if n == 0 or i == 30 and n < 10 else "5", "4", "a", 0, 0, 0, 0, 0)
             for i in range(40) for n in range(20)]
    rows = delivery_quality_alerts(spark.createDataFrame(files, FEED_FILES_SCHEMA),
                                   spark.createDataFrame(lines, CATALOGUE_SCHEMA)).collect()
    assert [r.file_id for r in rows if r.alerte] == [30]
    by_id = {r.file_id: r for r in rows}
    assert by_id[0].taux_habituel is None
    assert by_id[35].taux_habituel == (35 + 9) / (35 * 20)


def test_history_versions(spark, folder):
    products = defaultdict(list)
    for r in clean.valid_observations(J.lines(spark, folder)).collect():
        products[r.brand, r.name].append(r)
    expected = set()
    for (brand, name), rows in products.items():
        rows.sort(key=lambda r: (r.observed_at, r.file_id, r.line_no))
        starts = [r for i, r in enumerate(rows)
                  if i == 0 or (r.label, r.price, r["rank"]) != (rows[i - 1].label, rows[i - 1].price, rows[i - 1]["rank"])]
        for i, r in enumerate(starts):
            until = starts[i + 1].observed_at if i + 1 < len(starts) else None
            expected.add((brand, name, i + 1, r.label, r.price, r["rank"], r.file_id, r.line_no, r.observed_at, until,
                          until is None))
    history = J.product_history(spark, folder).collect()
    assert len(history) == len(expected) and {tuple(r) for r in history} == expected


def test_repaired_facts_pass_every_check(spark, folder):
    facts = {tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
             for r in J.product_facts(spark, folder).collect()}
    usable = [r for r in facts if None not in (r[0], r[1], r[3], r[4]) and r[3] > 0 and 0 <= r[4] <= 5]
    mended = J.repair_fact_table(spark, folder)
    rows = mended.collect()
    assert sorted((r.price, r["rank"]) for r in rows) == sorted((r[3], r[4]) for r in usable)
    assert all(r.est_premium == (r.price > 60) and r.score_popularite == r["rank"] / 5 for r in rows)
    assert all(r.name == r.name.strip() and r.label == r.label.strip() for r in rows)
    assert {s for _, s, _ in quality.evaluate_checks(mended, None)} == {"PASS"}
    assert spark.table("staging.faits_rejetes").count() == len(facts) - len(usable)


def test_reports_leave_the_warehouse_fact_table_alone(spark, small_dir):
    loaded = J.product_fact(spark, small_dir).count()
    for report in (J.category_analysis, J.top_products_per_category, J.value_for_money):
        assert report(spark, small_dir).count() > 0
    assert spark.table("mart.fait_produits").count() == loaded
