"""The warehouse kept up to date by deltas equals one built from all lines."""

import os

import pytest
from pyspark.sql import functions as F

from vitrine.operators import clean, features, star
from vitrine.plans import catalogue_jobs as J
from vitrine.plans import increments
from vitrine.session import checkpoint_dir, fresh_dir, stored_rows


def bags(built):
    return {name: sorted(map(repr, df.select(*sorted(df.columns)).collect())) for name, df in built.tables().items()}


def whole(lines):
    return bags(star.split_star(features.enrich(clean.clean_lines(lines)).checkpoint()))


def test_every_run_leaves_the_tables_of_a_full_build(spark, odd_dir):
    lines = J.lines(spark, odd_dir)
    # Later files first, so that earlier positions arrive late and take over.
    parts = [lines.where(F.col("file_id") % 3 == k) for k in (2, 0, 1)]
    root, so_far, keys = fresh_dir(spark, "increments"), None, {}
    for k, part in enumerate(parts):
        increments.apply_batch(spark, root, part)
        so_far = part if so_far is None else so_far.union(part)
        assert bags(increments.current_tables(spark, root)) == whole(so_far)
        facts = increments.keyed_facts(spark, root).collect()
        for text, key in (("marque", "marque_id"), ("categorie", "categorie_id")):
            now = {r[text]: r[key] for r in facts}
            assert keys.get(text, {}).items() <= now.items()  # an id once given stays
            assert sorted(now.values()) == list(range(1, len(now) + 1))
            keys[text] = now
    before = bags(increments.current_tables(spark, root))
    increments.apply_batch(spark, root, parts[0])  # again
    assert bags(increments.current_tables(spark, root)) == before
    counts = increments.run_counts(spark, root).orderBy("batch").collect()
    assert counts[-1].nb_stockees == len(before["stg_produits"]) and counts[-1].nb_ajoutees == 0
    assert sum(r.nb_retirees for r in counts) > 0
    # Without some files, then again, and then with new lines.
    gone = lines.select("file_id").distinct().where("file_id % 2 = 0")
    for _ in range(2):
        increments.withdraw_files(spark, root, gone)
        assert bags(increments.current_tables(spark, root)) == whole(lines.join(gone, "file_id", "left_anti"))


def test_an_unfinished_run_leaves_no_trace(spark, small_dir, monkeypatch):
    lines, root = J.lines(spark, small_dir), fresh_dir(spark, "increments")
    increments.apply_batch(spark, root, lines.where("line_no % 2 = 0"))
    before = bags(increments.current_tables(spark, root))

    def fail(*_):
        raise RuntimeError("stopped midway")

    monkeypatch.setattr(increments, "_new_keys", fail)
    with pytest.raises(RuntimeError):
        increments.apply_batch(spark, root, lines)
    monkeypatch.undo()
    increments.current_tables(spark, root).stg_produits.limit(5).write.parquet(f"{root}/added/batch=1/attempt=cut")
    assert bags(increments.current_tables(spark, root)) == before
    increments.apply_batch(spark, root, lines)
    assert bags(increments.current_tables(spark, root)) == whole(lines)


def test_monthly_runs(spark, odd_dir):
    rows = sorted(J.incremental_refresh(spark, odd_dir).collect(), key=lambda r: (r.lot is None, r.lot))
    stored = 0
    for r in rows:
        stored += r.nb_ajoutees - r.nb_retirees
        assert r.nb_stockees == stored
    assert stored == J.clean_catalogue(spark, odd_dir).count()
    assert sum(r.nb_lignes for r in rows) == J.lines(spark, odd_dir).select("file_id", "line_no").distinct().count()


def test_withdrawn_source(spark, odd_dir):
    changes = J.withdraw_source(spark, odd_dir).collect()
    files = J.feed_files(spark, odd_dir)
    last = files.orderBy(F.desc("delivered_at"), F.desc("file_id")).first().source_name
    lines, gone = J.lines(spark, odd_dir), files.where(F.col("source_name") == last)
    before, after = ({(r.file_id, r.line_no) for r in clean.clean_catalogue(x).collect()}
                     for x in (lines, lines.join(gone, "file_id", "left_anti")))
    assert {(r.file_id, r.line_no, r.changement) for r in changes} == {(*p, "retiree") for p in before - after} | {
        (*p, "revenue") for p in after - before}


def test_a_run_stores_its_rows_once(spark, small_dir):
    """What a run adds is written to its table only, with no copy beside it."""
    copies = lambda: {f for f in os.listdir(checkpoint_dir(spark).removeprefix("file:")) if f.startswith("rows-")}
    before, root = copies(), fresh_dir(spark, "increments")
    increments.apply_batch(spark, root, J.lines(spark, small_dir))
    assert copies() == before
    assert increments.current_tables(spark, root).stg_produits.columns == star.STAGING_COLUMNS


def test_stored_rows_stay_and_take_little_space(spark):
    """Made-up rows with long texts: computed once, kept compressed by column."""
    rows = spark.range(2000).selectExpr("id", "rand() AS r", "repeat('Aqua, Glycerin, ', 50) AS text", "CAST(NULL AS string) AS none")
    kept = stored_rows(rows)
    assert kept.schema.names == rows.schema.names and kept.count() == 2000
    assert kept.agg({"r": "sum"}).first()[0] == kept.agg({"r": "sum"}).first()[0]
    folder = os.path.dirname(kept.inputFiles()[0]).removeprefix("file:").replace("//", "/")
    assert sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder)) < 200_000


def test_tables_of_a_run_are_stored_with_strong_compression(spark):
    """Made-up digests: their letters take half a byte each."""
    kept = stored_rows(spark.range(20_000).selectExpr("sha2(CAST(id AS string), 256) AS digest").repartition(1))
    assert os.path.getsize(kept.inputFiles()[0].removeprefix("file:").replace("//", "/")) < 20_000 * 64 * 0.7
