"""The first-arrival rule of the streaming load, on small made-up files:
a listing repeated in a file delivered earlier wins even when that file has
the larger id, and a restart adds nothing."""

import datetime as dt
import os

from vitrine.schemas import CATALOGUE_SCHEMA, FEED_FILES_SCHEMA
from vitrine.session import settings
from vitrine.streaming import catalogue_stream as cs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _line(file_id, line_no, name, price="10", hours=0):
    # Made-up catalogue line.
    return (file_id, line_no, T0 + dt.timedelta(hours=hours), "Serum", "Brand", name, price, "4.0",
            "a, b, c", 1, 0, 0, 0, 0)


def _land(spark, folder, name, rows, mtime):
    tmp = os.path.join(folder, "_tmp_" + name)
    spark.createDataFrame(rows, CATALOGUE_SCHEMA).coalesce(1).write.parquet(tmp)
    part = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
    target = os.path.join(folder, name + ".parquet")
    os.rename(os.path.join(tmp, part), target)
    os.utime(target, (mtime, mtime))


def test_first_arrival_follows_delivery_order(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    # File 9 is delivered before file 5; both carry listing "twin".
    files = spark.createDataFrame([
        (9, "catalogue_a_20260301_000000_9.csv", "a", T0 + dt.timedelta(days=1), 2),
        (5, "catalogue_b_20260302_000000_5.csv", "b", T0 + dt.timedelta(days=2), 3),
    ], FEED_FILES_SCHEMA)
    base = 1_700_000_000
    _land(spark, landing, "f9", [_line(9, 2, "twin"), _line(9, 3, "solo9")], base)
    _land(spark, landing, "f5", [_line(5, 2, "twin"), _line(5, 3, "solo5"),
                                 _line(5, 4, "twin")], base + 10)
    out, ckpt = str(tmp_path / "catalogue"), str(tmp_path / "ckpt")

    def staged():
        return sorted((r.name, r.file_id, r.line_no) for r in cs.read_table(spark, out, "staging").collect())

    # One file per micro-batch, so the two copies of "twin" meet in different ones.
    cs.finish(cs.start_load(spark, landing, files, out, ckpt, 1))
    assert staged() == [("solo5", 5, 3), ("solo9", 9, 3), ("twin", 9, 2)]
    rejects = {(r.file_id, r.line_no): r.reason for r in cs.read_table(spark, out, "quarantine").collect()}
    assert rejects == {(5, 2): "duplicate", (5, 4): "duplicate"}
    # A restart on the same checkpoint with nothing new changes nothing.
    cs.finish(cs.start_load(spark, landing, files, out, ckpt, 1))
    assert len(staged()) == 3


def test_same_batch_copies_keep_the_earliest(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    files = spark.createDataFrame([
        (7, "catalogue_a_20260301_000000_7.csv", "a", T0, 3),
    ], FEED_FILES_SCHEMA)
    _land(spark, landing, "f7", [_line(7, 9, "twin"), _line(7, 4, "twin"), _line(7, 6, "twin")],
          1_700_000_000)
    out, ckpt = str(tmp_path / "catalogue"), str(tmp_path / "ckpt")
    cs.finish(cs.start_load(spark, landing, files, out, ckpt, 4))
    assert [(r.file_id, r.line_no) for r in cs.read_table(spark, out, "staging").collect()] == [(7, 4)]


def test_unlogged_files_large_prices_and_unfinished_batches(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    none_logged = spark.createDataFrame([], FEED_FILES_SCHEMA)
    # The two means of 1.02 and 1.03 lie on a rounding half.
    _land(spark, landing, "f1", [_line(1, 2, "a", "1.02"), _line(1, 3, "b", "1.03")], 1_700_000_000)
    cs.load_all(spark, landing, none_logged, out, ckpt)
    stats = lambda: cs.read_keyed(spark, f"{out}/category_stats", ["categorie"]).first()
    assert tuple(stats()) == ("Serum", 2, 1.03, 4.0)
    # What a load that was cut off left behind: rows without a finished mark.
    staged = cs.read_table(spark, f"{out}/catalogue", "staging")
    staged.write.parquet(f"{out}/catalogue/staging/batch=1/attempt=cut")
    assert cs.read_table(spark, f"{out}/catalogue", "staging").count() == 2
    _land(spark, landing, "f2", [_line(2, 2, "c", "1e17")], 1_700_000_010)
    cs.load_all(spark, landing, none_logged, out, ckpt)
    assert cs.read_table(spark, f"{out}/catalogue", "staging").count() == 3
    assert stats().nb_produits == 3 and stats().prix_moyen > 3e16
    assert cs.read_keyed(spark, f"{out}/current_prices", ["brand", "name"]).count() == 3


def test_many_small_files_make_one_batch(spark, tmp_path):
    """Made-up small files: the number of micro-batches follows their size."""
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    for i in range(6):
        _land(spark, landing, f"f{i}", [_line(i, 2, f"n{i}")], 1_700_000_000 + i)
    cs.load_all(spark, landing, spark.createDataFrame([], FEED_FILES_SCHEMA), out, ckpt)
    assert cs.read_table(spark, f"{out}/catalogue", "staging").count() == 6
    for table in ("catalogue", "category_stats", "current_prices"):
        assert spark.read.parquet(f"{out}/{table}/finished").count() == 1


def test_state_has_as_many_partitions_as_tasks_can_run(spark, tmp_path):
    """Made-up line: a session set up for large shuffles does not spread a stream's state as far."""
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    _land(spark, landing, "f1", [_line(1, 2, "a")], 1_700_000_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        cs.finish(cs.current_prices_stream(spark, landing, out, ckpt))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    parts = [n for n in os.listdir(f"{ckpt}/state/0") if n.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
