"""Chunked ranks equal a global row_number, however the input is partitioned; "first per
key" equals the window version; deduplication and the waterfall cap follow the worked case."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ringlist.operators import pools, ranking
from ringlist.operators.ranking import first_per_key, rank_rows


def sample(spark, n=500, seed=3):
    rnd = random.Random(seed)
    ids = rnd.sample(range(10_000), n)
    rows = [(i, rnd.choice([0, 1, 2, None]), rnd.choice(["a", "b", "c"]), rnd.choice(["k1", "k2", None, f"u{i % 37}"]))
            for i in ids]
    return spark.createDataFrame(rows, "row_id long, band int, grp string, key string")


def test_rank_equals_global_row_number(spark):
    df = sample(spark)
    want = df.withColumn("want", F.row_number().over(Window.orderBy(F.col("band").asc_nulls_first(), "row_id")))
    for width in (7, 64, 1 << 20):
        for parts in (1, 5):
            got = rank_rows(df.repartition(parts), ["band"], "row_id", "position", chunk_width=width)
            joined = got.join(want, "row_id")
            assert joined.filter(F.col("position") != F.col("want")).count() == 0
            assert joined.count() == df.count()


def test_rank_within_partitions(spark):
    df = sample(spark)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("grp").orderBy(F.col("band").asc_nulls_first(), "row_id")))
    got = rank_rows(df, ["band"], "row_id", "pos", partition_cols=["grp"], chunk_width=11)
    assert got.join(want, "row_id").filter(F.col("pos") != F.col("want")).count() == 0


def test_first_per_key_equals_window(spark):
    df = sample(spark).fillna(9, ["band"])
    w = Window.partitionBy("key").orderBy("band", "row_id")
    want = df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")
    got = first_per_key(df.repartition(4), ["key"], ["band", "row_id"])
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.filter(F.col("key").isNull()).count() == 1


def fixture_pool(spark):
    # name(phone) in load order: Hot pc a(1) b(2); Hot mobile c(1) d(3); Cold pc e(3) f(4); Hibernated pc g(5).
    rows = [(1, "a", "1", 0, 0), (2, "b", "2", 0, 0), (3, "c", "1", 0, 1), (4, "d", "3", 0, 1),
            (5, "e", "3", 1, 0), (6, "f", "4", 1, 0), (7, "g", "5", 2, 0)]
    return spark.createDataFrame(rows, "row_id long, name string, phone_key string, band_rank int, source_rank int")


def test_waterfall_cases(spark):
    deduped = pools.dedupe_by_phone(fixture_pool(spark))
    for target, names in ((2, "ab"), (4, "abdf"), (10, "abdfg")):
        got = pools.waterfall_fill(deduped, target).orderBy("position")
        assert "".join(r.name for r in got.collect()) == names


def test_band_fill_counts_case(spark):
    bands = spark.createDataFrame([(0, "Hot Lead"), (1, "Cold"), (2, "Hibernated")], "band_rank int, window_label string")
    pool = fixture_pool(spark)
    for target, counts in ((2, [3]), (4, [3, 4]), (10, [3, 4, 5])):
        got = pools.band_fill_counts(pool, bands, target).orderBy("band_rank")
        assert [r.cumulative_phones for r in got.collect()] == counts


def test_sparse_ids_are_ranked_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(ranking, "CHUNKS_TOGETHER", 1 << 40)
    rnd = random.Random(8)
    df = spark.createDataFrame([(rnd.randrange(-(1 << 63), 1 << 63), i % 3) for i in range(400)], "row_id long, band int")
    want = df.withColumn("want", F.row_number().over(Window.orderBy("band", "row_id")))
    got = rank_rows(df, ["band"], "row_id", "position")
    assert got.join(want, ["row_id", "band"]).filter("position = want").count() == 400


def test_cap_ranks_few_rows_beyond_it(spark, monkeypatch):
    monkeypatch.setattr(pools, "CAP_CELLS", 8)
    rnd = random.Random(4)
    ids = [rnd.randrange(1 << 40) for _ in range(900)] + list(range(900))  # crowded at one end
    rows = [(i, n % 3, n % 2) for n, i in enumerate(sorted(set(ids)))]
    pool = spark.createDataFrame(rows, "row_id long, band_rank int, source_rank int").cache()
    order = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    for target in (0, 1, 37, 300, 301, 950, len(rows), 10_000):
        got = pools.waterfall_fill(pool, target).orderBy("position").collect()
        assert [tuple(r)[:3] for r in got] == order[:target]
        assert pools.up_to_cap(pool, target).count() <= target + max(8, target // 10) + 1
