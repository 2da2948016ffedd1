"""Gap-free ids and skew-safe positions agree with plain windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from immunis.operators.keys import positions_within_groups, with_dense_id


def _groups(spark):
    # Made-up rows: one hot group ("hot") holding most rows, small groups, a NULL group.
    rows = [("hot", i, dt.date(2024, 1, 1) + dt.timedelta(days=i // 3)) for i in range(3000)]
    rows += [(f"g{k}", i, dt.date(2024, 2, 1) + dt.timedelta(days=i)) for k in range(50) for i in range(3)]
    rows += [(None, i, dt.date(2024, 3, 1)) for i in range(4)]
    return spark.createDataFrame(rows, "g string, t int, d date").repartition(7)


def test_positions_match_plain_window_across_many_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        df = _groups(spark)
        got = positions_within_groups(df, ["g"], ["t"], carry="d", position="pos", previous="prev")
        w = Window.partitionBy("g").orderBy("t")
        expected = df.select("g", "t", "d", F.row_number().over(w).cast("bigint").alias("pos"),
                             F.lag("d").over(w).alias("prev"))
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_dense_ids_are_one_to_n_in_order(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = spark.createDataFrame([(f"k{i:05d}",) for i in range(2000)], "k string").repartition(5)
        rows = with_dense_id(df, [F.col("k").asc()], "id").orderBy("k").collect()
        assert [r.id for r in rows] == list(range(1, 2001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
