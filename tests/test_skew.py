import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from docrecon.operators.skew import hot_keys, key_counts, left_join_hot_split, rank_within_key


def skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 == 0 else (None if i % 11 == 0 else f"K{rnd.randint(0, 200)}")
        rows.append((f"p{i:05d}", key, rnd.randint(0, 50)))
    return spark.createDataFrame(rows, "path string, k string, t int")


def test_hot_split_equals_plain_left_join(spark):
    left = skewed(spark)
    right = spark.createDataFrame([(f"K{i}", i) for i in range(0, 200, 2)] + [("HOT", -1)], "k string, v int")
    hot = hot_keys(key_counts(left, "k"), "k", limit=4, min_rows=50)
    assert [r.k for r in hot.collect()] == ["HOT"]
    got = left_join_hot_split(left, right, "k", hot, F.col("path"))
    plain = left.join(right, "k", "left").withColumn("_matched", F.col("v").isNotNull())
    cols = ["path", "k", "t", "v", "_matched"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, plain.select(cols).collect()))


def test_rank_within_key_equals_window(spark):
    df = skewed(spark)
    hot = hot_keys(key_counts(df, "k"), "k", limit=4, min_rows=50)
    got = rank_within_key(df, "k", ["t", "path"], hot)
    want = df.withColumn("_rank", F.row_number().over(Window.partitionBy("k").orderBy("t", "path")))
    cols = ["path", "_rank"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_hot_keys_are_bounded(spark):
    df = skewed(spark)
    assert hot_keys(key_counts(df, "k"), "k", limit=3, min_rows=1).count() == 3
