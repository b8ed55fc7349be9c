"""Exact ranks, splits and permutations do not depend on partitioning (inputs made up for the tests)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.operators.ranking import exact_row_numbers
from cadence.operators.sampling import balance_classes, shuffle_rows, split_bernoulli, split_exact


def _skewed(spark, n=3000):
    # One group holds most rows, others are small; one group key is null.
    rows = [(i, "hot" if i % 10 < 7 else (None if i % 10 == 7 else f"g{i % 10}"), (i * 7919) % 1000) for i in range(n)]
    return spark.createDataFrame(rows, "id long, g string, v long")


def test_exact_row_numbers_match_a_window(spark):
    df = _skewed(spark)
    expected = {r.id: r.rn for r in df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))).collect()}
    for parts in (1, 5, 13):
        got = exact_row_numbers(df.repartition(parts), ["v", "id"], group=["g"], slices=parts + 3)
        assert {r.id: r["rank"] for r in got.collect()} == expected


def test_split_exact_counts(spark):
    for n, train in ((1, 1), (7, 6), (10, 8), (15, 12)):
        df = spark.range(n).withColumnRenamed("id", "song_id")
        assert split_exact(df, 42).where("isTraining = 1").count() == train


def test_splits_and_shuffle_ignore_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "song_id")
    a = {r.song_id: r.isTraining for r in split_exact(df.repartition(3), 7).collect()}
    b = {r.song_id: r.isTraining for r in split_exact(df.repartition(11).orderBy(F.desc("song_id")), 7).collect()}
    assert a == b
    p = {r.song_id: r.position for r in shuffle_rows(df.repartition(4), 9).collect()}
    assert sorted(p.values()) == list(range(500))
    q = {r.song_id: r.position for r in shuffle_rows(df.repartition(9), 9).collect()}
    assert p == q
    s = split_bernoulli(df, 3).agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert abs(s - 0.8) < 3 * (0.16 / 500) ** 0.5


def test_balance_classes(spark):
    rows = [(i, "a" if i < 3 else "b", 1) for i in range(13)]
    df = spark.createDataFrame(rows, "song_id long, genre string, group int")
    got = balance_classes(df).groupBy("genre").count().collect()
    assert sorted((r.genre, r["count"]) for r in got) == [("a", 3), ("b", 3)]
