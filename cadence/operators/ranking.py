"""Exact row numbers within groups, without sending a whole group to one task.

A window partitioned by a group sorts that group in a single task, which
breaks down when one genre holds a third of all rows.  Here rows are range
partitioned on (group, order) so every task gets a contiguous slice of the
order; each slice numbers its rows locally, and the count of rows each group
has in earlier slices is added.  Callers rank keys only and leave texts where
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.sources.stored import stored


def _slices(spark) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def exact_row_numbers(df: DataFrame, order: list, group: list | tuple = (), name: str = "rank",
                      slices: int | None = None) -> DataFrame:
    """Add a 1-based row number within each group following ``order``.

    ``order`` must be a total order within a group (end it with a unique key).
    The slice assignment is stored before it is used twice, so a lost executor
    cannot renumber rows between the two uses.
    """
    spark = df.sparkSession
    n = slices or _slices(spark)
    group_cols = [F.col(g) if isinstance(g, str) else g for g in group]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    sliced = stored(
        df.repartitionByRange(n, *group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id()),
        "ranks")
    group_names = list(group)
    counts = sliced.groupBy(*group_names, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy(*group_names).orderBy("_slice") if group_names else Window.orderBy("_slice")
    offsets = counts.withColumn("_before", F.sum("_n").over(earlier) - F.col("_n")).drop("_n")
    renamed = {g: f"_g{i}" for i, g in enumerate(group_names)}
    offsets = stored(offsets.select(
        *[F.col(g).alias(a) for g, a in renamed.items()], F.col("_slice").alias("_oslice"), "_first", "_before"), "offsets")
    cond = [F.col("_slice") == F.col("_oslice")] + [F.col(g).eqNullSafe(F.col(a)) for g, a in renamed.items()]
    joined = sliced.join(offsets, cond).drop("_oslice", *renamed.values())
    return joined.withColumn(name, (F.col("_seq") - F.col("_first") + F.col("_before") + 1).cast("long")).drop(
        "_slice", "_seq", "_first", "_before")


def first_of_each(df: DataFrame, by: str, order: str, n: int) -> DataFrame:
    """The first ``n`` rows of every group in the order of a unique key.

    Only the keys are ranked.  The last key that each group keeps then filters
    the rows, so their other columns are not sorted or moved.
    """
    ranked = exact_row_numbers(df.select(by, order), [order], group=[by], name="_rank").where(F.col("_rank") <= n)
    last = stored(ranked.groupBy(F.col(by).alias("_group")).agg(F.max(order).alias("_last")), "last-keys")
    within = F.col(by).eqNullSafe(F.col("_group")) & (F.col(order) <= F.col("_last"))
    return df.join(last, within).select(*df.columns)


def hash_order_positions(df: DataFrame, key: Column, tiebreak: str, name: str = "position") -> DataFrame:
    """0-based positions of all rows in the order of a pseudo-random key.

    The key is uniform, so range slices are even; ties break on ``tiebreak``.
    """
    keyed = df.withColumn("_key", key)
    ranked = exact_row_numbers(keyed, ["_key", tiebreak], name="_rank")
    return ranked.withColumn(name, F.col("_rank") - 1).drop("_key", "_rank")
