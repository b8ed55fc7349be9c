"""Class balancing, shuffling and train/test splits, all reproducible.

Randomness comes from a hash of (seed, key), never from partition-dependent
generators, so reruns, retries and repartitioning give the same rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import hash_uniform, hash_unit_key
from cadence.operators.ranking import first_of_each, hash_order_positions

TRAIN_FRACTION = 0.8


def balance_classes(df: DataFrame, by: str = "genre", order: str = "song_id") -> DataFrame:
    """The first m rows of every class in key order, m being the smallest class size."""
    smallest = df.groupBy(by).agg(F.count(F.lit(1)).alias("n")).agg(F.min("n").alias("n")).first()["n"]
    return first_of_each(df, by, order, smallest or 0)


def shuffle_rows(df: DataFrame, seed: int, key: str = "song_id") -> DataFrame:
    """Add ``position``: a reproducible random permutation 0..n-1 of the rows."""
    return hash_order_positions(df, hash_unit_key(seed, F.col(key)), key)


def split_bernoulli(df: DataFrame, seed: int, fraction: float = TRAIN_FRACTION, key: str = "song_id") -> DataFrame:
    """Add ``is_train``: each row independently with probability ``fraction``."""
    return df.withColumn("is_train", hash_uniform(seed, F.col(key)) < fraction)


def split_exact(df: DataFrame, seed: int, fraction: float = TRAIN_FRACTION, key: str = "song_id") -> DataFrame:
    """Add ``isTraining``: exactly ceil(fraction * n) rows get 1, chosen at random.

    ``key`` is unique.  Only keys are put in random order; the last key of the
    training share then flags every row where it is.
    """
    place = hash_unit_key(seed, F.col(key))
    ordered = hash_order_positions(df.select(key), place, key)
    n_train = math.ceil(ordered.count() * Decimal(str(fraction)))
    last = ordered.where(F.col("position") == n_train - 1).select(place.alias("place"), F.col(key).alias("key")).first()
    if last is None:
        return df.withColumn("isTraining", F.lit(0))
    chosen = (place < last["place"]) | ((place == last["place"]) & (F.col(key) <= last["key"]))
    return df.withColumn("isTraining", chosen.cast("int"))
