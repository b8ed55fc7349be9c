"""Unweighted hard vote over several classifiers' predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hard_vote(predictions: list[DataFrame], key: str = "song_id") -> DataFrame:
    """Majority label per document; when all votes differ, the smallest label.

    Each input holds ``key, label, prediction``.  The union is grouped once by
    document; the vote itself is computed on the sorted votes in the row.
    """
    votes = predictions[0].select(key, "label", "prediction")
    for other in predictions[1:]:
        votes = votes.unionByName(other.select(key, "label", "prediction"))
    grouped = votes.groupBy(key).agg(F.first("label").alias("label"),
                                     F.array_sort(F.collect_list("prediction")).alias("_votes"))
    counts = F.transform(F.col("_votes"), lambda v: F.size(F.filter(F.col("_votes"), lambda u: u == v)))
    top = F.array_max(counts)
    winner = F.get(F.col("_votes"), F.array_position(counts, top).cast("int") - 1)
    return grouped.select(key, "label", winner.alias("prediction"))
