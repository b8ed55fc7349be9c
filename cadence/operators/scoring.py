"""Linear class scores over sparse term features, and the argmax prediction.

All three classifiers predict ``argmax_c  b_c + sum_t x_dt * w_ct``.  A model
is the class list, the intercepts ``b`` (one number per class) and a weights
table ``term, w`` whose array holds one coefficient per class.  Scoring joins
document terms to the weights table on the term and sums per document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores within this relative distance of the best one tie; ties go to the smallest label.
TIE_TOLERANCE = 1e-9


@dataclass
class LinearModel:
    classes: list
    intercepts: list
    weights: DataFrame  # term string, w array<double> aligned with classes


def no_model(terms: DataFrame) -> LinearModel:
    """What can be learnt from documents without any label."""
    return LinearModel([], [], terms.where(F.lit(False)).select("term", F.array().cast("array<double>").alias("w")))


def class_sizes(docs: DataFrame, column: str = "label") -> dict:
    """Documents per label; documents without a label do not count."""
    counts = docs.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return {r[column]: r["n"] for r in counts.collect()}


def argmax_label(scores: list[Column], classes: list, tolerance: float = TIE_TOLERANCE) -> Column:
    """The first (smallest) class whose score is within ``tolerance`` of the best."""
    if len(scores) == 1:
        return F.lit(classes[0])
    best = F.greatest(*scores)
    threshold = best - F.lit(tolerance) * F.abs(best)
    out = None
    for score, label in zip(scores, classes):
        out = F.when(score >= threshold, F.lit(label)) if out is None else out.when(score >= threshold, F.lit(label))
    return out


def class_scores(model: LinearModel, features: DataFrame, docs: DataFrame, key: str = "song_id", value: str = "x") -> DataFrame:
    """Add ``scores`` (in the order of the model's classes) and ``n_terms``, the number of known terms, to ``docs``."""
    sums = features.join(model.weights, "term").groupBy(key).agg(
        F.count("*").alias("_n"), *[F.sum(F.col(value) * F.col("w")[i]).alias(f"_s{i}") for i in range(len(model.classes))])
    scores = [F.lit(float(b)) + F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) for i, b in enumerate(model.intercepts)]
    return docs.join(sums, key, "left").select(*docs.columns, F.array(*scores).cast("array<double>").alias("scores"), F.coalesce("_n", F.lit(0)).alias("n_terms"))


def predict(model: LinearModel, features: DataFrame, docs: DataFrame, key: str = "song_id",
            value: str = "x", out: str = "prediction", unit: bool = False) -> DataFrame:
    """Add ``out`` to every row of ``docs``; documents without known terms still get one.

    ``features`` holds ``key, term, value`` rows of the documents; with ``unit`` the values
    of each document's known terms are scaled to unit length.  A model without
    classes predicts nothing, so no rows are left.
    """
    k = len(model.classes)
    if not k:
        return docs.where(F.lit(False)).withColumn(out, F.lit(None).cast("int"))
    length = F.sqrt(F.sum(F.col(value) * F.col(value))) if unit else F.lit(1.0)
    sums = features.join(model.weights, "term").groupBy(key).agg(
        *[(F.sum(F.col(value) * F.col("w")[i]) / length).alias(f"_s{i}") for i in range(k)])
    scored = docs.join(sums, key, "left")
    scores = [F.lit(float(b)) + F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) for i, b in enumerate(model.intercepts)]
    return scored.withColumn(out, argmax_label(scores, model.classes)).drop(*[f"_s{i}" for i in range(k)])
