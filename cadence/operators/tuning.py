"""Cross-validated choice of the Bernoulli Naive Bayes smoothing.

Folds are stratified and unshuffled: within each class, rows in key order are
cut into contiguous blocks whose sizes differ by at most one, larger blocks
first, and fold k joins block k of every class.  For every fold the
vocabulary and the model are refit on the other folds.  Terms are joined to
the models once; the smoothing values are columns, not further rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.ranking import exact_row_numbers
from cadence.operators.scoring import argmax_label
from cadence.sources.stored import stored

FOLDS = 5
MAX_DOC_FRACTION = 0.5
ACCURACY_TIE = 1e-12


def default_grid() -> list[float]:
    """Eight evenly spaced smoothing values from 0.0001 to 0.1."""
    return [float(a) for a in np.linspace(0.0001, 0.1, 8)]


def assign_folds(rows: DataFrame, folds: int = FOLDS, key: str = "song_id") -> DataFrame:
    """Add ``fold`` to ``key, label`` rows: contiguous blocks per class, larger blocks first."""
    ranked = exact_row_numbers(rows, [key], group=["label"], name="_r")
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("_g"))
    with_size = ranked.join(sizes, "label")
    q = F.floor(F.col("_g") / folds)
    rem = F.col("_g") - q * folds
    r0 = F.col("_r") - 1
    big = rem * (q + 1)
    fold = F.when(r0 < big, F.floor(r0 / (q + 1))).otherwise(rem + F.floor((r0 - big) / q))
    return with_size.withColumn("fold", fold.cast("int")).drop("_r", "_g")


def _of_fold(values: list) -> Column:
    """The entry of a short list, one per fold, that belongs to the row's fold."""
    return F.get(F.array(*[F.lit(v) for v in values]), F.col("fold"))


def grid_search_bernoulli(docs: DataFrame, counts: DataFrame, alphas: list[float] | None = None,
                          folds: int = FOLDS, max_df: float = MAX_DOC_FRACTION) -> DataFrame:
    """Mean cross-validated accuracy per alpha and the best one (smallest on ties).

    ``docs`` holds ``song_id, label, fold`` of the training documents and
    ``counts`` one row per document and term with the same three columns.
    Without documents there is no accuracy and no row.
    """
    alphas = alphas or default_grid()
    sizes = {(r["label"], r["fold"]): r["n"] for r in docs.groupBy("label", "fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    classes = sorted({label for label, _ in sizes})
    result = "alpha double, mean_accuracy double, is_best boolean"
    if not classes:
        return docs.sparkSession.createDataFrame([], result)
    own = [[sizes.get((c, f), 0) for f in range(folds)] for c in classes]
    others = [[sum(row) - n for n in row] for row in own]

    per_term = counts.groupBy("term").agg(*[
        F.count_if((F.col("label") == c) & (F.col("fold") == f)).alias(f"d{i}_{f}")
        for i, c in enumerate(classes) for f in range(folds)])
    outside = [
        F.struct(F.lit(f).alias("fold"), *[
            sum((F.col(f"d{i}_{g}") for g in range(folds) if g != f), F.lit(0)).alias(f"o{i}") for i in range(len(classes))])
        for f in range(folds)]
    held = per_term.select("term", F.explode(F.array(*outside)).alias("held")).select("term", "held.*")
    found = sum((F.col(f"o{i}") for i in range(len(classes))), F.lit(0))
    limit = _of_fold([max_df * sum(row[f] for row in others) for f in range(folds)])
    vocabulary = stored(held.where((found > 0) & (found <= limit)), "fold-vocabularies")

    share = {(j, i): (F.col(f"o{i}") + a) / (_of_fold(others[i]) + 2 * a)
             for j, a in enumerate(alphas) for i in range(len(classes))}
    absent = {r["fold"]: r for r in vocabulary.groupBy("fold").agg(
        *[F.sum(F.log1p(-p)).alias(f"b{j}_{i}") for (j, i), p in share.items()]).collect()}
    model = vocabulary.select("term", "fold", *[(F.log(p) - F.log1p(-p)).alias(f"w{j}_{i}") for (j, i), p in share.items()])
    sums = counts.select("song_id", "term", "fold").join(model, ["term", "fold"]).groupBy("song_id").agg(
        *[F.sum(f"w{j}_{i}").alias(f"s{j}_{i}") for j, i in share])

    def right(j: int) -> Column:
        scores = [_of_fold([absent[f][f"b{j}_{i}"] if f in absent else 0.0 for f in range(folds)])
                  + F.coalesce(F.col(f"s{j}_{i}"), F.lit(0.0)) for i in range(len(classes))]
        return (argmax_label(scores, classes) == F.col("label")).cast("double")

    per_fold = docs.join(sums, "song_id", "left").groupBy("fold").agg(
        *[F.avg(right(j)).alias(f"a{j}") for j in range(len(alphas))]).collect()
    accuracy = [sum(r[f"a{j}"] for r in per_fold) / folds for j in range(len(alphas))]
    best = min(a for a, mean in zip(alphas, accuracy) if mean >= max(accuracy) - ACCURACY_TIE)
    return docs.sparkSession.createDataFrame(
        [(a, mean, a == best) for a, mean in zip(alphas, accuracy)], result)
