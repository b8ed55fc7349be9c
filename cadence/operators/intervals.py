"""Confidence intervals of classification reports.

A report depends on its confusion counts alone, so drawing the test songs anew with
replacement is drawing the counts from a multinomial distribution.  The work does not
grow with the number of songs.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 20_000
COVERAGE = (2.5, 97.5)  # percentiles


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(np.broadcast(part, whole).shape), where=whole > 0)


def f1_rows(counts: np.ndarray) -> np.ndarray:
    """F1 per class, accuracy, and macro and weighted F1 of each confusion matrix (draw, label, prediction)."""
    right, support, total = np.diagonal(counts, axis1=1, axis2=2), counts.sum(axis=2), counts.sum(axis=(1, 2))
    f1 = _ratio(2.0 * right, support + counts.sum(axis=1))
    return np.column_stack([f1, right.sum(axis=1) / total, f1.mean(axis=1), (f1 * support).sum(axis=1) / total])


def _intervals(seed: int, draws: int):
    def of_model(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["label", "prediction"])
        classes = sorted(set(cells["label"]))
        n = cells["n"].to_numpy()
        random = np.random.default_rng([seed, zlib.crc32(key[0].encode())])
        drawn = random.multinomial(n.sum(), n / n.sum(), draws).reshape(draws, len(classes), len(classes))
        low, high = np.percentile(f1_rows(drawn), COVERAGE, axis=0)
        names = cells.drop_duplicates("label")["row_name"].tolist() + ["accuracy", "macro avg", "weighted avg"]
        return pd.DataFrame({"model": key[0], "row_name": names, "low": low, "high": high})

    return of_model


def report_intervals(reports: DataFrame, cells: DataFrame, seed: int, draws: int = DRAWS) -> DataFrame:
    """The reports' ``f1`` and ``support`` with ``low`` and ``high``, the bounds of a 95% interval.

    ``cells`` holds each model's confusion counts, zero cells included.
    """
    named = cells.select("model", "label", "prediction", "n", F.coalesce("label_name", F.col("label").cast("string")).alias("row_name"))
    bounds = named.groupBy("model").applyInPandas(_intervals(seed, draws), "model string, row_name string, low double, high double")
    return reports.join(bounds, ["model", "row_name"]).select("model", "row_name", "f1", "low", "high", "support")
