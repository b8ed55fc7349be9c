"""Confusion counts and classification reports from prediction tables.

Predictions hold ``label, prediction`` (and optionally a ``model`` column to
report several classifiers at once).  Everything is an aggregate over the
predictions followed by work on tables of at most K x K rows per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.stored import stored


def group_names(genre_map: DataFrame) -> DataFrame:
    """Distinct (group, group_name) pairs of the genre map."""
    return genre_map.select(F.col("group").alias("label"), F.col("group_name").alias("label_name")).dropDuplicates(["label"])


def confusion_matrix(predictions: DataFrame, genre_map: DataFrame, by: list | tuple = ()) -> DataFrame:
    """Counts of true by predicted label over the classes seen, zero cells included.

    The counts are stored, so that the classifiers behind the predictions run once.
    """
    by = list(by)
    counts = stored(predictions.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n")), "outcomes")
    classes = counts.select(*by, F.explode(F.array("label", "prediction")).alias("c")).where(F.col("c").isNotNull())
    grid = (
        classes.groupBy(*by).agg(F.array_sort(F.collect_set("c")).alias("cs"))
        .select(*by, F.explode("cs").alias("label"), "cs")
        .select(*by, "label", F.explode("cs").alias("prediction"))
    )
    cells = grid.join(counts, [*by, "label", "prediction"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    named = cells.join(F.broadcast(group_names(genre_map)), "label", "left")
    return named.select(*by, "label", "label_name", "prediction", "n")


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_report(predictions: DataFrame, genre_map: DataFrame, by: list | tuple = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    return report_of(confusion_matrix(predictions, genre_map, by), genre_map, by)


def report_of(cells: DataFrame, genre_map: DataFrame, by: list | tuple = ()) -> DataFrame:
    """The report's rows from the cells of a confusion matrix."""
    by = list(by)
    truth = cells.groupBy(*by, "label").agg(F.sum("n").alias("support"),
                                           F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = cells.groupBy(*by, F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    names = group_names(genre_map)
    per_class = (
        truth.join(predicted, [*by, "label"])
        .join(F.broadcast(names), "label", "left")
        .select(
            *by,
            F.coalesce(F.col("label_name"), F.col("label").cast("string")).alias("row_name"),
            _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
            _ratio(F.col("tp"), F.col("support")).alias("recall"),
            F.col("support").cast("long").alias("support"),
            "tp",
        )
        .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )
    totals = per_class.groupBy(*by).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    n = F.col("n")
    accuracy = totals.select(*by, F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
                             F.lit(None).cast("double").alias("recall"), _ratio(F.col("correct"), n).alias("f1"),
                             n.cast("long").alias("support"))
    macro = totals.select(*by, F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"),
                          F.col("mr").alias("recall"), F.col("mf").alias("f1"), n.cast("long").alias("support"))
    weighted = totals.select(*by, F.lit("weighted avg").alias("row_name"), _ratio(F.col("wp"), n).alias("precision"),
                             _ratio(F.col("wr"), n).alias("recall"), _ratio(F.col("wf"), n).alias("f1"),
                             n.cast("long").alias("support"))
    rows = per_class.select(*by, "row_name", "precision", "recall", "f1", "support")
    # Without any prediction there is nothing to report.
    return rows.unionByName(accuracy).unionByName(macro).unionByName(weighted).where(F.col("support").isNotNull())


def model_reports(predictions: dict, genre_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classification reports and confusion counts of several named classifiers."""
    tagged = None
    for name, frame in predictions.items():
        part = frame.select(F.lit(name).alias("model"), "label", "prediction")
        tagged = part if tagged is None else tagged.unionByName(part)
    cells = confusion_matrix(tagged, genre_map, ["model"])
    return report_of(cells, genre_map, ["model"]), cells
