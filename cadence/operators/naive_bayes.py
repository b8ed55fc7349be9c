"""Multinomial and Bernoulli Naive Bayes with a uniform class prior, as table jobs.

Fitting is one aggregate of training features by term, pivoted over the
classes; the result is a LinearModel scored like any other.  Features carry
the label of their document, so no join is needed to learn it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.features import MAX_DOC_FRACTION, term_counts
from cadence.operators.scoring import LinearModel, no_model
from cadence.sources.stored import stored

ALPHA = 0.02864


def _per_class_sums(rows: DataFrame, classes: list, value) -> DataFrame:
    """term plus one summed column per class (0 where the class never has the term)."""
    sums = [F.sum(F.when(F.col("label") == c, value).otherwise(0.0)).alias(f"_c{i}") for i, c in enumerate(classes)]
    return stored(rows.groupBy("term").agg(*sums), "class-sums")


def fit_multinomial_nb(weights: DataFrame, classes: list, vocabulary_size: int, alpha: float = ALPHA) -> LinearModel:
    """w_ct = ln((N_ct + alpha) / (N_c + alpha * V)) with N the summed training weights.

    ``weights`` holds ``label, term, weight`` of training documents restricted
    to the vocabulary, ``classes`` the sorted labels of all of them.
    """
    if not classes:
        return no_model(weights)
    sums = _per_class_sums(weights, classes, F.col("weight"))
    totals = sums.agg(*[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(len(classes))]).first()
    denominators = [math.log((totals[f"_c{i}"] or 0.0) + alpha * vocabulary_size) if vocabulary_size else 0.0
                    for i in range(len(classes))]
    w = F.array(*[F.log(F.col(f"_c{i}") + alpha) - F.lit(d) for i, d in enumerate(denominators)])
    return LinearModel(classes, [0.0] * len(classes), sums.select("term", w.alias("w")))


def held_out_multinomial_scores(texts: DataFrame, folds: int, alpha: float = ALPHA, max_df: float = MAX_DOC_FRACTION) -> DataFrame:
    """Scores of every song by the multinomial model of the other folds, its vocabulary included.

    ``texts`` holds ``song_id, label, fold, cleaned_lyrics`` with one row per song.  The result is
    what fitting and scoring fold by fold gives, but terms are brought together once for all folds:
    the models differ only in which songs they add up and in which terms are too common.
    ``scores`` follow ``classes``, the labels that the other folds have; ``n_terms`` counts the
    song's terms that they know.
    """
    docs = texts.select("song_id", "label", "fold")
    sizes = {(r["label"], r["fold"]): r["n"] for r in docs.groupBy("label", "fold").agg(F.count("*").alias("n")).collect()}
    labels = sorted({label for label, _ in sizes})
    known = [[c for c in labels if any(sizes.get((c, g)) for g in range(folds) if g != f)] for f in range(folds)]
    limits = [max_df * sum(n for (_, g), n in sizes.items() if g != f) for f in range(folds)]
    counts = stored(term_counts(texts, carry=("label", "fold")), "terms")

    # Whether the other folds use a term: 0 they lack it, 1 they do, 2 it is too common there.
    found = counts.groupBy("term").agg(*[F.count_if(F.col("fold") != f).alias(f"d{f}") for f in range(folds)])
    uses = F.array(*[F.when(F.col(f"d{f}") == 0, 0).when(F.col(f"d{f}") > limits[f], 2).otherwise(1) for f in range(folds)])
    kinds = found.select("term", uses.alias("uses")).groupBy(F.when(F.array_contains("uses", 2), F.col("term")).alias("term"), "uses").agg(F.count("*").alias("n")).collect()
    vocabulary = [sum(r["n"] for r in kinds if r["uses"][f] == 1) for f in range(folds)]
    # Few terms are too common: at most as many as some average songs have.
    common = counts.sparkSession.createDataFrame(
        [(r["term"], [f for f in range(folds) if r["uses"][f] == 2]) for r in kinds if r["term"] is not None], "term string, common array<int>")

    def without_common(terms: DataFrame) -> DataFrame:
        joined = terms.join(F.broadcast(common), "term", "left")
        return joined.withColumn("common", F.coalesce("common", F.array().cast("array<int>"))).where(F.size("common") < folds)

    def over_used(value) -> list:
        return [F.sum(F.when(~F.array_contains("common", f), value).otherwise(0)) for f in range(folds)]

    lengths = stored(without_common(counts).groupBy("song_id", "label", "fold").agg(
        F.array(*over_used(F.col("n") * F.col("n"))).alias("squares"), F.array(*over_used(F.col("n"))).alias("words")), "song-lengths")
    weight = [F.col("words")[f] / F.sqrt(F.nullif(F.col("squares")[f], F.lit(0))) for f in range(folds)]
    totals = {r["label"]: r for r in lengths.groupBy("label").agg(
        *[F.sum(F.when(F.col("fold") != f, weight[f])).alias(f"t{f}") for f in range(folds)]).collect()}

    terms = without_common(term_counts(texts.select("song_id", "cleaned_lyrics").join(lengths.drop("words"), "song_id"), carry=("label", "fold", "squares")))
    same_term = Window.partitionBy("term")
    weight = [F.col("n") / F.sqrt(F.nullif(F.col("squares")[f], F.lit(0))) for f in range(folds)]
    sums = {f"s{f}_{i}": F.sum(F.when((F.col("label") == c) & (F.col("fold") != f), weight[f]).otherwise(0.0)).over(same_term)
            for f in range(folds) for i, c in enumerate(labels)}
    own = terms.withColumns(sums).where(~F.array_contains("common", F.col("fold"))).select("song_id", "n", *[
        F.get(F.array(*[F.col(f"s{f}_{i}") for f in range(folds)]), F.col("fold")).alias(f"s{i}") for i in range(len(labels))])
    scored = own.where(sum((F.col(f"s{i}") for i in range(len(labels))), F.lit(0.0)) > 0).groupBy("song_id").agg(
        F.count("*").alias("n_terms"), F.sum("n").alias("words"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        *[F.sum(F.col("n") * F.log(F.col(f"s{i}") + alpha)).alias(f"s{i}") for i in range(len(labels))])

    def score(f: int, c):
        total = (totals[c][f"t{f}"] if c in totals else 0.0) or 0.0
        below = math.log(total + alpha * vocabulary[f]) if vocabulary[f] else 0.0
        return F.coalesce((F.col(f"s{labels.index(c)}") - below * F.col("words")) / F.sqrt("squares"), F.lit(0.0))

    def of_fold(values: list, kind: str):
        return F.get(F.array(*[F.array(*v).cast(kind) for v in values]), F.col("fold"))

    return docs.join(scored, "song_id", "left").select(
        "song_id", "label", of_fold([[F.lit(c) for c in cs] for cs in known], "array<int>").alias("classes"),
        of_fold([[score(f, c) for c in cs] for f, cs in enumerate(known)], "array<double>").alias("scores"),
        F.coalesce("n_terms", F.lit(0)).alias("n_terms"))


def fit_bernoulli_nb(presence: DataFrame, sizes: dict, alpha: float = ALPHA) -> LinearModel:
    """w_ct = ln(p_ct / (1 - p_ct)) and b_c = sum over the vocabulary of ln(1 - p_ct).

    ``p_ct = (D_ct + alpha) / (D_c + 2 alpha)`` with D document counts;
    ``presence`` holds ``label, term`` of training documents restricted to the
    vocabulary, every vocabulary term occurs in it, and ``sizes`` holds the
    number of training documents of each label.
    """
    classes = sorted(sizes)
    if not classes:
        return no_model(presence)
    counts = _per_class_sums(presence, classes, F.lit(1.0))
    p = [(F.col(f"_c{i}") + alpha) / F.lit(sizes[c] + 2 * alpha) for i, c in enumerate(classes)]
    absent = counts.agg(*[F.sum(F.log1p(-x)).alias(f"_q{i}") for i, x in enumerate(p)]).first()
    intercepts = [float(absent[f"_q{i}"] or 0.0) for i in range(len(classes))]
    return LinearModel(classes, intercepts, counts.select("term", F.array(*[F.log(x) - F.log1p(-x) for x in p]).alias("w")))


def distinctive_terms(model: LinearModel, k: int = 20) -> DataFrame:
    """Per class, the ``k`` terms that are likelier in it than in any other class by the largest factor.

    ``model`` is a multinomial one, whose weights are log probabilities.  Scores
    that differ only by rounding tie, and ties go by term.  One class alone has
    nothing to be set apart from and gives no rows.
    """
    def lead(i: int):
        rest = [F.col("w")[j] for j in range(len(model.classes)) if j != i]
        return F.col("w")[i] - (F.greatest(*rest) if len(rest) > 1 else rest[0])

    if len(model.classes) < 2:
        return model.weights.where(F.lit(False)).select(
            F.lit(0).alias("group"), F.lit(0).alias("rank"), "term", F.lit(0.0).alias("score"))
    leads = F.array(*[F.struct(F.lit(c).alias("group"), lead(i).alias("score")) for i, c in enumerate(model.classes)])
    scored = model.weights.select("term", F.explode(leads).alias("lead")).select("lead.group", "term", "lead.score")
    order = Window.partitionBy("group").orderBy(F.round("score", 9).desc(), "term")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("group", "rank", "term", "score")
