"""What the multinomial classifier says about songs that it was not fitted on.

Labelled songs are judged by models of the other folds.  That finds doubtful labels and
shows how far the classifier's scores can be trusted, as calibrated probabilities.
Songs of unlisted artists are judged by a model of all labelled songs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import artist_match_key
from cadence.operators.features import term_counts, term_frequencies
from cadence.operators.naive_bayes import held_out_multinomial_scores
from cadence.operators.scoring import TIE_TOLERANCE, class_scores, predict
from cadence.operators.tuning import FOLDS, assign_folds
from cadence.plans.classify import build_term_data, fit_multinomial, model_rows, published_split_docs, train_full_model
from cadence.sources.stored import stored

_SCORED = "song_id", "label", "classes", "scores", "n_terms"


def _scored(model, weights: DataFrame, docs: DataFrame) -> DataFrame:
    scored = class_scores(model, weights.select("song_id", "term", F.col("weight").alias("x")), docs)
    return scored.withColumn("classes", F.array(*map(F.lit, model.classes)).cast("array<int>")).select(*_SCORED)


def held_out_scores(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Scores of every song by a model of the other folds, its vocabulary included.

    ``rows`` holds ``song_id, label, cleaned_lyrics``.  ``scores`` follow ``classes``,
    the labels that the model knows; ``n_terms`` counts the song's terms that it knows.
    """
    placed = assign_folds(rows.select("song_id", "label")).select("song_id", "fold")
    texts = stored(rows.join(placed, "song_id"), "texts-by-fold")
    return stored(held_out_multinomial_scores(texts, folds), "held-out-scores")


def audit_genre_labels(songs: DataFrame) -> DataFrame:
    """Songs whose lyrics speak for another coarse genre than their own, judged without themselves.

    ``margin`` tells by how much the score of the ``prediction`` exceeds that of the song's
    group; it is null where the other folds lack that group.
    """
    rows = model_rows(songs)
    scored = held_out_scores(rows.select("song_id", F.col("group").alias("label"), "cleaned_lyrics")).where("n_terms > 0")
    best = F.array_max("scores")
    limit = best - TIE_TOLERANCE * F.abs(best)
    own = F.try_element_at("scores", F.nullif(F.array_position("classes", F.col("label")), F.lit(0)).cast("int"))
    first = F.array_position(F.transform("scores", lambda s: s >= F.col("limit")), F.lit(True)).cast("int")
    judged = scored.withColumns({"limit": limit, "own": own}).withColumn("first", first)
    wrong = judged.where("own is null or own < limit").select(
        "song_id", F.element_at("classes", F.col("first")).alias("prediction"), (F.element_at("scores", F.col("first")) - F.col("own")).alias("margin"))
    return rows.select("song_id", "genre", "group").join(wrong, "song_id")


def _shares(scored: DataFrame, classes: list[int]) -> DataFrame:
    """One row per song and class with ``raw``, its share of the exponentiated scores; 0 for unknown classes."""
    powers = scored.withColumn("powers", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))))
    powers = powers.withColumn("total", F.aggregate("powers", F.lit(0.0), lambda a, x: a + x)).withColumn("group", F.explode(F.array(*map(F.lit, classes))))
    power = F.try_element_at("powers", F.nullif(F.array_position("classes", F.col("group")), F.lit(0)).cast("int"))
    return powers.select("song_id", "label", "group", F.round(F.coalesce(power, F.lit(0.0)) / F.col("total"), 6).alias("raw"))


def fit_isotonic(x: np.ndarray, n: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing function closest to ``hits / n`` by weighted squares, as points to interpolate between.

    ``x`` is ascending.  Neighbours that would decrease are pooled until none does.
    """
    blocks: list[list] = []  # first and last x, rows and hits
    for at, rows, own in zip(x.tolist(), n.tolist(), hits.tolist()):
        blocks.append([at, at, rows, own])
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            _, last, rows, own = blocks.pop()
            blocks[-1][1:] = last, blocks[-1][2] + rows, blocks[-1][3] + own
    return np.array([b[:2] for b in blocks]).ravel(), np.repeat([b[3] / b[2] for b in blocks], 2)


def genre_probabilities(songs: DataFrame) -> DataFrame:
    """Calibrated ``probability`` of each coarse group for every test song; they sum to 1.

    Scores are turned into shares, and each class's shares into the part of training songs
    with such a share that are of the class.  Shares have six decimals, so these curves
    have a bounded number of points, whatever the number of songs.
    """
    docs = published_split_docs(songs)
    data = build_term_data(docs)
    model = fit_multinomial(data)
    if not model.classes:
        return docs.where(F.lit(False)).select("song_id", F.col("label").alias("group"), F.lit(0.0).alias("probability"))
    training = _shares(held_out_scores(docs.where("is_train").select("song_id", "label", "cleaned_lyrics")), model.classes)
    points = training.groupBy("group", "raw").agg(F.count("*").alias("n"), F.count_if(F.col("label") == F.col("group")).alias("hits")).orderBy("group", "raw").toArrow()
    of, raw, n, hits = (points[c].to_numpy() for c in ("group", "raw", "n", "hits"))
    curves = {c: fit_isotonic(raw[of == c], n[of == c], hits[of == c]) for c in model.classes}

    def calibrate(batches):
        for batch in batches:
            groups, shares = batch.column("group").to_numpy(), batch.column("raw").to_numpy()
            fitted = np.zeros(len(shares))
            for c, (x, y) in curves.items():
                if len(x):
                    fitted[groups == c] = np.interp(shares[groups == c], x, y)
            yield pa.RecordBatch.from_arrays([batch.column("song_id"), batch.column("group"), pa.array(fitted)], ["song_id", "group", "fitted"])

    tested = _scored(model, data.weights.where("not is_train"), data.docs.where("not is_train"))
    fitted = _shares(tested, model.classes).select("song_id", "group", "raw").mapInArrow(calibrate, "song_id long, group int, fitted double")
    fitted = stored(fitted, "fitted-shares")
    sums = fitted.groupBy("song_id").agg(F.sum("fitted").alias("total"))
    probability = F.when(F.col("total") > 0, F.col("fitted") / F.nullif("total", F.lit(0.0))).otherwise(1 / len(model.classes))
    return fitted.join(sums, "song_id").select("song_id", "group", probability.alias("probability"))


def place_unlisted_artists(artists: DataFrame, latest: DataFrame, new_songs: DataFrame, training: DataFrame) -> DataFrame:
    """A coarse ``group`` for every catalog artist that no list names: the commonest among their songs.

    ``latest`` holds the latest fetch of each song, ``new_songs`` its cleaned text and
    ``training`` the classifier's input.  Songs without a known term say nothing.
    """
    listed = artists.select(artist_match_key(F.col("artist")).alias("artist"))
    unlisted = latest.select("song_id", artist_match_key(F.col("artist_name")).alias("artist")).where("artist != ''").join(listed, "artist", "left_anti")
    songs = stored(new_songs.join(unlisted, "song_id"), "unlisted-songs")
    model = train_full_model(training)
    weights = stored(term_frequencies(term_counts(songs), model.vocabulary).select("song_id", "term", F.col("weight").alias("x")), "term-weights")
    judged = songs.select("song_id", "artist").join(weights, "song_id", "left_semi")
    votes = predict(model.model, weights, judged).groupBy("artist", "prediction").agg(F.count("*").alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("less"), F.col("prediction").cast("int").alias("group"))).alias("most")
    return votes.groupBy("artist").agg(F.sum("n").alias("songs"), most).select("artist", "songs", "most.group", (-F.col("most.less") / F.col("songs")).alias("share"))
