"""Score texts for toxicity with a classifier that is indifferent to group names.

A logistic model over words and word beginnings, so that compounds and inflected
forms of an insult count too.  Labelled texts that name a group are paired with
copies that name another one instead, and the model is penalised for every change
of its score between the two, by the name's word or its beginnings.  Neutral mentions of a group therefore carry no
weight of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.text_arrays import LETTER_OR_DIGIT, chunks, pair_hashes, words
from cadence.sources.tables import read_table

SAMPLE_ROWS = 20_000  # labelled rows that the model is fitted on, about
FEATURES, LEAST_TEXTS = 400, 5  # in the model, and texts that one must occur in
BEGINNINGS = (4, 5)  # bytes
RIDGE, INDIFFERENCE = 1e-4, 10.0  # weights of squared coefficients and of squared score changes
THRESHOLD = 0.3

# Words that name groups of people; those of one line stand in for each other.
GROUP_NAMES = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "queer"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino", "indigenous"), ("africans", "europeans", "asians", "americans"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("immigrants", "natives"), ("disabled", "deaf", "blind"), ("old", "young"),
)
_SLOTS = 1 << 20


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the texts' words, then of their beginnings, each with the row it is from."""
    found = words(texts, LETTER_OR_DIGIT)
    row = np.repeat(np.arange(len(texts)), found.counts)
    yield found.hashes, row
    for size in BEGINNINGS:
        longer = found.ends - found.starts > size
        yield pair_hashes(found.hashes_to(np.minimum(found.starts + size, found.ends))[longer], np.uint64(size)), row[longer]


def _word_labels(batches):
    """For each feature, in how many texts of either label it occurs."""
    for batch in chunks(batches, "text"):
        toxic = batch.column("toxic").to_numpy()
        hashes, row = (np.concatenate(x) for x in zip(*_features(batch.column("text"))))
        order = np.lexsort((row, hashes))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        unique, inverse = np.unique(hashes[new], return_inverse=True)
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(unique.view(np.int64)), "texts": pa.array(np.bincount(inverse, minlength=len(unique)).astype(np.int64)),
            "toxic": pa.array(np.bincount(inverse, toxic[row[new]], len(unique)).astype(np.int64))})


class ToxicityModel:
    def __init__(self, features: np.ndarray):
        self.features = np.sort(features)
        self.weights, self.bias = np.zeros(len(features)), 0.0
        self.maybe = np.zeros(_SLOTS, bool)
        self.maybe[self.features % np.uint64(_SLOTS)] = True

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, feature) pairs, by text."""
        found = []
        for hashes, row in _features(texts):
            at = np.flatnonzero(self.maybe[hashes % np.uint64(_SLOTS)])
            feature = np.minimum(np.searchsorted(self.features, hashes[at]), len(self.features) - 1)
            own = self.features[feature] == hashes[at]
            found.append(row[at[own]] * len(self.features) + feature[own])
        return np.divmod(np.unique(np.concatenate(found)), len(self.features))

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, feature = self.occurrences(texts)
        return 1 / (1 + np.exp(-self.bias - np.bincount(row, self.weights[feature], len(texts))))

    def swaps(self, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """For texts that name a group, how features change with another name in its place, by the root of the number of texts."""
        hashes, of = (np.concatenate(x) for x in zip(*_features(pa.array([name for names in GROUP_NAMES for name in names]))))
        place = np.searchsorted(self.features, hashes)
        marks = np.zeros((of.max() + 1, len(self.features) + 1))
        marks[of, place] = 1
        texts = np.bincount(feature, minlength=len(self.features))[place[: len(marks)]]  # whole words come first
        changes, first = [], 0
        for names in GROUP_NAMES:
            own = range(first, first + len(names))
            changes += [(marks[b] - marks[a]) * texts[a] ** 0.5 for a in own for b in own if a != b and texts[a]]
            first += len(names)
        return np.array(changes).reshape(-1, len(self.features) + 1)

    def fit(self, row: np.ndarray, feature: np.ndarray, toxic: np.ndarray, steps: int = 25) -> None:
        """Newton steps on log loss, ridge and the swaps' squared score changes."""
        size, n = len(self.features), len(toxic)
        present = np.zeros((n, size + 1))
        present[row, feature] = present[:, -1] = 1
        changes = self.swaps(row, feature)
        penalty = np.diag(np.append(np.full(size, RIDGE), 1e-9)) + changes.T @ changes * (INDIFFERENCE / n)
        at = np.zeros(size + 1)
        for _ in range(steps):
            score = 1 / (1 + np.exp(-np.clip(present @ at, -30, 30)))
            slope = present.T @ (score - toxic) / n + penalty @ at
            bend = present.T @ (present * (score * (1 - score) / n)[:, None]) + penalty
            move = np.linalg.solve(bend + 1e-9 * np.eye(size + 1), slope)
            at -= move * min(1.0, 5 / np.abs(move).max())
            if np.abs(move).max() < 1e-4:
                break
        self.weights, self.bias = at[:-1], at[-1]


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from about ``sample_rows`` labelled documents; null texts and labels teach nothing.

    Without a labelled text, the model finds no text toxic.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    share = min(1.0, sample_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("long").alias("toxic"))
    counts = sample.mapInArrow(_word_labels, "word long, texts long, toxic long").groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    total = sample.agg(F.count("*").alias("n"), F.avg("toxic").alias("rate")).first()
    names = {int(h) for hashes, _ in _features(pa.array([name for group in GROUP_NAMES for name in group])) for h in hashes}
    if not total.n:
        model = ToxicityModel(np.array(sorted(names), np.uint64))
        model.bias = -30.0
        return model
    surprise = F.abs(F.col("toxic") - F.col("texts") * total.rate) / F.sqrt(F.col("texts") * total.rate * (1 - total.rate) + 1)
    telling = counts.where(F.col("texts") >= LEAST_TEXTS).orderBy(F.desc(surprise), "word").limit(FEATURES).collect()
    model = ToxicityModel(np.array(sorted({r.word % 2**64 for r in telling} | names), np.uint64))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def sparse(batches):
        for batch in chunks(batches, "text"):
            row, feature = shared.value.occurrences(batch.column("text"))
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "features": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(feature, pa.int64()))})

    rows = sample.mapInArrow(sparse, "toxic long, features array<long>").toArrow().combine_chunks()
    features = rows["features"].combine_chunks()
    sizes = np.diff(features.offsets.to_numpy()) if len(features) else np.zeros(0, int)
    model.fit(np.repeat(np.arange(len(sizes)), sizes), features.flatten().to_numpy(), rows["toxic"].to_numpy())
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted``; a null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(shared.value.scores(batch.column("text")))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels of three quarters of them."""
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
