"""Draw the documents that read most like a target collection.

Every run of one to three words falls into one of 10,000 buckets.  A bucket's gain
tells how much commoner it is in the target than in the documents, and a document
weighs the sum of its gains.  Seeded Gumbel noise on the weights turns taking the
highest scores into drawing without replacement.

The last score drawn is found by quickselect over the stored scores: random pivot
keys, exact counts of what lies before, at and after each, and on with the range
that holds the wanted place.  Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.text_arrays import LETTER_OR_DIGIT
from cadence.llm.word_lists import word_lists, word_table
from cadence.operators.ranking import exact_row_numbers
from cadence.sources.stored import stored
from cadence.sources.tables import read_table

BUCKETS = 10_000
PERCENT, LEAST_WORDS = 5, 20  # share of the documents drawn, of those with enough words
SEED = 42
PIVOTS = 64  # random keys tried in each step of the selection

_TABLE = word_table(LETTER_OR_DIGIT)
_LAST_ID = (1 << 63) - 1


def word_run_buckets(text: bytes | None):
    """For each stretch of the text: how many words it has, and the buckets of the runs that end in it."""
    for seen, words in word_lists(text, _TABLE, overlap=2):
        spaced = list(map(b" ".__add__, words))
        runs = [list(map(crc32, words))]
        for k in (1, 2):  # a run's checksum goes on from that of the run without its last word
            runs.append(list(map(crc32, spaced[k:], runs[-1])))
        sums = [np.array(run[max(seen - k, 0) :], np.int64) for k, run in enumerate(runs)]
        yield len(words) - seen, np.concatenate(sums) % BUCKETS


def _count(batches):
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            for _, found in word_run_buckets(text.as_py()):
                counts += np.bincount(found, minlength=BUCKETS)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(BUCKETS)), "n": pa.array(counts)})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of column ``text`` fall into each bucket."""
    found = texts.select(F.col("text").cast("binary")).mapInArrow(_count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's smoothed frequency ratio, rounded down."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1) * all_documents / ((s + 1) * all_target) for s, t in zip(documents.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches):
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for k, text in enumerate(batch.column("text")):
                for n_words, found in word_run_buckets(text.as_py()):
                    sums[:, k] += n_words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def score_documents(documents: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score``.

    A text that is null or has no words weighs 0.  The noise depends on seed and doc_id alone.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighed = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        _weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    return weighed.withColumn("score", F.col("weight") + noise)


def _key(score, doc_id) -> Column:
    """Smaller keys are drawn first; a missing doc_id comes last."""
    return F.struct((-score).alias("a"), F.coalesce(doc_id, F.lit(_LAST_ID)).alias("b"))


def kth_key(keys: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The k-th smallest struct (a, b) in column ``key``, counted from 1; repeats count."""
    def literal(key: tuple[int, int]) -> Column:
        return F.struct(F.lit(key[0]).cast("long").alias("a"), F.lit(key[1]).cast("long").alias("b"))

    inside, step = keys, 0
    while True:
        tried = inside.orderBy(F.xxhash64("key", F.lit(step)), "key").limit(pivots).select("key.a", "key.b").collect()
        tried = sorted({(row.a, row.b) for row in tried})
        place = sum(((F.col("key") >= literal(p)).cast("int") + (F.col("key") > literal(p)).cast("int") for p in tried), F.lit(0))
        for row in inside.groupBy(place.alias("place")).count().orderBy("place").collect():
            if k <= row["count"]:
                break
            k -= row["count"]
        if row.place % 2:
            return tried[row.place // 2]
        before, after = row.place // 2 - 1, row.place // 2
        if before >= 0:
            inside = inside.where(F.col("key") > literal(tried[before]))
        if after < len(tried):
            inside = inside.where(F.col("key") < literal(tried[after]))
        step += 1


def rank_drawn(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank`` (1, 2, 3 ...) to the highest scores, ties to the smaller doc_id; null for the rest.

    ``percent`` of the rows with ``least_words`` words are drawn, rounded down.  Rows
    that repeat a doc_id each count, and get ranks next to each other.
    """
    scored = stored(scored, "scores")
    fit = F.col("n_words") >= least_words
    wanted = percent * scored.where(fit).count() // 100
    none = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", none)
    key = _key(F.col("score"), F.col("doc_id"))
    a, b = kth_key(scored.where(fit).select(key.alias("key")), wanted)
    drawn = fit & ((-F.col("score") < a) | ((-F.col("score") == a) & (F.coalesce("doc_id", F.lit(_LAST_ID)) <= b)))
    ranked = exact_row_numbers(scored.where(drawn), [-F.col("score"), F.coalesce("doc_id", F.lit(_LAST_ID))], name="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.select(*scored.columns, "rank").union(scored.where(~drawn).select("*", none))


def draw_documents(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """The documents drawn, with their columns as they are; rows that share a doc_id are drawn together."""
    drawn = rank_drawn(score_documents(documents, target, seed), percent, least_words).where("rank is not null")
    return documents.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi").select(*documents.columns)


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the benchmark texts, and the twentieth drawn by it."""
    documents, target = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return rank_drawn(score_documents(documents, target)).select("doc_id", "n_features", "weight", "score", "rank")
