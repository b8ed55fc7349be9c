"""Unigram and bigram term features with a document-frequency pruned vocabulary.

Terms are counted inside each document's row (sort and run-length count), so
counting needs no shuffle.  Fitting the vocabulary is one aggregate by term
with map-side combining; weighting joins the counts to the vocabulary, and
adaptive execution broadcasts the vocabulary when it is small and splits
skewed term partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import run_counts, run_starts, term_tokens, unigrams_and_bigrams

MAX_DOC_FRACTION = 0.5
APPROX_RSD = 0.01


def term_counts(df: DataFrame, key: str = "song_id", text: str = "cleaned_lyrics", carry: tuple = ()) -> DataFrame:
    """One row per (key, term) with n, the term's count in that text.

    ``carry`` names columns, such as a label or a split, that the terms of a text keep.

    Each step is its own column so that array lambdas read materialized
    arrays: tokens, then terms, then the sorted terms and their run starts.
    """
    return (
        df.where(F.col(text).isNotNull())
        .select(key, *carry, term_tokens(F.col(text)).alias("_tokens"))
        .select(key, *carry, F.sort_array(unigrams_and_bigrams(F.col("_tokens"))).alias("_sorted"))
        .select(key, *carry, "_sorted", run_starts(F.col("_sorted")).alias("_starts"))
        .select(key, *carry, F.inline(run_counts(F.col("_sorted"), F.col("_starts"))))
        .withColumnRenamed("value", "term")
    )


def fit_vocabulary(train_counts: DataFrame, n_train, max_df: float = MAX_DOC_FRACTION) -> DataFrame:
    """Terms found in at most ``max_df`` of the training documents, with their df.

    ``n_train`` is the number of training documents (a number or a scalar
    Column), including documents without any term.
    """
    return (
        train_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        .where(F.col("df") <= F.lit(max_df) * n_train)
    )


def term_frequencies(counts: DataFrame, vocabulary: DataFrame, key: str = "song_id") -> DataFrame:
    """Counts of vocabulary terms, L2-normalized per document; no IDF."""
    kept = counts.join(vocabulary.select("term"), "term", "left_semi")
    norm = F.sqrt(F.sum(F.col("n") * F.col("n")).over(Window.partitionBy(key)))
    return kept.select(*[c for c in counts.columns if c != "n"], (F.col("n") / norm).alias("weight"))


def term_presence(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """1.0 for every vocabulary term present in a document."""
    kept = counts.join(vocabulary.select("term"), "term", "left_semi")
    return kept.select(*[c for c in counts.columns if c != "n"], F.lit(1.0).alias("value"))


def approx_vocabulary_size(counts: DataFrame, by: str = "group", rsd: float = APPROX_RSD) -> DataFrame:
    """Per class, a HyperLogLog estimate of its distinct terms."""
    return counts.groupBy(by).agg(F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms"))
