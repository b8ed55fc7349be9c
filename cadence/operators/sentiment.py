"""Line sentiment from a word lexicon, and per-song sentiment shares.

Scores use a compound normalisation ``s / sqrt(s^2 + 15)`` of the summed word
valences ``s``, so a line's score lies in [-1, 1].  Two scorers exist:

* without context words, ``s`` is the sum of lexicon valences of the line's words;
* with them, valences are adjusted for context first, in the manner of
  rule-based lexicon analysers: an ALL-CAPS word in a mixed-case line is
  emphasised, an intensifier or a softener in the three preceding words
  raises or lowers it, a negation in the three preceding words flips and
  damps it, words before "but" count half and words after it count one and
  a half, and exclamation and question marks emphasise the total.

The context words are a table of ``word`` and ``effect`` (intensifier, softener or
negation).  Words that end in "n't" are negations too.

A lexicon whose size is checked to be small is inlined and applied inside the
song's row; a larger one is joined to the words of each line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import WHITESPACE, word_tokens
from cadence.operators.lines import filter_lyric_lines, line_features, split_lines
from cadence.operators.lookups import LITERAL_LIMIT, mapped, word_map

NORMALIZATION = 15.0
POSITIVE_AT = 0.5
NEGATIVE_AT = -0.5
MIN_SPACES = 2

# Context rules of the contextual scorer: emphasis constants.
CAPS_EMPHASIS = 0.733
BOOST = 0.293
BOOST_DISTANCE_SCALE = (1.0, 0.95, 0.9)
NEGATION_SCALE = -0.74
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_EMPHASIS = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_EMPHASIS = 0.18
MANY_QUESTIONS_EMPHASIS = 0.96

# How the effects of context words are coded next to the words of a line; other words have 0.
EFFECTS = {"intensifier": 1.0, "softener": 2.0, "negation": 3.0}


def has_min_spaces(line: Column, n: int = MIN_SPACES) -> Column:
    """True when the line holds at least ``n`` space characters."""
    return (F.char_length(line) - F.char_length(F.regexp_replace(line, " ", ""))) >= n


def compound(s: Column) -> Column:
    return F.round(s / F.sqrt(s * s + F.lit(NORMALIZATION)), 4)


def _total(values) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def plain_line_score(line: Column, valences: dict) -> Column:
    """Summed valences of the line's tokens, normalised into [-1, 1]."""
    return compound(_total(F.transform(word_tokens(line), lambda t: mapped(t, valences, F.lit(0.0)))))


def with_valences(lines: DataFrame, words: str, lexicon: DataFrame, keys: list, limit: int = LITERAL_LIMIT,
                  out: str = "_valences") -> DataFrame:
    """Add the valence of every word of an array column, 0 for words outside the lexicon.

    ``keys`` identify a row.  A lexicon of more than ``limit`` words is joined
    to the distinct words of each row instead of being inlined.
    """
    valences = _valences(lexicon, limit)
    if valences is not None:
        return lines.withColumn(out, F.transform(words, lambda w: mapped(w, valences, F.lit(0.0))))
    entries = lexicon.where(F.col("word").isNotNull()).groupBy("word").agg(F.first("valence").cast("double").alias("valence"))
    known = lines.select(*keys, F.explode(F.array_distinct(words)).alias("word")).join(entries, "word").groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "valence"))).alias("_known"))
    return lines.join(known, keys, "left").withColumn(
        out, F.transform(words, lambda w: F.coalesce(F.element_at("_known", w), F.lit(0.0)))).drop("_known")


def line_scores(lines: DataFrame, lexicon: DataFrame, context: DataFrame | None, keys: list, limit: int = LITERAL_LIMIT) -> DataFrame:
    """Add ``score`` to rows of one ``line`` each; without ``context`` words no context rule applies."""
    if context is None:
        tokens = lines.withColumn("_tokens", word_tokens(F.col("line")))
        scored = with_valences(tokens, "_tokens", lexicon, keys, limit)
        return scored.withColumn("score", compound(_total("_valences"))).drop("_tokens", "_valences")
    return contextual_scores(lines, lexicon, context, keys, limit)


def contextual_scores(lines: DataFrame, lexicon: DataFrame, context: DataFrame, keys: list, limit: int = LITERAL_LIMIT,
                      line: str = "line", out: str = "score") -> DataFrame:
    """Score a DataFrame with one line per row using the context rules.

    Each intermediate array is its own column, so the per-word lambda reads
    materialized arrays instead of recomputing them for every word.
    """
    words = F.filter(F.split(F.col(line), f"{WHITESPACE}+", -1), lambda w: w != "")
    df = lines.withColumn("_bare", F.transform(words, lambda w: F.regexp_replace(w, r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", "")))
    df = df.withColumn("_low", F.transform("_bare", lambda w: F.lower(w))).withColumn(
        "_caps", F.transform("_bare", lambda w: w.rlike(r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$")))
    df = df.withColumn("_mixed", F.exists("_caps", lambda c: c) & F.exists("_caps", lambda c: ~c)).withColumn(
        "_but", F.array_position("_low", "but") - 1)  # 0-based, -1 when absent
    df = with_valences(df, "_low", lexicon, keys, limit)
    codes = F.coalesce(*[F.when(F.col("effect") == effect, F.lit(code)) for effect, code in EFFECTS.items()], F.lit(0.0))
    df = with_valences(df, "_low", context.select("word", codes.alias("valence")), keys, limit, out="_effects")
    low, effects, caps, mixed, but_at = (F.col(c) for c in ("_low", "_effects", "_caps", "_mixed", "_but"))

    def has(effect: str, i: Column) -> Column:
        return F.coalesce(F.get(effects, i) == EFFECTS[effect], F.lit(False))

    def adjusted(v: Column, i: Column) -> Column:
        sign = F.signum(v)
        v = v + F.when(mixed & F.get(caps, i), sign * CAPS_EMPHASIS).otherwise(0.0)
        for distance, scale in enumerate(BOOST_DISTANCE_SCALE, start=1):
            boost = F.when(has("intensifier", i - distance), 1.0).when(has("softener", i - distance), -1.0).otherwise(0.0)
            v = v + boost * sign * BOOST * scale
        negated = F.lit(False)
        for distance in range(1, 4):
            negated = negated | has("negation", i - distance) | F.coalesce(F.get(low, i - distance).endswith("n't"), F.lit(False))
        v = F.when(negated, v * NEGATION_SCALE).otherwise(v)
        contrast = F.when(but_at < 0, 1.0).when(i < but_at, BEFORE_BUT).when(i > but_at, AFTER_BUT).otherwise(1.0)
        return F.when(v == 0.0, 0.0).otherwise(v * contrast)

    df = df.withColumn("_sum", _total(F.transform("_valences", adjusted)))
    bangs = F.least(F.regexp_count(F.col(line), F.lit("!")), F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_EMPHASIS
    questions = F.regexp_count(F.col(line), F.lit(r"\?"))
    asks = F.when(questions > 3, MANY_QUESTIONS_EMPHASIS).when(questions > 1, questions * QUESTION_EMPHASIS).otherwise(0.0)
    total = F.col("_sum") + F.signum(F.col("_sum")) * (bangs + asks)
    return df.withColumn(out, compound(total)).drop("_bare", "_low", "_caps", "_mixed", "_but", "_sum", "_valences", "_effects")


def score_lines(corpus: DataFrame, lexicon: DataFrame, context: DataFrame | None = None, limit: int = LITERAL_LIMIT) -> DataFrame:
    """One row per scored valid line: path, line_no (as in the file), line, score."""
    lines = filter_lyric_lines(split_lines(corpus)).where(has_min_spaces(F.col("line")))
    return line_scores(lines, lexicon, context, ["path", "line_no"], limit).select("path", "line_no", "line", "score")


def profile_from_scores(scores: Column) -> list[Column]:
    """Percent positive, neutral and negative lines, and mean score times 100."""
    k = F.size(scores)
    pos = F.size(F.filter(scores, lambda x: x >= POSITIVE_AT))
    neg = F.size(F.filter(scores, lambda x: x <= NEGATIVE_AT))
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)

    def share(count: Column) -> Column:
        return F.when(k > 0, 100.0 * count / k).otherwise(0.0)

    return [
        share(pos).alias("pos_sentiment"),
        share(k - pos - neg).alias("neut_sentiment"),
        share(neg).alias("neg_sentiment"),
        F.when(k > 0, 100.0 * total / k).otherwise(0.0).alias("total_sentiment"),
    ]


def with_sentiment(features: DataFrame, lexicon: DataFrame, context: DataFrame | None = None, key: str = "path",
                   lines: str = "valid_lines", limit: int = LITERAL_LIMIT) -> DataFrame:
    """Add the four sentiment columns from an array column of valid lines.

    Without ``context`` words all work stays inside each row if the lexicon is small.  Otherwise
    there is one line per row and aggregates per song; the partial aggregate runs in the
    task that holds the song, so the shuffle carries one row per song.
    """
    valences = _valences(lexicon, limit) if context is None else None
    if valences is not None:
        scored = F.filter(lines, lambda line: has_min_spaces(line))
        # The scores are their own column so the four shares read them once.
        with_scores = features.withColumn("_scores", F.transform(scored, lambda line: plain_line_score(line, valences)))
        return with_scores.select("*", *profile_from_scores(F.col("_scores"))).drop("_scores")
    exploded = features.select(key, F.posexplode(lines).alias("line_no", "line")).where(has_min_spaces(F.col("line")))
    per_song = line_scores(exploded, lexicon, context, [key, "line_no"], limit).groupBy(key).agg(
        F.count(F.lit(1)).alias("_k"),
        F.count_if(F.col("score") >= POSITIVE_AT).alias("_pos"),
        F.count_if(F.col("score") <= NEGATIVE_AT).alias("_neg"),
        F.sum("score").alias("_total"),
    )
    k = F.coalesce(F.col("_k"), F.lit(0))

    def share(count) -> Column:
        return F.when(k > 0, 100.0 * count / k).otherwise(0.0)

    joined = features.join(per_song, key, "left")
    return joined.select(
        *features.columns,
        share(F.col("_pos")).alias("pos_sentiment"),
        share(k - F.col("_pos") - F.col("_neg")).alias("neut_sentiment"),
        share(F.col("_neg")).alias("neg_sentiment"),
        share(F.col("_total")).alias("total_sentiment"),
    )


def sentiment_profile(corpus: DataFrame, lexicon: DataFrame, context: DataFrame | None = None, limit: int = LITERAL_LIMIT) -> DataFrame:
    """Per song with text: pos, neut and neg shares of scored lines, and total."""
    return with_sentiment(line_features(corpus), lexicon, context, limit=limit).select(
        "path", "pos_sentiment", "neut_sentiment", "neg_sentiment", "total_sentiment")


def _valences(lexicon: DataFrame, limit: int) -> dict | None:
    """The lexicon as a literal map, or None if it has more than ``limit`` words."""
    mapping = word_map(lexicon, "word", "valence", limit)
    return None if mapping is None else {k: float(v) for k, v in mapping.items()}
