"""Genre classification: term features, three classifiers, a hard vote and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.features import fit_vocabulary, term_counts, term_frequencies
from cadence.operators.linear import fit_huber_linear
from cadence.operators.naive_bayes import ALPHA as NB_ALPHA
from cadence.operators.naive_bayes import fit_bernoulli_nb, fit_multinomial_nb
from cadence.operators.scoring import LinearModel, class_sizes, predict
from cadence.operators.voting import hard_vote
from cadence.sources.stored import stored

# Coarse groups used for classification: Blues, Rock, Rap and Country.
MODEL_GROUPS = (1, 2, 3, 6)
MODEL_NAMES = ("huber_linear", "multinomial_nb", "bernoulli_nb", "hard_vote")


def model_rows(songs: DataFrame) -> DataFrame:
    """Feature rows usable for the models: a model group and a cleaned text."""
    return songs.where(F.col("group").isin(*MODEL_GROUPS) & F.col("cleaned_lyrics").isNotNull())


@dataclass
class TermData:
    """Documents with their split, the training vocabulary and term weights, all stored."""

    docs: DataFrame          # song_id, label, is_train
    sizes: dict              # training documents per label
    vocabulary: DataFrame    # term, df
    vocabulary_size: int
    weights: DataFrame       # song_id, label, is_train, term, weight (unit length per document)

    @property
    def presence(self) -> DataFrame:
        """1.0 for every vocabulary term of a document."""
        return self.weights.withColumn("weight", F.lit(1.0))


def build_term_data(docs: DataFrame, text: str = "cleaned_lyrics") -> TermData:
    """Count terms of every document and fit the vocabulary on the training ones.

    ``docs`` holds ``song_id, label, is_train`` and the text column.  Terms keep
    the label and the split of their document, so later steps filter them
    without a join.
    """
    counts = stored(term_counts(docs, "song_id", text, ("label", "is_train")), "terms")
    docs = stored(docs.select("song_id", "label", "is_train"), "labels")
    training = docs.where("is_train")
    vocabulary = stored(fit_vocabulary(counts.where("is_train"), training.count()), "vocabulary")
    weights = stored(term_frequencies(counts, vocabulary), "term-weights")
    return TermData(docs, class_sizes(training), vocabulary, vocabulary.count(), weights)


def fit_linear(data: TermData) -> LinearModel:
    """The linear classifier of the training documents."""
    return fit_huber_linear(data.weights.where("is_train"), data.docs.where("is_train"), classes=sorted(data.sizes))


def fit_multinomial(data: TermData, alpha: float = NB_ALPHA) -> LinearModel:
    """The multinomial classifier of the training documents."""
    return fit_multinomial_nb(data.weights.where("is_train"), sorted(data.sizes), data.vocabulary_size, alpha)


def fit_bernoulli(data: TermData, alpha: float = NB_ALPHA) -> LinearModel:
    """The Bernoulli classifier of the training documents."""
    return fit_bernoulli_nb(data.presence.where("is_train"), data.sizes, alpha)


def predict_test(data: TermData, model: LinearModel, binary: bool = False) -> DataFrame:
    """``song_id, label, prediction`` of the test documents; ``binary`` ignores term weights."""
    terms = data.presence if binary else data.weights
    terms = terms.where("not is_train").select("song_id", "term", F.col("weight").alias("x"))
    return predict(model, terms, data.docs.where("not is_train").select("song_id", "label"))


def predict_with_all(data: TermData) -> dict[str, DataFrame]:
    """Stored predictions of each classifier on the test documents, plus their hard vote."""
    out = {
        "huber_linear": predict_test(data, fit_linear(data)),
        "multinomial_nb": predict_test(data, fit_multinomial(data)),
        "bernoulli_nb": predict_test(data, fit_bernoulli(data), binary=True),
    }
    out = {name: stored(predictions, "predictions") for name, predictions in out.items()}
    return out | {"hard_vote": hard_vote(list(out.values()))}


def published_split_docs(songs: DataFrame) -> DataFrame:
    """Model rows with the table's own training flag."""
    return model_rows(songs).select(
        "song_id", F.col("group").alias("label"), (F.col("isTraining") == 1).alias("is_train"), "cleaned_lyrics")


def published_split_predictions(songs: DataFrame) -> dict[str, DataFrame]:
    """Train on the table's training rows and predict its test rows with all models."""
    return predict_with_all(build_term_data(published_split_docs(songs)))


def classify_genres(songs: DataFrame, genre_map: DataFrame, seed: int, cleaned_out: str | None = None):
    """Clean, balance and randomly split the feature table, then train, vote and report.

    Returns (reports, confusion counts, predictions by model).
    """
    from cadence.operators.cleaning import clean_classifier_input
    from cadence.operators.evaluation import model_reports
    from cadence.operators.sampling import balance_classes, split_bernoulli
    from cadence.sources.sinks import write_csv_table

    cleaned = stored(clean_classifier_input(songs), "cleaned-songs")
    if cleaned_out:
        write_csv_table(cleaned, cleaned_out)
    balanced = balance_classes(cleaned.where(F.col("group").isNotNull()))
    split = split_bernoulli(balanced, seed)
    docs = split.select("song_id", F.col("group").alias("label"), "is_train", "cleaned_lyrics")
    predictions = predict_with_all(build_term_data(docs))
    reports, confusion = model_reports({name: predictions[name] for name in MODEL_NAMES}, genre_map)
    return reports, confusion, predictions


def predict_new_songs(songs: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Train on every model row and predict the coarse group of each current catalog song.

    Catalog texts are featurized exactly like training texts (lower-cased
    runs of word characters and adjacent pairs); a song without any known
    term still gets a prediction.
    """
    from cadence.operators.catalog import latest_fetches

    model = train_full_model(songs)
    current = latest_fetches(catalog_rows).where(F.col("is_song") & F.col("lyrics").isNotNull())
    return score_texts(model, stored(current.select("song_id", "lyrics"), "current-lyrics"), "lyrics")


@dataclass
class TextModel:
    """A fitted classifier plus the vocabulary it weights."""

    model: LinearModel
    vocabulary: DataFrame


def train_full_model(songs: DataFrame) -> TextModel:
    """Multinomial Naive Bayes on every model row, whatever its training flag."""
    docs = model_rows(songs).select(
        "song_id", F.col("group").alias("label"), F.lit(True).alias("is_train"), "cleaned_lyrics")
    data = build_term_data(docs)
    return TextModel(fit_multinomial(data), data.vocabulary)


def score_texts(model: TextModel, docs: DataFrame, text: str) -> DataFrame:
    """song_id and predicted_group for every document of ``docs``."""
    counts = term_counts(docs, "song_id", text)
    predicted = predict(model.model, counts, docs.select("song_id"), value="n", out="predicted_group", unit=True)
    return predicted.select("song_id", F.col("predicted_group").cast("int"))
