"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the whole input tables from ``folder`` (``<folder>/<table>.parquet``)
and returns a DataFrame.  Jobs that also write outputs put them under the
shared checkpoint folder (``spark.checkpoint.dir``), replacing older output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import catalog, cleaning, corpus, features, lines, names, sampling, sentiment, words
from cadence.operators.linear import balanced_class_weights as class_weight_table
from cadence.session import work_path
from cadence.sources.sinks import SONG_TABLE_SCHEMA, read_csv_table, write_csv_table
from cadence.sources.stored import stored
from cadence.sources.tables import read_table

SEED = 42
SHUFFLE_SEED = 43  # another order than the splits'


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- artist lists

def read_artist_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Raw comma-separated entries of the per-genre list files."""
    return names.read_artist_lists(_t(spark, folder, "list_lines"))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """List entries lower-cased, empties dropped, quotes, dots, apostrophes and hyphens deleted."""
    return names.normalize_names(names.read_artist_lists(_t(spark, folder, "list_lines")))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre list: normalized entries before and after removing duplicates."""
    return names.duplicate_report(normalize_names(spark, folder))


def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: a sketch estimate of distinct normalized artists."""
    return names.approx_distinct_names(normalize_names(spark, folder))


def filter_name_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Prose-page lines that look like artist names."""
    prose = _t(spark, folder, "list_lines").where(F.col("layout") == "prose")
    return names.filter_name_lines(prose).select("line_id", "path", "line_no", "line")


def filter_short_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Prose-page lines of 1 to 39 characters."""
    prose = _t(spark, folder, "list_lines").where(F.col("layout") == "prose")
    return names.filter_short_lines(prose).select("line_id", "path", "line_no", "line")


def take_alternate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Name lines of rank/name alternating pages."""
    ranked = _t(spark, folder, "list_lines").where(F.col("layout") == "ranked")
    return names.take_alternate_lines(ranked).select("line_id", "path", "line_no", "line")


def strip_rank_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of rank-prefixed lists without their five-character prefix."""
    prefixed = _t(spark, folder, "list_lines").where(F.col("layout") == "rank_prefixed")
    return names.strip_rank_prefix(prefixed).select("line_id", F.col("entry_no").cast("int"), "name")


def parse_pasted_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Names from pasted pages, also written as one newline-joined list per genre."""
    from cadence.plans.artists import parse_and_write_pasted_lists
    return parse_and_write_pasted_lists(_t(spark, folder, "list_lines"), work_path(spark, "pasted_lists"))


def prepare_artist_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalized artists per genre; also writes the lists and a duplicate report."""
    from cadence.plans.artists import prepare_and_write_artist_lists
    return prepare_and_write_artist_lists(_t(spark, folder, "list_lines"), work_path(spark, "artist_lists"))


# --------------------------------------------------------------------- catalog

def _latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest fetch of each song, without its lyrics, which these jobs do not read."""
    return catalog.latest_fetches(_t(spark, folder, "song_catalog").drop("lyrics"))


def exclude_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Latest catalog songs that are real songs and not live, remix or freestyle versions."""
    return catalog.exclude_titles(_latest(spark, folder)).select("song_id", "artist_name", "title")


def top_songs_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 most popular remaining songs of each catalog artist."""
    kept = catalog.exclude_titles(_latest(spark, folder))
    return catalog.top_songs(kept, ["artist_name"]).select(
        "song_id", "artist_name", "popularity", F.col("rank").cast("int"))


def extract_title(spark: SparkSession, folder: str) -> DataFrame:
    """Storage title of each song: the first double-quoted span of its display line."""
    return catalog.with_file_title(_latest(spark, folder)).select("song_id", "file_title")


def match_artist_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog songs of each listed artist, matched on the trimmed normalized name."""
    artists = names.prepare_artist_lists(_t(spark, folder, "list_lines"))
    return catalog.match_artist_songs(artists, _latest(spark, folder)).select(
        "genre", "artist", "song_id", "artist_name")


def unmatched_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Listed artists with no catalog song."""
    artists = names.prepare_artist_lists(_t(spark, folder, "list_lines"))
    return catalog.unmatched_artists(artists, _latest(spark, folder))


def suggest_artists(spark: SparkSession, folder: str) -> DataFrame:
    """For listed artists without songs, the catalog artists with the most similar names."""
    from cadence.operators.suggestions import suggest_artists as suggest
    return suggest(unmatched_artists(spark, folder), _latest(spark, folder))


def genre_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 most popular songs of each genre in each week, as known at its end."""
    from cadence.operators.charts import genre_charts as charts
    return charts(names.prepare_artist_lists(_t(spark, folder, "list_lines")), _t(spark, folder, "song_catalog"))


def dedupe_titles(spark: SparkSession, folder: str) -> DataFrame:
    """One song per genre and storage title: the largest song_id."""
    artists = names.prepare_artist_lists(_t(spark, folder, "list_lines"))
    latest = catalog.with_file_title(_latest(spark, folder))
    return catalog.dedupe_titles(catalog.match_artist_songs(artists, latest))


def collect_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Top songs of listed artists stored as a lyrics corpus partitioned by genre."""
    from cadence.plans.songs import collect_and_store_songs
    return collect_and_store_songs(_t(spark, folder, "list_lines"), _t(spark, folder, "song_catalog"),
                                   work_path(spark, "corpus"))


def collection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, what each step of the song collection keeps and loses."""
    from cadence.plans import songs
    artists = stored(names.prepare_artist_lists(_t(spark, folder, "list_lines")), "artists")
    return songs.collection_report(artists, _t(spark, folder, "song_catalog"))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Collected songs that are stored under genres of different coarse groups."""
    from cadence.plans import songs
    artists = stored(names.prepare_artist_lists(_t(spark, folder, "list_lines")), "artists")
    corpus, _ = songs.collect_songs(artists, _t(spark, folder, "song_catalog"))
    return songs.label_conflicts(corpus, _t(spark, folder, "genre_map"))


def catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current snapshot of the catalog, one row per song, upserted from the fetches."""
    from cadence.plans.snapshot import upsert_latest
    path = work_path(spark, "catalog_snapshot", _slug(folder))
    return upsert_latest(_t(spark, folder, "song_catalog"), path, batch_id=0)


# ---------------------------------------------------------------------- corpus

def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Lyric files as songs: path, genre from the folder, song from the file name, text."""
    return corpus.read_corpus(_t(spark, folder, "song_files"))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Files per genre folder."""
    return corpus.class_counts(_t(spark, folder, "song_files"))


def smallest_class_size(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the smallest genre folder."""
    return corpus.smallest_class_size(class_counts(spark, folder))


def assign_group(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse group label of every corpus genre; unknown genres get null."""
    genres = read_corpus(spark, folder).select("genre").distinct()
    return corpus.assign_group(genres, _t(spark, folder, "genre_map")).select("genre", "group")


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every lyric file."""
    return lines.split_lines(read_corpus(spark, folder))


def filter_lyric_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lyric lines worth analysing."""
    return lines.filter_lyric_lines(split_lines(spark, folder))


def count_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Verse and chorus sections per song."""
    return lines.count_sections(read_corpus(spark, folder))


def assemble_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """Valid line count and joined valid lines per song."""
    return lines.assemble_lyrics(read_corpus(spark, folder))


def line_structure_features(spark: SparkSession, folder: str) -> DataFrame:
    """Line count, section count and joined valid lines per lyric file."""
    return lines.line_structure_features(read_corpus(spark, folder))


def cleaned_lyrics_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lemmatized text without stop words per lyric file, 400 characters or more."""
    features_ = lines.line_features(read_corpus(spark, folder))
    cleaned = words.with_cleaned_text(features_, "path", _t(spark, folder, "stop_words"), _t(spark, folder, "lemmas"))
    return words.filter_min_length(cleaned.select("path", "genre", "cleaned_lyrics"))


def cap_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """First m + 1 long-enough songs per genre in path order."""
    candidates = cleaned_lyrics_text(spark, folder).select("path", "genre")
    return corpus.cap_per_genre(candidates, smallest_class_size(spark, folder)).select("path", "genre", "rank")


def sentiment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per lyric file: shares of positive, neutral and negative lines and the mean score."""
    return sentiment.sentiment_profile(read_corpus(spark, folder), _t(spark, folder, "lexicon"))


def score_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment score of every scored valid lyric line, with context rules."""
    return sentiment.score_lines(read_corpus(spark, folder), _t(spark, folder, "lexicon"), _t(spark, folder, "context_words"))


def build_song_table(spark: SparkSession, folder: str) -> DataFrame:
    """The per-song feature table built from the lyric files; also written as CSV."""
    from cadence.plans.song_table import build_and_write_song_table
    tables = ("song_files", "stop_words", "lemmas", "lexicon", "context_words", "genre_map")
    return build_and_write_song_table(work_path(spark, "built_song_table"), *(_t(spark, folder, name) for name in tables), seed=SEED)


def find_choruses(spark: SparkSession, folder: str) -> DataFrame:
    """Each song's chorus: the longest block of lines that it repeats."""
    from cadence.operators.choruses import find_choruses as choruses
    return choruses(read_corpus(spark, folder))


# ------------------------------------------------------------ feature table

def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "genre_rows")


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of every feature row's lyric lines."""
    return words.tokenize_words(_rows(spark, folder), "song_id", "lyric_lines")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens without stop words."""
    return words.remove_stop_words(tokenize_words(spark, folder), _t(spark, folder, "stop_words"))


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text per feature row: tokens without stop words, noun lemmas, joined."""
    cleaned = words.with_cleaned_text(_rows(spark, folder), "song_id", _t(spark, folder, "stop_words"),
                                      _t(spark, folder, "lemmas"), text="lyric_lines", out="cleaned")
    return cleaned.select("song_id", F.coalesce("cleaned", F.lit("")).alias("cleaned_lyrics"))


def filter_min_length(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows whose cleaned text has at least 400 characters."""
    return words.filter_min_length(_rows(spark, folder)).select("song_id", "genre")


def exclude_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows outside the excluded genres."""
    return cleaning.exclude_classes(_rows(spark, folder)).select("song_id", "genre")


def filter_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with pure-ASCII cleaned text."""
    return cleaning.filter_ascii(_rows(spark, folder)).select("song_id")


def strip_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text without digit runs."""
    return cleaning.strip_digits(_rows(spark, folder)).select("song_id", "cleaned_lyrics")


def truncate_to_shortest(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned texts cut to the shortest one's length."""
    return cleaning.truncate_to_shortest(_rows(spark, folder)).select("song_id", "cleaned_lyrics")


def clean_classifier_input(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows prepared for classification; also written as the cleaned table."""
    cleaned = cleaning.clean_classifier_input(_rows(spark, folder))
    write_csv_table(cleaned, work_path(spark, "cleaned_song_table"))
    return cleaned


def validate_song_table(spark: SparkSession, folder: str) -> DataFrame:
    """First failed data guard per feature row; valid and quarantined rows are written apart."""
    checked = cleaning.validate_song_table(_rows(spark, folder))
    checked.where(F.col("problem").isNull()).drop("problem").write.mode("overwrite").parquet(
        work_path(spark, "validated", "valid"))
    checked.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(
        work_path(spark, "validated", "quarantine"))
    return checked.select("song_id", "problem")


def export_song_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table written as headered CSV and read back with its schema."""
    path = work_path(spark, "song_table_csv")
    write_csv_table(_rows(spark, folder).select(*[f.name for f in SONG_TABLE_SCHEMA.fields]), path)
    return read_csv_table(spark, path)


def split_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly ceil(80%) of feature rows flagged as training, at random; written as a table."""
    flagged = sampling.split_exact(_rows(spark, folder).drop("isTraining"), SEED)
    flagged.write.mode("overwrite").parquet(work_path(spark, "split_song_table"))
    return flagged.select("song_id", "isTraining")


def _balanced(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cleaning.clean_classifier_input(_rows(spark, folder)).where(F.col("group").isNotNull())
    return sampling.balance_classes(cleaned)


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The same number of songs from every genre."""
    return _balanced(spark, folder).select("song_id", "genre", "group")


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced rows in a reproducible random order."""
    return sampling.shuffle_rows(balance_classes(spark, folder), SHUFFLE_SEED)


def split_bernoulli(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced rows each flagged as training with probability 0.8."""
    balanced = _balanced(spark, folder).select("song_id", "group", "cleaned_lyrics")
    return sampling.split_bernoulli(balanced, SEED)


def ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and bigram counts of every feature row's cleaned text."""
    return features.term_counts(_rows(spark, folder))


def _model_counts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Terms of all model rows, and the vocabulary of the training ones."""
    from cadence.plans.classify import model_rows
    rows = model_rows(_rows(spark, folder)).select("song_id", "isTraining", "cleaned_lyrics")
    counts = features.term_counts(rows, carry=("isTraining",))
    training = F.col("isTraining") == 1
    return counts.drop("isTraining"), features.fit_vocabulary(counts.where(training), rows.where(training).count())


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of the training model rows: terms in at most half of them."""
    return _model_counts(spark, folder)[1]


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length term counts of all model rows over the training vocabulary."""
    return features.term_frequencies(*_model_counts(spark, folder))


def term_presence(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 vocabulary features of all model rows."""
    return features.term_presence(*_model_counts(spark, folder))


def term_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test term weights of the balanced, randomly split rows."""
    split = split_bernoulli(spark, folder).withColumnRenamed("group", "label")
    counts = features.term_counts(split, carry=("is_train", "label"))
    vocabulary = features.fit_vocabulary(counts.where("is_train"), split.where("is_train").count())
    return features.term_frequencies(counts, vocabulary)


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per coarse group: a sketch estimate of its distinct terms."""
    rows = _rows(spark, folder).where(F.col("group").isNotNull())
    return features.approx_vocabulary_size(features.term_counts(rows, carry=("group",)))


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the training model rows."""
    from cadence.plans.classify import model_rows
    labels = model_rows(_rows(spark, folder)).where(F.col("isTraining") == 1).select(F.col("group"))
    return class_weight_table(labels, "group")


# ---------------------------------------------------------------- classifiers

def _predictions(spark: SparkSession, folder: str) -> dict:
    from cadence.plans.classify import published_split_predictions
    return published_split_predictions(_rows(spark, folder))


def _term_data(spark: SparkSession, folder: str):
    from cadence.plans.classify import build_term_data, published_split_docs
    return build_term_data(published_split_docs(_rows(spark, folder)))


def multinomial_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial Naive Bayes predictions for the table's test rows."""
    from cadence.plans.classify import fit_multinomial, predict_test
    data = _term_data(spark, folder)
    return predict_test(data, fit_multinomial(data))


def genre_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The words and word pairs that most set each coarse genre apart from the others."""
    from cadence.operators.naive_bayes import distinctive_terms
    from cadence.plans.classify import fit_multinomial
    return distinctive_terms(fit_multinomial(_term_data(spark, folder)))


def bernoulli_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Bernoulli Naive Bayes predictions for the table's test rows."""
    from cadence.plans.classify import fit_bernoulli, predict_test
    data = _term_data(spark, folder)
    return predict_test(data, fit_bernoulli(data), binary=True)


def huber_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Modified-Huber linear classifier predictions for the table's test rows."""
    from cadence.plans.classify import fit_linear, predict_test
    data = _term_data(spark, folder)
    return predict_test(data, fit_linear(data))


def huber_linear_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the modified-Huber classifier per label and term; the empty term holds the intercept."""
    from cadence.operators.linear import coefficients
    from cadence.plans.classify import fit_linear
    return coefficients(fit_linear(_term_data(spark, folder)))


def hard_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Majority vote of the three classifiers on the table's test rows."""
    return _predictions(spark, folder)["hard_vote"].select("song_id", "label", "prediction")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the multinomial classifier, zero cells included."""
    from cadence.operators.evaluation import confusion_matrix as confusion
    return confusion(multinomial_nb(spark, folder), _t(spark, folder, "genre_map"))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support of the multinomial classifier."""
    from cadence.operators.evaluation import classification_report as report
    return report(multinomial_nb(spark, folder), _t(spark, folder, "genre_map"))


def model_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Classification reports of all four predictors; confusion counts are written too."""
    from cadence.operators.evaluation import model_reports as reports
    from cadence.plans.classify import MODEL_NAMES
    predictions = _predictions(spark, folder)
    report, confusion = reports({name: predictions[name] for name in MODEL_NAMES}, _t(spark, folder, "genre_map"))
    confusion.write.mode("overwrite").parquet(work_path(spark, "model_confusion"))
    return report


def report_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of all four predictors with 95% confidence intervals."""
    from cadence.operators.evaluation import model_reports as reports
    from cadence.operators.intervals import report_intervals as intervals
    from cadence.plans.classify import MODEL_NAMES
    predictions = _predictions(spark, folder)
    return intervals(*reports({name: predictions[name] for name in MODEL_NAMES}, _t(spark, folder, "genre_map")), SEED)


def audit_genre_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled songs whose lyrics speak for another coarse genre."""
    from cadence.plans.label_checks import audit_genre_labels as audit
    return audit(_rows(spark, folder))


def genre_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated probability of every coarse genre for each test song."""
    from cadence.plans.label_checks import genre_probabilities as probabilities
    return probabilities(_rows(spark, folder))


def place_unlisted_artists(spark: SparkSession, folder: str) -> DataFrame:
    """A coarse genre for every catalog artist that no list names, judged by all their songs."""
    from cadence.plans.label_checks import place_unlisted_artists as place
    return place(names.prepare_artist_lists(_t(spark, folder, "list_lines")), _latest(spark, folder),
                 prepare_new_songs(spark, folder), cleaning.clean_classifier_input(_rows(spark, folder)))


def genre_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Genres joined step by step by how many words their songs share."""
    from cadence.operators.genre_tree import genre_tree as tree
    return tree(_rows(spark, folder))


def lyrics_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The themes that songs of each coarse genre sing about, as weighted words."""
    from cadence.operators.topics import lyrics_topics as topics
    return topics(_rows(spark, folder))


def grid_search_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated accuracy of the Bernoulli smoothing grid; the best one is refit."""
    from cadence.operators.naive_bayes import fit_bernoulli_nb
    from cadence.operators.scoring import class_sizes
    from cadence.operators.tuning import assign_folds, grid_search_bernoulli
    from cadence.plans.classify import model_rows
    rows = model_rows(_rows(spark, folder)).where(F.col("isTraining") == 1).select(
        "song_id", F.col("group").alias("label"), "cleaned_lyrics")
    docs = stored(assign_folds(rows.select("song_id", "label")), "folds")
    texts = rows.select("song_id", "cleaned_lyrics").join(docs, "song_id")
    counts = stored(features.term_counts(texts, carry=("label", "fold")), "terms")
    result = grid_search_bernoulli(docs, counts)
    best = result.where("is_best").first()
    if best is None:
        return result
    presence = features.term_presence(counts, features.fit_vocabulary(counts, docs.count()))
    model = fit_bernoulli_nb(presence, class_sizes(docs), best["alpha"])
    model.weights.write.mode("overwrite").parquet(work_path(spark, "bernoulli_best_model"))
    return result


def classify_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, balance, split, train three classifiers, vote and report all four."""
    from cadence.plans.classify import classify_genres as classify
    reports, confusion, _ = classify(_rows(spark, folder), _t(spark, folder, "genre_map"), SEED,
                                     cleaned_out=work_path(spark, "classify", "cleaned"))
    confusion.write.mode("overwrite").parquet(work_path(spark, "classify", "confusion"))
    return reports


def prepare_new_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Current catalog lyrics cleaned like training texts and cut to the training length."""
    latest = catalog.latest_fetches(_t(spark, folder, "song_catalog").select("song_id", "fetched_at", "is_song", "lyrics"))
    texts = latest.where(F.col("is_song") & F.col("lyrics").isNotNull()).select("song_id", F.col("lyrics").alias("text"))
    cleaned = words.with_cleaned_text(lines.line_features(texts), "song_id", _t(spark, folder, "stop_words"), _t(spark, folder, "lemmas"))
    training = cleaning.clean_classifier_input(_rows(spark, folder))
    length = training.agg(F.max(F.char_length("cleaned_lyrics")).alias("m")).scalar()
    return cleaning.truncate_to(cleaning.strip_digits(cleaned), length).select("song_id", "cleaned_lyrics")


def predict_genre_new_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Coarse genre predicted for every current catalog song."""
    from cadence.plans.classify import predict_new_songs
    return predict_new_songs(_rows(spark, folder), _t(spark, folder, "song_catalog"))


def full_genre_study(spark: SparkSession, folder: str) -> DataFrame:
    """Lists, song collection, feature table and classification, end to end."""
    from cadence.plans.study import full_genre_study as study
    return study(_t(spark, folder, "list_lines"), _t(spark, folder, "song_catalog"), _t(spark, folder, "stop_words"),
                 _t(spark, folder, "lemmas"), _t(spark, folder, "lexicon"), _t(spark, folder, "context_words"), _t(spark, folder, "genre_map"),
                 SEED, work_path(spark, "study"))


# ------------------------------------------------------------------ streaming

def stream_catalog_to_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus kept current from a stream of catalog fetches."""
    from cadence.streaming import jobs as streams
    base = work_path(spark, "stream_corpus", _slug(folder))
    fetches = streams.table_stream(spark, folder, "song_catalog", _t(spark, folder, "song_catalog").schema)
    artists = stored(names.prepare_artist_lists(_t(spark, folder, "list_lines")), "artists")
    streams.run_to_completion(streams.catalog_to_corpus(fetches, artists, base, f"{base}/_checkpoint"))
    return streams.current_corpus(spark, base, "genre string, file_title string, song_id long, artist_name string, lyrics string")


def stream_fetch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches and new songs per artist and day, counted while catalog fetches arrive."""
    from cadence.streaming import fetch_counts
    from cadence.streaming import jobs as streams
    base = work_path(spark, "stream_fetch_counts", _slug(folder))
    fetches = streams.table_stream(spark, folder, "song_catalog", _t(spark, folder, "song_catalog").schema)
    streams.run_to_completion(fetch_counts.count_fetches(fetches, f"{base}/counts", f"{base}/_checkpoint"))
    return fetch_counts.current_counts(spark, f"{base}/counts")


def stream_genre_model(spark: SparkSession, folder: str) -> DataFrame:
    """A Bernoulli genre model kept current while labelled lyric files arrive."""
    from cadence.streaming import genre_model
    from cadence.streaming import jobs as streams
    base = work_path(spark, "stream_genre_model", _slug(folder))
    files = streams.table_stream(spark, folder, "song_files", _t(spark, folder, "song_files").schema)
    lookups = [_t(spark, folder, name) for name in ("stop_words", "lemmas", "genre_map")]
    streams.run_to_completion(genre_model.learn_genres(files, *lookups, f"{base}/counts", f"{base}/_checkpoint"))
    return genre_model.current_model(spark, f"{base}/counts")


def stream_song_features(spark: SparkSession, folder: str) -> DataFrame:
    """Line-structure features appended as lyric files arrive."""
    from cadence.streaming import jobs as streams
    base = work_path(spark, "stream_features", _slug(folder))
    files = streams.table_stream(spark, folder, "song_files", _t(spark, folder, "song_files").schema)
    streams.run_to_completion(streams.song_features(files, f"{base}/table", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/table")


def stream_predict_new_songs(spark: SparkSession, folder: str) -> DataFrame:
    """One current genre prediction per catalog song, kept up to date from a stream."""
    from cadence.plans.classify import score_texts, train_full_model
    from cadence.streaming import jobs as streams
    base = work_path(spark, "stream_predictions", _slug(folder))
    model = train_full_model(_rows(spark, folder))
    fetches = streams.table_stream(spark, folder, "song_catalog", _t(spark, folder, "song_catalog").schema)

    def score(docs: DataFrame) -> DataFrame:
        return score_texts(model, docs, "lyrics")

    streams.run_to_completion(streams.predictions(fetches, score, f"{base}/state", f"{base}/_checkpoint"))
    return streams.current_predictions(spark, f"{base}/state")


def _slug(path: str) -> str:
    import hashlib
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]

