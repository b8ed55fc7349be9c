"""Tell the language of texts with character models.

Each language has an interpolated Kneser-Ney model of letters within words.  The
models stand side by side in sorted arrays of packed n-grams, so one search gives
a letter's probability in every language.  The language with the lowest
cross-entropy per symbol wins.  A text is rejected if its passages surprise every
language more than texts that the winning language has not learnt from do; a text
that mixes learnt languages, passage by passage, is not.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.stored import stored
from cadence.llm.text_arrays import chunks
from cadence.sources.tables import read_table

ORDER = 5
DISCOUNT = 0.75
SAMPLE_TEXTS = 1000  # per language, about; whole texts are taken
REJECT_QUANTILE, REJECT_MARGIN = 0.999, 0.5  # of the strangeness of texts kept out of fitting, and bits added
PASSAGE = 100  # symbols that one language has to explain
SHORT_TEXT_BITS = 40.0  # allowed on top, over a whole text
UNDETERMINED = "und"
SCORED_BYTES = 1 << 19  # of text at a time; each letter takes some hundred bytes while it is scored

_EDGE = 1  # symbol of anything between words; 0 stands before a word's edge


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to lower-case letter; 0 for all that are not letters."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one 0 after each word, and the text of each symbol."""
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    joined = " ".join(t or "" for t in texts.to_pylist()) + " "
    letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    is_letter = letters > 0
    kept = np.flatnonzero(is_letter | np.concatenate(([False], is_letter[:-1])))
    return letters[kept], np.searchsorted(kept, np.concatenate(([0], np.cumsum(lengths))))


def _grams(letters: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Each symbol with the ORDER - 1 before it in its word, one byte each, the symbol lowest."""
    at = np.minimum(np.searchsorted(alphabet, letters), len(alphabet) - 1)
    symbols = np.where(letters == 0, _EDGE, np.where(alphabet[at] == letters, at + 3, 2)).astype(np.uint64)
    grams, inside = symbols.copy(), np.ones(len(symbols), bool)
    for back in range(1, ORDER):
        before = np.full(len(symbols), _EDGE, np.uint64)
        before[back:] = symbols[:-back]
        grams |= np.where(inside, before, np.uint64(0)) << np.uint64(8 * back)
        inside &= before != _EDGE
    return grams


class LanguageModels:
    """Kneser-Ney models of several languages over common arrays of n-grams."""

    def __init__(self, languages: list[str], alphabet: np.ndarray, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.languages, self.alphabet = languages, alphabet
        self.grams, self.logs, self.contexts, self.backoffs = [], [], [], []
        levels = []  # by language: (n-grams, counts) of each order; lower orders count distinct continuations
        for grams, n in counts:
            own = {ORDER: (grams, n.astype(float))}
            for order in range(ORDER - 1, 0, -1):
                shorter, kinds = np.unique(own[order + 1][0] & np.uint64((1 << 8 * order) - 1), return_counts=True)
                own[order] = shorter, kinds.astype(float)
            levels.append(own)
        floor = 1.0 / (len(alphabet) + 3)
        lower = None
        for order in range(1, ORDER + 1):
            grams = np.unique(np.concatenate([own[order][0] for own in levels]))
            contexts = np.unique(grams >> np.uint64(8))
            p, gamma = np.empty((len(grams), len(levels))), np.ones((len(contexts), len(levels)))
            for k, own in enumerate(levels):
                seen, n = own[order]
                where = np.searchsorted(contexts, seen >> np.uint64(8))
                total = np.bincount(where, n, len(contexts))
                kinds = np.bincount(where, minlength=len(contexts))
                gamma[:, k] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
                c = np.zeros(len(grams))
                c[np.searchsorted(grams, seen)] = n
                context = np.searchsorted(contexts, grams >> np.uint64(8))
                below = floor if lower is None else lower[np.searchsorted(self.grams[-1], grams & np.uint64((1 << 8 * (order - 1)) - 1)), k]
                p[:, k] = np.maximum(c - DISCOUNT, 0) / np.maximum(total[context], 1) + gamma[context, k] * below
            lower = p
            self.grams.append(grams)
            self.logs.append(-np.log2(p).astype(np.float32))
            self.contexts.append(contexts)
            self.backoffs.append(-np.log2(gamma).astype(np.float32))
        self.floor = -np.log2(floor)
        self.limits = np.full(len(languages), np.inf)

    def bits(self, letters: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for each symbol."""
        left, grams = np.arange(len(letters)), _grams(letters, self.alphabet)
        out = np.zeros((len(letters), len(self.languages)), np.float32)
        for order in range(ORDER, 0, -1):
            table = self.grams[order - 1]
            at = np.minimum(np.searchsorted(table, grams), len(table) - 1)
            found = table[at] == grams
            out[left[found]] += self.logs[order - 1][at[found]]
            left, grams = left[~found], grams[~found]
            if not len(left):
                return out
            contexts = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(contexts, grams >> np.uint64(8)), len(contexts) - 1)
            known = contexts[at] == grams >> np.uint64(8)
            out[left[known]] += self.backoffs[order - 1][at[known]]
            grams = grams & np.uint64((1 << 8 * (order - 1)) - 1)
        out[left] += self.floor
        return out


def _counter(alphabet: np.ndarray):
    def count(batches):
        for batch in chunks(batches, "text"):
            letters, bounds = _symbols(batch.column("text"))
            grams = _grams(letters, alphabet)
            for k, lang in enumerate(batch.column("lang").to_pylist()):
                own, n = np.unique(grams[bounds[k] : bounds[k + 1]], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(own), pa.string()), "gram": pa.array(own.view(np.int64)), "n": pa.array(n)})

    return count


def _alphabet(batches):
    for batch in chunks(batches, "text"):
        yield pa.RecordBatch.from_pydict({"letter": pa.array(np.unique(_symbols(batch.column("text"))[0]).astype(np.int64))})


def _teller(model, carry: list[str]):
    def tell(batches):
        models: LanguageModels = model.value
        names = np.array([*models.languages, UNDETERMINED], object)
        for batch in chunks(batches, "text", SCORED_BYTES):
            letters, bounds = _symbols(batch.column("text"))
            size = np.diff(bounds)
            bits = models.bits(letters)
            sums = np.zeros((len(letters) + 1, len(models.languages)))
            np.cumsum(bits, axis=0, dtype=np.float64, out=sums[1:])
            entropy = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(size, 1)[:, None]
            edges = np.flatnonzero((np.arange(len(letters)) - np.repeat(bounds[:-1], size)) % PASSAGE == 0)
            passages = np.concatenate(([0.0], np.cumsum(np.diff(sums[np.append(edges, len(letters))], axis=0).min(axis=1))))
            strangeness = (np.diff(passages[np.searchsorted(edges, bounds)]) - SHORT_TEXT_BITS) / np.maximum(size, 1)
            best = entropy.argmin(axis=1)
            least = entropy.min(axis=1)
            odds = np.exp2(-(entropy - least[:, None]) * np.minimum(size, 20)[:, None]).sum(axis=1)
            accepted = (size > 0) & (strangeness <= models.limits[best])
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in carry} | {
                "lang_pred": pa.array(names[np.where(size > 0, best, len(names) - 1)], pa.string()),
                "score": pa.array(np.where(size > 0, 1 / odds, 0.0)), "bits_per_symbol": pa.array(least), "strangeness": pa.array(strangeness), "accepted": pa.array(accepted)})

    return tell


_TOLD = "lang_pred string, score double, bits_per_symbol double, strangeness double, accepted boolean"


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModels | None:
    """Learn from ``text`` and ``lang`` of a sample of about ``sample_texts`` rows a language.

    Rows without a text or a language teach nothing.  The result is None if no labelled text has a letter.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = spark.createDataFrame([(lang, min(1.0, sample_texts / n)) for lang, n in sizes.items()], "lang string, share double")
    sample = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).drop("share")
    sample = stored(sample.repartition(spark.sparkContext.defaultParallelism), "language-sample")
    letters = sample.select("text").mapInArrow(_alphabet, "letter long").groupBy("letter").count().where("letter > 0").orderBy(F.desc("count"), "letter").limit(250)
    alphabet = np.array(sorted(r.letter for r in letters.collect()), np.uint32)
    if not len(alphabet):
        return None
    models = _fit(sample, alphabet)
    models.limits[:] = models.floor + REJECT_MARGIN
    apart = F.pmod(F.crc32("text"), F.lit(5)) == 0
    if sample.where(apart).isEmpty() or sample.where(~apart).isEmpty():
        return models
    partial = spark.sparkContext.broadcast(_fit(sample.where(~apart), alphabet))
    told = sample.where(apart).mapInArrow(_teller(partial, ["lang"]), f"lang string, {_TOLD}").where("lang = lang_pred")
    usual = dict(told.groupBy("lang").agg(F.percentile_approx("strangeness", REJECT_QUANTILE, 10000)).collect())
    models.limits = np.array([usual.get(lang, models.floor) + REJECT_MARGIN for lang in models.languages])
    return models


def _fit(sample: DataFrame, alphabet: np.ndarray) -> LanguageModels:
    """Models of all languages in the sample, without limits."""
    counted = sample.mapInArrow(_counter(alphabet), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    of = np.array(counted["lang"].to_pylist(), object)
    grams, n = counted["gram"].to_numpy().view(np.uint64), counted["n"].to_numpy()
    languages, counts = sorted(set(of)), []
    for lang in languages:
        own = of == lang
        order = np.argsort(grams[own])
        counts.append((grams[own][order], n[own][order]))
    return LanguageModels(languages, alphabet, counts)


def tell_languages(documents: DataFrame, models: LanguageModels | None, carry: list[str]) -> DataFrame:
    """The ``carry`` columns with ``lang_pred``, ``score``, ``bits_per_symbol``, ``strangeness`` and ``accepted``.

    Null texts and texts without a letter are ``und`` with score 0, and not accepted.
    So are all texts if no language was learnt.
    """
    if models is None:
        return documents.select(*carry, F.lit(UNDETERMINED).alias("lang_pred"), *(F.lit(0.0).alias(c) for c in ("score", "bits_per_symbol", "strangeness")), F.lit(False).alias("accepted"))
    fields = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carry)
    rows = documents.select(*dict.fromkeys([*carry, "text"]))
    return rows.mapInArrow(_teller(documents.sparkSession.sparkContext.broadcast(models), carry), f"{fields}, {_TOLD}")


def keep_known_languages(documents: DataFrame, models: LanguageModels | None = None) -> DataFrame:
    """Documents whose text reads like one of the learnt languages; columns stay as they are.

    All are kept if none has a labelled text to learn from.
    """
    models = models or fit_languages(documents)
    if models is None:
        return documents
    row = documents.select(F.struct(*documents.columns).alias("row"), "text")
    return tell_languages(row, models, ["row"]).where("accepted").select("row.*")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = fit_languages(documents.where(~held_out))
    return tell_languages(documents, models, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
