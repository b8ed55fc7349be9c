"""Compare the word use of a language's sources with each other and with the whole.

Pairs of sources are compared in a cube of cells: two blocks of sources and one
block of terms each.  A source's counts for one block of terms are a slice, which is
sent to every cell that needs it.  Cells return partial divergences, and these are
summed along the terms.  No task holds more than two blocks of sources times one
block of terms, however many sources or terms there are.

All arithmetic is on integers, so results do not depend on the order of sums.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.word_lists import word_lists, word_table
from cadence.sources.stored import stored
from cadence.sources.tables import read_table

LEAST_TEXTS = 3  # of a language that a term must occur in
TOP_TERMS = 200  # reported per source
SCALE = 1_000_000_000
SOURCE_BLOCK, TERM_BLOCK = 32, 1 << 14  # sources and terms on the sides of a cell
HELD_TERMS = 400_000  # counts gathered in a task before they are sent on

_BYTES = np.arange(256)
_TABLE = word_table((_BYTES >= 0x80) | np.isin(_BYTES | 0x20, np.arange(0x61, 0x7B)) & (_BYTES >= 0x41))
_COUNTS = "lang string, source string, term string, n long, texts long"


def _flush(groups: dict) -> pa.RecordBatch:
    rows = [(*group, term, n, texts[term]) for group, (counts, texts) in groups.items() for term, n in counts.items()]
    lang, source, term, n, texts = zip(*rows)
    term = pa.array(term, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(source, pa.string()), term, pa.array(n, pa.int64()), pa.array(texts, pa.int64())], ["lang", "source", "term", "n", "texts"])


def _count_terms(batches):
    """Occurrences of each term, and texts with it, summed within the task; each source also has a row without a term."""
    groups = defaultdict(lambda: (Counter({None: 0}), Counter()))
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            counts, texts = groups[lang.as_py(), source.as_py()]
            before, own = len(counts), set()
            for _, words in word_lists(text.as_py(), _TABLE):
                counts.update(words)
                own.update(words)
            texts.update(own)
            held += len(counts) - before
            if held >= HELD_TERMS:
                yield _flush(groups)
                groups.clear()
                held = 0
    if groups:
        yield _flush(groups)


def _scaled(count: str, total: str) -> Column:
    """1 + floor(SCALE * (count + 1) / total), exact for any count."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * cast({count} + 1 as decimal(19, 0))) div cast(greatest({total}, 1) as decimal(19, 0))")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _compare(cell: pa.Table) -> pa.Table:
    """Partial divergences of the cell's pairs over the terms that any of its sources uses."""
    number, block, unseen = (cell.column(c).to_numpy() for c in ("number", "block", "unseen"))
    items = cell.column("items").combine_chunks()
    lengths = items.value_lengths().to_numpy()
    terms, at = np.unique(items.flatten().field("term_id").to_numpy(), return_inverse=True)
    shares = np.repeat(unseen[:, None], len(terms), axis=1)
    shares[np.repeat(np.arange(len(number)), lengths), at] = items.flatten().field("p").to_numpy()
    own, other, values = [], [], []
    for k in range(len(number)):
        against = np.flatnonzero(number != number[k] if (block == block[k]).all() else block != block[k])
        own.append(np.full(len(against), number[k]))
        other.append(number[against])
        values.append(((shares[k] - shares[against]) ** 2 // shares[against]).sum(axis=1))
    own, other, values = (np.concatenate(x).astype(np.int64) for x in (own, other, values))
    lang = pa.array([cell.column("lang")[0].as_py()] * len(own), pa.string())
    return pa.Table.from_arrays([lang, *map(pa.array, (own, other, values, np.full(len(own), len(terms))))], ["lang", "own", "other", "value", "seen"])


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rows = rows.withColumn("rank", F.row_number().over(order))
    return (rows.where(F.col("rank") <= most) if most else rows).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def compare_sources(documents: DataFrame, least_texts: int = LEAST_TEXTS, top_terms: int = TOP_TERMS,
                    source_block: int = SOURCE_BLOCK, term_block: int = TERM_BLOCK) -> DataFrame:
    """Divergences of each (``lang``, ``source``) of the documents from other sources, and the terms it overuses.

    Rows of ``part`` 'pair' name every other source of the language as ``item``; those
    of 'term' name the terms that set the source apart from its language.  The largest
    ``value`` has ``rank`` 1.  Null ``lang``, ``source`` and ``text`` count as empty
    strings.  A source without terms takes part; one that is alone in its language
    has no pairs.  Other columns are ignored.
    """
    read = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.col("text").cast("binary"))
    counts = stored(read.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "term-counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("texts").alias("texts"))
    kept = stored(kept.where(F.col("texts") >= least_texts).select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("term_id")), "kept-terms")
    used = stored(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "used-terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term is null").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = sources.fillna(0, ["n_terms", "lang_total", "total"]).withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    sources = stored(sources.withColumns({
        "block": F.expr(f"number div {source_block}"), "unseen": _scaled("0", "total + n_terms"),
        "source_blocks": F.ceil(F.count("*").over(Window.partitionBy("lang")) / source_block),
        "term_blocks": F.greatest(F.lit(1), F.ceil(F.col("n_terms") / term_block))}), "sources")

    rated = used.join(sources, ["lang", "source"]).withColumns({"p": _scaled("n", "total + n_terms"), "q": _scaled("lang_n", "lang_total + n_terms")})
    overused = rated.where("p > q").select("lang", "source", F.col("term").alias("item"), _divergence("p", "q").alias("value"))

    place = ["lang", "number", "block", "source_blocks", "unseen"]
    item = F.struct("term_id", "p")
    slices = rated.select(*place, F.pmod(F.xxhash64("term_id"), "term_blocks").alias("terms"), item.alias("item"))
    without = sources.select(*place, F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("terms"), F.lit(None).cast(slices.schema["item"].dataType).alias("item"))
    slices = slices.union(without).groupBy(*place, "terms").agg(F.collect_list("item").alias("items"))
    facing = F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1))
    cells = slices.withColumn("facing", facing).withColumns({"i": F.least("block", "facing"), "j": F.greatest("block", "facing")})
    parts = cells.groupBy("lang", "i", "j", "terms").applyInArrow(_compare, "lang string, own long, other long, value long, seen long")
    pairs = parts.groupBy("lang", "own", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    pairs = pairs.join(sources.select("lang", F.col("number").alias("own"), "source", F.col("unseen").alias("p"), "n_terms"), ["lang", "own"])
    pairs = pairs.join(sources.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("unseen").alias("q")), ["lang", "other"])
    pairs = pairs.withColumn("value", F.col("value") + (F.col("n_terms") - F.col("seen")) * _divergence("p", "q"))
    return _ranked(pairs, "pair").union(_ranked(overused, "term", top_terms))


def source_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each source of the documents, how far it is from the others and which terms it overuses."""
    return compare_sources(read_table(spark, folder, "documents"))
