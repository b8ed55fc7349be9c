"""Extract the main text of web pages, without what the site puts around it.

Elements that declare their role (menus, footers, forms and the like) go first.
What a site repeats without saying so is found by counting: the subtree of every
box (any element that groups others, such as ``div`` or ``ul``) is hashed, the
hashes are counted per host, and boxes that recur on many different pages of a host
are deleted, inside articles too.  Copies of a page count once, so that a copied
article is not taken for a template.  Single paragraphs, headings and other elements
of running text stay, as articles quote and repeat each other.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.stored import stored
from cadence.llm.text_arrays import chunks
from cadence.sources.tables import read_table

LEAST_PAGES = 5  # different pages of a host that hold a box, for it to count as template

# Elements that never hold article text.
DROPPED = frozenset("aside button dialog footer form head iframe menu nav noscript select svg template".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title".split())
# Words in class, id or role that mark an element as no part of the article.
DROPPED_ROLES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer "
    "footer menu modal nav navbar navigation newsletter notice popup promo related search share sharing "
    "sidebar social sponsored subscribe toolbar widget".split())
# Elements that do not interrupt a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
# Elements that hold running text or a page's content, which are never templates by themselves.
CONTENT = frozenset("article blockquote body caption dd dt figcaption h1 h2 h3 h4 h5 h6 html li main p pre td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_ROLE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I) for name in RAW}


def _has_dropped_role(attributes: str) -> bool:
    return any(word in DROPPED_ROLES for value in _ROLE.findall(attributes) for word in re.findall(r"[a-z]+", value.lower()))


def text_blocks(html: str) -> list[tuple[str, list[int]]]:
    """Blocks of text in page order, each with the hashes of the boxes around it."""
    blocks: list[tuple[str, list[int]]] = []
    areas: list[str] = []  # of each block: the main element around it
    pieces: list[str] = []
    open_elements: list[tuple[str, int, bool, str]] = []  # name, first block, dropped, main element around it
    dropped, area, at = False, "", 0

    def end_block() -> None:
        if pieces:
            text = "".join(pieces)
            text = " ".join((unescape(text) if "&" in text else text).split())
            pieces.clear()
            if text:
                blocks.append((text, []))
                areas.append(area)

    def close(depth: int) -> None:
        nonlocal dropped, area
        while len(open_elements) > depth:
            name, first, dropped, outer = open_elements.pop()
            if first < len(blocks) and name not in CONTENT:
                own = int.from_bytes(blake2b("\n".join([name, *(text for text, _ in blocks[first:])]).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                for _, around in blocks[first:]:
                    around.append(own)
            area = outer

    while found := _MARKUP.search(html, at):
        if not dropped and found.start() > at:
            pieces.append(html[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br" and not dropped:
                pieces.append(" ")
            continue
        end_block()
        if found["end"]:
            depth = next((k for k in range(len(open_elements) - 1, -1, -1) if open_elements[k][0] == name), None)
            if depth is not None:
                close(depth)
        elif name in RAW:
            at = _RAW_END[name].search(html, at).start()
        elif name not in VOID:
            if name == "p" and open_elements and open_elements[-1][0] == "p":
                close(len(open_elements) - 1)
            open_elements.append((name, len(blocks), dropped, area))
            dropped = dropped or name in DROPPED or name == "header" and not area or bool(found["more"]) and name not in ("html", "body") and _has_dropped_role(found["more"])
            if name in ("article", "main") and not dropped:
                area = "article" if "article" in (name, area) else "main"
    if not dropped:
        pieces.append(html[at:])
    end_block()
    close(0)
    for main in ("article", "main"):
        if main in areas:
            return [block for block, own in zip(blocks, areas) if own == main]
    return blocks


def _parse(batches):
    kind = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))
    for batch in chunks(batches, "html"):
        blocks = [[{"text": text, "around": around} for text, around in text_blocks(html or "")] for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "blocks": pa.array(blocks, kind)})


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row: ``page_id``, ``url`` and ``text``, one line a block.

    Null or empty pages have an empty text.  Cut-off pages keep all text up to the
    cut.  Pages without a url form a host of their own.
    """
    # Pages are parsed for counting and again for their text, which takes less than writing all texts out in between.
    parsed = pages.select("page_id", "url", "html").mapInArrow(_parse, "page_id long, url string, blocks array<struct<text string, around array<long>>>")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    found = stored(parsed.select("page_id", host.alias("host"), F.xxhash64("blocks.text").alias("content"), F.explode(F.array_distinct(F.flatten("blocks.around"))).alias("subtree")), "page-boxes")
    recurring = found.groupBy("host", "subtree").agg(F.count_distinct("content").alias("n")).where(F.col("n") >= LEAST_PAGES).select("host", "subtree")
    deleted = stored(found.join(recurring, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("deleted")), "page-templates")
    kept = F.filter("blocks", lambda block: ~F.coalesce(F.arrays_overlap(block["around"], F.col("deleted")), F.lit(False)))
    return parsed.join(deleted, "page_id", "left").select("page_id", "url", F.array_join(kept["text"], "\n").alias("text"))


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
