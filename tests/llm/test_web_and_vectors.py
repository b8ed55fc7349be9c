"""Pages, archives and vector search, on small rows made up for the tests."""

import tempfile

import numpy as np

from cadence.llm.nearest import quantised, top_k
from cadence.llm.page_text import extract_text, text_blocks
from cadence.llm.web_archive import read_archive, write_archive


def test_article_text_without_surroundings():
    html = ('<body class="x"><nav><a>Menu</a></nav><script>"</p>"</script><article><h1>A &amp;\n B</h1><p>one <b>two</b><p>three'
            '<div class="comments"><p>me too</p></div><aside>ad</aside><p>2 < 3</article><footer>end</footer>')
    assert [text for text, _ in text_blocks(html)] == ["A & B", "one two", "three", "2 < 3"]
    assert text_blocks("") == [] and [t for t, _ in text_blocks("<article><p>cut &am")] == ["cut &am"]


def test_blocks_that_a_site_repeats_are_deleted(spark):
    pages = [(k, f"http://a.org/{k}", f"<div><p>All rights of a.org</p></div><div><p>Story number {k}</p></div>") for k in range(12)]
    pages += [(50, "http://b.org/", "<div><p>All rights of a.org</p></div>"), (51, None, None)]
    text = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert text == {k: f"Story number {k}" for k in range(12)} | {50: "All rights of a.org", 51: ""}


def test_boxes_repeated_in_articles_go_and_copied_pages_stay(spark):
    box = "<div><p>Join our list</p></div>"
    pages = [(k, "http://a.org/", f"<article><h1>News</h1><p>Story {k}</p>{box}<p>To be continued</p></article>") for k in range(12)]
    pages += [(k, "http://b.org/", "<div><div><p>The same story</p></div><p>on every page</p></div>") for k in range(20, 32)]
    pages += [(k, "http://c.org/", f"<main><div><p>The same story</p></div>{box}</main>") for k in range(40, 52)]
    # A large host: the box is on few of its pages.
    pages += [(k, "http://d.org/", f"<div><p>Page {k}</p></div>" + box * (k < 106)) for k in range(100, 300)]
    text = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert text == ({k: f"News\nStory {k}\nTo be continued" for k in range(12)} | {k: "The same story\non every page" for k in range(20, 32)}
                    | {k: "The same story\nJoin our list" for k in range(40, 52)} | {k: f"Page {k}" for k in range(100, 300)})


def test_archive_round_trip_with_records_quoted_in_payloads(spark):
    quoted = "x WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n y" * 2
    payloads = [None, "", "short", "short", "long é" * 40, "long é" * 40, quoted, quoted, "\r\n\r\n" * 60]
    pages = spark.createDataFrame([(k, f"http://a.org/{k}\r\nX: y", p) for k, p in enumerate(payloads)], "page_id long, url string, html string")
    path = tempfile.mkdtemp(prefix="warc-") + "/files"
    write_archive(pages.coalesce(2), path)
    rows = {r.page_id: r for r in read_archive(spark, path).collect()}
    assert sorted(rows) == list(range(len(payloads)))
    for k, payload in enumerate(payloads):
        first = payloads.index(payload)
        if first != k and len((payload or "").encode()) >= 100:
            assert (rows[k].record_type, rows[k].refers_to, rows[k].payload) == ("revisit", first, None)
        else:
            assert (rows[k].record_type, bytes(rows[k].payload)) == ("response", (payload or "").encode())


def test_archive_keeps_each_payload_of_a_repeated_id_and_bounds_files(spark):
    copied, large = "copied " * 20, "large " * 20_000
    pages = [(1, copied), (2, copied), (2, "only here " * 20), (3, large), (4, large + "x"), (5, "y" * 600_000), (6, "z" * 600_000)]
    path = tempfile.mkdtemp(prefix="warc-") + "/files"
    write_archive(spark.createDataFrame([(k, None, p) for k, p in pages], "page_id long, url string, html string").coalesce(1), path)
    rows = read_archive(spark, path, "page_id", "record_type", "refers_to", "payload").collect()
    got = sorted((r.page_id, r.record_type, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in rows)
    assert got == sorted((k, "revisit", 1, "") if (k, p) == (2, copied) else (k, "response", 0, p) for k, p in pages)
    assert max(r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()) < 700_000


def test_top_k_matches_all_pairs(spark):
    rng = np.random.default_rng(1)
    data = [(k, [float(x) for x in rng.normal(size=4)]) for k in range(300)] + [(k, [1.0, 1.0, 1.0, 1.0]) for k in range(300, 340)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4)]
    vectors = quantised(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>"))
    ids, matrix = np.array([k for k, _ in data]), np.floor(np.array([v for _, v in data]) * 1024).astype(int)
    want = set()
    for query in range(0, 340, 20):
        scores = matrix @ matrix[query]
        order = [k for k in np.lexsort((ids, -scores)) if k != query][:10]
        want |= {(query, rank, int(k), int(scores[k])) for rank, k in enumerate(order, 1)}
    assert {tuple(r) for r in top_k(vectors.where("vec_id % 20 = 0"), vectors).collect()} == want
    assert top_k(vectors.limit(0), vectors).count() == 0
