"""Write pages to WARC files and read them back.

Repeated payloads are stored once and revisited.  The reader looks for record
starts anywhere in a file, so a payload that quotes a record yields a false start.
Each start names its successor; following these from the start of the file reaches
the true records and no other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.stored import fresh_path, stored
from cadence.sources.tables import read_table

LEAST_SHARED_BYTES = 100  # payloads below this are always stored in full
# A task reads a file as a whole, so pages are written by size: each kind's largest page times its records stays near
# FILE_BYTES.  Pages above the last limit have a file each.
FILE_BYTES, SIZE_LIMITS = 1 << 27, (1 << 15, 1 << 19)
BROADCAST_ROWS = 250_000

_MAGIC, _END = b"WARC/1.1\r\n", b"\r\n\r\n"
_RECORD = "path string, offset long, next long, page_id long, record_type string, refers_to long, declared_digest string, declared_bytes long, payload binary"


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str) -> None:
    """One record per row of ``page_id``, ``url`` and ``html`` (null: empty), under the new folder ``path``.

    Of equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the
    smallest page_id is stored, and all others refer to it.  Rows that share a page_id
    are archived each by its own payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(F.encode(html, "utf-8"), 256).alias("digest"))
    large = stored(pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).select("page_id", "digest"), "payload-digests")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to != last").drop("last")
    revisits = stored(large.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    if revisits.count() <= BROADCAST_ROWS:
        revisits = F.broadcast(revisits)
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))

    record = F.concat(
        F.lit(_MAGIC.decode()), _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name("page_id")), _header("WARC-Refers-To", F.when(again, name("refers_to"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")), _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("Content-Type", F.lit("application/http; msgtype=response")), _header("Content-Length", F.octet_length("block")), F.lit("\r\n"), F.col("block"))
    size, least = F.octet_length("html"), 0
    for most in (*SIZE_LIMITS, None):
        part = pages.where((size >= least) & (size < most if most else F.lit(True)))
        rows = part.join(revisits, ["page_id", "digest"], "left").withColumn("block", block).select(record.alias("value"))
        rows.write.mode("append").option("lineSep", _END.decode()).option("maxRecordsPerFile", FILE_BYTES // most if most else 1).text(path)
        least = most


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def candidates(content: bytes):
    """Every complete record that could start at an occurrence of the record's first line."""
    at = content.find(_MAGIC)
    while at >= 0:
        start = content.find(_END, at) + len(_END)
        fields = _fields(content[at + len(_MAGIC) : start - len(_END)]) if start >= len(_END) else {}
        length = fields.get("content-length", "")
        end = start + int(length) if length.isdecimal() else -1
        if start <= end <= len(content) - len(_END) and content[end : end + len(_END)] == _END:
            body = content.find(_END, start, end)
            body = end if body < 0 else body + len(_END)
            http = _fields(content[start:body])
            revisit = fields.get("warc-type") == "revisit"
            yield {
                "offset": at, "next": end + len(_END), "page_id": _page(fields.get("warc-record-id", "")), "record_type": fields.get("warc-type"),
                "refers_to": _page(fields.get("warc-refers-to", "")), "declared_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
                "declared_bytes": int(n) if (n := http.get("content-length", "")).isdecimal() else None, "payload": None if revisit else content[body:end]}
        at = content.find(_MAGIC, at + 1)


def _scan(batches):
    names = [field.split()[0] for field in _RECORD.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(field.split()[0], kinds[field.split()[1]]) for field in _RECORD.split(", ")])
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows, held = [], 0
            for row in candidates(content.as_py()):
                rows.append({"path": path.as_py()} | row)
                held += len(row["payload"] or b"")
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema).select(names)


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which of the sorted starts lie on the chain from the start of the file, by pointer jumping.

    Each round doubles how far every pointer reaches.
    """
    count = len(offsets)
    at = np.searchsorted(offsets, successors)
    jump = np.append(np.where(np.append(offsets, -1)[at] == successors, at, count), count)
    on_chain = np.zeros(count + 1, bool)
    on_chain[0] = count > 0 and offsets[0] == 0
    while (jump < count).any():
        on_chain[jump[on_chain]] = True
        jump = jump[jump]
    return on_chain[:count]


def _chain(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("offset")
    return rows.loc[reachable(rows["offset"].to_numpy(), rows["next"].to_numpy()), ["path", "offset"]]


def read_archive(spark: SparkSession, path: str, *columns: Column | str) -> DataFrame:
    """The records of all files under ``path``, as ``columns`` (default: all fields and the payload).

    Columns are worked out where a file is read, so that only what is asked for
    moves.  A revisit has no payload, only what its header declares.  Records cut
    off at a file's end are left out.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    wanted = columns or ("page_id", "record_type", "refers_to", "declared_digest", "declared_bytes", "payload")
    found = stored(files.mapInArrow(_scan, _RECORD).select("path", "offset", "next", *wanted), "record-candidates")
    true = found.select("path", "offset", "next").groupBy("path").applyInPandas(_chain, "path string, offset long")
    return found.join(true, ["path", "offset"]).drop("path", "offset", "next")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and report what the archives hold for it when read back."""
    path = fresh_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(
        spark, path, "page_id", F.coalesce(F.octet_length("payload").cast("long"), "declared_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "declared_digest").alias("payload_digest"), "record_type", "refers_to")
