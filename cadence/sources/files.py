"""Read folders of text files whole: lyric files and artist list files.

Spark's file scans skip empty files and names that begin with '_' or '.', which
artist and song names do.  The folder is therefore listed first.  Files that a scan
would skip for their names are mounted under plain ones (a ViewFs mount table, which
works for any store that Spark reads) and scanned like the rest, by the executors.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.text import lines_of

MOUNTED_AT_ONCE = 1000  # files in one mount table
# How Hadoop writes out a file's status; the greedy match leaves any such words to the name.
_ENTRY = re.compile(r"(.*); isDirectory=(true|false)(?:; length=(\d+))?;", re.DOTALL)


def _is_skipped(path: str) -> bool:
    """Whether Spark's file scans leave out this path below the scanned folder."""
    return any(name.startswith(".") or name.startswith("_") and "=" not in name or name.endswith("._COPYING_") for name in path.split("/"))


def _listed(spark: SparkSession, root: str, suffix: str) -> tuple[str, list[tuple[str, int]]]:
    """The folder's full name, and each file below it: relative path and size.

    Names and sizes pass through the driver, as they do when Spark plans a scan.
    A folder's entries arrive as one text, since a call for each file takes too long.
    """
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    base = store.makeQualified(folder).toString().rstrip("/") + "/"
    found, folders = [], [base]
    while folders:
        inside = folders.pop()
        listed = store.listStatus(jvm.org.apache.hadoop.fs.Path(inside))
        # No name holds a slash, so none looks like the beginning of an entry.
        entries = jvm.org.apache.commons.lang3.ArrayUtils.toString(listed).split("{path=" + inside)[1:]
        if len(entries) != len(listed):
            raise ValueError(f"cannot read the listing of {inside}")
        for entry in entries:
            name, is_folder, size = _ENTRY.match(entry).groups()
            if is_folder == "true":
                folders.append(f"{inside}{name}/")
            elif name.endswith(suffix):
                found.append(((inside + name).removeprefix(base), int(size)))
    return base, found


def _mounted(spark: SparkSession, base: str, files: list[str]) -> DataFrame:
    """Contents of single files below ``base``, read under plain names."""
    table = f"files{uuid.uuid4().hex}"
    links = {f"fs.viewfs.mounttable.{table}.link./{k}": spark._jvm.org.apache.hadoop.fs.Path(base + path).toUri().toString() for k, path in enumerate(files)}
    contents = spark.read.format("binaryFile").options(**links).load([f"viewfs://{table}/{k}" for k in range(len(files))])
    names = spark.createDataFrame([(f"viewfs://{table}/{k}", path) for k, path in enumerate(files)], "mounted string, name string")
    return contents.join(F.broadcast(names), F.col("path") == F.col("mounted")).select(F.col("name").alias("path"), F.col("content").cast("string").alias("text"))


def read_text_files(spark: SparkSession, root: str, suffix: str = ".txt") -> DataFrame:
    """One row per file below ``root``, at any depth, whose name ends in ``suffix``.

    ``path`` is relative to ``root`` and not escaped; ``text`` is the whole content as
    UTF-8, with its line breaks as they are.  Empty files have the text ''.
    """
    base, files = _listed(spark, root, suffix)
    plain = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter=f"*{suffix}").load(root)
    parts = [plain.select(F.substring("path", len(base) + 1, 1 << 30).alias("path"), F.col("content").cast("string").alias("text"))]
    skipped = [path for path, size in files if size and _is_skipped(path)]
    parts += [_mounted(spark, base, skipped[k : k + MOUNTED_AT_ONCE]) for k in range(0, len(skipped), MOUNTED_AT_ONCE)]
    parts.append(spark.createDataFrame([(path, "") for path, size in files if not size], "path string, text string"))
    return reduce(DataFrame.union, parts)


def read_text_folders(spark: SparkSession, root: str, suffix: str = ".txt") -> DataFrame:
    """The files below ``root`` with ``path``, ``text`` and ``lines``; a final line break adds no line."""
    return read_text_files(spark, root, suffix).withColumn("lines", lines_of(F.col("text")))


def read_list_lines(spark: SparkSession, root: str) -> DataFrame:
    """Artist list files below ``root``, one row per line: ``path``, ``line_no`` from 0, ``line``."""
    return read_text_folders(spark, root).select("path", F.posexplode("lines").alias("line_no", "line"))
