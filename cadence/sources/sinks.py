"""Writers: the feature table as CSV, per-genre name lists, and partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-song feature table, in column order.
SONG_TABLE_SCHEMA = T.StructType([
    T.StructField("song_id", T.LongType()),
    T.StructField("genre", T.StringType()),
    T.StructField("song", T.StringType()),
    T.StructField("group", T.IntegerType()),
    T.StructField("lyric_lines", T.StringType()),
    T.StructField("cleaned_lyrics", T.StringType()),
    T.StructField("line_cnt", T.IntegerType()),
    T.StructField("verse_chorus_cnt", T.IntegerType()),
    T.StructField("pos_sentiment", T.DoubleType()),
    T.StructField("neut_sentiment", T.DoubleType()),
    T.StructField("neg_sentiment", T.DoubleType()),
    T.StructField("total_sentiment", T.DoubleType()),
    T.StructField("isTraining", T.IntegerType()),
])

# CSV options that keep text intact: quotes doubled, spaces kept, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a headered UTF-8 CSV folder, replacing older output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType = SONG_TABLE_SCHEMA) -> DataFrame:
    """Read a CSV folder written by write_csv_table with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(path)


def write_name_lists(names: DataFrame, path: str, separator: str = "\n", order=("name",)) -> None:
    """One list per genre under ``path/genre=<genre>/``, names joined by ``separator``.

    Rows are range partitioned on (genre, order) and written sorted, so the
    part files of a genre, read in name order, form its list; no genre is
    gathered into a single task.
    """
    (
        names.select("genre", F.col("name").cast("string").alias("value"), *order)
        .repartitionByRange("genre", *order)
        .sortWithinPartitions("genre", *order)
        .select("genre", "value")
        .write.mode("overwrite").option("lineSep", separator).partitionBy("genre").text(path)
    )


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Write Parquet partitioned by ``by``, replacing only the partitions present."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
