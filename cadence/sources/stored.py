"""Cut a job's lineage with a table in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cadence.session import work_path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return work_path(spark, name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them back, so that later steps and lost tasks start from files.

    Spark also knows the size of a stored table, and broadcasts it in joins only if it is small.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
