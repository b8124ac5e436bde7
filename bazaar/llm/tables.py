"""Reading the text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.functions.workspace import checkpoint_root, new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, one file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute a small table once and cut its lineage with a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, name: str) -> DataFrame:
    """Compute a large table once, as Parquet in a new folder of the shared work folder."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
