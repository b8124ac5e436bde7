"""Tables that are replaced as a whole, on storage without transactions.

Every write makes a new folder ``<table>/version=<label>/attempt=<id>`` and counts once Spark has
committed it, so readers see the old rows until the new ones are complete, and a failed write
leaves the table as it was. Nothing is deleted; expire old versions with the storage's own rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaar.functions.workspace import matching_files


def committed(spark: SparkSession, table: str) -> dict[str, str]:
    """Label and folder of every committed version, in the order of labels."""
    marks = matching_files(spark, f"{table.rstrip('/')}/version=*/attempt=*/_SUCCESS")
    return {path.split("/version=")[-1].split("/")[0]: path.rsplit("/", 1)[0] for path, *_ in marks}


def publish(df: DataFrame, table: str, label: str | None = None) -> DataFrame:
    """Write ``df`` as a version of ``table`` and return its stored rows.

    Without a label, the new version follows the last one.
    """
    spark = df.sparkSession
    if label is None:
        label = f"{int(max(committed(spark, table), default='0')) + 1:010d}"
    path = f"{table.rstrip('/')}/version={label}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of the last committed version; an empty table if there is none."""
    found = committed(spark, table)
    return spark.read.schema(schema).parquet(found[max(found)]) if found else spark.createDataFrame([], schema)
