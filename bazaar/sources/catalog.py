"""Catalog tables and idempotent batch loads.

Each marketplace table is an external Parquet table whose files live under
``<location>/<table>/batch_id=<batch>/``. A batch of raw files is written to a new folder below
``<location>/_staging`` and renamed to its place once it is complete, so a stopped load leaves no
rows in the table and nothing that an earlier run wrote is replaced or deleted. The storage must
rename folders in one step. A small ledger under ``<location>/_load_ledger`` records which
(table, batch) pairs are complete, so a rerun reports 0 rows for them and skips the work. Tables are read with ``recursiveFileLookup``, so the batch folders add no column and
the tables keep exactly the declared schema.

The quarantine load writes rows that break the declared key and length rules to
``<location>/_quarantine/<table>/batch_id=<batch>/`` with the reason, and only the other
rows to the table.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.workspace import matching_files, materialize, move_folder
from bazaar.sources.schema import (
    PRIMARY_KEYS,
    SCHEMAS,
    TABLE_NAMES,
    ddl,
    string_columns,
    string_limit,
)
from bazaar.sources.tables import Tables, read_table

LEDGER = "_load_ledger"
STAGING = "_staging"
QUARANTINE = "_quarantine"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("accepted_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
    ]
)


def default_batch_id(spark: SparkSession, source: str) -> str:
    """A stable id for a batch of raw files: a digest of their addresses, sizes and times.

    It doesn't depend on the working folder, and new or replaced files make a new batch.
    """
    names = f"{{{','.join(TABLE_NAMES)}}}.parquet"
    files = matching_files(spark, f"{source}/{names}") + matching_files(spark, f"{source}/{names}/*")
    return hashlib.sha1(repr(files).encode()).hexdigest()[:16]


def table_location(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}"


def create_marketplace_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the namespace and the six tables if they are absent; safe to repeat.

    Returns ``table_name`` and ``location`` of the six tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table in TABLE_NAMES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({ddl(table)}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') "
            f"LOCATION '{table_location(location, table)}'"
        )
    return spark.createDataFrame(
        [(t, table_location(location, t)) for t in TABLE_NAMES], "table_name string, location string"
    )


def read_loaded(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Every loaded batch of one table, with the declared columns only."""
    return (
        spark.read.schema(SCHEMAS[table])
        .option("recursiveFileLookup", "true")
        .parquet(table_location(location, table))
    )


def loaded_tables(spark: SparkSession, location: str) -> Tables:
    """The six loaded tables under ``location`` as a ``Tables`` bundle."""
    return Tables(**{t: partial(read_loaded, spark, location, t) for t in TABLE_NAMES})


def _ledger(spark: SparkSession, location: str) -> DataFrame:
    path = f"{location.rstrip('/')}/{LEDGER}"
    try:
        return spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _done(spark: SparkSession, location: str, batch_id: str) -> set[str]:
    """Tables already loaded from this batch (a handful of ledger rows)."""
    rows = _ledger(spark, location).filter(F.col("batch_id") == batch_id).select("table_name")
    return {r.table_name for r in rows.collect()}


def _record(spark: SparkSession, location: str, table: str, batch_id: str, accepted: int, rejected: int) -> None:
    path = f"{location.rstrip('/')}/{LEDGER}/{table}/batch_id={batch_id}"
    spark.createDataFrame([(table, batch_id, accepted, rejected)], LEDGER_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(path)


def _write_batch(df: DataFrame, location: str, folder: str, batch_id: str) -> int:
    """Add one batch to ``<location>/<folder>`` and return its number of rows.

    A batch that is already in place, from a run that stopped before its ledger entry, is kept.
    """
    spark, root = df.sparkSession, location.rstrip("/")
    path = f"{root}/{folder}/batch_id={batch_id}"
    if not matching_files(spark, path):
        staged = f"{root}/{STAGING}/{uuid.uuid4().hex}"
        df.write.parquet(staged)
        move_folder(spark, staged, path)
    return spark.read.schema(df.schema).parquet(path).count()


def check_readable(spark: SparkSession, source: str, table: str) -> None:
    """Fail for ``table`` if its file's columns cannot be read as the declared types."""
    from bazaar.sources.tables import table_path

    found = {f.name: f.dataType for f in spark.read.parquet(table_path(source, table)).schema.fields}
    for field in SCHEMAS[table].fields:
        got = found.get(field.name)
        if got is None:
            raise ValueError(f"{table} has no column {field.name} in {source}")
        if got != field.dataType and not (
            isinstance(got, T.TimestampType) and isinstance(field.dataType, T.TimestampNTZType)
        ):
            raise ValueError(
                f"{table}.{field.name} is {got.simpleString()} in {source}, "
                f"declared {field.dataType.simpleString()}"
            )


def load_marketplace_tables(
    spark: SparkSession, source: str, location: str, batch_id: str | None = None, database: str | None = None
) -> DataFrame:
    """Append one batch of the six raw files to the tables, once per batch.

    Each file is read with the declared schema and stored exactly as it is: no filtering,
    trimming or removal of repeated rows. Returns ``table_name`` and ``rows_loaded``, which
    is 0 for a table already loaded from this batch.
    """
    batch = batch_id or default_batch_id(spark, source)
    done = _done(spark, location, batch)
    report = []
    for table in TABLE_NAMES:
        if table in done:
            report.append((table, 0))
            continue
        check_readable(spark, source, table)
        rows = _write_batch(read_table(spark, source, table), location, table, batch)
        _record(spark, location, table, batch, rows, 0)
        report.append((table, rows))
    if database:
        for table in TABLE_NAMES:
            spark.catalog.refreshTable(f"`{database}`.`{table}`")
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint")


def rejection_reasons(df: DataFrame, table: str) -> DataFrame:
    """``df`` with ``reason``: null for a row that keeps the declared rules, otherwise the
    broken rules joined by ``;``.

    Rules: a string longer than its limit (``max_length:<column>``); in keyed tables a
    null key (``null_key``) or a key carried by two or more rows of the batch
    (``repeated_key``). Keys are counted once; only the repeated ones are kept and joined
    back, which are few in a sound batch.
    """
    checks = [
        F.when(F.length(c) > string_limit(table, c), F.lit(f"max_length:{c}"))
        for c in string_columns(table)
    ]
    key = PRIMARY_KEYS.get(table)
    if key:
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))
        df = df.join(materialize(counts.filter("_key_rows >= 2")), key, "left")
        checks.append(F.when(F.col(key).isNull(), F.lit("null_key")))
        checks.append(F.when(F.col("_key_rows") >= 2, F.lit("repeated_key")))
    reasons = F.concat_ws(";", *checks)
    out = df.withColumn("reason", F.when(reasons != "", reasons))
    return out.drop("_key_rows") if key else out


def validate_and_quarantine_load(
    spark: SparkSession, source: str, location: str, batch_id: str | None = None
) -> DataFrame:
    """Load one batch, writing rows that break key or length rules to a quarantine.

    Returns ``table_name``, ``accepted_rows`` and ``rejected_rows`` per table; they add up
    to the file's rows. Rerunning the batch writes nothing twice.
    """
    batch = batch_id or default_batch_id(spark, source)
    ledger = _ledger(spark, location).filter(F.col("batch_id") == batch)
    seen = {r.table_name: (r.accepted_rows, r.rejected_rows) for r in ledger.collect()}
    report = []
    for table in TABLE_NAMES:
        if table in seen:
            report.append((table, *seen[table]))
            continue
        check_readable(spark, source, table)
        columns = SCHEMAS[table].fieldNames()
        checked = rejection_reasons(read_table(spark, source, table), table)
        kept, broken = F.col("reason").isNull(), F.col("reason").isNotNull()
        accepted = _write_batch(checked.filter(kept).select(*columns), location, table, batch)
        rejected = _write_batch(checked.filter(broken).select(*columns, "reason"), location, f"{QUARANTINE}/{table}", batch)
        _record(spark, location, table, batch, accepted, rejected)
        report.append((table, accepted, rejected))
    return spark.createDataFrame(
        report, "table_name string, accepted_rows bigint, rejected_rows bigint"
    )


def read_quarantine(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Rejected rows of one table with their ``reason``."""
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField("reason", T.StringType())])
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(f"{location.rstrip('/')}/{QUARANTINE}/{table}")
    )
