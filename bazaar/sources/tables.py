"""The ``Tables`` bundle and readers that build it.

Every analysis takes a :class:`Tables` and returns a lazy DataFrame, so the same code runs
over raw files, catalog tables or small in-memory test frames. Files are always read with
the declared schema, never an inferred one, so a file whose columns cannot be read as the
declared types fails instead of silently changing an analysis.
"""

from __future__ import annotations

from functools import partial
from typing import Callable, Union

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources.schema import ORDER_UPDATES, SCHEMAS

TableSource = Union[DataFrame, Callable[[], DataFrame]]


class Tables:
    """The six marketplace tables as DataFrames with the declared columns.

    Each table is given as a DataFrame or as a function that makes one. A function runs
    the first time its table is used, so a job only lists the files of the tables it
    actually reads; on large inputs that listing is a noticeable cost on the driver.
    """

    NAMES = ("customers", "shop_orders", "order_items", "payments", "products", "sellers")

    def __init__(self, **tables: TableSource) -> None:
        if set(tables) != set(self.NAMES):
            raise TypeError(f"Tables needs exactly {', '.join(self.NAMES)}")
        self._given = tables
        self._bound: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """One table by name, made on first use."""
        if name not in self._bound:
            given = self._given[name]
            self._bound[name] = given if isinstance(given, DataFrame) else given()
        return self._bound[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    def items(self) -> list[tuple[str, DataFrame]]:
        """(table name, DataFrame) pairs in a fixed order."""
        return [(name, self.table(name)) for name in self.NAMES]


def table_path(source: str, table: str) -> str:
    """Location of one table's file inside a source folder."""
    return f"{source.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one table's Parquet file from ``source`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(source, table))


def load_tables(spark: SparkSession, source: str) -> Tables:
    """Scan the six tables stored as ``<source>/<table>.parquet``.

    Reading is lazy: a table's files are listed only when an analysis uses it, and each
    analysis prunes columns and pushes filters into these scans.
    """
    return Tables(**{name: partial(read_table, spark, source, name) for name in SCHEMAS})


def read_order_updates(spark: SparkSession, source: str) -> DataFrame:
    """Later exports of order rows, stored as ``<source>/order_updates.parquet``."""
    return spark.read.schema(ORDER_UPDATES).parquet(table_path(source, "order_updates"))


def catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Bind the six tables of a catalog database, keeping only the declared columns."""
    return Tables(**{name: partial(_catalog_table, spark, database, name) for name in SCHEMAS})


def _catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"`{database}`.`{name}`").select(*SCHEMAS[name].fieldNames())


def frames_to_tables(spark: SparkSession, rows: dict[str, list[tuple]]) -> Tables:
    """Build ``Tables`` from Python rows; tables that are not given are empty."""
    return Tables(
        **{
            name: spark.createDataFrame(rows.get(name, []), schema)
            for name, schema in SCHEMAS.items()
        }
    )
