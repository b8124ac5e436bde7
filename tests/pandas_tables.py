"""The six tables as pandas frames, for brute-force checks of approximate results."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq

from bazaar.sources.schema import TABLE_NAMES

DEAD = {"canceled", "unavailable"}


def read_all(folder: str) -> dict[str, pd.DataFrame]:
    return {name: pq.read_table(f"{folder}/{name}.parquet").to_pandas() for name in TABLE_NAMES}


def live(orders: pd.DataFrame) -> pd.DataFrame:
    s = orders["order_status"]
    return orders[s.notna() & ~s.isin(DEAD)]
