"""Properties checked against brute-force versions on generated rows."""

from __future__ import annotations

import random
import unicodedata
from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from bazaar.operators import products
from bazaar.operators.ranking import global_rank
from bazaar.sources.tables import frames_to_tables


def month_loop(lines):
    """Month-by-month recursion: start at each product's first month, step while the
    next calendar month has a row, carrying a running total that turns null for good."""
    monthly = {}
    for product, month, value in lines:
        key = (product, month)
        entry = monthly.setdefault(key, [0, 0, D(0)])
        entry[0] += 1
        if value is not None:
            entry[1] += 1
            entry[2] += value
    sums = {k: (v[2] if v[1] else None) for k, v in monthly.items()}
    out = {}
    for product in {p for p, _ in sums}:
        months = sorted(m for p, m in sums if p == product)
        m, total = months[0], sums[(product, months[0])]
        out[(product, m)] = total
        while product is not None:
            nxt = m + 1
            if (product, nxt) not in sums:
                break
            value = sums[(product, nxt)]
            total = None if total is None or value is None else total + value
            out[(product, nxt)] = total
            m = nxt
    return out


def test_global_rank_matches_brute_force(spark):
    rng = random.Random(3)
    values = [(f"k{i}", rng.choice([None, *range(30)])) for i in range(500)]
    df = spark.createDataFrame(values, "k string, v int").repartition(7)
    got = {r.k: r.rank for r in global_rank(df, F.desc_nulls_last("v"), "rank").collect()}
    present = [v for _, v in values if v is not None]
    for k, v in values:
        expected = 1 + (len(present) if v is None else sum(1 for x in present if x > v))
        assert got[k] == expected


def test_canonical_names_ignore_case_space_and_composition(spark):
    base = "decoração_interiores"
    # Made-up spellings of one category for the test.
    spellings = [base, base.upper(), f"  {base}\t", unicodedata.normalize("NFD", base), "Beleza", "beleza ", "   ", None]
    t = frames_to_tables(
        spark, {"products": [(f"p{i}", s, None, None, None, None, None, None, None) for i, s in enumerate(spellings)]}
    )
    got = {r.raw_name: r.canonical_name for r in products.canonical_category_names(t).collect()}
    assert {got[s] for s in spellings[:4]} == {base}
    assert got["Beleza"] == got["beleza "] == "beleza"
    assert got["   "] is None and got[None] is None
