"""Mixing sources: targets, sampled words, odd rows and repeatability."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from bazaar.llm.source_mix import mix_sources, mixed_documents, mixed_source_words

SCHEMA = "doc_id long, text string, source string, size string, `a.b` int"


def shared_targets(sizes: dict, most: int = 3) -> dict:
    """Targets by handing out what is left again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_names, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-6 and open_names:
        total = sum(weights[s] for s in open_names)
        share = {s: left * weights[s] / total for s in open_names}
        for s, part in share.items():
            given = min(part, most * sizes[s] - target[s])
            target[s] += given
            left -= given
        open_names = {s for s in open_names if target[s] < most * sizes[s] - 1e-9}
    return target


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: one large source, small ones, one without a name and one without words."""
    rng, rows = random.Random(4), []
    for source, n in (("web", 900), ("books", 40), ("Ärzte", 60), (None, 150), ("tiny", 2), ("news", 300)):
        rows += [("w " * int(rng.lognormvariate(3, 1)), source) for _ in range(n)]
    rows += [(None, "empty"), ("", "empty"), (" \n\x1c\t", "web"), ("x　y\x0bz", "web"), ("long " * 20_000, "news")]
    data = [(i if i % 50 else None, text, source, "kept", i) for i, (text, source) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_sources_reach_their_targets(docs):
    rows = mix_sources(docs).collect()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len((r.text or "").encode().split()) and r.taken == r.copies * r.size and 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    assert len(rows) == docs.count()
    expected = shared_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1, source


def test_certain_copies_come_first(docs):
    """Copies within a source differ by one at most, and longer texts get the extra one more often."""
    by_source = defaultdict(list)
    for seed in range(3):
        for r in mix_sources(docs, seed=seed).where("size > 0").collect():
            by_source[r.source, seed].append((r.size, r.copies))
    share = defaultdict(list)
    for (source, _), found in by_source.items():
        copies = {c for _, c in found}
        assert max(copies) - min(copies) <= 1
        if source == "web":
            for size, c in found:
                share[size > 20].append(c - min(copies))
    assert sum(share[True]) / len(share[True]) > sum(share[False]) / len(share[False])


def test_reruns_and_other_partitions_agree(docs):
    def taken(df, seed=0):
        return sorted((r["a.b"], r.taken) for r in mix_sources(df, seed=seed).select("`a.b`", "taken").collect())

    assert taken(docs) == taken(docs.repartition(5)) != taken(docs, seed=1)


def test_the_mix_repeats_rows(docs):
    expected = mix_sources(docs).selectExpr("sum(copies)").first()[0]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == expected
    assert {r["size"] for r in mixed.select("size").collect()} == {"kept"}


def test_empty_table_and_texts_without_words(spark, docs):
    assert mix_sources(docs.limit(0)).collect() == []
    rows = mix_sources(spark.createDataFrame([(1, None, "a", "", 1), (2, " ", None, "", 1)], SCHEMA)).collect()
    assert {(r.size, r.source_size, r.target, r.taken) for r in rows} == {(0, 0, 0.0, 0)}


def test_all_documents_of_a_table(spark, sf0001):
    mixed = mixed_source_words(spark, sf0001)
    assert dict(mixed.dtypes) == {"doc_id": "bigint", "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint"}
    assert mixed.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
