"""Removed lines and passages against a plain search of all documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bazaar.llm.passage_dedup import LEAST_WORDS, LINE_WORDS, documents_without_repeats, drop_repeated_passages, remove_repeated_passages


def units(text: str) -> list[tuple[int, int, tuple]]:
    """(first word, word after the last, words) of every long line and of every window."""
    words = text.encode().lower().split()
    found, at = [], 0
    for line in text.encode().lower().split(b"\n"):
        n = len(line.split())
        if n >= LINE_WORDS:
            found.append((at, at + n, ("line", *words[at : at + n])))
        at += n
    return found + [(i, i + LEAST_WORDS, tuple(words[i : i + LEAST_WORDS])) for i in range(len(words) - LEAST_WORDS + 1)]


def without_repeats(rows: list[tuple[int | None, str | None]]) -> Counter:
    """What stays of every text, by looking each unit up in all earlier texts."""
    firsts: dict[tuple, int] = {}
    for doc_id, text in rows:
        for *_, unit in units(text or ""):
            if doc_id is not None:
                firsts[unit] = min(doc_id, firsts.get(unit, doc_id))
    kept = Counter()
    for doc_id, text in rows:
        gone, ended = set(), {}
        for a, b, unit in units(text or ""):
            if doc_id is not None and firsts[unit] < doc_id or ended.get(unit, a + 1) <= a:
                gone.update(range(a, b))
            ended.setdefault(unit, b)
        words = (text or "").encode().split()
        kept[doc_id, text is None, tuple(w for i, w in enumerate(words) if i not in gone)] += 1
    return kept


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of lines that many, few or no other texts have."""
    rng = random.Random(8)
    words = [a + b for a in "bdklmnrst" for b in ("a", "E", "in", "ö")]
    lines = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 8, 40]))) for _ in range(40)]
    data = []
    for i in range(120):
        own = [" ".join(rng.choices(words, k=12)) for _ in range(3)]
        parts = [*own, *rng.sample(lines, rng.randrange(4)), "One line that every text has."]
        rng.shuffle(parts)
        data.append((i, rng.choice(["\n", " \n\n\t", " "]).join(parts)))
    return data + [(None, data[3][1]), (None, None), (200, None), (201, ""), (202, " \n "), (7, data[7][1]), (203, "ONE line  that every text has.\none line that every text has.")]


def test_rows_equal_a_plain_search(spark, rows):
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text is None, tuple((r.text or "").encode().split())) for r in got) == without_repeats(rows)
    texts = Counter(rows)
    for r in got:
        if r.text is not None:
            original = next(t for i, t in texts if i == r.doc_id and t is not None)
            cuts = [0, *(p for span in r.removed for p in (span.start, span.end)), len(original)]
            assert r.text == "".join(original[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))


def test_no_repeated_line_stays_in_a_whole_table(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    got = documents_without_repeats(spark, sf0001).collect()
    assert Counter((r.doc_id, r.text is None, tuple((r.text or "").encode().split())) for r in got) == without_repeats([tuple(r) for r in table])


def test_stage_keeps_extra_columns(spark):
    """Columns named like the operator's own results keep their values."""
    line = "a line that two texts have"
    data = [(1, line, "x", 5, 9), (2, f"{line}\nand more words", "y", 6, 8), (3, line, "z", 7, 7)]
    docs = spark.createDataFrame(data, "doc_id long, text string, removed string, `a.b` int, digests int")
    got = drop_repeated_passages(docs)
    assert got.schema == docs.schema
    assert sorted(map(tuple, got.collect())) == [data[0], (2, "and more words", "y", 6, 8)]
    counted = drop_repeated_passages(docs.selectExpr("doc_id", "text", "length(text) n_chars")).collect()
    assert {r.doc_id: r.n_chars for r in counted} == {1: len(line), 2: len("and more words")}
