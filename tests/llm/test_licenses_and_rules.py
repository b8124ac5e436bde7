"""License phrases by plain search, whole license texts, and how much work the rule cascade does."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest

from bazaar.llm import license_scan, quality_rules
from bazaar.llm.quality_rules import RULES, Rule, TextBatch, cascade, document_quality, n_words
from bazaar.llm.words import text_slices

MIT = """Copyright (c) 2019 A Name

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ..."""

THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""


def labels(text: str) -> set[str]:
    words = license_scan.normal_words(text.encode())
    compiled = [
        license_scan.compile_template(label, m)
        for label, markup in license_scan.TEMPLATES.items()
        for m in ((markup,) if isinstance(markup, str) else markup)
    ]
    return {label for label, *_ in license_scan.find_templates(words, b" " + b" ".join(words) + b" ", compiled)}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("The pump is licensed under 4.0 bar", set()),
        ("licensed under the Creative Commons Attribution 4.0 International License", {"cc-by-4.0"}),
        ("This work is licensed under CC BY 4.0.", {"cc-by-4.0"}),
        ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", {"cc-by-sa-4.0"}),
        ("licensed under CC BY-NC 4.0", {"cc-by-nc-4.0"}),
        (MIT, {"mit-text"}),
        (MIT.replace("FITNESS FOR", "USE FOR"), set()),
        (BSD.format(""), {"bsd"}),
        (BSD.format(THIRD), {"bsd"}),
        (BSD.format(THIRD).replace("must retain", "may retain"), set()),
    ],
)
def test_mandatory_wording_decides(text, expected):
    assert labels(text) == expected


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_phrases_equal_a_plain_search(spark, size):
    from tests.conftest import data_root

    folder = f"{data_root()}/{size}"
    got = {r.doc_id: r for r in license_scan.document_licenses(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(rows)
    for doc_id, text in rows:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        r, starts, base = got[doc_id], [i for i, _ in places], sorted({label for _, label in places})
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(base))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert set(base) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_millions_of_phrases_take_seconds():
    spaced = b" " + b"cc by " * 800_000
    began = time.perf_counter()
    assert license_scan.find_phrase(spaced, b" cc by ")[-1] == 1_599_998
    assert time.perf_counter() - began < 10


def test_later_rules_measure_fewer_texts():
    import pyarrow as pa

    texts = pa.array(["one two", "a b c d e", *["word " * 30] * 8])
    *_, data, offsets = next(text_slices(texts))
    batch, seen = TextBatch(data, offsets), []

    def counting(name: str):
        def measure(texts: TextBatch, rows: np.ndarray) -> np.ndarray:
            seen.append((name, rows.size))
            return n_words(texts, rows)

        return measure

    short, long = counting("short"), counting("long")
    rules = [Rule("short", short, lambda n, words: n < 3), Rule("long", long, lambda n, words: n > 9)]
    assert cascade(batch, rules).tolist() == [False, True] + [False] * 8
    assert seen == [("short", 10), ("long", 9)]
    seen.clear()
    assert cascade(batch, rules, {short: n_words(batch, np.arange(10))}).sum() == 1 and seen == [("long", 9)]


def test_measures_of_a_table_equal_plain_counts(spark, sf0001):
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    got = document_quality(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept <= (not r.base_failed)


def test_rules_are_ordered_on_all_partitions(spark):
    """Only the last partition has texts that the symbol rule rejects."""
    rows = [(i, "plain words of a text " * 9 if i < 700 else "# * # * words " * 9) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(8)
    ordered = quality_rules.order_rules(docs.where("doc_id >= 0"), [r for r in RULES if r.name in ("too_short", "symbols")], 50)
    assert [r.name for r in ordered] == ["symbols", "too_short"]
