"""Finding license notices in texts by matching template markup.

A template is the wording of a notice with two kinds of markup: words in ``[...]`` may be
absent, and ``{n}`` stands for one to n replaceable words, such as a name or a year. Each
template is compiled into an automaton over words. It accepts a place in a text exactly if
every mandatory word stands there in order, so one changed word is no match. Case,
punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_table
from bazaar.llm.words import LOWER, NOT_WORD

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_AS_PUBLISHED = "as published by the free software foundation either version {} [of the license] or [at your option] any later version"
_AS_IS = "[this] [the] software is provided [by {12}] as is"

TEMPLATES = {
    "mit": "[released] [distributed] [licensed] under the [terms of the] mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files [the software] to deal in the software without restriction including without limitation the rights to"
    " use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the"
    " software is furnished to do so subject to the following conditions the above copyright notice and this permission notice"
    " [including the next paragraph] shall be included in all copies or substantial portions of the software the software is"
    " provided as is without warranty of any kind express or implied including but not limited to the warranties of"
    " merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be"
    " liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or"
    " in connection with the software or the use or other dealings in the software",
    "apache-2.0": "licensed under the apache license version 2.0 [the license]",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met [1] redistributions of source code must retain the above copyright notice this list of"
    " conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this"
    " list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"
    f" [[3] neither the name of {{12}} may be used to endorse or promote products derived from this software without specific prior"
    f" written permission] {_AS_IS} and any express or implied warranties",
    "gpl-3.0": "[this work is] [this program is] licensed under the [terms of the] gnu general public license version 3 [0]",
    "gpl-2.0-or-later": "under the terms of the gnu general public license " + _AS_PUBLISHED.format("2"),
    "gpl-3.0-or-later": "under the terms of the gnu general public license " + _AS_PUBLISHED.format("3"),
    "lgpl-2.1-or-later": "under the terms of the gnu lesser general public license " + _AS_PUBLISHED.format("2.1"),
    "lgpl-3.0-or-later": "under the terms of the gnu lesser general public license " + _AS_PUBLISHED.format("3"),
    "agpl-3.0-or-later": "under the terms of the gnu affero general public license " + _AS_PUBLISHED.format("3"),
    "isc": "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby"
    f" granted provided that the above copyright notice and this permission notice appear in all copies [{_AS_IS} and the author"
    " disclaims all warranties with regard to this software]",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
    "cc-by-4.0": (
        "licensed under [a] [the] creative commons attribution [cc by] 4.0 [international] [public] [license]",
        "licensed under [a] [the] [creative commons] cc by 4.0 [international] [license]",
    ),
    "cc-by-sa-4.0": (
        "licensed under [a] [the] creative commons attribution sharealike [cc by sa] 4.0 [international] [public] [license]",
        "licensed under [a] [the] cc by sa 4.0 [international] [license]",
    ),
    "cc-by-nc-4.0": (
        "licensed under [a] [the] creative commons attribution noncommercial [cc by nc] 4.0 [international] [public] [license]",
        "licensed under [a] [the] cc by nc 4.0 [international] [license]",
    ),
    "copyright-reserved": "copyright [c] {8} all rights reserved",
}
"""Wording of common notices and short licenses by label; a label may have several templates."""

_NORMAL = bytes(np.where(NOT_WORD, 32, LOWER).astype(np.uint8))
_ANY = None


def normal_words(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 text without ASCII punctuation."""
    return text.translate(_NORMAL).split()


@dataclass(frozen=True)
class Template:
    """An automaton over words: ``moves[state]`` lists (word or any, next state)."""

    label: str
    moves: tuple[tuple[tuple[bytes | None, int], ...], ...]
    skips: tuple[tuple[int, ...], ...]
    anchor: bytes

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            new = set(self.skips[todo.pop()]) - states
            states |= new
            todo += new
        return states

    def match_end(self, words: Sequence[bytes], start: int) -> int:
        """End of the longest match that starts at ``start``, or -1."""
        states, end, last = self._closed({0}), -1, len(self.moves) - 1
        for at in range(start, len(words)):
            states = self._closed({to for s in states for word, to in self.moves[s] if word is _ANY or word == words[at]})
            if not states:
                break
            if last in states:
                end = at + 1
        return end


def compile_template(label: str, markup: str) -> Template:
    """Compile template markup into a word automaton.

    The anchor is its longest run of mandatory words; texts without it are passed over.
    """
    moves: list[list[tuple[bytes | None, int]]] = [[]]
    skips: list[list[int]] = [[]]
    runs, run, opened = [], [], []

    def step(word: bytes | None) -> None:
        moves[-1].append((word, len(moves)))
        moves.append([])
        skips.append([])

    for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", markup):
        if part == "[":
            opened.append(len(moves) - 1)
        elif part == "]":
            skips[opened.pop()].append(len(moves) - 1)
        elif part[0] == "{":
            first = len(moves)
            for _ in range(int(part[1:-1])):
                step(_ANY)
            for state in range(first, len(moves) - 1):
                skips[state].append(len(moves) - 1)
        else:
            for word in normal_words(part.encode()):
                step(word)
                if not opened:
                    run.append(word)
            if not opened:
                continue
        runs.append(run)
        run = []
    if opened:
        raise ValueError(f"unclosed [ in template {label}")
    anchor = max([*runs, run], key=lambda r: sum(map(len, r)))
    if not anchor:
        raise ValueError(f"template {label} has no mandatory words")
    return Template(label, tuple(map(tuple, moves)), tuple(map(tuple, skips)), b" " + b" ".join(anchor) + b" ")


def find_templates(words: list[bytes], spaced: bytes, templates: Sequence[Template]) -> list[tuple[str, int, int]]:
    """(label, first word, word after the last) of every longest match, left to right."""
    found = []
    for template in templates:
        if template.anchor not in spaced:
            continue
        begins = {word for s in template._closed({0}) for word, _ in template.moves[s]}
        after = 0
        for start, word in enumerate(words):
            if start >= after and (word in begins or _ANY in begins):
                end = template.match_end(words, start)
                if end > 0:
                    found.append((template.label, start, end))
                    after = end
    return found


def find_phrase(spaced: bytes, phrase: bytes) -> list[int]:
    """Word positions where the words of ``phrase`` stand one after the other."""
    at, last, word, places = spaced.find(phrase), 0, 0, []
    while at >= 0:
        word += spaced.count(b" ", last, at)
        places.append(word)
        last, at = at, spaced.find(phrase, at + 1)
    return places


_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan_task(phrases: dict[str, str], templates: Sequence[Template]) -> Callable:
    needles = [(b" " + b" ".join(normal_words(p.encode())) + b" ", label) for p, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, notices = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = normal_words(text.as_py() or b"")
                spaced = b" " + b" ".join(words) + b" "
                counts.append(len(words))
                hits.append(
                    [{"label": label, "start": i, "end": i + needle.count(b" ") - 1}
                     for needle, label in needles for i in find_phrase(spaced, needle)]
                )
                notices.append([dict(zip(("label", "start", "end"), m, strict=True)) for m in find_templates(words, spaced, templates)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, _MATCHES), pa.array(notices, _MATCHES)],
                ["doc_id", "n_words", "phrases", "notices"],
            )

    return scan


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str | tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Find license phrases and template matches in every text.

    Returns ``doc_id``, ``n_words``, ``phrases`` and ``notices``: arrays of (label, start,
    end) in words from 0. Null and empty texts have no words and no matches; repeated rows are
    scanned each; texts of any length are scanned whole, in time that follows their length; of
    matches that overlap, each template reports the first and longest; an empty table gives no rows.
    """
    compiled = [compile_template(label, m) for label, markup in templates.items() for m in ((markup,) if isinstance(markup, str) else markup)]
    match = "array<struct<label:string,start:bigint,end:bigint>>"
    return docs.select("doc_id", "text").mapInArrow(
        _scan_task(phrases, compiled), f"doc_id long, n_words long, phrases {match}, notices {match}"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, with a score of 1 for a full notice and 0.5 for a phrase."""

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base, notices = F.col("phrases.label"), F.col("notices.label")
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, notices)).alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"),
    )
