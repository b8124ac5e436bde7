"""The whole pipeline, its stages on odd columns, and packed ids against another encoder."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bazaar.llm import decontamination, ngram_join, token_counts, token_matrices, toxicity, window_packing
from tests.llm.test_text_operators import passage

PIECES = {"doc_id": "bigint", "start": "bigint", "length": "bigint", "ids_crc32": "bigint", "doc_tokens": "bigint", "sequence_id": "bigint", "offset": "bigint"}


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents: clean, copied, leaking, junk and odd ones, with columns named like results."""
    clean = [" ".join(passage(700 + i, 90)) for i in range(6)]
    item = " ".join(passage(800, 30))
    rows = [(i, text) for i, text in enumerate(clean)]
    rows += [(10, clean[0]), (11, clean[1] + " more"), (12, f"{clean[2][:200]} {item} {' '.join(passage(801, 60))}"), (13, "too short"), (14, None), (None, ""), (15, "# " * 500)]
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    docs = spark.createDataFrame([(*r, "r", 7, "n") for r in rows], "doc_id long, text string, removed string, `a.b` int, node string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.dtypes
        docs = stage(spark, docs, folder)
        assert docs.dtypes == columns, name
        kept[name] = {r.doc_id for r in docs.collect()}
        assert {(r.removed, r["a.b"], r.node) for r in docs.collect()} == {("r", 7, "n")}
    assert kept["quality_rules"] == {*range(6), 10, 11, 12}
    assert kept["near_duplicates"] == {*range(6), 12} == kept["repeated_passages"]
    assert kept["decontamination"] == {*range(6)}


def test_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert dict(packed.dtypes) == PIECES
    assert {r.doc_id for r in packed.collect()} == {*range(6)}


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_packed_ids_equal_another_encoder(spark, sf0001):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = window_packing.packed_windows(spark, sf0001)
    assert dict(packed.dtypes) == PIECES
    parts, windows = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        parts[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert len(parts) == len(texts)
    for doc_id, text in texts:
        ids, at = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(parts[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, ids.size, crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == ids.size
    for pieces in windows.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert ends[-1] <= 1024 and [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]


def test_results_over_a_whole_table(spark, sf0001):
    n = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    scores = toxicity.document_toxicity(spark, sf0001)
    assert dict(scores.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    rows = scores.collect()
    assert len(rows) == n
    for r in rows:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    groups = ngram_join.near_duplicate_documents(spark, sf0001)
    assert groups.columns[:3] == ["doc_id", "n_shingles", "component_id"] and groups.count() == n
    assert token_counts.document_token_counts(spark, sf0001).count() == n
    assert token_matrices.document_token_matrices(spark, sf0001).selectExpr("explode(doc_ids) id").distinct().count() == n
    assert decontamination.benchmark_leaks(spark, sf0001).where("edits > 0.2 * item_words").count() == 0


def test_best_fit_equals_a_search_of_all_rows():
    rng = np.random.default_rng(6)
    for _ in range(50):
        lengths = rng.integers(1, 40, rng.integers(1, 60)).tolist()
        free = []
        for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            fits = [room for room in free if room >= lengths[item]]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else 40) - lengths[item])
        rows = token_matrices.best_fit_decreasing(lengths, 40)
        assert sorted(i for row in rows for i in row) == list(range(len(lengths)))
        assert sorted(40 - sum(lengths[i] for i in row) for row in rows) == sorted(free)
