"""Text operators against brute force, round trips and hand-made rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from bazaar.llm import decontamination, license_scan, ngram_join, page_templates, passage_dedup
from bazaar.llm import quality_rules, token_counts, token_matrices, toxicity, window_packing
from bazaar.llm.components import connected_components

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "on", "ur", "est")]


def passage(seed: int, n: int) -> list[str]:
    """Made-up prose: n words in sentences of six."""
    words = random.Random(seed).choices(WORDS, k=n)
    return [w.capitalize() if i % 6 == 0 else w + "." * (i % 6 == 5 or i == n - 1) for i, w in enumerate(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, odd rows and an extra column."""
    rows, rng = [], random.Random(1)
    for seed in range(12):
        base = passage(seed, 60 + 10 * seed)
        for copy in range(5):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(len(text))] = rng.choice(WORDS)
            rows.append(" ".join(text))
    rows += [None, "", " \n\t ", "one", "one", "ONE two", "a b c d e f g h i j", "a b c d e f g h i", "Ä é\x00 　x  y", "z " * 3000]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, node string")


def grams(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize("listed", [32, 2])
def test_similarity_join_equals_brute_force(spark, docs, monkeypatch, listed):
    monkeypatch.setattr(ngram_join, "LISTED_SETS", listed)
    sets = {r.doc_id: grams(r.text, 4) for r in docs.collect()}
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if all(label[label[i]] == label[i] for i in label):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, 4, 85).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_one_text_of_each_group_stays(spark):
    a, b, c, d = (" ".join(passage(seed, 80)) for seed in range(60, 64))
    rows = [(2, a), (5, a), (5, b), (5, b), (5, b + " end"), (7, b), (None, a), (None, c), (None, d), (8, None), (9, "")]
    kept = ngram_join.keep_one_per_group(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, text_hash string"))
    assert kept.columns == ["doc_id", "text", "text_hash"]
    got = Counter((r.doc_id, (r.text or "").removesuffix(" end")) for r in kept.collect())
    assert got == Counter([(2, a), (5, b), (None, c), (None, d), (8, ""), (9, "")])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 40), (None, 3), (50, 51)], "a long, b long")
    got = {r.node: r.label for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(21)} | {50: 50, 51: 50}


def test_quality_measures_equal_brute_force(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules.measure_documents(docs).collect():
        words = texts[r.doc_id].encode().split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.kept <= (not r.base_failed)
    kept = quality_rules.filter_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == quality_rules.measure_documents(docs).where("kept").count()


def test_packed_pieces_rebuild_every_document(docs):
    parts, windows = defaultdict(list), defaultdict(list)
    for r in window_packing.pack_documents(docs, window=64).collect():
        parts[r.doc_id].append((r.start, bytes(r.ids)))
        windows[r.sequence_id].append((r.offset, r.length))
    encoding = window_packing.TextEncoder(window_packing.read_ranks()).encoding
    for r in docs.collect():
        ids = np.frombuffer(b"".join(p for _, p in sorted(parts[r.doc_id])), "<u4").tolist()
        assert ids == encoding.encode_ordinary(r.text or "") + [0]
    for pieces in windows.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert ends[-1] <= 64 and [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]


def test_window_filling_finds_the_best_sum():
    rng = random.Random(3)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 8))]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        chosen = window_packing.fill_window(Counter(lengths), 40)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= 40)
        assert not Counter(chosen) - Counter(lengths)


def test_token_matrices_are_lossless(docs):
    parts = defaultdict(list)
    for r in token_matrices.token_matrices(docs, row_tokens=128).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.positions, "<u2")
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cumulative_lengths, r.cumulative_lengths[1:], strict=False):
            parts[doc].append((start, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    encoding = window_packing.TextEncoder(window_packing.read_ranks()).encoding
    for r in docs.collect():
        assert sum((p for _, p in sorted(parts[r.doc_id])), []) == [*encoding.encode_ordinary(r.text or ""), encoding.max_token_value]


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.read_pieces()
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    model.pre_tokenizer = pre_tokenizers.Metaspace()
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, pieces).collect()}
    for r in docs.collect():
        words = [w.decode() for w in (r.text or "").encode().split()]
        assert got[r.doc_id] == (len(model.encode(" ".join(words)).ids) if words else 0)


def test_edited_benchmark_items_are_found(spark):
    rng, rows = random.Random(5), []
    items = [passage(100 + i, 40) for i in range(10)]
    for i, item in enumerate(items):
        changed = list(item)
        for _ in range(4):
            changed[rng.randrange(40)] = "changed"
        rows.append((i, " ".join(passage(200 + i, 50) + changed + passage(300 + i, 50))))
    rows += [(90, " ".join(passage(900, 300))), (91, None), (92, "")]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(77, None), (78, "")], "item_id long, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(10)}
    assert all(r.edits <= 4 for r in found)


def test_long_edited_items_are_found(spark):
    rng = random.Random(6)
    items = [[f"{w}{rng.randrange(50)}" for w in rng.choices(WORDS, k=800)] for _ in range(12)]
    rows = []
    for i, item in enumerate(items):
        changed = set(rng.sample(range(800), 155))
        rows.append((i, " ".join(["before"] * 9 + ["changed" if k in changed else w for k, w in enumerate(item)] + ["after"] * 9)))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(i, i, 155) for i in range(12)}


def test_leaks_and_near_copies_without_an_id_go(spark):
    item, clean, base = (" ".join(passage(seed, n)) for seed, n in ((600, 30), (601, 60), (602, 200)))
    rows = [(None, f"a {item}"), (1, f"b {item}"), (1, clean), (None, clean), (2, None)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.drop_leaking_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert Counter(map(tuple, kept.collect())) == Counter(rows[2:])
    copies = spark.createDataFrame([(None, base), (None, f"{base} end"), (None, clean)], "doc_id long, text string")
    assert sorted(r.text.removesuffix(" end") for r in ngram_join.keep_one_per_group(copies).collect()) == sorted([base, clean])


def test_pasted_passages_are_removed_once(spark):
    shared = " ".join(passage(7, 60))
    own = [" ".join(passage(50 + i, 40)) for i in range(3)]
    rows = [(1, f"{own[0]} {shared}"), (2, f"{own[1]} and {shared} {' '.join(passage(99, 30))}"), (3, own[2]), (4, None), (5, ""), (None, own[2])]
    got = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].text for i in (1, 3, 4, 5, None)] == [rows[0][1], own[2], None, "", own[2]]
    (span,) = by_id[2].removed
    text = rows[1][1]
    assert text[span.start : span.end].strip() == shared
    assert by_id[2].text == text[: span.start] + text[span.end :]


def test_known_sentences_from_different_documents_stay(spark):
    sentences = [" ".join(passage(400 + i, 3)) for i in range(9)]
    rows = [(i, f"{sentence} {' '.join(passage(420 + i, 30))}") for i, sentence in enumerate(sentences)] + [(20, " ".join(sentences))]
    got = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows)


def test_passages_cut_inside_sentences_are_removed_to_the_last_word(spark):
    shared = " ".join(passage(500, 60)).lower().replace(".", "").split()
    shared[29] += "."
    rows = [(1, " ".join(["one", *shared, "two"])), (2, " ".join(["three", *shared[4:56], "four"])), (3, " ".join(["five", *shared[:24], "six"]))]
    got = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "three four", 3: rows[2][1]}


def test_license_templates(spark):
    rows = [
        (1, "Released under the MIT License."), (2, "under the MIT-like license"), (3, "Copyright (c) 2020 Ann Bo. All rights reserved. CC BY"),
        (4, "Licensed under the terms of the GNU General Public License, version 3."), (5, None), (6, "all rights are reserved"),
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    notices = {i: {m.label for m in r.notices} for i, r in got.items()}
    assert notices == {1: {"mit"}, 2: set(), 3: {"copyright-reserved"}, 4: {"gpl-3.0"}, 5: set(), 6: set()}
    assert [(m.label, m.start) for m in got[3].phrases] == [("cc-by", 8), ("reserved", 5)]


def test_standard_notices_of_gnu_licenses_and_isc(spark):
    gnu = (
        "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License,"
        " or (at your option) any later version."
    )
    isc = (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies."
    )
    names = [("General Public License", "3"), ("Lesser General Public License", "2.1"), ("Lesser General Public License", "3"), ("Affero General Public License", "3")]
    rows = list(enumerate([*(gnu.format(*n) for n in names), isc, isc.replace("/or", "")]))
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    labels = ["gpl-3.0-or-later", "lgpl-2.1-or-later", "lgpl-3.0-or-later", "agpl-3.0-or-later", "isc", "isc"]
    assert [[m.label for m in r.notices] for r in sorted(got, key=lambda r: r.doc_id)] == [[label] for label in labels]


def test_article_text_without_page_furniture(spark):
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><nav><ul><li>Home</li></ul></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Title &amp; {0}</h1><p>First <b>bold</b>\n part<br>here"
        "<p>Second {0}<form>Mail</form><div class=comments><p>Nice!</p></div></article><footer>(c)</footer></body></html>"
    )
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(4)] + [(9, None, None), (10, "x", "plain &lt; text")]
    got = {r.page_id: r.text for r in page_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title & {i}\n\nFirst bold part here\n\nSecond {i}" for i in range(4)} | {9: "", 10: "plain < text"}


def article_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(i, f"https://{host}/{i}", html) for i, (host, html) in enumerate(pages)]
    got = page_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_wrappers_named_like_asides_keep_their_article():
    for html in (
        "<div class='content-sidebar-wrap'><p>Text</div>", "<div class='no-sidebar'><p>Text</div>", "<article class='post tag-search'><p>Text</article>",
        "<div class=sidebar><article><p>Text</article></div><p>x", "<form id=page><p>Text</form>", "<div class=site-footer>x</div><article>Text</article>",
    ):
        assert "Text" in [b.text for b in page_templates.page_blocks(f"<body>{html}</body>")]
    assert [b.text for b in page_templates.page_blocks("<div class='site-footer'>x</div><article>Text</article>")] == ["Text"]


def test_teasers_do_not_replace_the_article(spark):
    page = "<body><article class=post><div><p>Long text of page {0}, which goes on</div></article><article class=card><div>See {0}</div></article></body>"
    assert article_texts(spark, [("a.example", page.format(i)) for i in range(4)]) == [f"Long text of page {i}, which goes on" for i in range(4)]


def test_copied_pages_keep_their_text(spark):
    pages = [("a.example", "<body><div><p>One</p><p>Two</p></div></body>")] * 4 + [("a.example", "<body><div><p>Three</p></div></body>")]
    assert article_texts(spark, pages) == ["One\n\nTwo"] * 4 + ["Three"]


def test_toxicity_separates_unseen_texts(spark):
    rows = [(i, " ".join(passage(i, 30) + ["nasty", "vile"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]  # made-up insults
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = frame.where("doc_id < 300").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(frame.where("doc_id < 300").select("doc_id", "text"), labels)
    got = toxicity.score_toxicity(frame.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.similar_documents(empty).count() == 0
    assert quality_rules.measure_documents(empty).count() == 0
    assert window_packing.pack_documents(empty).count() == 0
    assert passage_dedup.remove_repeated_passages(empty).count() == 0
    assert decontamination.find_benchmark_items(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert page_templates.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(empty, toxicity.learn_toxicity(empty, labels)).count() == 0


def test_clusters_of_near_copies_and_chains_equal_brute_force(spark, monkeypatch):
    """Made-up texts that drift apart word by word, so that no text is similar to all others."""
    monkeypatch.setattr(ngram_join, "LISTED_SETS", 4)
    monkeypatch.setattr(ngram_join, "HUB_SETS", 3)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 20)
    rows, rng = [], random.Random(12)
    for start in (70, 71):
        text = passage(start, 150)
        for step in range(60):
            rows.append(" ".join(text))
            if start == 70 or step % 7 == 0:
                text[rng.randrange(150)] = rng.choice(WORDS)
            if step % 20 == 19:
                text = text[:100] + passage(start + step, 50)
    sets = [grams(t, 4) for t in rows]
    label = list(range(len(rows)))
    for _ in rows:
        before = label.copy()
        for i, a in enumerate(sets):
            for j in range(i):
                if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
        if before == label:
            break
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, 4, 85).collect()}
    assert got == dict(enumerate(label)) and 2 < len(set(label)) < 60
