"""Article extraction: HTML as people write it, long pages, and templates without telling names."""

from __future__ import annotations

import time

import pytest

from bazaar.llm.page_templates import extract_main_text, page_articles, page_blocks


def texts(html: str) -> list[str]:
    return [b.text for b in page_blocks(f"<body>{html}</body>")]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<article><p>One<p class=ad>Buy now<p>Two<p>Three</article>", ["One", "Two", "Three"]),
        ("<article><h2 id=related>A</h2><h2 id='social'>B</h2><p id=search>C</article>", ["A", "B", "C"]),
        ("<article>Text<form action=/mail/>Subscribe</form><p>More</article>", ["Text", "More"]),
        ("<article><ul><li class=ad>Buy<li>One<li>Two<ul><li>In</ul><li>Three</ul></article>", ["One", "Two", "In", "Three"]),
        ("<article><table><tr><td class=ad>Buy<td>One<tr><th>Two<td>Three</table>x</article>", ["One", "Two", "Three", "x"]),
        ("<article><dl><dt>One<dd class=ad>Buy<dt>Two<dd>Three</dl></article>", ["One", "Two", "Three"]),
        ("<article><code><span class=comment># note</span> x</code></article>", ["# note x"]),
        ("<article data-id=related>Kept</article>", ["Kept"]),
        ("<article><p>One</b></p></div><p>Two</article>", ["One", "Two"]),
        ("<article>One<nav>Menu</article><p>Two", ["One", "Two"]),
        ("<article>1 < 2 &lt; 3 <!-- x --><!doctype y>&copy;</article>", ["1 < 2 < 3 ©"]),
        ("<article>One</article><a href='x", ["One"]),
    ],
)
def test_html_with_omitted_tags_and_odd_attributes(html, expected):
    assert texts(html) == expected


@pytest.mark.parametrize("part", ["<a ", "<td>x", "<div>x", "<div class=c>x", "<form>x", "<p>x", "<b>", "</b>", "<!", "<li><b>x", "<a '\"", "<nav>", "&"])
def test_a_megabyte_of_any_tag_takes_seconds(part):
    began = time.perf_counter()
    page_blocks(part * (1_000_000 // len(part)))
    assert time.perf_counter() - began < 20


def extracted(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"https://shop.example/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in sorted(extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect(), key=lambda r: r.page_id)]


PLAIN = "<body><div>Home</div><div>Shop</div><div><div>Story {0} begins</div><div>and {0} ends here after a while</div></div><div>Imprint</div></body>"


@pytest.mark.parametrize("n", [2, 5])
def test_template_text_goes_without_telling_names(spark, n):
    assert extracted(spark, [PLAIN.format(i) for i in range(n)]) == [f"Story {i} begins\n\nand {i} ends here after a while" for i in range(n)]


def test_the_only_page_of_a_host_keeps_its_whole_body(spark):
    assert extracted(spark, [PLAIN.format(0)]) == ["Home\n\nShop\n\nStory 0 begins\n\nand 0 ends here after a while\n\nImprint"]


def test_text_in_changing_order_is_no_template(spark):
    """Two sentences that all pages have, but in either order, belong to the articles."""
    both = ["Prices rose again.", "Nobody was surprised."]
    pages = [f"<body><div>Home</div><div>Shop</div><p>Day {i}<p>{both[i % 2]}<p>{both[1 - i % 2]}<p>Much more text of day {i}</body>" for i in range(6)]
    assert extracted(spark, pages)[1] == "\n\n".join(["Day 1", both[1], both[0], "Much more text of day 1"])


def test_all_pages_of_a_table(spark, sf0001):
    found = page_articles(spark, sf0001)
    assert dict(found.dtypes) == {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"}
    rows = found.collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in rows)
