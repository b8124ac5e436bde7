"""Main text of web pages, by deducing the template that pages of one host share.

Every page is a sequence of tokens: its container elements with their place in the tree, and its
text blocks. A token's occurrence vector says how often each page of the host has it. Tokens
with equal vectors form an equivalence class. A class keeps the tokens that have the same place in
its order on every page, and it must nest: the host's outermost class cuts a page into slots, and
all of another class lies in one slot of the page. Such classes that most pages have are the
template. What lies between their tokens are slots: the container of the template that holds the
articles is the main slot, and template text such as menus and notices is left out of it.

The vectors are compared by a fingerprint that Spark aggregates, so no host is gathered in one
place. A page that is the only one of its host has no template; there only tags and telling names
show what is no part of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import read_table, settle, store

BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = {"article", "main", "section", "div", "td", "body"}
TEXT_TAGS = set("h1 h2 h3 h4 h5 h6 p li dt dd pre blockquote figcaption summary address".split())
"""Blocks whose id is a link target and says nothing about their text."""

CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}
"""Elements that a start tag ends if their end tags are left out, and those it doesn't look beyond."""

PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "object"})
DEEPEST = 512
"""Elements nest as deep as in common browsers; deeper ones count as part of the last."""

VOID = set("area base br col embed hr img input link meta source track wbr".split())
ASIDE_TAGS = {"nav", "footer", "aside", "head", "button", "select", "dialog", "menu", "object"}
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer menu modal nav navbar navigation newsletter notice notices popup promo"
    " related search share sharing sidebar social sponsor sponsored subscribe".split()
)
"""Names that mark an element as no part of the article, as a whole class, id or role."""
HEADER_NAMES = frozenset(["header"])
PLAIN_NAMES = set(
    "area bar block bottom box button buttons container desktop form global icons inner item items left link links list main"
    " mobile outer page post posts primary right secondary section site slot sticky text top unit widget wrap wrapper".split()
)
"""Words that may stand beside them in a compound such as ``site-footer``."""

LEAST_PAGES = 3
"""Pages that share a token of the template, or all pages of a host that has two."""

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class Block(NamedTuple):
    """Text of one block and the containers around it, outermost first."""

    text: str
    inside: tuple[str, ...]


@lru_cache(1 << 14)
def names_aside(names: str, marks: frozenset[str]) -> bool:
    """Whether one of the names is a mark, or a compound of marks and plain words."""
    for name in names.split():
        words = re.findall(r"[a-z]+", name)
        if any(w in marks for w in words) and all(w in marks or w in ASIDE_NAMES or w in PLAIN_NAMES for w in words):
            return True
    return False


def _spared(found: list[tuple[list[tuple[str, tuple[int, ...]]], tuple[str, ...], bool]]) -> set[int]:
    """Elements named like asides that hold the page's only articles, or most of its text."""
    held: dict[int, tuple[tuple[int, ...], int, bool]] = {}  # parts in the same elements share one tuple
    total = 0
    for parts, _, is_article in found:
        for text, within in parts:
            size = len(text.strip())
            if size and is_article and not within:
                return set()
            _, before, article = held.get(id(within), (within, 0, False))
            held[id(within)] = within, before + size, article or bool(size and is_article)
            total += size
    sizes, articles = Counter(), set()
    for within, size, article in held.values():
        articles.update(within if article else ())
        for element in within:
            sizes[element] += size
    return {e for e, size in sizes.items() if 2 * size > total or e in articles}


@lru_cache(1 << 14)
def _container(around: str, tag: str, names: str) -> str:
    """A short name for a container's place in the tree: a digest of all around it, and its tag."""
    place = f"{around} {tag} {re.sub(r'[0-9]+', '', names)}"
    return f"{blake2b(place.encode(errors='surrogatepass'), digest_size=8).hexdigest()}/{tag}"


class _Open(NamedTuple):
    """An open element: its tag, whether it hides its text, and what held before it."""

    tag: str
    hides: bool
    within: tuple[int, ...]
    inside: tuple[str, ...]
    in_article: bool


class _Tree:
    """The open elements of a page while its tags are read in order."""

    def __init__(self) -> None:
        self.stack: list[_Open] = []
        self.opened, self.too_deep = Counter(), Counter()
        self.hidden, self.in_article = 0, False
        self.within: tuple[int, ...] = ()
        self.inside: tuple[str, ...] = ()
        self.known: dict[str, tuple[str, ...]] = {}

    def _close_last(self) -> None:
        last = self.stack.pop()
        self.opened[last.tag] -= 1
        self.hidden -= last.hides
        self.within, self.inside, self.in_article = last.within, last.inside, last.in_article

    def close(self, tag: str) -> None:
        """An end tag closes the last element of its name and all inside it; a stray one nothing."""
        if self.too_deep[tag]:
            self.too_deep[tag] -= 1
        elif self.opened[tag]:
            while self.stack[-1].tag != tag:
                self._close_last()
            self._close_last()

    def close_implied(self, tags: set[str], bounds: set[str]) -> None:
        """Close an element whose end tag was left out."""
        if any(self.opened[tag] for tag in tags):
            for element in reversed(self.stack):
                if element.tag in tags:
                    return self.close(element.tag)
                if element.tag in bounds:
                    return None
        return None

    def open(self, tag: str, attributes: str, at: int) -> None:
        """A start tag; ``at`` tells elements apart."""
        if tag in BLOCKS:
            self.close_implied(*PARAGRAPH)
        if tag in CLOSED_BY:
            self.close_implied(*CLOSED_BY[tag])
        if len(self.stack) >= DEEPEST:
            self.too_deep[tag] += 1
            return
        found = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _NAMES.findall(attributes)] if tag in BLOCKS else []
        hides = tag in ASIDE_TAGS or (tag == "header" and not self.in_article)
        self.stack.append(_Open(tag, hides, self.within, self.inside, self.in_article))
        self.opened[tag] += 1
        self.hidden += hides
        names = " ".join(name for kind, name in found if kind != "id" or tag not in TEXT_TAGS)
        if tag not in ("html", "body") and (tag == "form" or names_aside(names, ASIDE_NAMES) or (not self.in_article and names_aside(names, HEADER_NAMES))):
            self.within = (*self.within, at)
        if tag in CONTAINERS:
            place = _container(self.inside[-1] if self.inside else "", tag, " ".join(name for kind, name in found if kind != "id"))
            self.inside = self.known.setdefault(place, (*self.inside, place))
            self.in_article |= tag in ("article", "main")


def page_blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, without those in menus, footers, adverts and the like.

    Character references are decoded and white space becomes single spaces. Paragraphs, list items
    and table cells may leave out their end tags. A page header is left out, but the header of an
    article is part of it. If no article stands elsewhere, an element that only its name or a form
    marks as an aside stays when it holds an article or most of the text. The time follows the
    length of the page.
    """
    found: list[tuple[list[tuple[str, tuple[int, ...]]], tuple[str, ...], bool]] = []
    parts: list[tuple[str, tuple[int, ...]]] = []
    tree, at = _Tree(), 0

    def end_block() -> None:
        if parts:
            found.append((parts.copy(), tree.inside, tree.in_article))
        parts.clear()

    for m in _MARKUP.finditer(html):
        if not tree.hidden and m.start() > at:
            parts.append((html[at : m.start()], tree.within))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br" and not tree.hidden:
            parts.append((" ", tree.within))
        if tag in BLOCKS:
            end_block()
        if tag == "hr":
            tree.close_implied(*PARAGRAPH)
        if tag and tag not in VOID:
            if m["close"]:
                tree.close(tag)
            else:
                tree.open(tag, m["rest"], m.start())
    if not tree.hidden:
        parts.append((html[at:], tree.within))
    end_block()
    spared = _spared(found)
    shown = {id(around): spared.issuperset(around) for around in {id(w): w for parts, *_ in found for _, w in parts}.values()}
    texts = ("".join(text for text, around in parts if shown[id(around)]) for parts, *_ in found)
    return [Block(text, inside) for raw, (_, inside, _) in zip(texts, found, strict=True) if (text := " ".join(unescape(raw).split()))]


def token_hash(block: Block) -> int:
    """A 64-bit hash of a text block and the container it stands in."""
    token = f"{block.inside[-1] if block.inside else ''} {block.text}"
    return int.from_bytes(blake2b(token.encode(errors="surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _tokens_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        rows = []
        for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            tokens: dict[str | int | None, list[int]] = {None: [0, 0, 0]}
            blocks = page_blocks(html)
            hashes = [token_hash(block) for block in blocks]
            content = int.from_bytes(blake2b(repr(hashes).encode(), digest_size=8).digest(), "little", signed=True)
            for place, (block, block_hash) in enumerate(zip(blocks, hashes, strict=True)):
                for token in (None, *set(block.inside), block_hash):
                    seen = tokens.setdefault(token, [0, 0, place])
                    seen[0] += 1
                    seen[1] += len(block.text)
            for token, (n, chars, place) in tokens.items():
                is_path = isinstance(token, str)
                rows.append((host, content, token if is_path else None, None if is_path else token, n, chars, place))
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "content", "path", "hash", "n", "n_chars", "place"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The main slot and the template text of every host.

    ``pages`` has ``host`` and ``html``, none null. Returns ``host``, ``slot`` (path of the
    container with the articles) and ``notices`` (hashes of text blocks that belong to the
    template). A class belongs to the template if it is ordered and nested and at least half of the host's
    pages have it, and three of them, or both of two. Pages with the same text blocks count as one.
    """
    tokens = pages.select("host", "html").mapInArrow(
        _tokens_task, "host string, content long, path string, hash long, n long, n_chars long, place long"
    )
    tokens = store(tokens.distinct().withColumn("token", F.xxhash64("path", "hash")), "page-tokens")
    vectors = tokens.groupBy("host", "path", "hash", "token").agg(
        F.bit_xor(F.xxhash64("content", "n")).alias("vector"), F.count("*").alias("n_pages"), F.sum("n_chars").alias("n_chars")
    )
    shared = settle(vectors.where("n_pages > 1"))
    whole_page = "path is null and hash is null"
    total = shared.where(whole_page).select("host", F.col("n_pages").alias("host_pages"))
    often = f"2 * n_pages >= host_pages and n_pages >= least({LEAST_PAGES}, host_pages)"
    frequent = shared.where(f"not ({whole_page})").join(total, "host").where(often)
    classes = frequent.groupBy("host", "vector", "n_pages").agg(F.count("*").alias("n_tokens"))
    outermost = Window.partitionBy("host").orderBy(F.desc("n_pages"), F.desc("n_tokens"), "vector")
    classes = classes.where("n_tokens > 1").withColumn("outer", F.row_number().over(outermost) == 1)
    members = frequent.join(classes.drop("n_tokens"), ["host", "vector", "n_pages"]).select("host", "hash", "token", "vector", "outer")
    notices = members.join(_valid_members(tokens, members), ["host", "token"]).groupBy("host").agg(F.collect_list("hash").alias("notices"))
    return store(_main_slots(frequent.where("path is not null")).join(notices, "host", "full"), "page-templates")


def _valid_members(tokens: DataFrame, members: DataFrame) -> DataFrame:
    """(host, token) of the classes that nest on every page, for tokens that keep their order."""
    page = Window.partitionBy("host", "content").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    own = Window.partitionBy("host", "content", "vector")
    placed = tokens.select("host", "content", "token", "place").join(members.select("host", "token", "vector", "outer"), ["host", "token"])
    placed = placed.withColumn("slot", F.sum(F.col("outer").cast("int")).over(page))
    placed = placed.withColumn("rank", F.count("*").over(own.orderBy("place").rangeBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("nested", F.col("outer") | (F.min("slot").over(own) == F.max("slot").over(own)))
    kept = placed.groupBy("host", "vector", "token").agg((F.min("rank") == F.max("rank")).alias("ordered"), F.min("nested").alias("nested"))
    left = F.count("*").over(Window.partitionBy("host", "vector"))
    return kept.where("ordered and nested").withColumn("left", left).where("left > 1").select("host", "token")


def _main_slots(containers: DataFrame) -> DataFrame:
    """The smallest container of a host with most of the text, articles before others.

    It has at least 70 % of the text of the largest of its kind, and half of the page's, so
    teasers don't replace the article they stand beside.
    """
    kind = F.regexp_extract("path", r"/(\w+)[^/]*$", 1)
    ranked = containers.withColumn("rank", F.when(kind == "article", 0).when(kind == "main", 1).otherwise(2))
    largest = ranked.groupBy("host", "rank").agg(F.max("n_chars").alias("largest"))
    most = ranked.groupBy("host").agg(F.max("n_chars").alias("most"))
    fits = ranked.join(largest, ["host", "rank"]).join(most, "host").where("10 * n_chars >= 7 * largest and 2 * n_chars >= most")
    return fits.groupBy("host").agg(F.min(F.struct("rank", "n_chars", "path"))["path"].alias("slot"))


def main_text(html: str, slot: str | None, notices: Container[int]) -> str:
    """Blocks of the main slot, joined by blank lines.

    A page without the slot gives its articles, else its main element, else its whole body.
    """
    blocks = page_blocks(html)
    ends = [slot] if slot else []
    for chosen in (lambda p: p in ends, lambda p: "/article" in p, lambda p: "/main" in p, lambda p: True):
        held = [b for b in blocks if any(map(chosen, b.inside or ("",)))]
        if held:
            article = any("/article" in p or "/main" in p for b in held for p in b.inside)
            return "\n\n".join(b.text for b in held if article or token_hash(b) not in notices)
    return ""


def _extract_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, slot, notices in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
            texts.append(main_text(html, slot, set(notices or ())))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def host_of(url: str = "url") -> Column:
    """Lower-cased host of a URL; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns ``page_id``, ``url`` and ``text``:
    the blocks of the article in page order, joined by blank lines; empty if there are none.
    Null and empty pages give an empty text. Pages without a host share one template. Repeated
    rows are extracted each and count as one page for the template; pages of any length are read
    whole; an empty table gives no rows. Templates are a small table, which Spark broadcasts if its
    size allows, so that pages are not shuffled.
    """
    hosted = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of().alias("host"))
    templates = deduce_templates(hosted)
    joined = hosted.join(templates, "host", "left").select("page_id", "url", "html", "slot", "notices")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(_extract_task, f"page_id {kind}, url string, text string")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
