"""Main text of web pages, without the site's template.

A site repeats menus, notices and footers on many of its pages, while each article is
there once. So every page is parsed into a tree, each subtree that could be template gets a
hash of its tags and text, and Spark counts the hashes per host. A subtree found on at
least ``pages`` pages with different main content is template, and is deleted from every
page of that host. Copies of one article count once, so they don't make it template.

The entries of a menu differ from page to page, and so do page numbers and years. So subtrees
that are mostly links are hashed by their tags alone, and all digits count as alike. Neither
holds in the page's story: the marked article, or the element that holds the most prose.

Some parts never belong to the article, recurring or not: scripts, styles, forms, and
elements whose tag, role, class or id says that they are a menu, footer, sidebar, advert,
notice or comment, unless they hold the article themselves. A ``header`` is the site's unless
it stands in an article or section. If a page marks its article
(``article`` or ``main``) and most of the remaining prose is in there, the text comes from
there alone. Paragraphs, headings, lists and tables inside it are never template.

A page's text is its blocks in page order, joined by an empty line. Character references
are decoded and white space within a block becomes one space. Nulls and pages without text
give an empty text. Rows without a host share the empty one. Broken markup is read as browsers do in the common cases: unclosed
elements end with their parent, a head ends where the body's content begins, and stray end
tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.session import new_work_dir

#: Template subtrees of all hosts together that are sent to every task; more are joined by host.
BROADCAST_ROWS = 1_000_000

#: A comment, an element with plain text, a tag, or other markup. What isn't ended runs to the end of the page,
#: and nothing is tried twice, so that broken pages take no longer than others.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+(?:>|\Z).*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
#: An attribute with a value. Names start only where one can start, so that long attributes aren't searched repeatedly.
ATTRIBUTE = re.compile(r"""(?<![^\s=/>"'])([^\s=/>"']++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
PART_OF = re.compile("__|--")
DIGITS = re.compile(r"\d+")
#: Classes, ids and roles that name a part with readers' comments. An ``article`` in there is a comment.
REPLIES = set("comment comments comment-list comments-area comments-section commentlist disqus disqus_thread respond".split())
#: Classes, ids and roles that name a part outside the article. They count as whole names only.
FURNITURE = REPLIES | set(
    """ad ads adsense advert advertisement advertising adverts ad-banner ad-container ad-slot ad-unit ad-wrapper banner banner-ad
    breadcrumb breadcrumbs complementary consent contentinfo cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice
    footer footer-nav main-menu main-nav main-navigation menu mobile-menu modal nav nav-menu navbar navigation newsletter
    newsletter-signup notice notices page-footer pagination popup post-navigation primary-menu promo promos promotion related
    related-articles related-posts search search-form searchform share share-buttons sharing sidebar sidebar-left sidebar-right
    site-footer site-nav site-navigation social social-icons social-links social-media social-share sponsor sponsored sponsors
    subscribe widget widget-area widgets""".split()
)
#: Names of a site's header or alerts. Within an article or section they are its own.
SITE_HEADER = set("alert alerts header header-top masthead page-header page-top site-branding site-header top-bar topbar".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
OUTSIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "head"}
#: Elements that can stand in a head and that ``parse`` sees as tags. Any other start tag, and text, ends an open head.
IN_HEAD = {"base", "link", "meta"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
MAIN = {"article", "main"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "table", "thead", "tbody", "tr", "td", "th", "figure", "figcaption"}
#: A subtree with as many links, which have most of its text, is a menu.
MENU_LINKS = 3
BLOCK = PROSE | OUTSIDE | MAIN | {"html", "body", "div", "section", "header", "address", "fieldset", "details", "summary", "hr"}
#: Start tags that end an open element: the element's tag, and where the search for it stops.
ENDS = {
    **{tag: ({"p"}, {"td", "th", "li", "button"}) for tag in BLOCK - {"html", "body", "td", "th", "tr", "li", "dt", "dd", "thead", "tbody"}},
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


@dataclass
class Element:
    """An element with its text and child elements in order."""

    tag: str
    outside: bool = False
    replies: bool = False
    parts: list[str | Element] = field(default_factory=list)
    hash: int = 0


def _names(tag: str, attributes: str, in_article: bool) -> set[str]:
    """The element's classes, roles and ids. Ids of headings, and of sections in an article, are anchors that repeat its words."""
    anchor = tag in HEADINGS or in_article and tag == "section"
    judged = ("class", "role") if anchor else ("class", "role", "id")
    names = {name for kind, *value in ATTRIBUTE.findall(attributes) if kind.lower() in judged for name in "".join(value).lower().split()}
    # "site-footer__inner" is a part of "site-footer", and "alert--red" a kind of "alert".
    return names | {PART_OF.split(name, maxsplit=1)[0] for name in names if "__" in name or "--" in name}


def _keep_wrappers(root: Element) -> None:
    """An element that holds the article isn't outside it, whatever its tag or names say.

    That is an element with the page's ``main``. Otherwise it is the form, or the element with
    an ``article`` or main heading, that has more text than all that is left without it.
    Text in links and in further outside parts doesn't count.
    """
    # Of the page and each outside part: the element, the number of the part around it, its marks and its text length.
    regions: list[tuple[Element, int, set[str], list[int]]] = [(root, -1, set(), [0])]
    stack = [(root, 0, False)]
    while stack:
        element, region, replies = stack.pop()
        replies = replies or element.replies
        if element.outside:
            regions.append((element, region, set(), [0]))
            region = len(regions) - 1
        _, _, marks, length = regions[region]
        if element.tag == "main" or element.tag in ("article", "h1", "form") and not replies:
            marks.add(element.tag)
        if element.tag != "a":
            length[0] += sum(len(part.strip()) for part in element.parts if isinstance(part, str))
        stack.extend((part, region, replies) for part in element.parts if isinstance(part, Element))
    held = [("main" in marks, length[0], i) for i, (_, _, marks, length) in enumerate(regions) if i and marks]
    has_main, length, i = max(held, default=(False, 0, 0))
    if has_main and "main" not in regions[0][2] or length > regions[0][3][0]:
        while i > 0:
            regions[i][0].outside = False
            i = regions[i][1]


def _story(elements: list[Element], parents: list[int]) -> list[bool]:
    """Of a page's elements in page order, which belong to its story or hold it."""
    prose, hidden, inside = [0] * len(elements), [False] * len(elements), [False] * len(elements)
    for i, element in enumerate(elements):
        hidden[i] = element.outside or i > 0 and hidden[parents[i]]
        inside[i] = not hidden[i] and (element.tag in MAIN or i > 0 and inside[parents[i]])
    for i in range(len(elements) - 1, -1, -1):
        tag = elements[i].tag
        if hidden[i] or tag == "a":
            prose[i] = 0
            continue
        prose[i] += sum(len(part.strip()) for part in elements[i].parts if isinstance(part, str))
        if i and (tag in PROSE or tag not in BLOCK):
            prose[parents[i]] += prose[i]
            prose[i] = 0
    holder = prose.index(max(prose))
    # Where the page itself holds the story, the containers beside its paragraphs aren't part of it.
    for i in range(holder + 1, len(elements)):
        inside[i] = inside[i] or (parents[i] == holder or inside[parents[i]]) and (holder > 0 or elements[i].tag in PROSE or elements[i].tag not in BLOCK)
    while holder:
        inside[holder] = True
        holder = parents[holder]
    inside[0] = True
    return inside


def _hash_subtrees(root: Element) -> None:
    """Hash each subtree: its tag, its words, and its children's hashes; menus by the kinds of elements they have."""
    elements, parents, stack = [], [], [(root, 0)]
    while stack:
        element, parent = stack.pop()
        stack.extend((part, len(elements)) for part in reversed(element.parts) if isinstance(part, Element))
        elements.append(element)
        parents.append(parent)
    story = _story(elements, parents)
    # Of each subtree: its links, the length of their text and of all text, and the tags of its blocks.
    links, linked, length = ([0] * len(elements) for _ in range(3))
    kinds: list[set[str]] = [set() for _ in elements]
    for i in range(len(elements) - 1, -1, -1):
        element = elements[i]
        said = []
        for part in element.parts:
            if isinstance(part, Element):
                said.append(part.hash.to_bytes(8, "big"))
            else:
                words = " ".join(part.split())
                length[i] += len(words)
                said.append((words if story[i] else DIGITS.sub("0", words)).encode("utf-8", "replace"))
        if element.tag == "a":
            links[i], linked[i] = 1, length[i]
        elif element.tag == "h1":  # a title isn't part of a menu, even if it is a link
            links[i] = linked[i] = 0
        if links[i] >= MENU_LINKS and 2 * linked[i] > length[i] and not story[i]:
            said = [b"menu", *(kind.encode() for kind in sorted(kinds[i]))]
        element.hash = xxhash.xxh64_intdigest(element.tag.encode("utf-8", "replace") + b"\0" + b"\1".join(said)) >> 1
        if i:
            parent = parents[i]
            links[parent] += links[i]
            linked[parent] += linked[i]
            length[parent] += length[i]
            kinds[parent] |= kinds[i]
            if element.tag in BLOCK:
                kinds[parent].add(element.tag)


def parse(html: str | None) -> Element:
    """The page as a tree. Scripts, styles and comments are left out."""
    root = Element("html")
    open_elements, at = [root], 0
    opened: Counter[str] = Counter()
    outside, wrapped = 0, False

    def end(position: int) -> None:
        nonlocal outside
        for element in reversed(open_elements[position:]):
            outside -= element.outside
            opened[element.tag] -= 1
        del open_elements[position:]

    def last(tags: set[str], stop: set[str]) -> int:
        if not any(opened[tag] > 0 for tag in tags):
            return 0
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i].tag in tags:
                return i
            if open_elements[i].tag in stop:
                return 0
        return 0

    def add_text(text: str) -> None:
        if open_elements[-1].tag == "head" and not text.isspace():
            end(len(open_elements) - 1)
        open_elements[-1].parts.append(text)

    html = html or ""
    for token in TOKEN.finditer(html):
        if token.start() > at:
            add_text(html[at : token.start()])
        at = token.end()
        closing, tag, attributes = token.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if position := last({tag}, set()):
                end(position)
            continue
        if open_elements[-1].tag == "head" and tag not in IN_HEAD:
            end(len(open_elements) - 1)
        if tag in ENDS and (position := last(*ENDS[tag])):
            end(position)
        if tag in ("html", "body"):
            continue
        in_article = opened["article"] + opened["main"] > 0
        names = _names(tag, attributes, in_article) if "=" in attributes and tag not in ("main", "body") else set()
        of_site = not in_article and not opened["section"] and (tag == "header" or tag not in HEADINGS and not names.isdisjoint(SITE_HEADER))
        element = Element(tag, of_site or tag in OUTSIDE or not names.isdisjoint(FURNITURE), not names.isdisjoint(REPLIES))
        wrapped = wrapped or tag == "form" or tag in ("main", "article", "h1") and (element.outside or outside > 0)
        open_elements[-1].parts.append(element)
        if tag not in VOID and (tag in BLOCK or not attributes.endswith("/")):
            open_elements.append(element)
            opened[tag] += 1
            outside += element.outside
    if at < len(html):
        add_text(html[at:])
    if wrapped:
        _keep_wrappers(root)
    _hash_subtrees(root)
    return root


def _walk(element: Element, inside: bool = False):
    """The elements below, with whether each is inside the marked article, in page order and without recursion."""
    stack = [(element, inside)]
    while stack:
        element, inside = stack.pop()
        yield element, inside
        inside = inside or element.tag in MAIN and not element.outside
        stack.extend((part, inside) for part in reversed(element.parts) if isinstance(part, Element))


def template_candidates(root: Element) -> list[int]:
    """Hashes of the subtrees that would be deleted if they turned out to be template."""
    return list({e.hash for e, inside in _walk(root) if e.parts and e.tag in BLOCK and e is not root and e.tag not in MAIN and not (inside and e.tag in PROSE)})


def main_content(root: Element) -> int:
    """A hash that copies of an article share, also when a date, advert or comment beside its text changes.

    It is that of the longest paragraph in the element that directly holds the most text,
    within the marked article if that has most of the page's text. Parts outside the article
    don't count.
    """
    # By whether it is marked, and by the element that holds them: the text of each paragraph.
    held: dict[bool, dict[int, dict[int, list[str]]]] = {True: {}, False: {}}
    stack = [(root, 0, 0, False)]
    while stack:
        element, holder, paragraph, inside = stack.pop()
        if element.outside:
            continue
        inside = inside or element.tag in MAIN
        if element.tag in BLOCK or element is root:
            paragraph = id(element)
            if element.tag not in PROSE:
                holder = paragraph
        if text := " ".join(" ".join(part for part in element.parts if isinstance(part, str)).split()):
            held[inside].setdefault(holder, {}).setdefault(paragraph, []).append(text)
        stack.extend((part, holder, paragraph, inside) for part in reversed(element.parts) if isinstance(part, Element))
    size = {inside: sum(len(t) for paragraphs in held[inside].values() for texts in paragraphs.values() for t in texts) for inside in held}
    chosen = held[True] if size[True] > size[False] else held[True] | held[False]
    holders = [[" ".join(texts) for texts in paragraphs.values()] for paragraphs in chosen.values()]
    most = max(holders, key=lambda texts: sum(map(len, texts)), default=[""])
    return xxhash.xxh64_intdigest(max(most, key=len).encode("utf-8", "replace")) >> 1


def main_text(root: Element, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The text that is left when template subtrees and parts outside the article are deleted."""
    blocks: list[tuple[bool, str]] = []
    # Characters of prose, which link texts aren't, by whether they are in the marked article.
    prose = {True: 0, False: 0}
    current: list[str] = []

    def finish(inside: bool) -> None:
        text = " ".join(unescape("".join(current)).split())
        current.clear()
        if text:
            blocks.append((inside, text))
            prose[inside] += len(text)

    stack: list[tuple[Element | str | None, bool]] = [(root, False)]
    while stack:
        part, inside = stack.pop()
        if isinstance(part, str):
            current.append(part)
        elif part is None:
            finish(inside)
        elif part.tag == "br":
            current.append(" ")
        elif not (part.outside or part.hash in template and part.tag not in MAIN and not (inside and part.tag in PROSE)):
            within = inside or part.tag in MAIN
            if part.tag == "a":
                prose[within] -= sum(len(" ".join(p.split())) for p in part.parts if isinstance(p, str))
            if part.tag in BLOCK:
                finish(inside)
                stack.append((None, within))
            stack.extend((p, within) for p in reversed(part.parts))
    finish(False)
    marked = [text for inside, text in blocks if inside]
    alone = marked and (prose[True] > prose[False] or prose[False] <= 0)
    return "\n\n".join(marked if alone else [text for _, text in blocks])


def host_of(url: Column | str) -> Column:
    """The host in lower case; empty for nulls and urls without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(df: DataFrame, url: str, html: str, pages: int = 5) -> DataFrame:
    """Template subtrees: ``host`` and ``subtree``, found on at least ``pages`` pages with different main content."""
    row = pa.struct([("main", pa.int64()), ("subtrees", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<main:bigint,subtrees:array<bigint>>")
    def hashes(documents: pa.Array) -> pa.Array:
        trees = map(parse, documents.to_pylist())
        return pa.array([{"main": main_content(t), "subtrees": template_candidates(t)} for t in trees], row)

    return (
        df.select(host_of(url).alias("host"), hashes(F.coalesce(html, F.lit(""))).alias("page"))
        .select("host", "page.main", F.explode("page.subtrees").alias("subtree"))
        .distinct()
        .groupBy("host", "subtree")
        .count()
        .where(F.col("count") >= pages)
        .select("host", "subtree")
    )


def extract_main_text(df: DataFrame, url: str, html: str, output: str = "text", pages: int = 5, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with the main text of each page in column ``output``."""
    path = new_work_dir(df.sparkSession, "html")
    site_templates(df, url, html, pages).write.parquet(path)
    templates = df.sparkSession.read.schema("host string, subtree bigint").parquet(path)
    by_host = templates.groupBy(F.col("host").alias("_host")).agg(F.collect_set("subtree").alias("_template"))
    if templates.count() <= broadcast_rows:
        by_host = F.broadcast(by_host)

    @F.arrow_udf("string")
    def text(documents: pa.Array, template: pa.Array) -> pa.Array:
        known: dict[tuple, frozenset] = {}
        result = []
        for document, subtrees in zip(documents.to_pylist(), template.to_pylist()):
            key = tuple(subtrees or ())
            result.append(main_text(parse(document), known.setdefault(key, frozenset(key))))
        return pa.array(result, pa.string())

    joined = df.withColumn("_page_host", host_of(url)).join(by_host, F.col("_page_host") == F.col("_host"), "left")
    return joined.withColumn(output, text(F.coalesce(html, F.lit("")), "_template")).drop("_page_host", "_host", "_template")
