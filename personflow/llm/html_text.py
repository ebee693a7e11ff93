"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, raised for
text outside links and lowered for text inside them. The element whose
children have the largest sum of densities holds the article; the least
density between it and the body decides which parts beside it belong to it.
Menus, adverts, comments and other elements that say what they are by tag or
class take no part.
"""

from __future__ import annotations

import math
import re
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personflow.llm.support import whole_text

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*>"
    r"|<[!?/][^>]*>",
    re.S,
)
ATTRIBUTE = re.compile(r"([\w-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|(?<![\w-])(hidden)(?![\w-])")

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their own end tag.
RAW = frozenset("script style title textarea noscript iframe template xmp".split())
# Elements that never hold article text.
NEVER = RAW | frozenset("head nav footer aside form menu button select dialog svg math canvas object audio video".split())
# Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that end an open one of the same kind before they begin.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset("ul ol dl table menu".split())
# Words by which a class, id or role says that something is not the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alerts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation "
    "newsletter notice notices overlay pagination popup promo promotion related replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar".split()
)
# Words beside them that only tell the place or kind of the element. Others give
# a name another sense: "comments-open" or "has-sidebar" is said of an article.
PLACE_WORDS = frozenset(
    "area articles bar block body bottom box button buttons column container content entry fixed form global header info "
    "inner item items left link links list main mobile numbers outer page panel post posts primary right secondary "
    "section site slot sticky text thread top unit widget wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are text by themselves, also right inside the body.
TEXT = HEADINGS | frozenset("blockquote dl figure ol p pre section table ul".split())
MAIN = ("article", "main")


class Element:
    __slots__ = ("tag", "parent", "parts", "aside", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False):
        self.tag, self.parent, self.parts, self.aside = tag, parent, [], aside

    def children(self) -> list[Element]:
        return [part for part in self.parts if isinstance(part, Element)]


def _names_aside(names: str) -> bool:
    """Whether one of the names of a class, id or role attribute consists of
    words for what is not the article."""
    for name in names.lower().split():
        words = {word for word in re.split(r"[-_0-9]+", name) if word}
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLACE_WORDS:
            return True
    return False


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in NEVER:
        return True
    for name, *values, hidden in ATTRIBUTE.findall(attributes):
        value = "".join(values)
        # Headings often have an id made of their words.
        if hidden or (name in ("class", "id", "role") and tag not in HEADINGS and tag != "main" and _names_aside(value)):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


def parse(page: str) -> Element:
    """The page as a tree of elements and strings. Missing and stray end tags
    are mended as browsers do in the common cases."""
    root = node = Element("html", None)
    at = 0
    while markup := MARKUP.search(page, at):
        if markup.start() > at:
            node.parts.append(page[at : markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in ("html", "body") and markup["end"]:
            continue
        if markup["end"]:
            opened = node
            while opened is not None and opened.tag != tag:
                opened = opened.parent
            if opened is not None and opened.parent is not None:
                node = opened.parent
            continue
        if tag in BLOCK or tag in SIBLINGS:
            closes = SIBLINGS.get(tag, ("p",))
            opened = node
            while opened is not None and opened.tag not in closes and (opened.tag not in BLOCK or tag in SIBLINGS):
                opened = None if opened.tag in LISTS else opened.parent
            if opened is not None and opened.tag in closes:
                node = opened.parent
        child = Element(tag, node, _is_aside(tag, markup["attributes"]))
        node.parts.append(child)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not markup["attributes"].endswith("/"):
            node = child
    node.parts.append(page[at:])
    return root


def _in_order(root: Element) -> list[Element]:
    """Parents before children, without recursion: pages may nest deeply."""
    found = [root]
    for node in found:
        found.extend(node.children())
    return found


def _prune(nodes: list[Element]) -> None:
    """Take out what is beside the article. An element named like an aside
    stays when it holds the article itself; so does an article's header."""
    beside = set()
    for node in nodes:
        if node.parent is not None and node.tag != "body" and (node.aside or id(node.parent) in beside):
            beside.add(id(node))
    holds_main = set()
    # Only a page whose every article lies in such an element needs one kept.
    if all(id(node) in beside for node in nodes if node.tag in MAIN):
        for node in nodes:
            up = node.parent if (node.tag in MAIN or node.tag == "h1") and not node.aside else None
            while up is not None and id(up) not in holds_main:
                holds_main.add(id(up))
                up = up.parent
    in_main = set()
    for node in nodes:
        if node.parent is not None and (node.parent.tag in MAIN or id(node.parent) in in_main):
            in_main.add(id(node))
        outer_header = node.tag == "header" and id(node) not in in_main
        named = node.aside and (node.tag in NEVER or id(node) not in holds_main) and node.tag not in ("html", "body")
        if node.parent is not None and (outer_header or named):
            node.parts = []


def _measure(nodes: list[Element]) -> None:
    """Characters, tags and densities of every element, children first."""
    for node in reversed(nodes):
        kids = node.children()
        own = sum(len("".join(part.split())) for part in node.parts if isinstance(part, str))
        node.chars = own + sum(kid.chars for kid in kids)
        node.tags = 1 + sum(kid.tags for kid in kids)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(kid.link_chars for kid in kids)
        node.link_tags = link + sum(kid.link_tags for kid in kids)
    body = nodes[0]
    for node in reversed(nodes):
        plain = max(node.chars - node.link_chars, 1)
        spread = node.chars / max(node.link_chars, 1) * node.tags / max(node.link_tags, 1)
        linked = node.chars * node.link_chars / plain + node.chars * body.link_chars / max(body.chars, 1)
        node.density = node.chars / node.tags * math.log1p(spread) / math.log(math.e + linked)
        node.total = sum(kid.density for kid in node.children()) or node.density


def _is_menu(node: Element) -> bool:
    return node.link_tags >= 3 and node.link_chars == node.chars


def _is_text_beside(part: Element) -> bool:
    """For a part beside the densest one: a short lead, a last paragraph or
    another section, rather than links or a stray line at the edge of the page."""
    at_edge = part.parent.tag in ("html", "body")
    return 2 * part.link_chars < part.chars and (not at_edge or part.tag in TEXT)


def main_text(page: str) -> str:
    """The article of a page: its blocks in page order, one per line, with
    references decoded and white space inside a block turned into one space.
    Of equally dense elements the first one holds the article."""
    nodes = _in_order(parse(page))
    _prune(nodes)
    _measure(nodes)
    if not nodes[0].chars:
        return ""
    densest = max((node for node in nodes if node.chars), key=lambda node: node.total)
    path, up = [], densest
    while up is not None:
        path.append(up)
        up = up.parent
    article = next((node for node in path if node.tag in MAIN), densest)
    least = min(node.density for node in path)
    around = {id(node) for node in path[path.index(article) + 1 :]}
    # A list of links in the article is part of it, and so is one that fills it.
    no_menu = around | {id(article)} if article.tag in MAIN else set()

    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    # Each entry is an element or string, and whether it lies in the article.
    todo: list[tuple[Element | str | None, bool]] = [(nodes[0], False)]
    while todo:
        part, inside = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        else:
            menu = not inside and id(part) not in no_menu and _is_menu(part)
            # A page that does not mark its article may part it into several elements.
            beside = not inside and article.tag not in MAIN and id(part.parent) in around | {id(article)}
            inside = inside or part is article or part.tag in MAIN or (beside and id(part) not in around and _is_text_beside(part))
            belongs = inside or id(part) in around or part.density >= least or part.tag == "h1"
            if part.tag in ("br", "td", "th", "wbr"):
                line.append("" if part.tag == "wbr" else " ")
            if not belongs or not part.chars or menu:
                if part.tag in BLOCK:
                    end_block()
                continue
            if part.tag in BLOCK:
                end_block()
                todo.append((None, inside))
            todo.extend((child, inside) for child in reversed(part.parts))
    end_block()
    return "\n".join(blocks)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in ``text_col``, which
    replaces a column of that name. A null or empty page, or one without an
    article, has an empty text. Repeated rows get equal texts, pages of any
    length are read whole, and an empty table gives an empty result."""

    @F.udf("string")
    def of_page(page):
        return main_text(page)

    return pages.withColumn(text_col, of_page(whole_text(F.col(f"`{html_col}`"))))
