"""Main text of web pages by composite text density.

The page is parsed into a tree. Scripts, menus, sidebars, notices, adverts,
forms and reader comments are cut off by what their tags and class names say.
Class names also describe layouts (``no-sidebar``), so they do not count for
elements around the article or most of the page's text.
Every remaining node gets a density: its characters per tag, lowered by the
share of them that sits in links. The subtree whose children's densities add
up to the most is the core of the article; it grows to those ancestors below
the body that are at least as dense as the body itself. Beside the path from there to the body,
other parts of the article stay too: whatever is not a list of links.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z][-\w]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_SPACE = re.compile(r"\s+")
_NAME_PARTS = re.compile(r"[\s_-]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style textarea title noscript template iframe noframes xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul"
    " caption".split()
)
BOILERPLATE_TAGS = frozenset("head nav aside footer form button select svg canvas object audio video menu dialog".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Parts of class names and ids that mark what is not the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent"
    " gdpr notice notices alert sidebar sidenav nav navbar navigation menu breadcrumb breadcrumbs footer comment comments"
    " disqus respond reply replies related recommended recommendations share sharing social newsletter subscribe signup"
    " login popup modal overlay pagination pager widget toolbar masthead".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond reply replies".split())
# Opening one of these ends an open paragraph; the others end an open element of their own kind.
_CLOSED_BY_SAME = {
    "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}),
    "tr": frozenset({"tr", "td", "th"}), "td": frozenset({"td", "th"}), "th": frozenset({"td", "th"}),
    "option": frozenset({"option"}),
}
_SCOPES = frozenset("ul ol dl table select body html article div section".split())


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "names", "sure", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[Node | str] = []
        self.names: frozenset[str] = frozenset()
        self.sure = False


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, a, b, c in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), (a or b or c).lower()
        if name == "hidden" or name == "role" and value in BOILERPLATE_ROLES:
            return True
    return False


def _boilerplate_names(tag: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Boilerplate words in class names and id, and whether one is a whole name or means reader comments."""
    if not attributes or tag in ("html", "body", "article", "main"):
        return frozenset(), False
    values = [(a or b or c).lower() for name, a, b, c in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id")]
    names = BOILERPLATE_NAMES.intersection(part for value in values for part in _NAME_PARTS.split(value))
    return names, bool(names & COMMENT_NAMES) or any(not names.isdisjoint(value.split()) for value in values)


def parse(page: str) -> Node:
    """The page's tree; elements left open are closed where HTML closes them."""
    root = node = Node("html", None)
    articles = 0
    open_tags: Counter[str] = Counter()
    at = 0
    while at < len(page):
        m = _MARKUP.search(page, at)
        if m is None:
            node.children.append(page[at:])
            break
        if m.start() > at:
            node.children.append(page[at : m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            # A stray end tag must not climb the tree.
            while open_tags[tag]:
                found, node = node, node.parent
                open_tags[found.tag] -= 1
                articles -= found.tag == "article"
                if found.tag == tag:
                    break
            continue
        if tag in ("html", "body"):
            continue
        if tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = len(page) if end is None else end.end()
            continue
        attributes = m[3] or m[6] or ""
        if tag in VOID:
            node.children.append(Node(tag, node))
            continue
        closes = frozenset({"p"}) if tag in BLOCKS else _CLOSED_BY_SAME.get(tag, frozenset())
        if tag in _CLOSED_BY_SAME:
            closes |= _CLOSED_BY_SAME[tag]
        if any(open_tags[t] for t in closes):
            found = node
            while found is not None and found.tag not in closes and found.tag not in _SCOPES:
                found = found.parent
            if found is not None and found.tag in closes and found.parent is not None:
                while node is not found.parent:
                    open_tags[node.tag] -= 1
                    node = node.parent
        child = Node(tag, node, _is_boilerplate(tag, attributes, articles > 0))
        child.names, child.sure = _boilerplate_names(tag, attributes)
        node.children.append(child)
        if not attributes.endswith("/") or tag in BLOCKS:
            node = child
            open_tags[tag] += 1
            articles += tag == "article"
    _drop_by_name(root)
    return root


def _drop_by_name(root: Node) -> None:
    """Drop elements with boilerplate names, but none that hold the longest article or most of the plain text.

    Elements of one name that hold most of the text together, such as the
    text widgets of a page builder, stay as well. Next to an article, reader comments and elements simply called
    ``ad`` or ``sidebar`` always go.
    """
    nodes = _in_order(root)
    if not any(n.names for n in nodes):
        return
    for node in reversed(nodes):
        inner = (len(c.strip()) if isinstance(c, str) else 0 if c.dropped else c.chars for c in node.children)
        node.chars = 0 if node.tag == "a" else sum(inner)
    articles = [n for n in nodes if n.tag == "article"] or [n for n in nodes if n.tag == "main"]
    article = max(articles, key=lambda n: n.chars, default=None)
    around = set()
    node = article
    while node is not None:
        around.add(node)
        node = node.parent

    def beside_article(node: Node) -> bool:
        while node is not None and node is not article:
            node = node.parent
        return article is not None and article.chars > 0 and node is None

    def judge(start: list[Node], usual: frozenset[str] | set[str]) -> list[Node]:
        dropped = []
        for node in start:
            for c in node.children:
                if isinstance(c, str) or c.dropped:
                    continue
                beside = c.sure and beside_article(c)
                if c.names and c not in around and (beside or 2 * c.chars <= root.chars and not c.names <= usual):
                    c.dropped = True
                    if not beside:
                        dropped.append(c)
                else:
                    start.append(c)
        return dropped

    dropped = judge([root], frozenset())
    held = Counter()
    for node in dropped:
        for name in node.names:
            held[name] += node.chars
    usual = {name for name, chars in held.items() if 2 * chars > root.chars}
    back = [n for n in dropped if n.names <= usual]
    for node in back:
        node.dropped = False
    judge(back, usual)


def _in_order(root: Node) -> list[Node]:
    """Kept nodes, parents before children."""
    nodes = [root]
    for node in nodes:
        nodes.extend(c for c in node.children if isinstance(c, Node) and not c.dropped)
    return nodes


def _measure(root: Node) -> list[Node]:
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for c in node.children:
            if isinstance(c, str):
                node.chars += len(c.strip())
            elif not c.dropped:
                node.chars += c.chars
                node.tags += c.tags + 1
                node.link_chars += c.link_chars
                node.link_tags += c.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    body_ratio = root.link_chars / max(1, root.chars)
    for node in nodes:
        plain = node.chars / max(1, node.tags)
        if plain and node.link_chars:
            # Characters per link tag and plain text per link text, on a logarithm whose base grows with links.
            other = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / other * node.link_chars + body_ratio * node.chars + math.e)
            adjusted = node.chars / node.link_chars * max(1, node.tags) / max(1, node.link_tags)
            plain *= max(0.0, math.log(max(1.0, adjusted)) / max(1.0, math.log(base)))
        node.density = plain
    return nodes


def mark_article(root: Node) -> None:
    """Find the densest subtree and drop the lists of links beside it and its ancestors.

    A page whose body is densest has no such surroundings; there the lists go from the body itself.
    """
    nodes = _measure(root)
    best = max(nodes, key=lambda n: sum(c.density for c in n.children if isinstance(c, Node) and not c.dropped))
    if not any(c.density > 0 for c in best.children if isinstance(c, Node) and not c.dropped):
        return
    chosen = node = best
    while node.parent is not None:
        node = node.parent
        if node.parent is not None and (node.density >= root.density or node.tag in ("article", "main")):
            chosen = node
    inside, node = chosen, chosen.parent or chosen
    while node is not None:
        for beside in node.children:
            if isinstance(beside, Node) and beside is not inside and not beside.dropped:
                beside.dropped = beside.link_tags > 1 and 2 * beside.link_chars > beside.chars
        inside, node = node, node.parent


def _blocks(root: Node) -> list[str]:
    blocks: list[str] = []
    text: list[str] = []

    def finish() -> None:
        joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            blocks.append(joined)
        text.clear()

    stack: list[Node | str | None] = [root]
    while stack:
        item = stack.pop()
        if item is None:
            finish()
        elif isinstance(item, str):
            text.append(item)
        elif not item.dropped:
            if item.tag in BLOCKS:
                finish()
                stack.append(None)
            elif item.tag in ("br", "td", "th"):
                text.append(" ")
            stack.extend(reversed(item.children))
    finish()
    return blocks


def extract_text(page: str | None) -> str:
    """The main text of ``page``: its blocks in page order, joined by an empty line.

    A null or empty page, and one without text outside boilerplate, gives an empty text.
    """
    if not page:
        return ""
    root = parse(page)
    mark_article(root)
    return "\n\n".join(_blocks(root))


def main_text(page: Column) -> Column:
    """The main text of each HTML page in ``page``; never null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([extract_text(p) for p in pages], dtype=object)

    return extract(page)
