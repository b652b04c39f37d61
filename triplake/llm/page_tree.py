"""A page's HTML as a tree of blocks, and the alignment of two such trees."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "html", "body", "address", "article", "aside", "blockquote", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# What a start tag closes if it is still open, and where the search for it ends.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
# Parts of a page that are not its article: by element, by role, and by words in class or id.
ASIDE = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "select", "textarea", "label", "fieldset"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog", "menu"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "consent", "disqus", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
HEADER_WORDS = {"banner", "header", "masthead"}  # of the page, but of an article where a class names both
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
COMMENT_WORDS = {"body", "comment", "comments", "item", "reader", "reply", "user"}
DEEPEST = 60  # text of blocks nested deeper belongs to the last block above
_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(script|style|textarea|title|iframe|noscript|template|object|canvas)\b.*?(?:</\1\s*>|\Z)|[!?][^>]*>?"""
    r"""|svg\b(?:[^<>"']|"[^"]*"|'[^']*')*(?:(?<=/)>|>(?:(?:(?!<svg\b).)*?</svg\s*>)?)|annotation(?:-xml)?\b(?:(?!<).)*</annotation(?:-xml)?\s*>"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>)""", re.S | re.I,
)
_MARK = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORDS = re.compile(r"[^a-z]+")


class Node:
    """An element with children, or a block of text (`name` is "#")."""

    __slots__ = ("name", "label", "aside", "children", "text", "linked")

    def __init__(self, name: str, label: str = "", aside: bool = False, text: str = "", linked: int = 0):
        self.name, self.label, self.aside, self.text, self.linked = name, label or name, aside, text, linked
        self.children: list[Node] = []


def _element(name: str, marks: str) -> Node:
    aside, words = name in ASIDE, []
    for kind, *values in _MARK.findall(marks) if marks else ():
        kind, value = kind.lower(), "".join(values).lower()
        if kind == "role":
            aside |= value.strip() in ASIDE_ROLES
        elif kind == "hidden":
            aside = True
        elif kind in ("class", "id"):
            for token in value.split():
                found = {w for w in _WORDS.split(token) if w}
                aside |= _names_aside(name, found)
                words += found
    return Node(name, " ".join([name, *sorted(words)]), aside)


def _names_aside(name: str, words: set[str]) -> bool:
    """Whether the words of one class or id name a part beside the article."""
    if name in ("html", "body"):
        return False
    if name in ("article", "main"):
        return bool(words & {"comment", "comments"}) and words <= COMMENT_WORDS
    return bool(words & (ASIDE_WORDS - HEADER_WORDS if words & ARTICLE_WORDS else ASIDE_WORDS))


def parse(html: str | None) -> Node:
    """The tree under the page's root. Broken markup is read as browsers roughly do."""
    root = Node("root")
    # Open blocks: their names, and the node that takes their text, None within an excluded deep block.
    stack: list[tuple[str, Node | None]] = [("root", root)]
    inline: list[str] = []  # open inline elements that matter: links
    text: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        if text:
            whole = " ".join(unescape("".join(text)).split())
            if whole and stack[-1][1] is not None:
                stack[-1][1].children.append(Node("#", text=whole, linked=min(linked, len(whole))))
            text.clear()
        linked = 0

    at, html = 0, html or ""
    for tag in _TAG.finditer(html):
        if tag.start() > at:
            text.append(html[at : tag.start()])
            linked += (tag.start() - at) if inline else 0
        at = tag.end()
        _, closing, name, marks = tag.groups()
        if name is None:  # a comment, a declaration or an element whose content is not shown
            continue
        name = name.lower()
        if name == "br":
            text.append(" ")
        elif name == "a":
            inline[:] = [] if closing else ["a"]
        elif name in BLOCKS or name in ASIDE:
            flush()
            inline.clear()
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
                continue
            if name in CLOSES:
                closes, within = CLOSES[name]
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in within:
                        break
                    if stack[i][0] in closes:
                        del stack[i:]
                        break
            elif stack[-1][0] == "p":
                stack.pop()
            if name not in VOID:
                node, (above, holder) = _element(name, marks), stack[-1]
                if len(stack) >= DEEPEST or holder is None:
                    node = None if node.aside or name == "header" and above not in ("article", "main") else holder
                else:
                    holder.children.append(node)
                stack.append((name, node))
    text.append(html[at:])
    flush()
    return root


@lru_cache(maxsize=50_000)
def _skeleton_match(a: tuple, b: tuple) -> int:
    """Simple tree matching: the most nodes that can be paired in order, level by level."""
    if a[0] != b[0]:
        return 0
    row = [0] * (len(b[1]) + 1)
    for x in a[1]:
        last = 0
        for j, y in enumerate(b[1], 1):
            here = row[j]
            row[j] = max(here, row[j - 1], last + _skeleton_match(x, y))
            last = here
    return 1 + row[-1]


@lru_cache(maxsize=50_000)
def _child_pairs(a: tuple, b: tuple) -> tuple[tuple[int, int], ...]:
    """Which children are paired in the best match of two nodes with one label."""
    n, m = len(a[1]), len(b[1])
    best = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + _skeleton_match(a[1][i - 1], b[1][j - 1]))
    pairs, i, j = [], n, m
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return tuple(reversed(pairs))


def align(a: tuple, b: tuple) -> list[tuple[int, int]]:
    """Pairs of node numbers, counted from the root in page order, in the best match of two skeletons."""
    if a[0] != b[0]:
        return []
    pairs, todo = [], [(a, b, 0, 0)]
    while todo:
        x, y, i, j = todo.pop()
        pairs.append((i, j))
        starts_x, starts_y = _starts(x, i), _starts(y, j)
        todo += [(x[1][p], y[1][q], starts_x[p], starts_y[q]) for p, q in _child_pairs(x, y)]
    return pairs


def _starts(node: tuple, number: int) -> list[int]:
    out, at = [], number + 1
    for child in node[1]:
        out.append(at)
        at += size(child)
    return out


@lru_cache(maxsize=50_000)
def size(node: tuple) -> int:
    return 1 + sum(map(size, node[1]))
