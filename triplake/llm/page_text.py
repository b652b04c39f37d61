"""The main text of web pages by wrapper induction.

Pages of one host come from one template. Each page's tree is aligned, by
simple tree matching, with that of one page chosen for its host. Text that
stands at the same place with the same words on nearly all pages is template;
places where the words vary are slots, and the element whose slots carry most
text over all pages of the host is where its articles stand. Menus, headers,
footers, sidebars, notices, adverts, forms and reader comments are left out by
their element, role, class or id before that.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.page_tree import Node, align, parse
from triplake.session import materialize

CONSTANT = 0.9  # share of a host's pages from which on a text counts as template
PAGES = 5  # a host needs so many different pages to have a template
REGIONS = ("article", "main")


def _outline(node: Node) -> list:
    """What alignment needs of a tree: [label, children], or for a text its hash."""
    children = [c for c in node.children if not c.aside and (c.name != "header" or node.name in REGIONS)]
    return [node.label, [crc32(c.text.encode("utf-8", "replace")) if c.name == "#" else _outline(c) for c in children]]


def _skeleton(outline: list | int) -> tuple:
    return ("#", ()) if isinstance(outline, int) else (outline[0], tuple(map(_skeleton, outline[1])))


def _in_order(outline: list | int) -> Iterator[int | None]:
    """The text hash of each node in page order, None for elements."""
    if isinstance(outline, int):
        yield outline
    else:
        yield None
        for child in outline[1]:
            yield from _in_order(child)


def _outlines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def labels(outline: list, above: str) -> Iterator[str]:
        path = f"{above}/{outline[0]}"
        yield path
        for child in outline[1]:
            if not isinstance(child, int):
                yield from labels(child, path)

    for frame in frames:
        rows = []
        for host, html in zip(frame["host"], frame["html"], strict=True):
            root = parse(html)
            outline, slots = _outline(root), Counter()
            for container, text in _texts(root):
                slots[container] += len(text.text) - text.linked
            layout = crc32("\n".join(sorted(set(labels(outline, "")))).encode("utf-8", "replace"))
            best = max(slots.items(), key=lambda x: (x[1], x[0]), default=("", 0))
            text = json.dumps(outline, separators=(",", ":"))
            rows.append((host, layout, len(text), text, *best))
        yield pd.DataFrame(rows, columns=["host", "layout", "size", "outline", "slot", "chars"])


def _texts(node: Node, path: str = "", container: str = "") -> Iterator[tuple[str, Node]]:
    """Texts outside the excluded parts, with the path of the element that holds their block."""
    for child in node.children:
        if child.name == "#":
            yield container, child
        elif not child.aside and (child.name != "header" or node.name in REGIONS):
            yield from _texts(child, f"{path}/{child.label}", path)


def _same_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found: Counter = Counter()
        for host, part in frame.groupby("host"):
            chosen = json.loads(part["chosen"].iloc[0])
            model, texts = _skeleton(chosen), list(_in_order(chosen))
            for outline in map(json.loads, part["outline"]):
                here = list(_in_order(outline))
                found.update((host, i) for i, j in align(model, _skeleton(outline)) if texts[i] is not None and texts[i] == here[j])
        yield pd.DataFrame([(h, i, n) for (h, i), n in found.items()], columns=["host", "node", "same"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, slot, chosen, constant) for every host in `pages` (host, html).

    slot is the path of the element that holds most varying text, `chosen` the
    outline that pages are aligned with and `constant` the numbers of its
    texts that are template; both are null where a host has no template text.
    """
    outlines = materialize(
        pages.where("host != ''").mapInPandas(_outlines, "host string, layout long, size int, outline string, slot string, chars long"), "outlines"
    )
    # Copies of a page agree in everything, which makes no template; each different page counts once.
    every, alike = outlines, ["host", F.xxhash64("outline").alias("print")]
    outlines = materialize(outlines.groupBy(*alike).agg(*[F.first(c).alias(c) for c in ("layout", "size", "outline")]).drop("print"), "outlines")
    # The shortest page of the most frequent layout: template text is on that one too.
    layouts = outlines.groupBy("host", "layout").agg(F.count(F.lit(1)).alias("n"), F.min_by("outline", F.struct("size", "outline")).alias("outline"))
    chosen = layouts.groupBy("host").agg(F.max_by("outline", F.struct("n", "layout")).alias("chosen"), F.sum("n").alias("pages"))
    chosen = materialize(chosen, "outlines")
    compared = outlines.join(chosen.where(F.col("pages") >= PAGES), "host").select("host", "outline", "chosen")
    same = compared.mapInPandas(_same_texts, "host string, node int, same long").groupBy("host", "node").agg(F.sum("same").alias("same"))
    constant = (
        same.join(chosen.select("host", "pages"), "host").where(F.col("same") >= CONSTANT * F.col("pages"))
        .groupBy("host").agg(F.sort_array(F.collect_list("node")).alias("constant"))
    )
    slots = every.groupBy("host", "slot").agg(F.sum("chars").alias("chars")).groupBy("host").agg(F.max_by("slot", F.struct("chars", "slot")).alias("slot"))
    wrappers = slots.join(constant, "host", "left").join(chosen.select("host", "chosen"), "host", "left")
    return materialize(wrappers.withColumn("chosen", F.when(F.col("constant").isNotNull(), F.col("chosen"))), "wrappers")


def _regions(node: Node, path: str, slot: str | None) -> Iterator[tuple[Node, str]]:
    """The outermost elements named as articles, or at the path `slot`."""
    for child in node.children:
        if child.name != "#" and not child.aside and child.name != "header":
            below = f"{path}/{child.label}"
            if child.name in REGIONS if slot is None else below == slot:
                yield child, path
            else:
                yield from _regions(child, below, slot)


def _template_texts(root: Node, chosen: str, constant: list[int]) -> set[int]:
    """Hashes of this page's texts that are template."""
    model = json.loads(chosen)
    texts, outline = list(_in_order(model)), _outline(root)
    here, fixed = list(_in_order(outline)), set(constant)
    return {here[j] for i, j in align(_skeleton(model), _skeleton(outline)) if i in fixed and here[j] == texts[i]}


def main_text(html: str | None, slot: str | None = None, chosen: str | None = None, constant: list[int] | None = None) -> str:
    """The article's blocks in page order, one per line; empty if there is none."""
    root = parse(html)
    regions = list(_regions(root, "", None)) or (list(_regions(root, "", slot)) if slot else []) or [(root, "")]
    blocks = [text.text for region, _ in regions for _, text in _texts(region)]
    if chosen is not None and constant is not None and len(constant):
        template = _template_texts(root, chosen, list(constant))
        kept = [b for b in blocks if crc32(b.encode("utf-8", "replace")) not in template]
        blocks = kept or blocks
    return "\n".join(blocks)


def extract_text(pages: DataFrame, html: str, url: str, keep: list[str]) -> DataFrame:
    """The columns of `keep` with `main_text`, for every row of `pages`.

    A null or empty page has an empty text. A page without a host in its url,
    or from a host with few pages, is read by its own elements alone. Repeated
    rows stay; an empty table gives no rows; other columns are not read.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    named = pages.select(*[F.col(c).alias(f"keep_{c}") for c in keep], F.col(html).alias("html"), host.alias("host"))
    wrappers = induce_wrappers(named.select("host", "html"))

    @F.pandas_udf("string")
    def text(htmls: pd.Series, slots: pd.Series, chosen: pd.Series, constants: pd.Series) -> pd.Series:
        return pd.Series([main_text(*row) for row in zip(htmls, slots, chosen, constants, strict=True)], dtype=object)

    return named.join(wrappers, "host", "left").select(
        *[F.col(f"keep_{c}").alias(c) for c in keep], text("html", "slot", "chosen", "constant").alias("main_text")
    )
