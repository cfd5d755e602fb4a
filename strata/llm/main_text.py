"""Main-text extraction from web pages by tag-path ratios.

Every piece of text in a page hangs on a path of tags from the root.  Text length and punctuation are added up
per path: article paragraphs share one path with long, punctuated text, while menus, buttons and captions sit
on paths with little text per node.  Both ratios are smoothed over neighbouring pieces in page order, fused, and
thresholded by their spread; the selected pieces show which container holds the article.  All blocks of that
container are then returned, short ones too, without the parts that are boilerplate.

Menus, footers and the like are boilerplate by their tag or role.  A class or id only raises a doubt, as articles
have sections named "related-work" too: such an element goes if its paths also have little text per node.  Forms
and reader comments can read like an article; they stay only if they hold the page's text themselves.

* Null or empty html gives an empty text; so does a page with boilerplate only.
* Broken markup is read as browsers do: open tags end with their parent, a new paragraph ends the last one,
  and a page cut off in a tag or comment ends there.
* Character references are decoded; white space inside a block becomes one space; blocks are joined by a blank line.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import pages

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea title iframe svg annotation annotation-xml".split())
# Parts of formulas, whose text reads on within its sentence.
FORMULA = set("math semantics annotation annotation-xml mrow mi mn mo mtext msup msub msubsup mfrac msqrt mroot mstyle mfenced munder mover munderover mtable mtr mtd".split())
INLINE = FORMULA | set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
CONTAINERS = set("html body main article section div td tr tbody table center".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Tags and ARIA roles whose content is never part of an article; a header inside of one holds its title.
BOILERPLATE_TAGS = set("nav header footer aside button select dialog menu head object".split()) | RAW
BOILERPLATE_ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar".split())
# Words of class or id names that boilerplate often has.
BOILERPLATE_NAMES = set("""ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
notice notification alert popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended
recommendations sidebar widget widgets menu nav navbar navigation breadcrumb breadcrumbs pagination pager header footer masthead toolbar
comment comments commentlist disqus reply replies respond discussion""".split())
# Names of reader comments, if nothing else is in the name.
COMMENT_NAMES = set("comment comments commentlist disqus reply replies respond discussion".split())
# Share of the page's text from which on a form is taken for the page itself; and an element that is named as
# comments or stands beside a marked article.
FORM_SHARE, ASIDE_SHARE = 0.5, 0.9
# An element in doubt is content if its paths reach this part of the ratio that the other text has.
LIKE_CONTENT = 0.5
# An element that starts ends an open one of these kinds, as long as none of the given parents lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PUNCTUATION = re.compile(r"[,.;:!?…。，、！？]")


@dataclass
class Element:
    """An open or closed tag; ``skipped`` if it or a parent is boilerplate.

    ``doubtful`` elements may be boilerplate; they need at least ``needed`` of the page's text to stay.
    """

    tag: str
    path: int
    parent: Element | None
    skipped: bool
    doubtful: bool = False
    needed: float = 0.0
    weight: float = 0.0
    filled: bool = False
    headed: bool = False
    chosen: bool = False
    in_article: bool = False
    doubt: Element | None = None  # the nearest doubtful element, this one included
    children: list[Element] = field(default_factory=list)


@dataclass
class Piece:
    """Text between two tags, with the number of the block it belongs to."""

    text: str
    element: Element
    block: int


def _opened(tag: str, attributes: str, parent: Element, paths: dict[tuple[int, str, str], int]) -> Element:
    names = {}
    for name, *values in _NAMES.findall(attributes):
        names.setdefault(name.lower(), "".join(values).lower())
    named = f"{names.get('class', '')} {names.get('id', '')}"
    skipped = parent.skipped or (tag in BOILERPLATE_TAGS and not (tag == "header" and parent.in_article)) or names.get("role") in BOILERPLATE_ROLES
    doubtful = tag == "form" or (tag not in HEADINGS | {"html", "body", "article", "main"}
                                 and not BOILERPLATE_NAMES.isdisjoint(re.split(r"[^a-z]+", named)))
    needed = ASIDE_SHARE if doubtful and not COMMENT_NAMES.isdisjoint(named.split()) else FORM_SHARE if tag == "form" else 0.0
    path = paths.setdefault((parent.path, tag, names.get("class") or ""), len(paths) + 1)
    element = Element(tag, path, parent, skipped, doubtful, needed, in_article=parent.in_article or tag in ("article", "main"), doubt=parent.doubt)
    if doubtful:
        element.doubt = element
    return element


def read_pieces(page: str) -> tuple[Element, list[Piece]]:
    """The page's root element and its text pieces in page order, boilerplate left out."""
    root = current = Element("", 0, None, False)
    paths: dict[tuple[int, str, str], int] = {}  # numbers of the paths from the root, by parent path, tag and class
    pieces, block, at = [], 0, 0

    def add(text: str) -> None:
        if text and not current.skipped:
            pieces.append(Piece(text, current, block))

    while found := _MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        block += tag not in INLINE
        if closing:
            open_ = current
            while open_.parent and open_.tag != tag:
                open_ = open_.parent
            current = open_.parent or current
            continue
        kinds, limits = ENDS.get(tag, ({"p"}, CONTAINERS - {"html"}) if tag not in INLINE else (set(), set()))
        open_ = current
        while kinds and open_.parent and open_.tag not in kinds | limits:
            open_ = open_.parent
        if open_.tag in kinds:
            current = open_.parent
        if tag in VOID:
            continue
        element = _opened(tag, attributes, current, paths)
        current.children.append(element)
        if tag in RAW:  # its content is no markup
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif not attributes.rstrip().endswith("/"):
            current = element
    add(page[at:] if not page[at:].startswith("<") else "")
    return root, pieces


def _content_weights(pieces: list[Piece]) -> tuple[np.ndarray, np.ndarray]:
    """Text length of the pieces whose path looks like content, 0 for the others; and the ratio of each piece's path."""
    lengths = np.array([len(p.text.strip()) for p in pieces], float)
    marks = np.array([len(_PUNCTUATION.findall(p.text)) for p in pieces], float)
    _, path = np.unique([p.element.path for p in pieces], return_inverse=True)
    filled = np.maximum(np.bincount(path, lengths > 0), 1)
    ratios = [np.bincount(path, values) / filled for values in (lengths, marks)]
    bell = np.array([math.exp(-x * x / 2) for x in (-2, -1, 0, 1, 2)])
    smooth = lambda values: np.convolve(values, bell / bell.sum(), "full")[2:-2]
    fused = np.sqrt(smooth(ratios[0][path]) * (1 + smooth(ratios[1][path])))
    return np.where(fused >= min(fused.std(), fused.mean()), lengths, 0), np.sqrt(ratios[0] * (1 + ratios[1]))[path]


def _content(pieces: list[Piece], ratios: np.ndarray) -> np.ndarray:
    """Which pieces are in no doubtful element that turns out to be boilerplate.

    Elements in doubt are compared with the text outside of them and with that of any element around half the page.
    """
    lengths = np.array([len(p.text.strip()) for p in pieces], float)
    inside: dict[int, list[int]] = {}
    doubtful: dict[int, Element] = {}
    marked = np.zeros(len(pieces), bool)
    for i, piece in enumerate(pieces):
        marked[i] = piece.element.in_article and lengths[i] > 0
        element = piece.element.doubt
        while element:
            doubtful[id(element)] = element
            inside.setdefault(id(element), []).append(i)
            element = element.parent.doubt
    kept = np.ones(len(pieces), bool)
    sure = np.ones(len(pieces), bool)
    for within in inside.values():
        if 2 * lengths[within].sum() < lengths.sum():
            sure[within] = False
    mean = lambda which: np.dot(ratios[which], lengths[which]) / max(lengths[which].sum(), 1)
    usual = mean(sure)
    for key, within in inside.items():
        needed = ASIDE_SHARE if marked.any() and not marked[within].any() else doubtful[key].needed
        if lengths[within].sum() < needed * lengths.sum() or mean(within) < LIKE_CONTENT * usual:
            kept[within] = False
    return kept


def _holder(root: Element) -> Element:
    """The smallest container with all selected text and headings, or the article element with most of the text."""
    holder = root
    while holder.tag not in ("article", "main") and (inside := [c for c in holder.children if c.tag in CONTAINERS and c.weight > 0.7 * root.weight]):
        holder = inside[0]
    if holder.tag in ("article", "main"):
        return holder
    holder = root
    while True:
        filled = [c for c in holder.children if c.weight or c.headed]
        if len(filled) != 1 or filled[0].tag not in CONTAINERS or filled[0].weight < holder.weight:
            return holder
        holder = filled[0]


def main_text(page: str) -> str:
    """The article of a page as plain text, blocks separated by a blank line."""
    root, pieces = read_pieces(page)
    if not pieces:
        return ""
    weights, ratios = _content_weights(pieces)
    kept = _content(pieces, ratios)
    pieces, weights = [p for p, keep in zip(pieces, kept, strict=True) if keep], weights[kept]
    for piece, weight in zip(pieces, weights.tolist(), strict=True):
        piece.element.weight += weight
        piece.element.filled = piece.element.filled or bool(piece.text.strip())
    elements = [root]
    for element in elements:  # parents come before their children
        elements += element.children
    for element in reversed(elements[1:]):
        element.headed = element.headed or (element.tag in HEADINGS and element.filled)
        element.parent.weight += element.weight
        element.parent.filled = element.parent.filled or element.filled
        element.parent.headed = element.parent.headed or element.headed
    holder = _holder(root)
    holder.chosen = True
    for element in elements[1:]:
        element.chosen = element.chosen or element.parent.chosen
    blocks: dict[int, list[str]] = {}
    for piece in pieces:
        if piece.element.chosen:
            blocks.setdefault(piece.block, []).append(piece.text)
    texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks.values())
    return "\n\n".join(text for text in texts if text)


@F.arrow_udf(T.StringType())
def extracted_text(page: pa.Array) -> pa.Array:
    """The main text of each html page."""
    return pa.array([main_text(value or "") for value in page.to_pylist()], pa.string())


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return pages(spark, root).select("page_id", "url", extracted_text("html").alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
