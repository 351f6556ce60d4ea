"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks at its block-level tags.  A block is described by its
word count, its link density (share of words inside links), the same of the
blocks before and after it, and the kind of element that it stands in.  The
tree is trained on the small labelled table below.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Labelled blocks. place: 1 in an article, -1 in a menu, footer, form, advert or the like, 0 in neither.
# words, links: of the block, the one before and the one after (links in percent). text: 1 if it is main text.
EXAMPLES = """
place words links before_words before_links after_words after_links text
 1   8   0   0   0  60   0 1
 1  10   0  12 100  80   0 1
 1  70   0   8   0  45   0 1
 1  45   5  70   0   4   0 1
 1   4   0  45   0  90   0 1
 1   2   0  30   0  12   0 1
 1  12   0   2   0  30  10 1
 1   1   0   1   0   1   0 1
 1 120  10  50   0   0   0 1
 1  25  30  60   0  60   0 1
 1  35   0  60   0   5   0 1
 1   3   0   3   0   3   0 1
 1  60   0  20   0   9   0 1
 1  18  15  25   0   7 100 1
 1   6   0  90   0   0   0 1
 1   5  20   4   0  15   0 1
 1  90   0   1   0   1   0 1
 1  15   0   7 100  15   0 1
 1   7   0   5   0   9 100 1
 1  30  40  10   0  10  50 1
 1   2   0  50   0   3   0 1
 1  11   0   0   0   0   0 1
 1   8 100  40   0  30   0 1
 1  12 100  25   0  50   0 1
 1   9 100  15   0  18   5 1
 1   9 100  80   0   6 100 0
 1   6 100   9 100  20   0 0
 1   3 100  50   0   0   0 0
-1  10   0   5   0 120   0 0
-1  50   0  50   0  50   0 0
-1   4   0   4   0  35   0 0
-1  30   0   0   0   3   0 0
-1   7  50  60   0  80   0 0
-1   2 100   2 100  40   0 0
-1   6 100   0   0   5 100 0
-1   5 100   6 100   8   0 0
-1  12   0   5 100   9   0 0
-1  40   0  30   0  60   0 0
-1  90   0  90   0  20   0 0
-1   9   0   3   0   0   0 0
-1   1   0   0   0   1   0 0
-1  25  20  80   0  15   0 0
-1  60   5  10   0  70   0 0
 0  60   0   7   0  50   0 1
 0  45   5  60   0  30   0 1
 0 150  10   3 100   4 100 1
 0  30   0  45   0   5  50 1
 0  22   0   9   0  40   0 1
 0   9   0   3 100  60   0 1
 0   5   0  60   0  45   0 1
 0   7   0  35   0  50   0 1
 0   3   0  40   0  40   0 1
 0  19   0  12   0   9   0 1
 0  12   0   0   0  19   0 1
 0   9   0  19   0   0   0 1
 0  14   0  11   0  16   0 1
 0  11   0   0   0  14   0 1
 0  16   0  14   0   0   0 1
 0   4   0   2 100   3 100 0
 0   6   0   5 100   4   0 0
 0   8   0   6   0   3 100 0
 0   5   0   4   0   2   0 0
 0   9   0  50   0   0   0 0
 0   7  10   3   0   5   0 0
 0   4 100  60   0   5 100 0
 0  20  90   8 100  12  80 0
 0  40  80   5   0  10  60 0
 0   1 100   1 100   1 100 0
 0  10  60  20   0  40   0 0
"""

#: Elements that don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp "
                   "small span strike strong sub sup time tt u var wbr math menclose merror mfenced mfrac mi mmultiscripts mn mo "
                   "mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
                   "munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page.
SKIPPED = frozenset("script style noscript template title textarea select button svg annotation annotation-xml iframe object audio "
                    "video canvas".split())
#: Of these, the ones that reach to the page's end without an end tag.
RAW = frozenset("script style noscript title textarea iframe".split())
#: Elements, roles and words of class names and ids that hold no main text.
ASIDE = frozenset("nav footer aside form menu dialog".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog form alert menu menubar".split())
NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification pagination popup "
    "promo promotion recommended related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())

#: Words that stand beside these in a class name or id without changing what it says, as in "comment-list".
PLAIN = frozenset(
    "area bar block body bottom box button buttons col column container content fixed form global google group header icon icons "
    "id inner item items js left link links list main mobile module outer page panel popup post posts primary right row secondary "
    "section site slot small sticky text title top unit web wrap wrapper".split())
#: Of these names, the ones that some pages give to a box around everything.
WRAPPERS = frozenset("banner sidebar toolbar widget".split())

#: Start tags that end an open paragraph, and elements that keep what is open outside of them open.
ENDS_P = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p plaintext pre search section summary table "
                   "ul xmp".split())
SCOPE = frozenset("applet caption html marquee table td th".split())
_ITEM = (ENDS_P | SCOPE | {"tbody", "tfoot", "thead", "tr"}) - {"address", "div", "p"}
_ROW, _TABLE = frozenset("caption colgroup td th tr".split()), frozenset(["table"])
_ROWS = _ROW | {"tbody", "tfoot", "thead"}
#: By start tag: the elements that it ends if they are still open, and those beyond which it ends none.
ENDED = {"li": ({"li"}, _ITEM - {"li"}), "option": ({"option"}, _ITEM), "optgroup": ({"option", "optgroup"}, _ITEM),
         **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _ITEM - {"dt", "dd"})),
         **dict.fromkeys(("td", "th"), (_ROW - {"tr"}, _TABLE | {"tr"})), "tr": (_ROW, _TABLE),
         **dict.fromkeys(("tbody", "tfoot", "thead"), (_ROWS, _TABLE))}
#: The same for end tags of elements that may have been ended before.
WALLS = {"li": SCOPE | {"ol", "ul"}, **dict.fromkeys(("p", "dt", "dd"), SCOPE), **dict.fromkeys(_ROWS, _TABLE)}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/><]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>""", re.S)
_BLOCK_END = re.compile(rf"</(?:{'|'.join(sorted(ENDS_P | SCOPE | {'body', 'tr'}))})\b", re.I)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.I)


@dataclass
class Block:
    text: str
    words: int
    links: float
    place: int


@dataclass
class Box:
    """An element that holds no main text, going by its name, unless the page has its article in there."""
    layout: bool  # of a kind that some pages put around everything
    articles: bool = False
    words: int = 0


def _says_aside(name: str) -> list[str]:
    """The words of a class name or id that mark a box without main text; none if it also says something else."""
    parts = [part for part in re.split(r"[^a-z]+", name) if part]
    return [part for part in parts if part in NAMES] if all(part in NAMES or part in PLAIN for part in parts) else []


def _aside(tag: str, attributes: str, in_article: bool) -> Box | None:
    if tag in ASIDE or tag == "header" and not in_article:
        return Box(tag in ("form", "header"))
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return None
    for name, value in _NAMED.findall(attributes):
        for one in value.strip("\"'").lower().split():
            if name.lower() == "role" and one in ROLES:
                return Box(one == "form")
            said = _says_aside(one)
            if said:
                return Box(WRAPPERS.issuperset(said))
            if "header" in re.split(r"[^a-z]+", one) and not in_article:
                return Box(True)
    return None


def _end_of_skipped(html: str, name: str, at: int) -> int:
    """Where the element ``name``, opened before ``at``, ends."""
    tag = re.compile(rf"<(/?){name}\b[^>]*>?", re.I).search(html, at)
    if tag and (tag[1] or name in RAW):
        while tag and not tag[1]:
            tag = tag.re.search(html, tag.end())
        return tag.end() if tag else len(html)
    if name in RAW:
        return len(html)
    # Without an end tag of its own it ends with the block that it stands in.
    block = _BLOCK_END.search(html, at)
    return block.start() if block else at


def blocks(html: str) -> list[Block]:
    """The text blocks of a page, white space made single.

    Elements without an end tag end where HTML ends them (a paragraph at the next
    block, a list item or table cell at the next one), and others with their parent.

    A form or another box of the layout counts as part of the page if no article
    stands outside such boxes, and it holds one, or most of the page's words.
    """
    found: list[tuple[Block, tuple[Box, ...]]] = []
    text: list[str] = []
    linked = 0
    stack: list[tuple[str, Box | bool]] = []
    places: dict[str, list[int]] = {}  # where in the stack the open elements of each name are
    boxes: tuple[Box, ...] = ()  # that are open
    article = anchor = 0
    free_article = False

    def close() -> None:
        nonlocal linked
        words = unescape("".join(text)).split()
        if words:
            found.append((Block(" ".join(words), len(words), min(1.0, linked / len(words)), int(article > 0)), boxes))
            for box in boxes:
                box.words += len(words)
        text.clear()
        linked = 0

    def end_open(names, walls) -> None:
        """End the open elements of ``names`` inside the innermost of ``walls``, with all that they hold."""
        nonlocal boxes, article
        opened = [places[name][-1] for name in names if places.get(name)]
        if not opened:
            return
        wall = max((places[name][-1] for name in walls if places.get(name)), default=-1)
        outermost = min((place for place in opened if place > wall), default=len(stack))
        while len(stack) > outermost:
            last, kind = stack.pop()
            places[last].pop()
            if kind and last == "span":
                close()
            if isinstance(kind, Box):
                boxes = boxes[:-1]
            else:
                article -= kind

    at = 0
    while at < len(html):
        tag = _TAG.search(html, at)
        piece = html[at:tag.start() if tag else len(html)]
        if piece:
            text.append(piece)
            linked += len(piece.split()) if anchor else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in SKIPPED:
            if not tag[1] and not tag[3].endswith("/"):
                at = _end_of_skipped(html, name, at)
            text.append(" ")
            continue
        if name == "a":
            anchor = not tag[1]
        if name == "br":
            text.append(" ")
        if name in INLINE and name != "span":
            continue
        if name != "span":
            close()
            anchor = 0
        if tag[1]:
            end_open((name,), WALLS.get(name, ()))
            continue
        if name in ENDED:
            end_open(*ENDED[name])
        if name in ENDS_P:
            end_open(("p",), SCOPE)
        if name not in VOID:
            kind = _aside(name, tag[3], article > 0) or name in ("article", "main")
            if kind and name == "span":
                close()
            places.setdefault(name, []).append(len(stack))
            stack.append((name, kind))
            if isinstance(kind, Box):
                boxes += (kind,)
            elif kind:
                article += 1
                free_article |= not boxes
                for box in boxes:
                    box.articles = True
    close()
    most = sum(block.words for block, _ in found) / 2
    for block, around in found:
        if any(free_article or not box.layout or not (box.articles or box.words > most) for box in around):
            block.place = -1
    return [block for block, _ in found]


def features(page: list[Block]) -> np.ndarray:
    """A row for each block, with the columns of EXAMPLES; a missing neighbour has no words."""
    own = np.array([(b.words, 100 * b.links) for b in page]).reshape(-1, 2)
    around = np.pad(own, ((1, 1), (0, 0)))
    return np.column_stack([[b.place for b in page], own, around[:-2], around[2:]])


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6):
    """A decision tree by Gini impurity: a share of positives, or (column, limit, tree up to it, tree above it)."""
    share = float(y.mean())
    if share in (0.0, 1.0) or not depth:
        return share
    best = None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            low = x[:, column] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, limit, low
    if best is None:
        return share
    _, column, limit, low = best
    return column, float(limit), grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


def classify(tree, x: np.ndarray) -> np.ndarray:
    """The tree's share of main text for each row."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    column, limit, low, high = tree
    return np.where(x[:, column] <= limit, classify(low, x), classify(high, x))


@cache
def trained_tree():
    table = np.array([row.split() for row in EXAMPLES.strip().splitlines()[1:]], dtype=float)
    return grow(table[:, :-1], table[:, -1])


def main_text(html: str | None) -> str:
    """Main text of one page, a line for each block; empty for null, and where no block is main text."""
    page = blocks(html or "")
    if not page:
        return ""
    return "\n".join(b.text for b, share in zip(page, classify(trained_tree(), features(page))) if share >= 0.5)


def extract(html: str) -> Column:
    """Column of the main text of the pages in column ``html``."""
    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return texts(html)
