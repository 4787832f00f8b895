"""A tolerant reader for web pages: elements, texts, and what kind of content an element holds."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from zlib import crc32

# Comments, declarations, tags (with quoted attribute values, or failing that up to the next >), text.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|</?([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                    r"""|</?([a-zA-Z][^\s/>]*+)([^>]*+)>|[^<]++|<""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_PAGE = frozenset(("html", "body"))       # their names describe the whole page
RAW = frozenset("script style textarea title".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
# An element that ends when another of these starts inside the same parent.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

ASIDE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe map menu nav noscript object "
    "script select style svg template textarea title video".split())
# A class, id or role marks what is not the article if one of its words is in the first list and
# all others only say where it is or what shape it has: "top-menu", but not "share-price".
ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "commentlist complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation "
    "newsletter notice notices paywall popup promo promoted promotion related replies reply respond search searchform "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
PLACE_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content desktop fixed footer form global "
    "group header icons inner item items layer left link links list main media message middle mobile outer overlay "
    "page panel post posts primary reader readers right row secondary section site slot sticky sub thread title top "
    "unit user users wrap wrapper".split())
HEADER_NAMES = frozenset(("header", "masthead", "page-header", "site-header"))
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_NAMES = frozenset(("article-body", "articlebody", "main", "main-content"))


def _names_aside(name: str) -> bool:
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


class Element:
    """An open element; ``aside`` (not part of the article) is known once the whole page is read."""

    __slots__ = ("parent", "tag", "place", "named", "hidden", "top", "holds_article", "aside")

    def __init__(self, tag: str, attributes: str = "", parent: Element | None = None):
        found = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if attributes else ""
        marks = " ".join(sorted(set(re.split(r"[^a-z]+", found)) - {""})) if found else ""
        # Stands for the tags and names from the page down to this element.
        self.place = crc32(f"/{tag}.{marks}".encode(), parent.place) if parent else 0
        # Names are compared whole; only a number at the end (comment-12) does not count.
        names = {re.sub(r"-?\d+$", "", n.replace("_", "-")) for n in found.split()} if tag not in _PAGE else set()
        self.parent, self.tag = parent, tag
        self.hidden = parent is not None and parent.hidden or tag in ASIDE_TAGS and tag != "form"
        self.top = parent.top if parent else None       # the outermost article or main element around it
        if self.top is None and not self.hidden and (tag in ARTICLE_TAGS or names & ARTICLE_NAMES):
            self.top = self
        # A header belongs to the page, unless it heads the article.
        self.named = (tag in ASIDE_TAGS or any(map(_names_aside, names))
                      or self.top is None and (tag == "header" or bool(names & HEADER_NAMES)))
        self.holds_article = False
        self.aside = self.named or parent is not None and parent.aside

    @property
    def article(self) -> bool:
        return self.top is not None


def _free_article(opened: list[Element], texts: list[tuple[Element, str | None]]) -> None:
    """Take back the names around the page's article.

    Other articles, such as comments and teasers, are often inside named
    elements too.  One is the page's own if it is longer than each article
    outside of them, or without such, than all other text.
    """
    inside, outside, rest = {}, {}, 0
    for element, text in texts:
        if text and not element.hidden:
            if element.top is None:
                rest += 0 if element.aside else len(text.strip())
            else:
                sizes = inside if element.top.aside else outside
                sizes[element.top] = sizes.get(element.top, 0) + len(text.strip())
    if not inside:
        return
    element = max(inside, key=inside.get)
    if inside[element] <= (max(outside.values()) if outside else rest):
        return
    while element:
        element.holds_article, element = True, element.parent
    for element in opened:
        element.aside = not element.holds_article and (element.named or element.parent.aside)


def read(html: str) -> list[tuple[Element, str | None]]:
    """The page's texts in order, as (innermost open element, text), with None for text between blocks.

    Unclosed and stray tags are dealt with as browsers do in the common cases;
    character references are decoded; the contents of scripts and styles are
    not read for tags.
    """
    stack, texts = [Element("")], []
    opened = stack[:]
    held: Counter[str] = Counter()      # open elements by tag
    blocks: list[int] = []              # where in the stack the blocks are

    def close(at: int) -> None:
        held.subtract(e.tag for e in stack[at:])
        del stack[at:]
        while blocks and blocks[-1] >= at:
            blocks.pop()

    at = 0
    while match := _TOKEN.match(html, at):
        token, at = match[0], match.end()
        tag = (match[1] or match[3] or "").lower()
        if not tag:
            if token[0] != "<" or token == "<":
                texts.append((stack[-1], unescape(token)))
            continue
        if token[1] == "/":
            if tag in BLOCKS:
                texts.append((stack[-1], None))
            if held[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in BLOCKS:
            texts.append((stack[-1], None))
            closes = _SIBLINGS.get(tag, {"p"})
            for i in reversed(blocks):
                if stack[i].tag in closes:
                    close(i)
                    break
                if not (tag == "tr" and stack[i].tag in ("td", "th")):
                    break
        if tag in VOID:
            if tag == "br":
                texts.append((stack[-1], " "))
            continue
        stack.append(Element(tag, match[2] or match[4] or "", stack[-1]))
        opened.append(stack[-1])
        held[tag] += 1
        if tag in BLOCKS:
            blocks.append(len(stack) - 1)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
    _free_article(opened, texts)
    return texts
