"""Parse HTML into text fragments and hashed element subtrees, tolerating malformed nesting."""

import html
import re
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Bit flags for a text fragment's context, inherited by all descendants of an element.
IN_ARTICLE, IN_MAIN, IN_LINK = 1, 2, 4
_FURNITURE, _LIKELY_FURNITURE = 8, 16

_TOKEN = re.compile(
    r"""([^<]+)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    | <!--.*?(?:-->|\Z) | <[!?/][^>]*(?:>|\Z)
    | (<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Boilerplate indicators: tag names, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
_STATE_WORDS = frozenset("category has no tag with without".split())


class Subtree(NamedTuple):
    """A block element containing text, with a hash of its tags and text and its fragment range."""

    fingerprint: int
    start: int
    end: int
    place: int


class _OpenElement(NamedTuple):
    tag: str
    start: int
    place: int
    marks: int
    block_depth: int
    content: list[str]


class ParsedPage:
    """A page parsed into text fragments (``pieces``), context flags (``places``) and ``subtrees``.

    A ``None`` fragment marks a block boundary. ``furniture`` holds the fragment ranges that the
    markup identifies as boilerplate, such as menus and adverts. Fingerprints ignore attributes.
    """

    def __init__(self, source: str):
        self.pieces: list[str | None] = []
        self.places: list[int] = []
        self.subtrees: list[Subtree] = []
        self.furniture: list[tuple[int, int]] = []
        self._stack = [_OpenElement("", 0, 0, 0, 0, [])]
        self._depths = defaultdict(list)
        self._last_landmark = -1
        for text, _, closing, tag, attributes, bracket in _TOKEN.findall(source):
            if text or bracket:
                self._add(_unescape_html(text or bracket))
            elif closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._close_down_to(1)

    def _add(self, fragment: str | None) -> None:
        parent = self._stack[-1]
        self.pieces.append(fragment)
        self.places.append(parent.place)
        if fragment and not fragment.isspace():
            parent.content.append(fragment.strip())

    def _start(self, tag: str, attributes: str) -> None:
        stack, is_block = self._stack, tag in _BLOCK_TAGS
        if is_block:
            while tag in _IMPLICITLY_CLOSED_BY.get(
                stack[stack[-1].block_depth].tag, ()
            ):
                self._close_down_to(stack[-1].block_depth)
            self._add(None)
        elif tag == "br":
            self._add(" ")
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        parent = stack[-1]
        flags = _element_flags(tag, attributes, bool(stack[-1].place & IN_ARTICLE))
        if flags & IN_MAIN or (tag == "h1" and parent.place & IN_ARTICLE):
            self._last_landmark = len(self.pieces)
        context = parent.place | flags & (IN_ARTICLE | IN_MAIN | IN_LINK)
        block_depth = len(stack) if is_block else parent.block_depth
        self._depths[tag].append(len(stack))
        stack.append(
            _OpenElement(tag, len(self.pieces), context, flags, block_depth, [])
        )

    def _end(self, tag: str) -> None:
        depths = self._depths[tag]
        if not depths:
            if tag == "p":
                self._add(None)
        elif tag in _BLOCK_TAGS or depths[-1] > self._stack[-1].block_depth:
            self._close_down_to(depths[-1])
        elif self._stack[depths[-1]].marks:
            self._close_down_to(depths[-1])

    def _close_down_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag, start, context, flags, _, content = self._stack.pop()
            self._depths[tag].pop()
            end = len(self.pieces)
            # An element that wraps the article is not boilerplate, regardless of its class.
            if flags & _FURNITURE or (
                flags & _LIKELY_FURNITURE and self._last_landmark < start
            ):
                self.furniture.append((start, end))
            if content:
                fingerprint = (
                    xxh3_64_intdigest("\0".join([tag, *content]).encode()) >> 1
                )
                self._stack[-1].content.append(f"<{fingerprint}>")
                if tag in _BLOCK_TAGS:
                    self.subtrees.append(Subtree(fingerprint, start, end, context))
            if tag in _BLOCK_TAGS:
                self._add(None)


def _unescape_html(text: str) -> str:
    """Decode character references, truncating to eight digits, which already exceeds Unicode."""
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


@lru_cache(maxsize=1024)
def _element_flags(tag: str, attributes: str, in_article: bool) -> int:
    """Derive an element's context and boilerplate flags from its tag and attributes."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    if tag in ("html", "body"):
        return 0
    if tag == "main" or role == "main":
        return IN_MAIN
    words = set()
    for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        parts = [part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if _STATE_WORDS.isdisjoint(parts):
            words.update(parts)
    is_hidden = (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    is_site_header = not in_article and (tag == "header" or "header" in words)
    is_article = (
        tag == "article" or role == "article" or attrs.get("itemprop") == "articleBody"
    )
    return (
        IN_ARTICLE * is_article
        | IN_LINK * (tag == "a" and "href" in attrs)
        | _FURNITURE
        * (is_hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES)
        | _LIKELY_FURNITURE
        * (tag == "form" or is_site_header or bool(words & _BOILERPLATE_WORDS))
    )
