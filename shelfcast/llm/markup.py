"""Parse a possibly malformed HTML page into text fragments and hashed element subtrees."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Mapping
from dataclasses import dataclass, field
from enum import IntEnum

import xxhash

# Standard HTML tags, grouped by how they lay out text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PROSE_TAGS = frozenset("blockquote h1 p pre".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_PART_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
PART_TAGS = TABLE_PART_TAGS | frozenset("dd dt h2 h3 h4 h5 h6 li".split())
CODE_TAGS = frozenset("code pre".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and ARIA roles that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)

# Keywords in class names and ids. The first set indicates boilerplate, the second either
# boilerplate or an article's topic, and the third only describes position or structure.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment commentlist comments "
    "disqus masthead nav navbar newsletter pagination popup promo replies sidebar".split()
)
AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    "banner consent cookie cookies footer header menu modal navigation notice related share "
    "social sponsor sponsored subscribe widget".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form global icons inline inner item "
    "left links list main page panel posts primary reader right section site slot thread tools "
    "top unit user wrap wrapper".split()
)
# These may only describe where boilerplate sits inside a wrapper, as in "sidebar-left".
POSITION_WORDS = frozenset("bottom left right top".split())
# Class names that mark the article on pages without an <article> element.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Class name prefixes that describe a layout or a topic, as in "has-sidebar" or "tag-cookies".
MODIFIER_WORDS = frozenset("category has no tag with without".split())

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
TOKEN_RE = re.compile(
    rf"""(?P<text>[^<]+)
    | <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){ATTRIBUTES_PATTERN}(?<!/)
      .*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES_PATTERN})(?:>|\Z)
    | <[!?/][^>]*+>?
    | (?P<sign><)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")
ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class SubtreeKind(IntEnum):
    """Subtree category: container without prose, other non-article text, article text, or shape."""

    BOX, TEXT, ARTICLE, SHAPE = range(4)


class BoilerplateSignal(IntEnum):
    """How strongly an element's markup indicates boilerplate.

    HEADER marks a section header, which is boilerplate only if it has no heading. A DOUBTFUL
    element may wrap the main content, and so may a LIKELY one if the page has no other content.
    """

    NONE, HEADER, DOUBTFUL, LIKELY, SURE = range(5)


@dataclass(slots=True)
class Element:
    """An HTML element that spans ``Page.fragments[first:end]``.

    ``tags`` holds the block tags in its subtree, including its own. ``place`` is a hash of its path
    from the root, and ``parent`` is the same hash for the enclosing block. ``in_content`` is true
    inside an article, a container with an article-like class name, or a main element.
    """

    tag: str
    first: int = 0
    place: int = 0
    parent: int = 0
    in_article: bool = False
    in_content: bool = False
    is_main: bool = False
    is_header: bool = False
    sign: BoilerplateSignal = BoilerplateSignal.NONE
    end: int = 0
    digest: int | None = None
    content: list[str] = field(default_factory=list)
    tags: set[str] = field(default_factory=set)

    @property
    def kind(self) -> SubtreeKind:
        """The subtree category, which reflects how likely a recurring element is to be content."""
        if self.in_article:
            return SubtreeKind.ARTICLE
        return (
            SubtreeKind.BOX
            if PROSE_TAGS.isdisjoint(self.tags) and self.tag not in PART_TAGS
            else SubtreeKind.TEXT
        )

    @property
    def shape(self) -> int:
        """A structural hash of the element's path and block tags, ignoring its text."""
        return (
            xxhash.xxh3_64_intdigest(" ".join(sorted(self.tags)).encode(), self.place)
            >> 1
        )

    def holds(self, other: Element) -> bool:
        """Return whether this element contains ``other``."""
        return self.first <= other.first and other.end <= self.end


class Page:
    """A parsed page: ordered text fragments, with None between blocks, and text-bearing elements.

    Elements are listed in post-order, so children precede their parents. A block's ``digest``
    hashes its tag, its own text and its children's digests. Attributes and inline markup are
    excluded, because menus use them to highlight the active entry.
    """

    def __init__(self, source: str | None):
        self.fragments: list[str | None] = []
        self.elements: list[Element] = []
        self._open = [Element("")]
        self._blocks = self._open.copy()
        self._n_open = Counter()
        tokens = TOKEN_RE.findall((source or "").removeprefix("\ufeff"))
        for text, _, closing, tag, attributes, literal_lt in tokens:
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif text or literal_lt:
                self.fragments.append(decoded := _decode_charrefs(text or literal_lt))
                if normalised := " ".join(decoded.split()):
                    self._blocks[-1].content.append(normalised)
        while len(self._open) > 1:
            self._close_innermost()

    def tagged(self, tags: Container[str]) -> list[Element]:
        """Return the elements whose tag is in ``tags``."""
        return [element for element in self.elements if element.tag in tags]

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            if tag in ("br", "hr"):
                self.fragments.append(None)
            return
        while tag in IMPLICITLY_CLOSED_BY.get(self._blocks[-1].tag, ()):
            self._end(self._blocks[-1].tag)
        parent, block = self._open[-1], self._blocks[-1]
        attrs = _parse_attributes(raw_attrs)
        is_main = "main" in (tag, attrs.get("role", "").lower())
        is_article = tag == "article" or (
            tag in ("div", "section")
            and not ARTICLE_WORDS.isdisjoint(_split_attribute(attrs, "class"))
        )
        element = Element(
            tag,
            len(self.fragments),
            place=xxhash.xxh3_64_intdigest(
                f"{tag} {len(block.content)}".encode(), block.place
            ),
            parent=block.place,
            in_article=tag == "article" or parent.in_article,
            in_content=is_article or is_main or parent.in_content,
            is_main=is_main,
            is_header=tag == "header"
            or "page-header" in _split_attribute(attrs, "class"),
            sign=max(self._sign_of_tag(tag), self._sign_of_attributes(tag, attrs)),
        )
        # Plain inline elements are not tracked, so their unmatched end tags cannot close a block.
        should_track = (
            tag in BLOCK_TAGS or tag in ("a", "code") or element.sign or is_main
        )
        if not (should_track or self._n_open[tag]):
            return
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(element)
            self.fragments.append(None)

    def _sign_of_tag(self, tag: str) -> BoilerplateSignal:
        parent_tag = self._blocks[-1].tag
        if tag == "header" and (self._open[-1].in_content or parent_tag == "section"):
            return BoilerplateSignal.HEADER
        # A blockquote's footer is its attribution, and some sites wrap the whole page in a form.
        if tag in BOILERPLATE_TAGS and (tag, parent_tag) != ("footer", "blockquote"):
            return BoilerplateSignal.SURE
        return BoilerplateSignal.DOUBTFUL if tag == "form" else BoilerplateSignal.NONE

    def _sign_of_attributes(
        self, tag: str, attrs: Mapping[str, str]
    ) -> BoilerplateSignal:
        """Return the boilerplate signal from attributes. Hidden elements count as boilerplate."""
        if not attrs or tag in ("html", "body"):
            return BoilerplateSignal.NONE
        style = attrs.get("style", "").replace(" ", "").lower()
        is_hidden = (
            "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
        )
        if is_hidden or attrs.get("role", "").lower() in BOILERPLATE_ROLES:
            return BoilerplateSignal.SURE
        # Avoid false positives: class names and ids denote token types in code and fields in
        # content tables, and the ids of content headings are slugs of their text.
        in_content = self._open[-1].in_content
        if any(map(self._n_open.get, CODE_TAGS)) or (
            in_content and tag in TABLE_PART_TAGS
        ):
            return BoilerplateSignal.NONE
        in_heading = in_content and (
            tag in HEADING_TAGS or self._blocks[-1].tag in HEADING_TAGS
        )
        signals = (
            _classify_name(name, attribute == "id", in_content)
            for attribute in (["class"] if in_heading else ["class", "id", "itemprop"])
            for name in _split_attribute(attrs, attribute)
        )
        return max(signals, default=BoilerplateSignal.NONE)

    def _end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._n_open[tag]):
            self.fragments.append(None)
        while self._n_open[tag]:
            if self._close_innermost(tag) == tag:
                break

    def _close_innermost(self, end_tag: str | None = None) -> str:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        # An unclosed boilerplate element may span the rest of the page, so cap its signal.
        if element.tag != end_tag:
            element.sign = min(element.sign, BoilerplateSignal.LIKELY)
        if element is self._blocks[-1]:
            self._blocks.pop()
            self.fragments.append(None)
            if not element.content:
                return element.tag
            subtree = " ".join([element.tag, str(element.in_article), *element.content])
            element.digest = xxhash.xxh3_64_intdigest(subtree.encode()) >> 1
            element.tags.add(element.tag)
            self._blocks[-1].content.append(str(element.digest))
        self._open[-1].tags |= element.tags
        element.end = len(self.fragments)
        self.elements.append(element)
        return element.tag


def _decode_charrefs(text: str) -> str:
    """Decode character references, replacing numeric ones that are too long for Python to parse."""
    return (
        html.unescape(OVERLONG_CHARREF_RE.sub("\ufffd", text)) if "&" in text else text
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(groups)
        for name, *groups in ATTRIBUTE_RE.findall(raw_attrs)
    }


def _split_attribute(attrs: Mapping[str, str], attribute: str) -> list[str]:
    return attrs.get(attribute, "").split()


def _classify_name(name: str, is_id: bool, in_content: bool) -> BoilerplateSignal:
    """Return the boilerplate signal of a class name or id.

    SURE requires that the name has no unrelated words: "cookie-bar" qualifies, "related-work" does
    not. Ids are often heading slugs, so a keyword among unrelated words in an id is ignored.
    """
    parts = [name] if name.lower() in BOILERPLATE_WORDS else NAME_WORD_RE.findall(name)
    first, *rest = map(str.lower, parts or [""])
    words = {first, *rest}
    strong_matches = words & BOILERPLATE_WORDS
    weak_matches = words & AMBIGUOUS_BOILERPLATE_WORDS
    if first in MODIFIER_WORDS or not (strong_matches or weak_matches):
        return BoilerplateSignal.NONE
    if words == {first, "header"} and first in ARTICLE_WORDS and not in_content:
        return BoilerplateSignal.HEADER
    is_likely = bool(strong_matches) or not in_content
    if words - strong_matches - weak_matches - LAYOUT_WORDS:
        return (
            BoilerplateSignal.DOUBTFUL
            if is_likely and not is_id
            else BoilerplateSignal.NONE
        )
    if is_likely:
        return (
            BoilerplateSignal.LIKELY
            if words & POSITION_WORDS
            else BoilerplateSignal.SURE
        )
    if is_id and not rest:
        return BoilerplateSignal.NONE
    return (
        BoilerplateSignal.HEADER
        if weak_matches == {"header"} and "site" not in words
        else BoilerplateSignal.DOUBTFUL
    )
