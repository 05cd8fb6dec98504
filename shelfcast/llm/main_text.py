"""Extract the main text of a page, given the template subtrees that recur across its host.

Template subtrees and clearly marked boilerplate are removed first. The remaining text is used to
locate the main content, which weaker boilerplate signals are not allowed to remove.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from shelfcast.llm.markup import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    SubtreeKind,
    Page,
    BoilerplateSignal,
)

# On pages without content markup, a block above this link density is treated as navigation,
# unless it is a heading or a paragraph.
MAX_LINK_DENSITY = 0.7


class MainText(NamedTuple):
    """A page's text blocks, count of removed template subtrees, and smaller peripheral boxes."""

    lines: list[str]
    n_template_subtrees: int
    side_boxes: list[Element]


def extract_page_text(page: Page, template: Container[int] = ()) -> MainText:
    """Extract clean text from the articles, falling back to the main element, then the page."""
    cleaned = _remove_marked_boilerplate(page)
    template_subtrees = _find_template_subtrees(page, template, cleaned)
    remaining = cleaned.without(template_subtrees)
    ambiguous = [
        el
        for el in page.elements
        if el.sign in (BoilerplateSignal.HEADER, BoilerplateSignal.DOUBTFUL)
    ]
    regions = _find_content_regions(page, remaining, ambiguous)
    remaining = remaining.without(
        _exclude_content_wrappers(page, remaining, regions, ambiguous)
    )
    if regions:
        content = remaining.within(regions)
        title = _find_title_above(page, content, template_subtrees)
        return MainText(title + content.lines(), len(template_subtrees), [])

    boxes, content_size = _find_peripheral_boxes(page, remaining)
    template_boxes = [box for box in boxes if box.shape in template]
    links = remaining.within(page.tagged({"a"})).without(
        page.tagged(PROSE_TAGS | HEADING_TAGS)
    )
    side_boxes = [box for box in boxes if remaining.size(box) < content_size]
    content = remaining.without(template_boxes)
    lines = content.lines(links)
    title = _find_title_above(page, content, template_subtrees) if lines else []
    return MainText(
        title + lines, len(template_subtrees) + len(template_boxes), side_boxes
    )


def _remove_marked_boilerplate(page: Page) -> _TextSelection:
    """Remove SURE and LIKELY boilerplate, unless it wraps the main element or the article title.

    If no prose remains, keep the LIKELY elements around the best title or article, provided that
    this recovers a substantially longer text.
    """
    mains = [element for element in page.elements if element.is_main][:1]
    titles = [element for element in page.tagged({"h1"}) if element.in_article]
    content = (
        mains + [title for title in titles if not mains or mains[0].holds(title)][:1]
    )
    flagged = (
        element for element in page.elements if element.sign >= BoilerplateSignal.LIKELY
    )
    boilerplate = [
        element for element in flagged if not any(map(element.holds, content))
    ]
    full_text = _TextSelection(page)
    prose = page.tagged(PROSE_TAGS)
    remaining = full_text.without(boilerplate)
    if any(map(remaining.size, [*content, *prose, *page.tagged({"article"})])):
        return remaining

    candidate_text = full_text.without(
        el for el in boilerplate if el.sign == BoilerplateSignal.SURE
    )
    content_roots = filter(candidate_text.size, page.tagged({"h1", "article"}))
    content_root = max(content_roots, key=candidate_text.weight, default=None)
    if content_root is None:
        return remaining
    fallback = candidate_text.without(
        el for el in boilerplate if not el.holds(content_root)
    )
    has_body = (
        fallback.without(page.tagged({"a", *HEADING_TAGS})).total > 2 * remaining.total
    )
    return fallback if has_body else remaining


def _find_title_above(
    page: Page, content: _TextSelection, template_subtrees: Sequence[Element]
) -> list[str]:
    """Find a standalone or header title above content that does not start with a heading.

    The template is needed to distinguish the title from the site name, so pages without template
    subtrees get no title.
    """
    if not template_subtrees or not content.total:
        return []
    headings = filter(content.size, page.tagged(HEADING_TAGS))
    if any(el.tag == "h1" or not content.before(el) for el in headings):
        return []
    boilerplate = [el for el in page.elements if el.sign and not el.is_header]
    unique_text = _TextSelection(page).without([*template_subtrees, *boilerplate])
    titles = [
        el
        for el in page.tagged({"h1"})
        if unique_text.size(el) and not content.before(el)
    ]
    return unique_text.within(titles[-1:]).lines()


def _find_template_subtrees(
    page: Page, template: Container[int], text: _TextSelection
) -> list[Element]:
    """Find the template subtrees. Articles that mostly match are duplicate content and are kept."""
    matches = [element for element in page.elements if element.digest in template]
    non_article = [
        el for el in matches if not el.in_article and "article" not in el.tags
    ]
    if len(non_article) == len(matches):
        return matches
    articles = text.within(page.tagged({"article"}))
    return (
        non_article if 2 * articles.without(matches).total < articles.total else matches
    )


def _find_content_regions(
    page: Page, remaining: _TextSelection, ambiguous: Sequence[Element]
) -> list[Element]:
    """Return the articles, or the main elements if the articles are absent or only teasers."""
    articles = [
        element for element in page.tagged({"article"}) if remaining.size(element)
    ]
    mains = [
        element
        for element in page.elements
        if element.is_main and remaining.size(element)
    ]
    titled = [element for element in articles if "h1" in element.tags]
    if not mains or max([*mains, *titled], key=remaining.weight).tag == "article":
        mains = []
    else:
        remaining = remaining.within(mains)
        articles, titled = list(filter(remaining.size, articles)), list(
            filter(remaining.size, titled)
        )
    if not titled:
        other_prose = remaining.within(page.tagged(PROSE_TAGS)).without(
            [*articles, *ambiguous]
        )
        if remaining.within(articles).total <= other_prose.total:
            return mains
    else:
        # Smaller articles are content only as siblings of a titled article; the rest are teasers.
        parents = {el.parent for el in titled}
        max_titled_size = max(map(remaining.size, titled))
        articles = [
            el
            for el in articles
            if el.parent in parents or remaining.size(el) > max_titled_size
        ]
    return articles + [el for el in page.tagged({"h1"}) if mains and remaining.size(el)]


def _exclude_content_wrappers(
    page: Page,
    remaining: _TextSelection,
    regions: Sequence[Element],
    ambiguous: Sequence[Element],
) -> list[Element]:
    """Return the ambiguous elements that do not wrap the content, its title or most of its body."""
    if not ambiguous:
        return []
    primary_region = sorted(regions, key=remaining.weight)[-1:]
    content = remaining.within(primary_region) if primary_region else remaining
    titles = list(filter(content.size, page.tagged({"h1"})))[:1]
    body = content.without(page.tagged(HEADING_TAGS))
    paragraphs = body.within(page.tagged(PROSE_TAGS))

    def is_content_wrapper(element: Element) -> bool:
        has_title = any(map(element.holds, titles))
        has_all_paragraphs = 0 < paragraphs.size(element) == paragraphs.total
        return (
            any(map(element.holds, primary_region))
            or (has_title and element.in_content)
            or (
                (has_title or has_all_paragraphs)
                and 2 * body.size(element) >= body.total
            )
            or (
                element.sign == BoilerplateSignal.HEADER
                and not HEADING_TAGS.isdisjoint(element.tags)
            )
        )

    return [element for element in ambiguous if not is_content_wrapper(element)]


def _find_peripheral_boxes(
    page: Page, remaining: _TextSelection
) -> tuple[list[Element], int]:
    """Return the boxes outside the innermost block containing all prose, and that block's size."""
    prose = remaining.within(page.tagged(PROSE_TAGS))
    blocks = (
        el for el in page.elements if el.digest is not None and el.tag not in PROSE_TAGS
    )
    container = next((el for el in blocks if 0 < prose.size(el) == prose.total), None)
    if container is None:
        return [], 0
    outside = remaining.without([container])
    boxes = [
        el
        for el in page.elements
        if el.digest is not None and el.kind == SubtreeKind.BOX
    ]
    return [box for box in boxes if outside.size(box)], remaining.size(container)


class _TextSelection:
    """A subset of a page's text, stored as the count of selected visible characters per fragment."""

    def __init__(self, page: Page, sizes: list[int] | None = None):
        self._page = page
        self._sizes = sizes or [
            len(text.strip()) if text else 0 for text in page.fragments
        ]
        self._before = list(accumulate(self._sizes, initial=0))
        self.total = self._before[-1]

    def size(self, element: Element) -> int:
        """Count the selected characters inside an element."""
        return self._before[element.end] - self._before[element.first]

    def before(self, element: Element) -> int:
        """Count the selected characters that precede an element."""
        return self._before[element.first]

    def weight(self, element: Element) -> tuple[bool, int]:
        """Return a sort key that ranks content candidates by presence of a title, then by size."""
        return "h1" in element.tags, self.size(element)

    def within(self, elements: Iterable[Element]) -> _TextSelection:
        """Restrict the selection to text inside any of the elements."""
        coverage = zip(self._sizes, self._covering(elements))
        return _TextSelection(
            self._page, [size if depth else 0 for size, depth in coverage]
        )

    def without(self, elements: Iterable[Element]) -> _TextSelection:
        """Restrict the selection to text outside all of the elements."""
        coverage = zip(self._sizes, self._covering(elements))
        return _TextSelection(
            self._page, [0 if depth else size for size, depth in coverage]
        )

    def lines(self, links: _TextSelection | None = None) -> list[str]:
        """Return a whitespace-normalised line per block, skipping those that are mostly ``links``."""
        fragments, lines = self._page.fragments, []
        for is_separator, indices in groupby(
            range(len(fragments)), lambda i: fragments[i] is None
        ):
            if not is_separator:
                selected = [
                    i for i in indices if self._sizes[i] or fragments[i].isspace()
                ]
                line = " ".join("".join(fragments[i] for i in selected).split())
                n_link_chars = sum(links._sizes[i] for i in selected) if links else 0
                if line and n_link_chars <= MAX_LINK_DENSITY * len(line):
                    lines.append(line)
        return lines

    def _covering(self, elements: Iterable[Element]) -> Iterable[int]:
        deltas = [0] * len(self._before)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return accumulate(deltas)
