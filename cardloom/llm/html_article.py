"""Extract the article from a parsed page, given the subtrees that recur across its host.

Recurring subtrees are removed regardless of position. Recurrence cannot detect boilerplate that varies between pages,
such as reader comments, so elements explicitly marked up as boilerplate are removed too. Weaker signals, such as a
partial class name match or high link density, help locate the article when the host's template is unknown. They never
remove content from the middle of the article.
"""

import re
from collections import Counter
from collections.abc import Callable, Container, Iterator
from functools import lru_cache
from itertools import takewhile

from cardloom.llm.html_tree import BLOCK_SEPARATOR, HEADING_TAGS, Element, Page

# Tags and ARIA roles that mark non-article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav noscript object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
# A class or id marks boilerplate if it contains at least one of these words and otherwise only layout words.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adv advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie copyright disqus footer gdpr menu modal nav navbar newsletter notice pager pagination popup promo "
    "related share sidebar signup sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box buttons container form inline left links list main page post posts "
    "reader right section site slot social thread top unit user widget wrap wrapper".split()
)
# Weak signals only: these words could also describe an article's topic.
_BOILERPLATE_HINT_WORDS = _BOILERPLATE_WORDS | frozenset(
    "alert cookies dialog discussion foot header login masthead navigation replies reply search sharing side social "
    "toolbar topbar widget".split()
)
_BYLINE_WORDS = frozenset("author byline date meta".split())
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "article blockquote body caption dd dl dt figcaption figure html li main ol p pre section table tbody td tfoot th "
    "thead tr ul".split()
)
_LAYOUT_TAGS = frozenset("body center div form html section table tbody td tr".split())
_ROOT_TAGS = ("html", "body")

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_BYLINE_PATTERN = re.compile(r"by\s.{,80}(?<![.!?])", re.IGNORECASE | re.DOTALL)

_MENU_LINK_DENSITY = 0.7
# Minimum fraction of the remaining text required of the headline's container or, failing that, of a single child.
_HEADLINE_REGION_SHARE = 0.2
_DOMINANT_CHILD_SHARE = 0.7


def extract_article_text(
    page: Page, template: Container[int] = (), recurring: Container[int] = ()
) -> str:
    """Return the article's text, one block per line.

    Subtrees whose digest is in ``template`` are removed regardless of position. Those only in ``recurring`` are removed
    unless they are styled like the article's own paragraphs, because articles can legitimately share sentences. If a
    page has a template but no article markup, the article is whatever remains after removing the template.
    """
    removed = _find_boilerplate(page, template, recurring)
    candidates, text_lengths = _find_boilerplate_candidates(page, removed)
    region = _find_semantic_region(page.root, removed | candidates, text_lengths)
    if region.tag != "article":
        if not template:
            region = _infer_content_region(region, removed | candidates, text_lengths)
        removed.update(_iter_edge_candidates(region, removed, candidates, text_lengths))
    return _render_text(page, region, removed)


def extract_page_text(page: Page) -> str:
    """Return all text not flagged as boilerplate. Copies of an article with different ads produce the same text."""
    removed = _find_boilerplate(page, (), ())
    candidates, text_lengths = _find_boilerplate_candidates(page, removed)
    return _render_text(
        page, page.root, removed | candidates if text_lengths[page.root] else removed
    )


def _render_text(page: Page, region: Element, removed: set[Element]) -> str:
    runs = page.runs[: region.stop]
    for element in _walk(region, removed.__contains__):
        for child in removed.intersection(element.children):
            runs[child.start : child.stop] = [""] * (child.stop - child.start)
    blocks = (
        " ".join(block.split())
        for block in "".join(runs[region.start :]).split(BLOCK_SEPARATOR)
        if block
    )
    return "\n".join(filter(None, blocks))


def _walk(
    root: Element, skip: Callable[[Element], bool] = lambda element: False
) -> Iterator[Element]:
    """Yield a subtree's elements in document order, pruning subtrees whose root matches ``skip``."""
    stack = [root]
    while stack:
        element = stack.pop()
        if not skip(element):
            yield element
            stack += element.children[::-1]


def _find_boilerplate(
    page: Page, template: Container[int], recurring: Container[int]
) -> set[Element]:
    """Return elements that recur across the host or are marked up as boilerplate, excluding article wrappers."""
    prose_style = _find_dominant_prose_style(page) if recurring else None
    wrappers = _find_article_wrappers(page)
    article_headers = _find_article_headers(page)

    def is_boilerplate(element: Element) -> bool:
        if (
            element.tag in _ROOT_TAGS
            or element in wrappers
            and _is_article_or_main(element)
        ):
            return False
        if element.is_block and element.digest in template:
            return True
        if element in wrappers:
            return False
        if (
            element.is_block
            and element.digest in recurring
            and _is_non_prose(element, prose_style)
        ):
            return True
        # Heading ids are generated from the heading text, so they are not a boilerplate signal.
        check_attributes = element.is_block and element.tag not in HEADING_TAGS
        has_boilerplate_tag = (
            element.tag in _BOILERPLATE_TAGS and element not in article_headers
        )
        return (
            has_boilerplate_tag
            or _is_hidden(element.attributes)
            or check_attributes
            and _has_boilerplate_attributes(element.attributes)
        )

    bylines = (
        descendant
        for header in article_headers
        for descendant in _walk(header)
        if _is_byline(page, descendant, header)
    )
    return {*filter(is_boilerplate, page.elements), *bylines}


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attributes)
    }


@lru_cache(maxsize=4096)
def _names(attributes: str) -> list[set[str]]:
    """Tokenize each class name and the id into a set of lowercase words."""
    values = _parse_attributes(attributes)
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    return [set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) for name in names]


@lru_cache(maxsize=4096)
def _is_hidden(attributes: str) -> bool:
    values = _parse_attributes(attributes)
    style_match = _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    return (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or style_match is not None
    )


@lru_cache(maxsize=4096)
def _has_boilerplate_attributes(attributes: str) -> bool:
    keyword_sets = (words - _LAYOUT_WORDS for words in _names(attributes))
    has_boilerplate_name = any(
        keywords and keywords <= _BOILERPLATE_WORDS for keywords in keyword_sets
    )
    return (
        has_boilerplate_name
        or _parse_attributes(attributes).get("role") in _BOILERPLATE_ROLES
    )


@lru_cache(maxsize=4096)
def _has_any_name_word(attributes: str, some: frozenset[str]) -> bool:
    return any(words & some for words in _names(attributes))


def _is_main(element: Element) -> bool:
    return (
        element.tag == "main"
        or _parse_attributes(element.attributes).get("role") == "main"
    )


def _is_article_or_main(element: Element) -> bool:
    return element.tag == "article" or _is_main(element)


def _get_tag_and_class(element: Element) -> tuple[str, str]:
    return element.tag, _parse_attributes(element.attributes).get("class", "")


def _find_dominant_prose_style(page: Page) -> tuple[str, str]:
    """Return the (tag, class) pair that accounts for the most text on the page."""
    chars_by_style = Counter()
    for element in page.elements:
        if element.is_block:
            chars_by_style[_get_tag_and_class(element)] += element.chars - sum(
                child.chars for child in element.children if child.is_block
            )
    return chars_by_style.most_common(1)[0][0]


def _is_non_prose(element: Element, prose_style: tuple[str, str]) -> bool:
    """Return whether an element is neither prose nor a container of multiple prose paragraphs."""
    if element.tag in _PROSE_TAGS or _get_tag_and_class(element) == prose_style:
        return False
    return (
        sum(
            _get_tag_and_class(descendant) == prose_style
            for descendant in _walk(element)
        )
        < 2
    )


def _find_article_wrappers(page: Page) -> set[Element]:
    """Return the elements that wrap the whole article, such as ``<form>`` or ``<div class="with-sidebar">``.

    A wrapper contains the main element, an article with the headline, or the headline and more than half of the text.
    If the site reserves ``<h1>`` for its own name, ``<h2>`` is treated as the headline.
    """

    def is_peripheral(element: Element) -> bool:
        return element.tag in ("aside", "footer", "nav") or _has_boilerplate_attributes(
            element.attributes
        )

    with_headline = {element for element in page.elements if element.tag == "h1"}
    wrappers = set()
    if not any(
        element in with_headline
        for element in _walk(page.root, lambda element: element.tag == "header")
    ):
        with_headline.update(
            element
            for element in _walk(page.root, is_peripheral)
            if element.tag == "h2"
        )
    for element in page.elements:
        if not with_headline.isdisjoint(element.children):
            with_headline.add(element)
        is_large = 2 * element.chars > page.root.chars and element.tag not in (
            "h1",
            "h2",
            "header",
        )
        wraps_headline = element in with_headline and (
            element.tag == "article" or is_large
        )
        if (
            wraps_headline
            or _is_main(element)
            or not wrappers.isdisjoint(element.children)
        ):
            wrappers.add(element)
    return wrappers


def _find_article_headers(page: Page) -> set[Element]:
    """Return the ``<header>`` elements that belong to an article rather than to the site."""
    headers = {element for element in page.elements if element.tag == "header"}
    return headers and headers.difference(_walk(page.root, _is_article_or_main))


def _is_byline(page: Page, element: Element, header: Element) -> bool:
    if (
        element is header
        or element.tag in HEADING_TAGS
        or not (element.is_block or element in header.children)
    ):
        return False
    has_byline_text = (
        _BYLINE_PATTERN.fullmatch(
            "".join(page.runs[element.start : element.stop]).strip()
        )
        is not None
    )
    return (
        element.tag in ("address", "time")
        or _has_any_name_word(element.attributes, _BYLINE_WORDS)
        or has_byline_text
    )


def _find_boilerplate_candidates(
    page: Page, removed: set[Element]
) -> tuple[set[Element], dict[Element, int]]:
    """Flag possible boilerplate blocks by class, id or link density.

    Returns the candidates and each element's text length, excluding links and any candidate or removed descendants.
    """
    candidates = set()
    text_lengths = {}
    link_lengths = {}
    link_counts = {}
    wrappers = None
    for element in page.elements:
        text_length = element.own_chars
        link_length = 0
        link_count = 0
        for child in element.children:
            if child not in removed and child not in candidates:
                text_length = text_length + text_lengths[child]
                link_length = link_length + link_lengths[child]
                link_count = link_count + link_counts[child]
        if element.tag == "a" and "href" in element.attributes.lower():
            text_length, link_length, link_count = 0, text_length + link_length, 1
        elif (
            link_count > 1
            and element.tag in ("div", "ul", "ol")
            and link_length >= _MENU_LINK_DENSITY * (text_length + link_length)
        ):
            candidates.add(element)
        elif (
            element.is_block
            and element not in removed
            and _has_any_name_word(element.attributes, _BOILERPLATE_HINT_WORDS)
        ):
            wrappers = _find_article_wrappers(page) if wrappers is None else wrappers
            if element not in wrappers and element.tag not in (
                "article",
                *_ROOT_TAGS,
                *HEADING_TAGS,
            ):
                candidates.add(element)
        text_lengths[element], link_lengths[element], link_counts[element] = (
            text_length,
            link_length,
            link_count,
        )
    return candidates, text_lengths


def _iter_edge_candidates(
    region: Element,
    removed: set[Element],
    candidates: set[Element],
    text_lengths: dict[Element, int],
) -> Iterator[Element]:
    """Yield a region's leading and trailing boilerplate candidates, except sections or lists that follow prose."""
    if not text_lengths[region]:
        return
    outermost, continuations = [], set()
    for element in _walk(
        region, lambda element: element in removed or element in candidates
    ):
        outermost += (child for child in element.children if child in candidates)
        if element.own_chars:
            outermost.append(element)
        for previous, child in zip(element.children, element.children[1:]):
            if (
                child.tag in ("section", "ul", "ol")
                and previous.tag in _PROSE_TAGS
                and previous not in candidates
            ):
                continuations.add(child)
    outermost.sort(key=lambda element: element.start)
    for scan_order in (outermost, reversed(outermost)):
        yield from takewhile(
            lambda element: element in candidates and element not in continuations,
            scan_order,
        )


def _find_by_tag(root: Element, tag: str, skipped: set[Element]) -> list[Element]:
    return [
        element
        for element in _walk(root, skipped.__contains__)
        if element.tag == tag and element.chars
    ]


def _find_semantic_region(
    root: Element, skipped: set[Element], text_lengths: dict[Element, int]
) -> Element:
    """Return the page's ``<article>``, falling back to its main element and then to the root."""
    region = max(
        filter(_is_main, _walk(root, skipped.__contains__)),
        key=text_lengths.get,
        default=root,
    )
    articles = _find_by_tag(region, "article", skipped)
    titled_articles = [
        article for article in articles if _find_by_tag(article, "h1", skipped)
    ]
    large_articles = (
        article
        for article in articles
        if text_lengths[article] >= _HEADLINE_REGION_SHARE * text_lengths[region]
    )
    return max(titled_articles or large_articles, key=text_lengths.get, default=region)


def _infer_content_region(
    region: Element, skipped: set[Element], text_lengths: dict[Element, int]
) -> Element:
    """Return the headline's container, falling back to the element that holds most of the text."""
    headlines = _find_by_tag(region, "h1", skipped)
    min_body_length = _HEADLINE_REGION_SHARE * text_lengths[region]
    headline = headlines[0] if len(headlines) == 1 else None
    while True:
        children = [
            child
            for child in region.children
            if child not in skipped and text_lengths[child]
        ]
        best_child = max(children, key=text_lengths.get, default=None)
        if headline:
            best_child = next(
                (
                    child
                    for child in children
                    if child.start <= headline.start < child.stop
                ),
                None,
            )
        if (
            best_child is None
            or not _is_container(best_child)
            or _has_prose_sibling(best_child, children)
        ):
            return region
        if text_lengths[best_child] < (
            text_lengths[headline] + min_body_length
            if headline
            else _DOMINANT_CHILD_SHARE * text_lengths[region]
        ):
            return region
        region = best_child


def _is_container(element: Element) -> bool:
    return element.tag in _LAYOUT_TAGS and any(
        child.is_block for child in element.children
    )


def _has_prose_sibling(element: Element, siblings: list[Element]) -> bool:
    return any(
        sibling.tag == "p"
        or sibling.tag in HEADING_TAGS
        or sibling.tag == element.tag == "section"
        for sibling in siblings
        if sibling is not element
    )
