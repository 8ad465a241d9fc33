"""Tokenize a web page into tags and text runs, each annotated with features derived from the markup.

The page is parsed in a single regex pass, in linear time even with unclosed
tags. Scripts, styles, comments and the title produce no tokens.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

# Token zones: inside the marked article, outside that article, in marked
# boilerplate (menus, ads, etc.), or in a page with no article markup.
ARTICLE, BESIDE, FURNITURE, UNMARKED = "article", "beside", "furniture", "unmarked"

# Block-level HTML elements, by kind. All others are inline.
_BLOCK_TAGS_BY_KIND = {
    "box": "address article aside body center details dialog div fieldset footer form header html main nav section",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup summary",
    "paragraph": "blockquote br caption figcaption figure p pre",
    "list": "dd dl dt li menu ol ul",
    "table": "hr table tbody td tfoot th thead tr",
}
_KIND_BY_TAG = {
    name: kind for kind, names in _BLOCK_TAGS_BY_KIND.items() for name in names.split()
}
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Elements, and keywords in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas datalist dialog footer form header menu nav object search select svg template "
    "video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion foot footer header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Keywords that indicate an article, with their confidence scores.
_ARTICLE_KEYWORD_SCORES = {
    "articlebody": 3,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
    "content": 1,
    "main": 1,
}
_ARTICLE_ELEMENT_SCORES = {"article": 3, "main": 1}
_BOILERPLATE_SCORE = -1

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|noframes|noembed|iframe)(?=[\s/>])"
    rf"""(?!/>){_ATTRIBUTES}(?<!["'\s]/).*?(?:</(?P=raw)\b[^>]*+>?|\Z)"""
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_]\S*+|([A-Z]?[a-z]++|[A-Z]++)"
)
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+(?<!-visibility):\s*+hidden", re.IGNORECASE
)
_DECIMAL_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

# Comment section headings and comment bylines in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|repl(?:y|ies)|responses?|(?:leser)?kommentare?|commentaires?|comentarios?)"
    r"(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_COMMENT_BYLINE = re.compile(
    r"\b(?:says|wrote|replied|sagt|schrieb|dit|a écrit|dice|escribió) ?:"
    r"|\b\d+ (?:minute|hour|day|week|month)s? ago\b",
    re.IGNORECASE,
)
_MAX_BYLINE_WORDS = 12

# Characters per word, used to estimate word counts for languages written without spaces.
_LONG_WORD_LENGTH = 10
# Weights of formatting tags and of tags nested in boilerplate, relative to a layout tag.
_MINOR_TAG, _FURNITURE_TAG = 0.2, 0.02


class Token(NamedTuple):
    """A run of ``size`` words, or a tag if ``text`` is None. Tokens with the same ``block`` form one line of text."""

    text: str | None
    zone: str
    kind: str
    size: float
    block: int


@dataclass(slots=True)
class _Line:
    """A block's word count, and its text if it is short enough to be a byline."""

    kind: str
    text: str = ""
    words: int = 0


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    kind: str
    mark: int
    parent: "_Element | None"
    block: "_Element | None" = None
    in_link: bool = False
    words: int = 0
    link_words: int = 0
    holds_title: bool = False
    has_end: bool = False
    first_line: _Line | None = None
    zone: str = UNMARKED


def tokenize(page: str) -> list[Token]:
    """Return a page's tags and text runs in document order, with character references decoded."""
    elements, events = _read(page)
    _assign_zones(elements, events)
    tokens, block = [], 0
    for element, text, word_count in events:
        if text is not None:
            tokens.append(
                Token(
                    text,
                    element.zone,
                    "link" if element.in_link else element.block.kind,
                    word_count,
                    block,
                )
            )
            continue
        kind, zone = element.kind, element.parent.zone
        if kind != "inline":
            block += 1
            kind = "links" if 2 * element.link_words > element.words else kind
        size = (
            _FURNITURE_TAG
            if zone == FURNITURE
            else 1 if kind in ("box", "links") else _MINOR_TAG
        )
        tokens.append(Token(None, zone, kind, size, block))
    return tokens


def _read(page: str) -> tuple[list[_Element], list[tuple]]:
    """Parse a page into its elements (parents first) and an ``(element, text, word_count)`` event per tag or text."""
    root = _Element("", "box", 0, None)
    root.block = current = root
    elements, events, open_counts, position = [root], [], {}, 0

    def add_text(text: str) -> None:
        if "&" in text:
            text = html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
        word_count = max(len(text.split()), len(text.strip()) // _LONG_WORD_LENGTH)
        current.words += word_count
        current.link_words += word_count * current.in_link
        events.append((current, text, word_count))

    def close_element(name: str) -> None:
        nonlocal current
        while open_counts.get(name):
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            events.append((closed, None, 0))
            if closed.name == name:
                closed.has_end = True
                return

    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            add_text(page[position : markup.start()])
        position, name = markup.end(), (markup["name"] or "").lower()
        kind = _classify_tag(name)
        if markup["end"] and name in ("br", "p") and not open_counts.get(name):
            # As in browsers, an unmatched </br> or </p> is a line break, and any heading end tag closes the open heading.
            events.append((_Element(name, kind, 0, current), None, 0))
        elif markup["end"]:
            close_element(
                current.block.name if kind == current.block.kind == "heading" else name
            )
        elif name:
            if name == "a":
                close_element(name)
            elif kind != "inline" and name != "br":
                while current.block.name in (
                    "p",
                    *_IMPLIED_END_TAGS.get(name, "").split(),
                ):
                    close_element(current.block.name)
                if current.block.name == "td":
                    current.block.kind = "box"
            element = _Element(
                name, kind, _score_element(name, markup["attributes"]), current
            )
            element.block = current.block if kind == "inline" else element
            element.in_link = current.in_link or name == "a"
            elements.append(element)
            events.append((element, None, 0))
            if name not in _VOID_ELEMENTS and not (
                kind == "inline" and name != "a" and markup["attributes"].endswith("/")
            ):
                current, open_counts[name] = element, open_counts.get(name, 0) + 1
    if position < len(page):
        add_text(page[position:])
    return elements, events


def _classify_tag(name: str) -> str:
    """Return the tag's kind. A custom element such as ``<site-footer>`` is a box if its name has a known keyword."""
    return _KIND_BY_TAG.get(name) or (
        "box" if "-" in name and _score_keywords({*name.split("-")}) else "inline"
    )


def _score_element(name: str, attributes: str) -> int:
    """Return ``_BOILERPLATE_SCORE`` for boilerplate, a positive confidence score for article markup, or 0 otherwise."""
    if name in _BOILERPLATE_ELEMENTS:
        return _BOILERPLATE_SCORE
    if not (attributes or "-" in name) or name in ("html", "body"):
        return _ARTICLE_ELEMENT_SCORES.get(name, 0)
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
        return _BOILERPLATE_SCORE
    # Ignore the classes and ids of headings and inline elements: they mostly repeat the text or set a colour.
    if _classify_tag(name) in ("heading", "inline"):
        return 0
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    keywords = {
        word.lower()
        for word in (*_NAME_WORD.findall(identifiers), attrs.get("itemprop", ""))
    }
    if name == "main":
        keywords -= _BOILERPLATE_KEYWORDS
    score = _score_keywords(keywords.union(name.split("-")))
    return (
        score
        if score == _BOILERPLATE_SCORE
        else max(score, _ARTICLE_ELEMENT_SCORES.get(name, 0))
    )


def _score_keywords(keywords: set[str]) -> int:
    return (
        max(_ARTICLE_KEYWORD_SCORES.get(word, 0) for word in keywords)
        if keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
        else _BOILERPLATE_SCORE
    )


def _assign_zones(elements: list[_Element], events: list[tuple]) -> None:
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.link_words += element.link_words
        element.parent.holds_title |= element.holds_title or element.name in (
            "h1",
            "main",
        )
    _mark_boilerplate(elements)
    candidates = _find_best_article_candidates(elements, events)
    if not candidates and (wrappers := _find_article_wrappers(elements, events)):
        for element in wrappers:
            element.mark = 0
        _mark_boilerplate(elements)
        candidates = _find_best_article_candidates(elements, events)
    if all(
        candidate.mark < _ARTICLE_KEYWORD_SCORES["article"] for candidate in candidates
    ) and (comments := _find_unmarked_comments(elements, events)):
        for element in comments:
            element.mark = _BOILERPLATE_SCORE
        _mark_boilerplate(elements)
        candidates = _find_best_article_candidates(elements, events)
    if candidates:
        elements[0].zone = BESIDE
        for candidate in candidates:
            candidate.zone = ARTICLE
        for element in elements[1:]:
            element.zone = (
                element.parent.zone if element.zone == UNMARKED else element.zone
            )


def _mark_boilerplate(elements: list[_Element]) -> None:
    root, *descendants = elements
    for element in descendants:
        # A form that wraps the whole page is not boilerplate, and neither is an article's own header.
        wraps_page = element.name != "header" and 2 * element.words > root.words
        parent_is_article = element.parent.mark >= _ARTICLE_KEYWORD_SCORES["article"]
        is_exempt = element.holds_title and (wraps_page or parent_is_article)
        is_boilerplate = element.parent.zone == FURNITURE or (
            element.mark == _BOILERPLATE_SCORE and not is_exempt
        )
        element.zone = FURNITURE if is_boilerplate else UNMARKED


def _find_article_wrappers(
    elements: list[_Element], events: list[tuple]
) -> list[_Element]:
    """Return the forms and unclosed boilerplate elements, such as menus or headers, that enclose the article."""
    if any(element.name == "h1" and element.zone != FURNITURE for element in elements):
        return []
    prose_words = _count_prose_words(events)
    wrappers = []
    node = next(
        (
            element
            for element in elements
            if element.name in _ARTICLE_ELEMENT_SCORES and element.words > prose_words
        ),
        None,
    )
    while node:
        if node.mark == _BOILERPLATE_SCORE:
            if node.name != "form" and (
                node.has_end or node.name not in _BOILERPLATE_ELEMENTS
            ):
                return []
            wrappers.append(node)
        node = node.parent
    return wrappers


def _count_prose_words(events: list[tuple]) -> int:
    return sum(
        word_count
        for element, _, word_count in events
        if element.zone != FURNITURE and not element.in_link
    )


def _find_best_article_candidates(
    elements: list[_Element], events: list[tuple]
) -> list[_Element]:
    # Teasers also use article markup, so a candidate must contain the title or at least a quarter of the text.
    prose_words = _count_prose_words(events)
    candidates = [
        element
        for element in elements
        if element.mark > 0
        and element.zone != FURNITURE
        and (element.holds_title or 4 * element.words >= prose_words)
    ]
    best_score = max((candidate.mark for candidate in candidates), default=0)
    return [candidate for candidate in candidates if candidate.mark == best_score]


def _find_unmarked_comments(
    elements: list[_Element], events: list[tuple]
) -> list[_Element]:
    """Detect unmarked reader comments by their structure: consecutive sibling posts after the page title.

    A list in the article can have the same structure, so the posts must either
    follow a comments heading, or number at least two and all have a byline.
    """
    _record_first_lines(events)
    children_by_parent = defaultdict(list)
    after_title = False
    for element in elements:
        if after_title and element.words and element.zone != FURNITURE:
            children_by_parent[element.parent].append(element)
        after_title |= element.name == "h1" and element.zone != FURNITURE

    comments = []
    for siblings in children_by_parent.values():
        heading = []
        for are_posts, group in groupby(siblings, _is_post):
            group_elements = list(group)
            if not are_posts:
                last = group_elements[-1]
                heading = (
                    [last]
                    if _is_comments_heading(last)
                    and last.words == last.first_line.words
                    else []
                )
            elif heading or (
                len(group_elements) > 1
                and all(
                    _COMMENT_BYLINE.search(post.first_line.text)
                    for post in group_elements
                )
            ):
                comments += heading + group_elements
    return comments


def _is_post(element: _Element) -> bool:
    """Return whether a box or list item starts with a short line, such as an author name, followed by more text."""
    line = element.first_line
    has_byline = line.kind != "heading" and line.words <= min(
        _MAX_BYLINE_WORDS, element.words - 1
    )
    return has_byline and element.kind in ("box", "list") and not element.holds_title


def _is_comments_heading(element: _Element) -> bool:
    return element.first_line.kind == "heading" and bool(
        _COMMENTS_HEADING.fullmatch(element.first_line.text)
    )


def _record_first_lines(events: list[tuple]) -> None:
    line, pending_elements = None, []
    for element, text, word_count in events:
        if text is None:
            line = line if element.kind == "inline" else None
            if element.words and element.first_line is None:
                pending_elements.append(element)
        elif word_count:
            line = line or _Line(element.block.kind)
            line.words += word_count
            line.text = (
                " ".join([*line.text.split(), *text.split()])
                if line.words <= _MAX_BYLINE_WORDS
                else ""
            )
            while pending_elements:
                pending_elements.pop().first_line = line
