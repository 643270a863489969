"""Parse HTML into lines of text, each with a reference to its block element in the page."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea)(?=[\s>])(?![^<>]*/>).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*>?
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags, grouped by their effect on text flow.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINER_TAGS = set(
    "article aside center dialog div fieldset footer form header main menu nav section td th".split()
)
_PARAGRAPH_TAGS = (
    set("address blockquote caption dd dt figcaption legend li p pre summary".split())
    | HEADINGS
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _PARAGRAPH_TAGS
    | set("body br details dl figure hgroup hr ol table tr ul".split())
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas datalist iframe noscript object select svg template title video".split()
)
_IMPLIED_END_TAGS = {
    tag: group
    for group in ({"a"}, {"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"})
    for tag in group
}

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class names with these prefixes describe a layout or topic rather than boilerplate, e.g. `has-sidebar`.
_LAYOUT_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")
# The same applies to names with a modifier on an element also marked as content, e.g. `post comments-open`.
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
_MODIFIER_NAMES = {"closed", "disabled", "enabled", "left", "open", "right"}

# Headings of comment and related-content sections, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"""[\d\W]*(?:(?:reader\s|user\s)?comments|(?<=\d\s)(?:comment|replies|responses)|leave\sa\s(?:comment|reply)
      | related\s(?:articles|posts|stories)|you\s(?:may|might)\salso\slike
      | (?:leser)?kommentare|commentaires|comentarios)[\d\W]*""",
    re.IGNORECASE | re.VERBOSE,
)
_MAX_LABEL_CHARS = 60


class Element:
    """An HTML element. `block`, `holder` and `landmark` are the nearest block, container and article/main element."""

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag = tag
        self.parent = parent
        self.css_class = ""
        self.hints = {tag} & _BOILERPLATE_TAGS
        self.dropped = tag in _INVISIBLE_TAGS
        self.in_link = parent is not None and parent.in_link
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.holder = (
            self if parent is None or tag in _CONTAINER_TAGS else parent.holder
        )
        self.depth = 0 if parent is None else parent.depth + (self.holder is self)
        self.landmark = (
            self if tag in ("article", "main") else parent and parent.landmark
        )
        self.has_title = tag in ("h1", "main")
        self.has_paragraphs = tag in _PARAGRAPH_TAGS
        self.only_headings = False
        self.size = 0
        if attributes:
            self._read(
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE.findall(attributes)
                }
            )

    def _read(self, attributes: dict[str, str]) -> None:
        self.css_class, role = (
            attributes.get("class", ""),
            attributes.get("role", "").lower(),
        )
        names = f"{self.css_class} {attributes.get('id', '')}".split()
        is_content = not _CONTENT_NAMES.isdisjoint([self.tag, *names])
        for name in names:
            parts = set(map(str.lower, _NAME_PART.findall(name)))
            if not name.startswith(_LAYOUT_PREFIXES) and not (
                is_content and parts & _MODIFIER_NAMES
            ):
                self.hints |= parts & _BOILERPLATE_NAMES
        self.hints |= {role} & _BOILERPLATE_ROLES
        self.dropped |= "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        self.in_link |= self.tag == "a" and "href" in attributes
        if role == "main":
            self.landmark = self


class Line(NamedTuple):
    """A block's full text, its text outside links, and the block element."""

    text: str
    unlinked: str
    block: Element


def extract_text_lines(html: str) -> list[Line]:
    """Return the page's text lines in document order, excluding comments, hidden elements and boilerplate."""
    elements, fragments = _read(html)
    _drop_boilerplate(elements)
    content_fragments = (
        (line_number, element, text)
        for line_number, element, text in fragments
        if not element.dropped
        and (not element.only_headings or element.block.tag in HEADINGS)
    )
    lines = []
    for _, group in groupby(content_fragments, key=lambda fragment: fragment[0]):
        parts = [(element, unescape(text)) for _, element, text in group]
        if text := " ".join("".join(text for _, text in parts).split()):
            non_link_text = " ".join(
                "".join(text for element, text in parts if not element.in_link).split()
            )
            lines.append(Line(text, non_link_text, parts[0][0].block))
    return _drop_reader_comments(elements, lines)


def _read(html: str) -> tuple[list[Element], list[tuple[int, Element, str]]]:
    """Parse HTML into elements in document order and `(line number, element, text)` fragments."""
    current = Element("", "", None)
    elements, fragments, open_tags = [current], [], Counter()
    line_number = position = 0

    def close_tag(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_tags[closed_tag] -= 1

    def add_text(text: str) -> None:
        if text:
            fragments.append((line_number, current, text))
            current.size += len(text.strip())

    for markup in _MARKUP.finditer(html):
        add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        line_number += tag in _BLOCK_TAGS
        if tag in ("", "html", "body"):
            continue
        if markup["closing"]:
            # A misnested inline end tag must not close containers opened after its start tag.
            if open_tags[tag] and (
                tag in _BLOCK_TAGS
                or tag in _INVISIBLE_TAGS
                or current.holder is not current
            ):
                close_tag(tag)
            continue
        if tag in _BLOCK_TAGS and tag != "br" and current.block.tag == "p":
            close_tag("p")
        if current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            close_tag(current.tag)
        if tag not in _VOID_TAGS and (
            tag == "a" or not markup["attributes"].endswith("/")
        ):
            current = Element(tag, markup["attributes"], current)
            elements.append(current)
            open_tags[tag] += 1
    add_text(html[position:])
    return elements, fragments


def _drop_boilerplate(elements: list[Element]) -> None:
    """Mark elements with boilerplate hints as dropped, unless they contain the title and most of the page's text.

    Headings in an article's header are kept.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.size += element.size
        element.parent.has_title |= element.has_title
        element.parent.has_paragraphs |= element.has_paragraphs
    for element in descendants:
        is_boilerplate = bool(element.hints) and not (
            element.has_title and element.size > root.size / 2
        )
        in_article = element.landmark is not None or element.css_class.startswith(
            ("article", "entry", "post")
        )
        is_article_header = (
            is_boilerplate and element.hints == {"header"} and in_article
        )
        element.only_headings = is_article_header or element.parent.only_headings
        element.dropped |= element.parent.dropped or (
            is_boilerplate and not is_article_header
        )


def _drop_reader_comments(elements: list[Element], lines: list[Line]) -> list[Line]:
    """Remove reader comments that have no class or id hint, detecting them by heading or structure."""
    spans = _element_line_spans(elements, lines)
    coverage_deltas = [0] * (len(lines) + 1)
    for span in (
        *_find_comments_by_heading(lines, spans),
        *_find_comment_threads(lines, spans),
    ):
        # Comments come after the content, so a span that starts on the first line is treated as content.
        if span.start:
            coverage_deltas[span.start] += 1
            coverage_deltas[span.stop] -= 1
    return [
        line
        for line, coverage in zip(lines, accumulate(coverage_deltas))
        if not coverage
    ]


def _element_line_spans(
    elements: list[Element], lines: list[Line]
) -> dict[Element, range]:
    """Map each element that contains lines to its range of line numbers."""
    spans: dict[Element, range] = {}

    def extend_span(element: Element, span: range) -> None:
        existing = spans.get(element, span)
        spans[element] = range(
            min(existing.start, span.start), max(existing.stop, span.stop)
        )

    for line_number, line in enumerate(lines):
        extend_span(line.block, range(line_number, line_number + 1))
    for element in reversed(elements[1:]):
        if element in spans:
            extend_span(element.parent, spans[element])
    return spans


def _find_comments_by_heading(
    lines: list[Line], spans: dict[Element, range]
) -> Iterator[range]:
    """Yield the line spans of sections with a heading such as "3 comments".

    A section runs to the end of its container or to the next heading of the same or higher rank.
    """
    start = 0
    while start < len(lines):
        text, _, heading = lines[start]
        end = start + 1
        if (
            heading.tag in HEADINGS
            and heading.tag != "h1"
            and _APPENDIX_HEADING.fullmatch(text)
        ):
            container = heading
            while (
                len(spans[container]) == 1
                and container.parent
                and spans[container.parent].start == start
            ):
                container = container.parent
            max_end = spans[heading.parent if container is heading else container].stop
            while end < max_end and not (
                lines[end].block.tag in HEADINGS and lines[end].block.tag <= heading.tag
            ):
                end += 1
            yield range(start, end)
        start = end


def _find_comment_threads(
    lines: list[Line], spans: dict[Element, range]
) -> Iterator[range]:
    """Yield the line spans of containers that hold multiple posts and at most one other line, such as a label.

    Posts are sibling elements with the same tag and first CSS class that each start with a byline.
    """
    post_lengths = defaultdict(list)
    for element, span in spans.items():
        if (
            element.tag in ("article", "div", "li")
            and len(span) > 1
            and _is_byline(lines[span.start])
        ):
            post_lengths[
                element.parent, element.tag, element.css_class.partition(" ")[0]
            ].append(len(span))
    for (thread, tag, _), lengths in post_lengths.items():
        # A list directly inside the article's container is part of the article.
        container = thread.holder if tag == "li" else thread
        if (
            len(lengths) > 1
            and len(spans[container]) - sum(lengths) <= 1
            and not container.has_title
        ):
            if lines[spans[container].start - 1].block.tag != "h1":
                yield spans[container]


def _is_byline(line: Line) -> bool:
    """Return whether a line is a short label, such as a name and date, rather than a heading or plain paragraph."""
    text, _, block = line
    is_plain = block.tag == "p" and not block.css_class and not text.endswith(":")
    return (
        len(text) <= _MAX_LABEL_CHARS
        and text[-1] not in ".!?"
        and not is_plain
        and block.tag not in HEADINGS
    )
