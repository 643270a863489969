"""Extract the main text of web pages using line-block text density.

With the markup stripped, an article is a dense region of lines surrounded by blank lines left by the page structure.
Line lengths summed over a sliding window rise sharply where the article begins and drop to zero where it ends.
Many pages have no line breaks in their source, so lines and blank lines are derived from the elements.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from nichescope.llm.arrays import true_runs
from nichescope.llm.execution import (
    make_batch_udf,
    limit_arrow_batch_size,
    sanitize_text,
)
from nichescope.llm.html_lines import HEADINGS, Element, Line, extract_text_lines

_BLANKS_PER_CONTAINER = 2
_ARTICLE_WEIGHT = 8
_TITLE_WEIGHT = 4
_CELL_CHARS = 200


def extract_main_text(
    pages: DataFrame, html_column: str = "html", window: int = 3, min_chars: int = 80
) -> DataFrame:
    """Add or replace the columns `text` (each page's main content, one line per block) and `n_chars`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    `window` is the sliding window size in lines, and `min_chars` is the weighted character count at which a window
    counts as content. If no window on a page reaches it, the densest one is used. Character references are decoded and
    whitespace is collapsed. Malformed HTML is parsed on a best-effort basis, and a page that is null or has no text
    yields an empty string. Rows of any length are processed independently, with no shuffle.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, window, min_chars) for html in batch.to_pylist()],
            pa.string(),
        )

    text = make_batch_udf(lambda: extract_batch, "string")(sanitize_text(html_column))
    return (
        limit_arrow_batch_size(pages)
        .withColumn("text", text)
        .withColumn("n_chars", length("text").cast("long"))
    )


def main_text(html: str, window: int = 3, min_chars: int = 80) -> str:
    """Return a page's text from the first to the last dense region in the top-scoring region's container."""
    lines = [line for line in extract_text_lines(html) if not _is_link_list(line)]
    regions = _find_dense_regions(lines, window, min_chars)
    if not regions:
        return ""
    main_region = max(regions, key=lambda region: _score_region(lines[region]))
    main_container = _dominant_container(lines[main_region])
    title_container = _title_container(lines[main_region])

    def is_main_content(region: list[Line]) -> bool:
        container = _dominant_container(region)
        return _continues_container(container, main_container) or bool(
            title_container
            and container.has_paragraphs
            and _is_within(container, title_container)
        )

    content_regions = [
        region
        for region in regions
        if region is main_region or is_main_content(lines[region])
    ]
    return "\n".join(
        line.text for line in lines[content_regions[0].start : content_regions[-1].stop]
    )


def _find_dense_regions(lines: list[Line], window: int, min_chars: int) -> list[slice]:
    """Return a line slice for each run of non-empty windows whose peak density reaches the threshold."""
    if not lines:
        return []
    positions = np.cumsum(
        [
            0,
            *(
                1 + _count_blank_lines(above.block, below.block, window)
                for above, below in zip(lines, lines[1:])
            ),
        ]
    )
    lengths = np.zeros(positions[-1] + 1, np.int64)
    lengths[positions] = list(map(_weighted_length, lines))
    window_sums = np.convolve(lengths, np.ones(window, np.int64))
    threshold = min(min_chars, window_sums.max())
    return [
        slice(*np.searchsorted(positions, [start, end]))
        for start, end in zip(*true_runs(window_sums > 0))
        if window_sums[start:end].max() >= threshold
    ]


def _weighted_length(line: Line) -> int:
    """Return a line's length, weighted higher inside an article or main element."""
    return len(line.text) * (_ARTICLE_WEIGHT if line.block.landmark else 1)


def _score_region(region: list[Line]) -> int:
    """Score a region by weighted text length, with a boost if it includes the title.

    Text that shares a container with the title is weighted as if it were inside an article element.
    """
    if _title_container(region):
        return sum(len(line.text) for line in region) * _ARTICLE_WEIGHT * _TITLE_WEIGHT
    return sum(map(_weighted_length, region)) * (
        _TITLE_WEIGHT if any(line.block.tag == "h1" for line in region) else 1
    )


def _title_container(region: list[Line]) -> Element | None:
    """Return the lowest common container of a region's title and body, or None if untitled or that is the root."""
    title = next(
        (line.block.holder for line in region[:-1] if line.block.tag == "h1"), None
    )
    if title is None:
        return None
    body = _dominant_container(region)
    while title is not body:
        title, body = (
            (title.parent.holder, body)
            if title.depth > body.depth
            else (title, body.parent.holder)
        )
    return title if title.depth else None


def _count_blank_lines(above: Element, below: Element, window: int) -> int:
    """Count the blank lines implied by container boundaries between two blocks, capped at `window`."""
    if above.landmark is not below.landmark:
        return window
    if above.tag == "h1" or (
        above.landmark is not None and above.landmark.tag == "article"
    ):
        return 0
    upper = _block_container(above)
    lower = _block_container(below)
    blanks = 0
    while not _is_same_or_similar_sibling(upper, lower) and blanks < window:
        upper, lower = (
            (upper.parent.holder, lower)
            if upper.depth > lower.depth
            else (upper, lower.parent.holder)
        )
        blanks += _BLANKS_PER_CONTAINER if upper.depth and lower.depth else window
    return min(blanks, window)


def _block_container(block: Element) -> Element:
    """Return a block's container, treating data cells and nested divs without a class as paragraphs."""
    is_paragraph = block.tag == "div" and not block.css_class and block.depth > 1
    is_data_cell = (
        block.tag in ("td", "th")
        and not block.parent.has_paragraphs
        and block.size <= _CELL_CHARS
    )
    return block.parent.holder if is_paragraph or is_data_cell else block.holder


def _is_same_or_similar_sibling(left: Element, right: Element) -> bool:
    """Return whether two containers are the same, or siblings of the same kind such as an article's sections."""
    same_kind = (left.tag, left.css_class) == (right.tag, right.css_class) and (
        left.css_class or left.tag == "section"
    )
    return left is right or (left.parent is right.parent and bool(same_kind))


def _continues_container(container: Element, main_container: Element) -> bool:
    if container.landmark is not main_container.landmark:
        return False
    while container.depth > main_container.depth > 0:
        container = container.parent.holder
    return _is_same_or_similar_sibling(container, main_container)


def _is_within(container: Element, ancestor: Element) -> bool:
    while container.depth > ancestor.depth:
        container = container.parent.holder
    return container is ancestor


def _dominant_container(region: list[Line]) -> Element:
    char_counts = Counter()
    for line in region:
        char_counts[_block_container(line.block)] += len(line.text)
    return max(char_counts, key=char_counts.get)


def _is_link_list(line: Line) -> bool:
    """Return whether a line is mostly links. Headings never qualify; body text only if all its words are links."""
    if line.block.tag in HEADINGS or 2 * len(line.unlinked) >= len(line.text):
        return False
    in_article = (
        line.block.landmark is not None and line.block.landmark.tag == "article"
    )
    is_body_text = line.block.tag == "p" or (in_article and line.block.tag != "div")
    return not is_body_text or not any(map(str.isalnum, line.unlinked))
