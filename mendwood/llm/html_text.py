"""Extract the main text of web pages using line-block text density.

Stripping the markup produces one line per paragraph, with blank lines at container boundaries. Line lengths are
summed over a sliding window. A dense range is a run of nonzero sums that reaches a threshold, and the main text spans
the first dense range through the last. Link text adds no length, so menus have low density. Inside an `article`
element, short text outside the dense ranges is also kept, unless it only accompanies links.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwood.llm.html_lines import (
    BLANK_LINE,
    HEADING_TAGS,
    Line,
    ElementContext,
    Region,
    extract_lines,
)
from mendwood.llm.words import null_to_empty
from mendwood.workspace import ship_package

# Headings that introduce a reader comments section.
COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|responses|replies)( \(\d+\))?:?|leave a (comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineBlockSettings:
    """The sliding window size, in lines, and the text length at which a window counts as dense.

    The threshold is the larger of `surge` characters and `peak_share` of the page's highest window sum. It is capped
    at that sum, so a page with little text still keeps its densest range.
    """

    window: int = 3
    surge: int = 120
    peak_share: float = 0.2


def find_dense_ranges(
    lengths: list[int], settings: LineBlockSettings
) -> Iterator[slice]:
    """Yield a slice of lines for each run of nonzero window sums that reaches the density threshold."""
    if not any(lengths):
        return
    # Window i ends at line i, so a run starts at a line with text and ends `window - 1` positions after the last one.
    sums = np.convolve(lengths, np.ones(settings.window, np.int64))
    threshold = min(max(settings.surge, settings.peak_share * sums.max()), sums.max())
    for start, stop in (
        np.flatnonzero(np.diff(sums > 0, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        if sums[start:stop].max() >= threshold:
            yield slice(start, stop - settings.window + 1)


def _total_length(lines: list[Line]) -> int:
    return sum(line.length for line in lines)


def _mask_lines(
    lines: list[Line], predicate: Callable[[ElementContext], bool]
) -> list[Line]:
    """Replace lines whose context fails `predicate` with blank lines, preserving the gaps between the others."""
    return [line if predicate(line.place) else BLANK_LINE for line in lines]


def _select_declared_content(
    lines: list[Line], settings: LineBlockSettings
) -> list[Line]:
    """Select the lines in the narrowest region that the markup declares as content.

    Prefer articles with a headline, then all articles unless they are only teasers, then `main`, then the whole page.
    """
    headlines = [line.place for line in lines if line.place.block == "h1"]
    headline_article_ids, suspect_article_ids = (
        {context.article for context in headlines if context.region is region}
        for region in (Region.ARTICLE, Region.SUSPECT_ARTICLE)
    )
    if selected_ids := headline_article_ids or suspect_article_ids:
        return _mask_lines(lines, lambda context: context.article in selected_ids)
    lines = [line for line in lines if line.place.region is not Region.SUSPECT_ARTICLE]
    articles = _mask_lines(lines, lambda context: context.article > 0)
    if _total_length(articles) >= min(
        settings.peak_share * _total_length(lines), settings.surge
    ) and _total_length(articles):
        return articles
    main = _mask_lines(lines, lambda context: context.region is Region.MAIN)
    return main if _total_length(main) else lines


def _truncate_at_comments(lines: list[Line]) -> list[Line]:
    """Truncate at the first comments section after the headline, or after the first text if there is no headline."""
    headline_indices = (
        index for index, line in enumerate(lines) if line.place.block == "h1"
    )
    start = next(
        headline_indices,
        next((index for index, line in enumerate(lines) if line.length), 0),
    )
    for index, line in enumerate(lines[start + 1 :], start + 1):
        if (
            line.place.block in HEADING_TAGS
            and not lines[index - 1].text
            and COMMENTS_HEADING.fullmatch(line.text)
        ):
            return lines[:index]
    return lines


def _select_ranges_from_headline(
    lines: list[Line], dense_ranges: list[slice]
) -> list[slice]:
    """Drop the dense ranges before the first one with a headline, unless that would drop the largest range.

    A headline in its own container is too short to be dense, so it is merged into the next range unless that range
    starts with a heading.
    """
    largest = max(dense_ranges, key=lambda span: _total_length(lines[span]))
    for index, span in enumerate(dense_ranges[: dense_ranges.index(largest) + 1]):
        prev_text_index = next(
            (k for k in reversed(range(span.start)) if lines[k].text), span.start
        )
        if any(line.place.block == "h1" for line in lines[span]):
            return dense_ranges[index:]
        if (
            lines[prev_text_index].place.block == "h1"
            and lines[span.start].place.block not in HEADING_TAGS
        ):
            return [slice(prev_text_index, span.stop), *dense_ranges[index + 1 :]]
    return dense_ranges


def _is_teaser(section: list[Line]) -> bool:
    """Return whether a section has no headline, at least one link line, and no more paragraphs than link lines."""
    n_links = sum(not line.length for line in section)
    n_paragraphs = sum(
        line.length > 0 and line.place.block not in HEADING_TAGS for line in section
    )
    return n_links >= max(n_paragraphs, 1) and all(
        line.place.block != "h1" for line in section
    )


def _extract_article_body(
    lines: list[Line], settings: LineBlockSettings
) -> Iterator[Line]:
    """Yield article lines, skipping teasers outside dense ranges and runs of link lines that fill a whole window.

    The threshold does not scale with peak density, since one dense passage should not exclude the rest of an article.
    """
    dense_ranges = find_dense_ranges(
        [line.length for line in lines], replace(settings, peak_share=0)
    )
    dense_indices = {
        index for span in dense_ranges for index in range(span.start, span.stop)
    }
    for has_text, indexed_lines in groupby(
        enumerate(lines), lambda pair: bool(pair[1].text)
    ):
        indices, section = map(list, zip(*indexed_lines))
        if not has_text or dense_indices.isdisjoint(indices) and _is_teaser(section):
            continue
        for is_content, group in groupby(
            section, lambda line: line.length > 0 or line.place.block == "h1"
        ):
            run = list(group)
            if is_content or len(run) < settings.window:
                yield from run


def extract_page_text(
    page: str, settings: LineBlockSettings = LineBlockSettings()
) -> str:
    """Extract one page's main text: its dense ranges and the non-link lines between them."""
    lines = _select_declared_content(extract_lines(page, settings.window), settings)
    if all(line.place.article for line in lines if line.text):
        return "\n".join(line.text for line in _extract_article_body(lines, settings))
    lines = _truncate_at_comments(lines)
    lengths = [line.length for line in lines]
    if not (ranges := list(find_dense_ranges(lengths, settings))):
        return ""
    ranges = _select_ranges_from_headline(lines, ranges)
    dense_indices = {index for span in ranges for index in range(span.start, span.stop)}
    body_lines = (
        lines[k].text
        for k in range(ranges[0].start, ranges[-1].stop)
        if lengths[k] or k in dense_indices
    )
    return "\n".join(filter(None, body_lines))


def extract_main_text(
    pages: DataFrame, settings: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Add the main text of the `html` column as `text`, and its length in code points as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and textless pages produce an empty string; malformed or truncated markup is parsed as far as possible.
    Each page is processed whole and independently, so duplicate rows are preserved and empty input gives empty output.
    Existing `text` and `n_chars` columns are overwritten, and all other columns pass through.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py(), settings) for page in batch),
            pa.string(),
            size=len(batch),
        )

    extracted = pages.withColumn(
        "text", extract(F.make_valid_utf8(null_to_empty("html")))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
