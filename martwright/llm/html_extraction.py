"""Extract a page's main content based on the text density of its lines.

With markup stripped, a page is a sequence of lines, with blank lines separating its areas. Text
density, the sum of text lengths over a sliding window of lines, rises sharply (a *surge*) where body
text starts and drops to zero where it ends. The article is the text between these points (Chen, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.html_lines import Element, Line, extract_text_lines
from martwright.llm.runtime import annotate, to_valid_utf8

WINDOW_LINES = 3
SURGE_CHARS = 80
# Score multipliers for regions that are marked up as an article, and for those with an h1 heading.
ARTICLE_BONUS = 4
TITLE_BONUS = 3


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    *,
    window_lines: int = WINDOW_LINES,
    surge_chars: int = SURGE_CHARS,
) -> DataFrame:
    """Add a ``text`` column with each page's article, one block per line, without markup or boilerplate.

    Character references are decoded, and whitespace within a block is collapsed. Pages that are
    null, empty or have no article produce an empty string. Long pages are not truncated. If regions
    tie on score, the first is chosen. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. Other columns are kept, but ``text`` is overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, list[str]]:
        batch = html_batch.fill_null("").to_pylist()
        return {
            "text": [extract_article(page, window_lines, surge_chars) for page in batch]
        }

    return annotate(
        pages,
        to_valid_utf8(html_column),
        pa.schema({"text": pa.string()}),
        extract_batch,
    )


def extract_article(
    page: str, window_lines: int = WINDOW_LINES, surge_chars: int = SURGE_CHARS
) -> str:
    """Return the text of the highest-scoring region, with its title and any regions continuing it."""
    regions = list(_find_text_regions(extract_text_lines(page), window_lines))
    if not regions:
        return ""
    main_region = max(regions, key=lambda region: region.strength)
    main_area = main_region.lines[0].area

    def is_continuation(region: _TextRegion) -> bool:
        return region.peak >= surge_chars and _continues_article(
            main_area, region.lines[0].area
        )

    content_areas = {
        main_area,
        *(region.lines[0].area for region in regions if is_continuation(region)),
    }
    article_lines: list[Line] = []
    for region in regions:
        area = region.lines[0].area
        # Keep article elements whole; elsewhere, each region must reach the density threshold.
        if region is main_region or (
            area in content_areas if area.article else is_continuation(region)
        ):
            article_lines += (
                region.lines
                if article_lines or area.article
                else region.title + region.lines
            )
    return "\n".join(line.text for line in article_lines)


def _continues_article(main_area: Element, candidate: Element) -> bool:
    """Return whether the ``candidate`` area can continue the article in ``main_area``.

    It can if it is inside it, has matching article markup or structure, or shares a content wrapper.
    """
    if (
        candidate is main_area
        or candidate.parent is main_area
        or (main_area.article and candidate.article)
    ):
        return True
    wrapper = main_area.parent
    if wrapper and wrapper.is_content and wrapper in (candidate, candidate.parent):
        return True
    return candidate.style == main_area.style and candidate.tag != "td"


@dataclass(frozen=True)
class _TextRegion:
    """Consecutive lines with non-zero text density, and any standalone heading just before them."""

    lines: list[Line]
    title: list[Line]
    peak: int

    @property
    def strength(self) -> int:
        has_title = any(line.tag == "h1" for line in self.title + self.lines)
        bonus = ARTICLE_BONUS if self.lines[0].area.article else 1
        return (
            bonus
            * (TITLE_BONUS if has_title else 1)
            * sum(map(_effective_length, self.lines))
        )


def _effective_length(line: Line | None) -> int:
    """Return a line's length for scoring. Link-heavy lines, such as menu entries, count as blank."""
    if line is None:
        return 0
    if line.tag == "h1":
        return len(line.text)
    return line.plain_length if 3 * line.plain_length >= len(line.text) else 0


def _find_text_regions(lines: list[Line], window_lines: int) -> Iterator[_TextRegion]:
    padded_lines: list[Line | None] = []
    for line in lines:
        if not padded_lines or padded_lines[-1].area is not line.area:
            padded_lines += [None] * window_lines
        padded_lines.append(line)
    lengths = [*map(_effective_length, padded_lines), 0]
    densities = [sum(lengths[i : i + window_lines]) for i in range(len(lengths))]

    title: list[Line] = []
    end = 0
    for start, length in enumerate(lengths):
        if length and start >= end:
            end = densities.index(0, start)
            region = _TextRegion(
                padded_lines[start:end], title, max(densities[start:end])
            )
            yield region
            is_title = len(region.lines) == 1 and padded_lines[start].tag == "h1"
            title = (
                region.lines
                if is_title and not padded_lines[start].area.article
                else []
            )
