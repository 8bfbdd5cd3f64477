"""Main text extraction from web pages using the line-block distribution algorithm.

After stripping the markup, text lengths are summed over a sliding window of lines. This text density rises sharply at
the start of the article and drops to zero at its end. The text between those boundaries is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskprep.llm.batches import with_kernel_columns
from riskprep.llm.html_lines import Line, extract_page_lines


@dataclass(frozen=True)
class LineBlockExtractor:
    """Configurable main text extractor based on text density.

    A segment is a run of lines between two empty windows. It counts as content if one of its ``window_lines``-line
    windows reaches ``surge_length`` characters (or the page maximum, if lower), and it has at least ``min_share`` of
    the text of the largest such segment. If the page is narrowed to its article or main elements, only one segment per
    element has to meet ``min_share``. Lines whose link text ratio exceeds ``max_link_share`` are treated as menus.
    """

    window_lines: int = 2
    surge_length: int = 120
    min_share: float = 0.3
    max_link_share: float = 0.6

    def main_text(self, html: str) -> str:
        """Return the blocks in the content range and any headline directly before it, joined by blank lines."""
        lines, element_ids = self._content_lines(extract_page_lines(html))
        lengths = np.array([len(line.text) for line in lines], np.int64)
        if not lengths.any():
            return ""
        start, end = self._surge_to_dive(lengths, element_ids)
        headline = [
            lines[index]
            for index in np.flatnonzero(lengths[:start])[-1:]
            if lines[index].element == "h1"
        ]
        return "\n\n".join(
            line.text for line in headline + lines[start:end] if line.text
        )

    def _surge_to_dive(
        self, lengths: np.ndarray, element_ids: np.ndarray
    ) -> tuple[int, int]:
        window_sums = np.convolve(lengths, np.ones(self.window_lines, np.int64))
        boundaries = np.flatnonzero(
            np.diff(window_sums > 0, prepend=False, append=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        is_dense = np.maximum.reduceat(window_sums, starts) >= min(
            self.surge_length, window_sums.max()
        )
        segment_sums = np.add.reduceat(window_sums, starts) * is_dense
        is_large = is_dense & (segment_sums >= self.min_share * segment_sums.max())
        content_segments = np.flatnonzero(
            is_dense & np.isin(element_ids[starts], element_ids[starts[is_large]])
        )
        return starts[content_segments[0]], ends[content_segments[-1]]

    def _content_lines(self, lines: list[Line]) -> tuple[list[Line], np.ndarray]:
        """Blank out menus, and lines outside article or main elements if those hold the headline or enough text.

        Also return an element id per line. Lines share an id only within such an element.
        """
        lines = [Line() if self._is_menu(line) else line for line in lines]
        for element_ids in (
            [line.article_position for line in lines],
            [line.in_main for line in lines],
        ):
            selected = [
                line if element_id else Line()
                for line, element_id in zip(lines, element_ids, strict=True)
            ]
            if _total_text_length(selected) > self.min_share * _total_text_length(
                lines
            ) or any(line.element == "h1" for line in selected):
                return selected, np.array(element_ids)
        return lines, np.arange(len(lines))

    def _is_menu(self, line: Line) -> bool:
        is_exempt = line.element == "h1" or (line.in_article and line.is_prose)
        return line.link_length > self.max_link_share * len(line.text) and not is_exempt


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    extractor: LineBlockExtractor = LineBlockExtractor(),
) -> DataFrame:
    """Add a ``text`` column with the article text extracted from each page's full HTML, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed. Null or
    boilerplate-only pages yield an empty string. Tied segments are all kept. All rows, including duplicates, and all
    columns are preserved, except that an existing ``text`` column is replaced. Empty input returns an empty result.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[extractor.main_text(html) for html in batch.to_pylist()]]

    return with_kernel_columns(pages, html_column, extract_batch, "text string")


def _total_text_length(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)
