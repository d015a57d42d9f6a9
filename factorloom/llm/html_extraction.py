"""Extract the main text of web pages using line-based text density.

With the markup stripped, an article is a span of long lines close together, while boilerplate is
short lines far apart. Text lengths are summed over a sliding window of lines. The main text begins
where that sum rises sharply and ends where it drops to zero.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from factorloom.errors import InvalidSetting
from factorloom.llm.corpus import read_corpus, text_or_empty, use_small_batches
from factorloom.llm.html_lines import Line, parse_page_lines

# Score multiplier for text under a headline.
_HEADLINE_WEIGHT = 8
# Score multiplier for text inside <article> or <main>.
_ARTICLE_WEIGHT = 2


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: float = 0.25, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, joined by blank lines.

    ``surge`` is the density threshold, as a fraction of the article's peak sum over ``window``
    lines. Null, empty and boilerplate-only pages give an empty string. Pages are processed
    independently and never truncated, so there is no shuffle and duplicate rows get the same text.
    """
    if window < 1 or not 0 <= surge <= 1:
        raise InvalidSetting("window must be at least 1, and surge between 0 and 1")

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (find_main_text(html.as_py(), window, surge) for html in htmls), pa.string()
        )

    use_small_batches(pages.sparkSession)
    return pages.withColumn("text", extract(text_or_empty(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


class DenseSpan(NamedTuple):
    """A half-open range of lines with non-zero window sums, and its peak sum."""

    start: int
    stop: int
    peak: int


def find_dense_spans(lengths: Sequence[int], window: int) -> Iterator[DenseSpan]:
    """Slide a window over the line lengths and split into spans wherever its sum is zero."""
    prefix_sums = [0, *accumulate([*lengths, *[0] * window])]
    start = peak = 0
    for line, (start_sum, end_sum) in enumerate(zip(prefix_sums, prefix_sums[window:])):
        peak = max(peak, end_sum - start_sum)
        if end_sum == start_sum:
            if peak:
                yield DenseSpan(start, line, peak)
            start, peak = line + 1, 0


def find_main_text(html: str, window: int, surge: float) -> str:
    """Return the text from the article's first dense span through its last.

    The main span has the most weighted text, but adverts or images may split an article into
    several spans. To exclude sidebars and comments, another span must share the main span's layout.
    It must also lie under the same headline or, if the main span has none or it has its own, meet
    the ``surge`` threshold. Text in ``<article>`` or ``<main>`` is weighted higher, and the spans
    of one ``<article>`` are treated as one group.
    """
    lines = parse_page_lines(html)
    spans = list(find_dense_spans([len(line.text) for line in lines], window))
    if not spans:
        return ""
    lines_by_span = [
        [line for line in lines[start:stop] if line.text] for start, stop, _ in spans
    ]
    headlines = {
        idx: line
        for idx, span_lines in enumerate(lines_by_span)
        for line in span_lines
        if line.is_headline
    }
    span_sizes = [
        sum(map(_weighted_length, span_lines)) for span_lines in lines_by_span
    ]
    longest_lines = [
        max(span_lines, key=lambda line: len(line.text)) for span_lines in lines_by_span
    ]
    group_keys = [line.story or idx for idx, line in enumerate(longest_lines)]
    group_sizes = Counter()
    for key, size in zip(group_keys, span_sizes):
        group_sizes[key] += size

    def score_span(idx: int) -> tuple[int, int]:
        has_headline = (
            idx in headlines or idx - 1 in headlines and len(lines_by_span[idx - 1]) < 2
        )
        return (
            group_sizes[group_keys[idx]] * (_HEADLINE_WEIGHT if has_headline else 1),
            span_sizes[idx],
        )

    main_idx = max(range(len(spans)), key=score_span)
    main_region = longest_lines[main_idx].region
    headline_idx = next(
        (idx for idx in (main_idx, main_idx - 1) if idx in headlines), None
    )
    ancestors = set(
        (
            main_region if headline_idx is None else headlines[headline_idx].region
        ).lineage()
    )
    common_ancestor = next(
        element for element in main_region.lineage() if element in ancestors
    )

    def is_continuation(idx: int) -> bool:
        use_threshold = headline_idx is None or idx in headlines
        meets_threshold = (
            use_threshold and spans[idx].peak >= surge * spans[main_idx].peak
        )
        matching_regions = (
            line.region
            for line in lines_by_span[idx]
            if line.region.style == main_region.style
        )
        return any(
            meets_threshold or common_ancestor.encloses(region)
            for region in matching_regions
        )

    selected_keys = {
        key
        for idx, key in enumerate(group_keys)
        if idx in (main_idx, headline_idx) or is_continuation(idx)
    }
    article_spans = [
        span for span, key in zip(spans, group_keys) if key in selected_keys
    ]
    return "\n\n".join(
        line.text
        for line in lines[article_spans[0].start : article_spans[-1].stop]
        if line.text
    )


def _weighted_length(line: Line) -> int:
    return len(line.text) * (_ARTICLE_WEIGHT if line.element.article else 1)
