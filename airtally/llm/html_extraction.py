"""Extract the main text of web pages using text-to-tag ratios.

Articles have a high text-to-tag ratio and menus a low one. Following Weninger, Hsu and Han, "CETR: content extraction
via tag ratios" (2010), per-line ratios are smoothed with a Gaussian kernel and clustered into content and non-content.
The content region with the most text is then expanded to its enclosing element, which includes the article's heading
and short paragraphs and excludes dense text elsewhere on the page.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from airtally.llm.corpus import sanitize_text
from airtally.llm.html_lines import HEADING_TAGS, Container, Line, parse_lines

_MAX_LINK_DENSITY = 0.8
# Weight multiplier for text under the main heading, since a comment section can be longer than the article.
_TITLED_WEIGHT = 4


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a `text` column with the main text of each row's full `html`, overwriting any existing `text` column.

    Blocks are joined with a single space, and `sigma` is the smoothing width in lines. Rows are processed independently
    without a shuffle, so other columns and duplicate rows have no effect. Null or empty HTML and boilerplate-only pages
    produce an empty string. Malformed markup never raises an error. Empty input produces an empty result.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), sigma) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract(sanitize_text("html")))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines = parse_lines(html)
    wrapper = _find_article_wrapper(lines)
    char_counts = np.array(
        [_count_content_chars(line, wrapper) for line in lines], float
    )
    if not char_counts.any():
        return ""
    # Use a log scale so that one very long paragraph does not dominate the other densities.
    density = gaussian_smooth(
        np.log1p(char_counts / [max(line.tags, 1) for line in lines]), sigma
    )
    is_content = (char_counts > 0) & (
        density >= min(cluster_threshold(density), density[char_counts > 0].max())
    )
    selected = _expand_content_region(lines, char_counts * is_content)
    return " ".join(
        lines[index].text
        for index in np.flatnonzero(selected & (char_counts > 0)).tolist()
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `values`."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal two-way split. An appended zero anchors the lower cluster."""
    sorted_values = np.sort(np.append(values, 0))
    prefix_sums = np.cumsum(sorted_values)
    lower_sizes = np.arange(1, len(sorted_values))
    split_scores = (
        prefix_sums[:-1] ** 2 / lower_sizes
        + (prefix_sums[-1] - prefix_sums[:-1]) ** 2 / lower_sizes[::-1]
    )
    return sorted_values[split_scores.argmax() + 1]


def _find_article_wrapper(lines: list[Line]) -> Container | None:
    """Find an element flagged as boilerplate, such as a page-wide form, that has the main heading and the most text."""
    titles = [line for line in lines if line.block == "h1"]
    if not titles or not all(title.is_furniture for title in titles):
        return None
    char_counts = Counter()
    for line in lines:
        if line.frame or not line.is_furniture:
            char_counts[line.frame] += len(line.text) - line.link_chars
    return max(
        [None, *(title.frame for title in titles)],
        key=lambda wrapper: char_counts[wrapper],
    )


def _count_content_chars(line: Line, wrapper: Container | None) -> int:
    """Count the characters that may be article text, excluding boilerplate and link-only lines."""
    if line.is_furniture and not (wrapper and line.frame is wrapper):
        return 0
    if line.link_chars > _MAX_LINK_DENSITY * len(line.text):
        return int(
            line.block == "h1" or (line.block == "p" and line.article is not None)
        )
    return len(line.text) - line.link_chars


def _expand_content_region(lines: list[Line], content_chars: np.ndarray) -> np.ndarray:
    """Return a line mask for the element or similar siblings with the most content, plus lead-in and closing lines."""
    sibling_groups: dict[object, set[Container]] = {}
    scores = Counter()
    for index in np.flatnonzero(content_chars).tolist():
        line = lines[index]
        element = line.article or _find_outermost_wrapper(line.container)
        is_section = (
            element.classes
            or element.tag == "section"
            or _has_main_heading(element.parent, element, lines)
        )
        group_key = (
            (element.parent, element.tag, element.classes)
            if is_section and not line.article
            else element
        )
        sibling_groups.setdefault(group_key, set()).add(element)
        scores[group_key] += content_chars[index]
    regions = {
        group_key: _get_line_range(siblings, lines)
        for group_key, siblings in sibling_groups.items()
    }
    for group_key, (start, _) in regions.items():
        if _is_title(lines[start]):
            scores[group_key] *= _TITLED_WEIGHT
    selected = np.zeros(len(lines), bool)
    selected[slice(*regions[max(scores, key=scores.get)])] = True
    return selected


def _get_line_range(siblings: set[Container], lines: list[Line]) -> tuple[int, int]:
    """Return the line range of `siblings`, including the preceding heading and the paragraphs in its container."""
    first_sibling = min(siblings, key=lambda sibling: sibling.first_line)
    start = first_sibling.first_line
    end = max(sibling.end_line for sibling in siblings)
    parent = first_sibling.parent
    if lines[start].article is not first_sibling and _has_main_heading(
        parent, first_sibling, lines
    ):
        while end < parent.end_line and lines[end].container is parent:
            end += 1
        return parent.first_line, end
    if (
        start
        and lines[start].block not in HEADING_TAGS
        and lines[start - 1].block in HEADING_TAGS
    ):
        start -= 1
    return start, end


def _is_title(line: Line) -> bool:
    """Return whether the line is a main heading, excluding linked site names."""
    return (
        line.block == "h1"
        and not line.link_chars
        and (bool(line.frame) or not line.is_furniture)
    )


def _has_main_heading(
    parent: Container | None, child: Container, lines: list[Line]
) -> bool:
    """Return whether `parent` is a page section that starts with its own main heading, which `child` falls under."""
    if (
        parent is None
        or parent.tag in ("", "body")
        or _is_title(lines[child.first_line])
    ):
        return False
    first_line = lines[parent.first_line]
    return _is_title(first_line) and first_line.container is parent


def _find_outermost_wrapper(container: Container) -> Container:
    """Walk up the ancestors, past single-line containers (treated as paragraphs) and wrappers that add no lines."""
    while (parent := container.parent) and parent.tag not in ("", "body"):
        n_lines = container.end_line - container.first_line
        n_parent_lines = parent.end_line - parent.first_line
        if 1 < n_lines < n_parent_lines:
            break
        container = parent
    return container
