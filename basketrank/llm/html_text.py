"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Pages are streamed through the standard library's HTML parser without building a DOM. Each text
block is treated as a line, whose ratio is its number of prose characters per tag. The ratios are
Gaussian-smoothed and clustered into high and low. A page region is classified as content if most of
its prose is in high-ratio lines. Classifying by region preserves an article's headings and short
paragraphs.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.llm.arrays import split_batches
from basketrank.llm.documents import N_CHARS, TEXT

PAGE_ID, URL, HTML = "page_id", "url", "html"

# Elements without content or end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not extracted.
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements that typically hold the boilerplate around an article.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Elements that define a page region.
_REGION_TAGS = set("article div main section td".split())
# Elements that start and end a line.
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _REGION_TAGS
    | set(
        "address blockquote body caption center dd details dl dt fieldset figcaption figure h1 h2 h3 "
        "h4 h5 h6 hr html li ol p pre summary table th tr ul".split()
    )
)
# Elements implicitly closed by a sibling with the same tag.
_SIBLING_CLOSED_TAGS = set("a dd dt li td th tr".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Classes that describe a layout or a topic, such as "has-sidebar", not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Weight applied to prose inside an article or main element.
_ARTICLE_WEIGHT = 4
# Lines above this link density are treated as navigation, unless they are headings.
_MAX_LINK_DENSITY = 0.8
_FEED_CHARS = 1 << 16


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Map each ``page_id, url, html`` row to ``page_id, url, text, n_chars`` without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null, empty and boilerplate-only pages yield empty text. Malformed
    markup is parsed on a best-effort basis, and long pages are not truncated. A ratio equal to the
    threshold counts as high. Duplicate rows and null ids or URLs pass through, other columns are
    dropped, and empty input produces no rows.

    :param sigma: standard deviation of the Gaussian smoothing kernel, in lines.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, not {sigma}")

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, HTML, 4 << 20):
            texts = [extract_page_text(html, sigma) for html in batch[HTML].to_pylist()]
            yield batch.drop_columns(HTML).append_column(
                TEXT, pa.array(texts, pa.string())
            )

    raw = pages.select(PAGE_ID, URL, F.coalesce(HTML, F.lit("")).alias(HTML))
    extracted = raw.mapInArrow(
        extract_partition, raw.withColumnRenamed(HTML, TEXT).schema
    )
    return extracted.withColumn(N_CHARS, F.length(TEXT).cast("long"))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the text of a single page's content regions."""
    lines = _discount_boilerplate(_LineReader().read(html))
    weights = np.array(
        [line.prose * (_ARTICLE_WEIGHT if line.in_article else 1) for line in lines]
    )
    if not weights.any():
        return ""
    ratios = weights / [max(line.n_tags, 1) for line in lines]
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = find_ratio_threshold(smoothed[weights > 0])
    regions = [line.region for line in lines]
    mostly_high = (
        np.bincount(regions, np.where(smoothed >= threshold, weights, -weights)) >= 0
    )
    # Require one high unsmoothed ratio, so a region cannot qualify through its neighbours alone.
    is_content = mostly_high & (np.bincount(regions, ratios >= threshold) > 0)
    return "\n\n".join(
        line.text for line in lines if line.prose and is_content[line.region]
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def find_ratio_threshold(ratios: np.ndarray) -> float:
    """Find the threshold between low and high ratios using k-means (k=2) on a log scale.

    The low centroid is fixed at 0, so a page that is all prose is not split into two clusters.
    """
    log_ratios, threshold = np.log1p(ratios), 0.0
    while (midpoint := log_ratios[log_ratios >= threshold].mean() / 2) > threshold:
        threshold = midpoint
    return np.expm1(threshold)


class _Line(NamedTuple):
    """A block of text. ``prose`` is its non-whitespace character count, or 0 for navigation.

    ``furniture`` is the number of enclosing elements that look like boilerplate.
    """

    text: str
    prose: int
    n_tags: int
    region: int
    in_article: bool
    furniture: int
    is_headline: bool


def _discount_boilerplate(lines: list[_Line]) -> list[_Line]:
    """Return the lines with ``prose`` set to 0 for those inside boilerplate.

    Some pages wrap everything in a form, or in a container named after its sidebar. An article in
    such a wrapper is kept if it has the page's headline and more prose than all non-boilerplate
    lines combined.
    """

    def count_prose_chars(mask: list[bool]) -> int:
        return sum(line.prose for line in compress(lines, mask))

    keep_mask = [not line.furniture for line in lines]
    headlines = [line for line in lines if line.is_headline]
    article_keys = [
        (line.region, line.furniture) for line in headlines if line.in_article
    ]
    if article_keys and all(line.furniture for line in headlines):
        article_mask = [
            (line.region, line.furniture) == article_keys[0] for line in lines
        ]
        keep_mask = max(keep_mask, article_mask, key=count_prose_chars)
    return [
        line if keep else line._replace(prose=0) for line, keep in zip(lines, keep_mask)
    ]


@dataclass(slots=True)
class _OpenElement:
    """An open element and the parser state that applies to its text."""

    tag: str = ""
    region: int = 0
    in_article: bool = False
    in_link: bool = False
    furniture: int = 0
    unseen: bool = False


class _LineReader(HTMLParser):
    """Converts parser events into lines, tracking only the stack of open elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._lines: list[_Line] = []
        self._scopes = [_OpenElement()]
        self._open = Counter()
        self._parts: list[str] = []
        self._n_tags = self._link_chars = self._n_regions = 0

    def read(self, html: str) -> list[_Line]:
        for start in range(html.startswith("\ufeff"), len(html), _FEED_CHARS):
            self.feed(html[start : start + _FEED_CHARS])
        self.close()
        self._end_line()
        return self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and (
            not self._scopes[-1].unseen or self._scopes[-1].tag == "p"
        ):
            self._end_line()
            self._leave("p")
        if tag in _SIBLING_CLOSED_TAGS and self._scopes[-1].tag == tag:
            self._leave(tag)
        self._n_tags += not self._scopes[-1].unseen
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS:
            self._enter(tag, {name: (value or "").lower() for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._leave(tag)
        self._n_tags += not self._scopes[-1].unseen

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.unseen:
            self._parts.append(data)
            self._link_chars += len("".join(data.split())) if scope.in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Browsers read "<![" as the start of a comment; the base class may raise instead.
        return self.parse_bogus_comment(start, report)

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._scopes[-1]
        is_main = tag == "main" or attrs.get("role") == "main"
        is_article_header = tag == "header" and parent.in_article
        has_keyword = tag not in ("html", "body") and _has_boilerplate_attrs(attrs)
        is_boilerplate = has_keyword or (
            tag in _BOILERPLATE_TAGS and not is_article_header
        )
        hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        starts_region = tag in _REGION_TAGS and not parent.in_article
        self._n_regions += starts_region
        self._open[tag] += 1
        self._scopes.append(
            _OpenElement(
                tag,
                self._n_regions if starts_region else parent.region,
                parent.in_article or is_main or tag == "article",
                parent.in_link or (tag == "a" and "href" in attrs),
                0 if is_main else parent.furniture + is_boilerplate,
                parent.unseen
                or hidden
                or tag in _IGNORED_TAGS
                or (has_keyword and tag not in _BLOCK_TAGS),
            )
        )

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            self._open[self._scopes.pop().tag] -= 1

    def _end_line(self) -> None:
        if words := "".join(self._parts).split():
            text, scope = " ".join(words), self._scopes[-1]
            n_chars = len(text) - len(words) + 1
            is_heading = any(self._open[f"h{level}"] for level in range(1, 7))
            is_navigation = (
                self._link_chars > _MAX_LINK_DENSITY * n_chars and not is_heading
            )
            context = (
                scope.region,
                scope.in_article,
                scope.furniture,
                self._open["h1"] > 0,
            )
            self._lines.append(
                _Line(text, 0 if is_navigation else n_chars, self._n_tags, *context)
            )
            self._n_tags = 0
        self._parts, self._link_chars = [], 0


def _has_boilerplate_attrs(attrs: dict[str, str]) -> bool:
    values = " ".join(
        [attrs[name] for name in ("class", "id", "role") if name in attrs]
    )
    words = (
        re.findall("[a-z0-9]+", _MODIFIER_CLASS_PATTERN.sub("", values))
        if values
        else ()
    )
    return not _BOILERPLATE_KEYWORDS.isdisjoint(words)
