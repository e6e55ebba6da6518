"""Extract the main text of web pages using text-to-tag ratios.

Each page is streamed through the standard library's HTML parser, producing one line per text block. Article content
has a high text-to-tag ratio and boilerplate a low one. The ratios are Gaussian-smoothed, so that short lines between
long ones score higher, and split into two clusters. The upper cluster identifies the content regions, which are then
expanded to their enclosing elements so that the article's headings and short paragraphs are retained.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from deedmart.llm.columns import text_or_empty

# Tags grouped by their role in extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset("article body center div html main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre".split(),
    "summary table tbody tfoot th thead tr ul".split(),
)
# Maps a start tag to the open tags it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate, article content, or just layout.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget widgets""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
LAYOUT_WORDS = frozenset("category has no tag with without".split())

SMOOTHING_SIGMA = 1.0
MAX_LINK_DENSITY = 0.5
# An additional region counts as content if it has at least this fraction of the main region's dense text.
MIN_REGION_SHARE = 0.5

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element spanning lines `first` (inclusive) to `stop` (exclusive).

    `furniture` flags boilerplate, and `unseen` flags elements whose text the parser skips.
    """

    tag: str
    parent: "_Element | None"
    first: int
    stop: int = 0
    classes: str | None = None
    furniture: bool = False
    unseen: bool = False


@dataclass(slots=True)
class _Line:
    block: _Element
    pieces: list[str] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    tags: int = 0


class _LineParser(HTMLParser):
    """Convert parser events to text lines, tracking open elements and block spans without building a DOM tree."""

    def __init__(self) -> None:
        super().__init__()
        root = _Element("html", None, 0)
        self.lines: list[_Line] = []
        self.blocks = [root]
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._line = _Line(root)
        self._after_break = False

    def read(self, html: str) -> None:
        # HTMLParser fails on character references with thousands of digits and is quadratic on unterminated tags.
        body, bracket, tail = _OVERLONG_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html
        ).rpartition(">")
        self.feed(body + bracket + re.split(r"<[A-Za-z/!?]", tail, maxsplit=1)[0])
        self.close()
        self._end_line()
        for element in self._open:
            element.stop = len(self.lines)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def parse_comment(self, i: int, report: int = 1) -> int:
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_line()
            while (
                self._line.block.tag == "p"
                or self._line.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._line.block.tag)
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self._line.pieces.append(" ")
            self._after_break = True
        self._line.tags += 1
        if tag in VOID_TAGS:
            return
        element = _Element(
            tag,
            self._line.block,
            len(self.lines),
            unseen=tag in NON_TEXT_TAGS or self._open[-1].unseen,
        )
        if attrs or tag in BOILERPLATE_TAGS:
            self._judge(element, dict(attrs))
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self.blocks.append(element)
            self._line.block = element

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._end_line()
                element.stop = len(self.lines)
                self._line.block = element.parent
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._line.pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open_tags["a"]:
                self._line.link_chars += len(data.strip())

    def _judge(self, element: _Element, attrs: dict[str, str | None]) -> None:
        element.classes = attrs.get("class")
        boilerplate_matches = {element.tag} & BOILERPLATE_TAGS
        for (
            name
        ) in f"{element.classes or ''} {attrs.get('id') or ''} {attrs.get('role') or ''}".split():
            words = {word.lower() for word in _NAME_WORDS.findall(name)}
            if words.isdisjoint(LAYOUT_WORDS):
                boilerplate_matches |= (words & BOILERPLATE_WORDS) - (
                    {"header"} if words & ARTICLE_WORDS else set()
                )
        if (
            self._open_tags["article"]
            or self._open_tags["main"]
            or element.tag in HEADING_TAGS
        ):
            boilerplate_matches.discard("header")
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        element.furniture = (
            bool(boilerplate_matches)
            and not in_code
            and element.tag not in ("html", "body", "main")
        )
        is_hidden = "hidden" in attrs or (
            "style" in attrs and _HIDDEN_STYLE.search(attrs["style"] or "")
        )
        element.unseen = bool(
            element.unseen
            or is_hidden
            or (element.furniture and element.tag not in BLOCK_TAGS)
        )

    def _end_line(self) -> None:
        line = self._line
        if line.pieces:
            line.text = " ".join("".join(line.pieces).split())
            line.pieces.clear()
        if line.text:
            self.lines.append(line)
            self._line = _Line(line.block)


def gaussian_smooth(values: np.ndarray, sigma: float = SMOOTHING_SIGMA) -> np.ndarray:
    """Convolve `values` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Run exact 2-means on `values` with a zero appended, and return the minimum of the upper cluster."""
    sorted_values = np.sort(np.append(values, 0.0))
    lower_sizes = np.arange(1, len(sorted_values))
    centered_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        np.argmax(centered_sums**2 / (lower_sizes * lower_sizes[::-1])) + 1
    ]


def main_text(html: str) -> str:
    """Return a page's article text, with blocks in order, separated by blank lines, and whitespace collapsed."""
    parser = _LineParser()
    parser.read(html)
    lines = parser.lines
    if not lines:
        return ""
    chars, link_chars, tag_counts = np.array(
        [(len(line.text), line.link_chars, line.tags) for line in lines]
    ).T
    non_link_chars = np.maximum(chars - link_chars, 0)
    candidate_mask = _non_boilerplate_mask(parser.blocks, non_link_chars)
    ratios = gaussian_smooth(
        np.log1p(non_link_chars * candidate_mask / np.maximum(tag_counts, 1))
    )
    prose_mask = candidate_mask & (link_chars <= MAX_LINK_DENSITY * chars)
    dense_mask = prose_mask & (ratios >= cluster_threshold(ratios))

    content_mask = np.zeros(len(lines), bool)
    for region in _find_content_regions(parser, non_link_chars * dense_mask):
        content_mask[region] = True
    content_lines = (
        line.text
        for line, is_content, is_prose in zip(
            lines, content_mask & candidate_mask, prose_mask, strict=True
        )
        if is_content and (is_prose or _is_linked_prose(line))
    )
    return "\n\n".join(content_lines)


def _is_linked_prose(line: _Line) -> bool:
    """Return whether a link-heavy line is a title or sentence rather than an item in a link list."""
    return line.block.tag == "h1" or (
        line.block.tag == "p" and line.link_chars < 0.8 * len(line.text)
    )


def _non_boilerplate_mask(
    blocks: list[_Element], non_link_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines outside boilerplate such as menus and ads.

    An element that wraps the article is not treated as boilerplate, regardless of its name.
    """
    main_ancestors, title_ancestors = set(), set()
    for block in blocks:
        ancestors = {"main": main_ancestors, "h1": title_ancestors}.get(block.tag)
        while (
            ancestors is not None and (block := block.parent) and block not in ancestors
        ):
            ancestors.add(block)
    char_offsets = np.append(0, np.cumsum(non_link_chars))
    mask = np.ones(len(non_link_chars), bool)
    for block in blocks:
        if block.furniture and block not in main_ancestors:
            has_most_text = (
                2 * (char_offsets[block.stop] - char_offsets[block.first])
                > char_offsets[-1]
            )
            if not (
                block in title_ancestors
                and has_most_text
                and block.stop - block.first > 2
            ):
                mask[block.first : block.stop] = False
    return mask


def _find_content_regions(
    parser: _LineParser, line_weights: np.ndarray
) -> Iterator[slice]:
    """Yield line slices for the region with the most dense text, comparably scored regions, and matching siblings.

    Regions under the page title or inside `<article>` or `<main>` take precedence over all others.
    """
    block_to_region = _map_blocks_to_regions(parser.blocks)
    titles = [block for block in parser.blocks if block.tag == "h1"]
    title_regions = {
        block_to_region[title]
        for title in titles
        if block_to_region[title].tag not in ("html", "body")
    }
    preferred_blocks = set()
    for block in parser.blocks:
        if (
            block.tag in ("article", "main")
            or block in title_regions
            or block.parent in preferred_blocks
        ):
            preferred_blocks.add(block)

    region_scores: Counter[_Element] = Counter()
    for line_idx in np.flatnonzero(line_weights):
        region_scores[block_to_region[parser.lines[line_idx].block]] += line_weights[
            line_idx
        ]
    regions = [
        region for region in region_scores if region in preferred_blocks
    ] or list(region_scores)
    if not regions:
        return
    best = max(regions, key=region_scores.get)
    for region in regions:
        is_matching_sibling = (region.parent, region.tag, region.classes) == (
            best.parent,
            best.tag,
            best.classes,
        )
        if (
            is_matching_sibling
            or region_scores[region] >= MIN_REGION_SHARE * region_scores[best]
        ):
            yield slice(region.first, region.stop)
    # Include the nearest title and any lead text after it, if it is close to the article or in an enclosing element.
    for title in [title for title in titles if title.first < best.stop][-1:]:
        if best.first - title.stop <= 2 or (
            block_to_region[title] in title_regions
            and block_to_region[title].stop >= best.stop
        ):
            yield slice(
                title.first, title.stop if best.tag == "article" else best.first
            )


def _map_blocks_to_regions(blocks: list[_Element]) -> dict[_Element | None, _Element]:
    """Map each block to its `<article>`, or else its nearest multi-line container, skipping classless sections."""
    block_to_region = {None: blocks[0]}
    for block in blocks:
        parent_region = block_to_region[block.parent]
        is_container = (
            block.tag in CONTAINER_TAGS
            and block.stop - block.first > 1
            and (block.tag != "section" or block.classes)
        )
        is_region = parent_region.tag != "article" and (
            is_container or block.tag in ("article", "main")
        )
        block_to_region[block] = block if is_region else parent_region
    return block_to_region


def extract_main_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace the columns `text` (each page's `main_text`) and `n_chars` (its length in code points).

    Rows are processed independently without a shuffle, so duplicates are preserved and empty input gives empty
    output. Pages that are null, empty or have no article produce an empty string. Malformed markup is parsed on a
    best-effort basis, with no length limit.
    """

    @arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py()) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    text_df = pages_df.withColumn("text", main_text_udf(text_or_empty(html_col)))
    return text_df.withColumn("n_chars", length("text").cast("bigint"))
