"""Parse HTML into text lines with per-line tag counts, using parser events instead of building a DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that begin a new line.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Page layout blocks, as opposed to the paragraphs, lists and tables inside them.
CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags, roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_FEED_CHUNK_CHARS = 1 << 16
# Python rejects integers with thousands of digits, and eight digits already exceed the maximum code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Container:
    """A layout element spanning the lines from `first_line` (inclusive) to `end_line` (exclusive)."""

    tag: str
    classes: str
    parent: "Container | None"
    first_line: int
    end_line: int = 0


@dataclass(slots=True)
class Line:
    """The text of a block, or of a segment between line breaks, with the tag count since the previous line.

    `is_furniture` flags boilerplate. If every element that marks the line as boilerplate could also wrap a whole
    article, `frame` is the innermost such element.
    """

    text: str
    tags: int
    link_chars: int
    block: str
    is_furniture: bool
    container: Container
    article: Container | None
    frame: Container | None


@dataclass(slots=True)
class _Element:
    """An open element and the state that its descendants inherit."""

    tag: str
    block: str = ""
    unread: bool = False
    is_link: bool = False
    is_furniture: bool = False
    container: Container = field(default_factory=lambda: Container("", "", None, 0))
    article: Container | None = None
    frame: Container | None = None


def parse_lines(html: str) -> list[Line]:
    """Return the non-empty lines in document order, with character references decoded and whitespace collapsed."""
    parser, html = _LineParser(), _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)
    for start in range(0, len(html), _FEED_CHUNK_CHARS):
        parser.feed(html[start : start + _FEED_CHUNK_CHARS])
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element("")]
        self._open_counts = Counter()
        self._parts = []
        self._tags = 0
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
        self._tags += 1
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS:
            while (
                (block := self._open[-1].block) == "p"
                or block in HEADING_TAGS
                or tag in _IMPLICITLY_CLOSED_BY.get(block, ())
            ):
                self._close(block)
        self._open.append(self._element(tag, dict(attrs)))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS or tag == "br":
            self._end_line()
        if self._open_counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].is_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do. The base implementation rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.container.end_line = len(self.lines)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        is_boilerplate = tag in BOILERPLATE_TAGS and not (
            tag == "header" and parent.article
        )
        is_hidden = tag in SKIPPED_TAGS
        is_article = tag == "article"
        may_wrap_article = tag in ("article", "form")
        if attributes:
            names = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            ).lower()
            is_boilerplate |= tag not in (
                "html",
                "body",
                "main",
            ) and _has_boilerplate_name(names)
            may_wrap_article |= tag in ("div", "section") and "sidebar" in names
            style = (attributes.get("style") or "").replace(" ", "").lower()
            is_hidden |= (
                "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or "display:none" in style
            )
            is_article |= attributes.get("role") == "article"
        container = parent.container
        if tag in CONTAINER_TAGS:
            container = Container(
                tag, attributes.get("class") or "", container, len(self.lines)
            )
        is_block = tag in BLOCK_TAGS
        wrapper = parent.frame
        if is_boilerplate and is_block:
            wrapper = (
                container
                if may_wrap_article and (parent.frame or not parent.is_furniture)
                else None
            )
        return _Element(
            tag,
            block=tag if is_block else parent.block,
            unread=parent.unread or is_hidden or (is_boilerplate and not is_block),
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            is_furniture=parent.is_furniture or (is_boilerplate and is_block),
            container=container,
            article=container if is_article else parent.article,
            frame=wrapper,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements inside it."""
        while True:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            self._open_counts[element.tag] -= 1
            element.container.end_line = len(self.lines)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            elem = self._open[-1]
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._link_chars,
                    elem.block,
                    elem.is_furniture,
                    elem.container,
                    elem.article,
                    elem.frame,
                )
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _has_boilerplate_name(names: str) -> bool:
    """Return whether a class, id or role marks boilerplate, ignoring article headers and modifiers like `has-nav`."""
    for name in names.split():
        words = re.findall("[a-z]+", name)
        is_article_header = words[-1:] == ["header"] and words[0] in ARTICLE_KEYWORDS
        if (
            BOILERPLATE_KEYWORDS.intersection(words)
            and not is_article_header
            and not {"has", "with", "no"}.intersection(words)
        ):
            return True
    return False
