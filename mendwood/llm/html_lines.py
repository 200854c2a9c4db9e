"""Strip HTML markup and boilerplate, producing one line per paragraph and blank lines at container boundaries."""

import html
import re
from collections import Counter
from enum import Enum, IntEnum, auto
from typing import NamedTuple

# HTML tags grouped by their role in text layout.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address blockquote br caption dd dl dt figcaption hr li ol p pre summary tr ul".split()
)
CELL_TAGS = frozenset({"td", "th"})
CONTAINER_TAGS = frozenset(
    "article body center details div figure header hgroup html main section table".split()
)
BLOCK_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_TAGS = BLOCK_BOILERPLATE_TAGS | set(
    "button object select svg template".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | BLOCK_BOILERPLATE_TAGS
RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Open elements that each start tag implicitly closes. Any block also closes an open `p`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": CELL_TAGS,
    "th": CELL_TAGS,
    "tr": CELL_TAGS | {"tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog foot footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo recommended related replies reply respond responses share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Keywords that distinguish a content header from the site header.
CONTENT_KEYWORDS = frozenset("article entry post story".split())
# Classes with these prefixes describe the layout around the content, e.g. "has-sidebar".
LAYOUT_PREFIXES = ("has-", "with-", "no-", "layout-", "category-", "tag-")

_ATTRIBUTES = r"""(?:=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=\s*+"[^"]{0,2000}+"|[^>])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW_TEXT_TAG_PATTERN})(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*+>?"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD_BOUNDARY = re.compile(r"[-_]|(?<=[a-z]{2})(?=[A-Z][a-z]{2})|\d{1,3}$")


class BoilerplateStatus(IntEnum):
    """Boilerplate confidence. Forms and keyword matches are only `SUSPECTED`, as some sites wrap articles in them."""

    NO = 0
    SUSPECTED = 1
    CERTAIN = 2


class Region(Enum):
    """The semantic region of a page, as declared by its markup."""

    PAGE = auto()
    MAIN = auto()
    ARTICLE = auto()
    SUSPECT_ARTICLE = auto()


class ElementContext(NamedTuple):
    """Context of an open element: its tag `name`, nearest enclosing `block` and `article` number (0 if none)."""

    name: str = ""
    block: str = ""
    region: Region = Region.PAGE
    article: int = 0
    furniture: BoilerplateStatus = BoilerplateStatus.NO
    in_link: bool = False


class Line(NamedTuple):
    """A line of extracted text, with its non-link character count and element context."""

    text: str
    length: int
    place: ElementContext


BLANK_LINE = Line("", 0, ElementContext())


def _tokenize_labels(labels: str) -> set[str]:
    relevant_labels = (
        label
        for label in labels.split()
        if not label.lower().startswith(LAYOUT_PREFIXES)
    )
    return {
        word.lower()
        for label in relevant_labels
        for word in (label, *_WORD_BOUNDARY.split(label))
    }


def _classify_boilerplate(
    tag: str, attributes: str, parent: ElementContext
) -> BoilerplateStatus:
    """Classify an element by its own tag and attributes. A nested article is treated as a comment or teaser."""
    if tag in BOILERPLATE_TAGS or tag == "article" and parent.article:
        return (
            BoilerplateStatus.SUSPECTED if tag == "form" else BoilerplateStatus.CERTAIN
        )
    if (
        not attributes
        and tag != "header"
        or tag in ("html", "body")
        or parent.block == "pre"
    ):
        return BoilerplateStatus.NO
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    style = values.get("style", "").lower().replace(" ", "")
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        return BoilerplateStatus.CERTAIN
    # Ignore a heading's id, which only repeats the heading text.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    words = _tokenize_labels(" ".join(values.get(key, "") for key in keys))
    is_site_header = (
        "header" in {tag, *words}
        and parent.region is Region.PAGE
        and words.isdisjoint(CONTENT_KEYWORDS)
    )
    return (
        BoilerplateStatus.SUSPECTED
        if is_site_header or words & BOILERPLATE_KEYWORDS
        else BoilerplateStatus.NO
    )


class _LineExtractor:
    """Converts one page's tags and text into lines. An end tag also closes any unclosed descendants."""

    def __init__(self, gap: int):
        self.lines: list[Line] = []
        self._gap = [BLANK_LINE] * gap
        self._open = [ElementContext()]
        self._depth: Counter[str] = Counter()
        self._n_articles = 0
        self._pieces: list[str] = []
        self._link_length = 0

    def text(self, raw: str) -> None:
        if raw and not self._open[-1].furniture:
            self._pieces.append(decoded := html.unescape(raw))
            self._link_length += len(decoded.strip()) if self._open[-1].in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if (
            self._open[-1].block == "p"
            and tag != "br"
            and (tag in BLOCK_TAGS or tag in CELL_TAGS)
        ):
            self.end("p")
        while self._open[-1].block in IMPLIED_END_TAGS.get(tag, ()):
            self.end(self._open[-1].block)
        if tag == self._open[-1].name == "a":
            self.end(tag)
        context = self._place(tag, attributes)
        self._border(context)
        if tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._open.append(context)
            self._depth[tag] += 1

    def end(self, tag: str) -> None:
        target_depth = self._depth[tag] - 1
        if tag in PARAGRAPH_TAGS:
            self.end_line()
        while self._depth[tag] > target_depth >= 0:
            self._border(self._open[-1])
            self._depth[self._open.pop().name] -= 1

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            context = self._open[-1]
            non_link_length = len(text) - self._link_length
            is_mostly_links = non_link_length < self._link_length
            self.lines.append(
                Line(text, 0 if is_mostly_links else non_link_length, context)
            )
        self._pieces, self._link_length = [], 0

    def _place(self, tag: str, attributes: str) -> ElementContext:
        parent = self._open[-1]
        region, article = parent.region, parent.article
        boilerplate = max(
            parent.furniture, _classify_boilerplate(tag, attributes, parent)
        )
        if tag == "main" and not article:
            region = Region.MAIN
            boilerplate = BoilerplateStatus.NO
        elif tag == "article" and boilerplate < BoilerplateStatus.CERTAIN:
            self._n_articles = article = self._n_articles + 1
            region = Region.SUSPECT_ARTICLE if boilerplate else Region.ARTICLE
            boilerplate = BoilerplateStatus.NO
        block = (
            tag
            if tag in BLOCK_TAGS or tag in CELL_TAGS or tag in BOILERPLATE_TAGS
            else parent.block
        )
        in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        return ElementContext(tag, block, region, article, boilerplate, in_link)

    def _border(self, context: ElementContext) -> None:
        """Emit the separator for an element's start or end. Containers add blank lines unless they are boilerplate."""
        if context.name in CELL_TAGS:
            self._pieces.append(" ")
        elif context.name in BLOCK_TAGS:
            self.end_line()
            if context.name in CONTAINER_TAGS and not (
                context.furniture or self.lines[-1:] == [BLANK_LINE]
            ):
                self.lines += self._gap


def extract_lines(page: str, gap: int) -> list[Line]:
    """Strip a page's markup and return its text lines, with `gap` blank lines between containers."""
    extractor, position = _LineExtractor(gap), 0
    for markup in _MARKUP.finditer(page):
        extractor.text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            extractor.end(markup["name"].lower())
        elif markup["name"]:
            extractor.start(markup["name"].lower(), markup["attributes"])
    extractor.text(page[position:])
    extractor.end_line()
    return extractor.lines
