"""Parse an HTML page into a flat list of text blocks."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, which start and end a text block. All others are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is not body text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements whose end tag may be omitted, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
# Tags, roles and class name tokens that identify page sections.
ARTICLE_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright dialog footer form masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related search share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
COMMENT_NAMES = frozenset("comment comments discussion replies reply".split())

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_SECTION_NAMES = ARTICLE_NAMES | BOILERPLATE_NAMES | COMMENT_NAMES | {"header"}
# Elements whose content `HTMLParser` treats as raw text in at least one Python version.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)

# Tags that need no repair or decoding: lowercase names and quoted values without HTML entities.
_PLAIN_START_TAG = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][-a-z0-9]*="[^"&]*")*)>')
_PLAIN_ATTRIBUTE = re.compile(r' ([^=]+)="([^"]*)"')
_PLAIN_END_TAG = re.compile(r"</([a-z][a-z0-9]*)>")
_TRUNCATED_TAG = re.compile(r"<[a-zA-Z/!][^>]*\Z")
# Class names such as "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+")


class ElementContext(NamedTuple):
    """Flags that text inherits from its enclosing elements.

    ``is_unread`` marks text to skip, and ``in_furniture`` marks boilerplate sections.
    """

    is_unread: bool = False
    is_link: bool = False
    is_heading: bool = False
    in_article: bool = False
    in_furniture: bool = False
    in_comments: bool = False


class Block(NamedTuple):
    """Text between two block boundaries, with the fraction of its characters inside links."""

    text: str
    words: int
    link_density: float
    setting: ElementContext


def extract_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    Malformed markup is parsed on a best-effort basis. A single ``br`` becomes a space, and two in
    a row end the block.
    """
    parser = _BlockParser()
    parser.feed(html)
    if not _TRUNCATED_TAG.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Stack of open elements as (tag, context, tag of the nearest block element).
        self._open = [("", ElementContext(), "")]
        self._open_tags = defaultdict(int)
        self._parts: list[str] = []
        self._linked = 0
        self._setting: ElementContext | None = None
        self._after_break = False

    def parse_starttag(self, pos: int) -> int:
        """Parse plain tags with a single regex match, falling back to the slower base parser."""
        match = _PLAIN_START_TAG.match(self.rawdata, pos)
        if not match or match[1] in _RAW_TEXT_TAGS:
            return super().parse_starttag(pos)
        tag, attributes = match.groups()
        self.handle_starttag(
            tag, _PLAIN_ATTRIBUTE.findall(attributes) if attributes else []
        )
        return match.end()

    def parse_endtag(self, pos: int) -> int:
        match = _PLAIN_END_TAG.match(self.rawdata, pos)
        if not match or self.cdata_elem:
            return super().parse_endtag(pos)
        self.handle_endtag(match[1])
        return match.end()

    def updatepos(self, start: int, end: int) -> int:
        """Skip line and column tracking, which block extraction does not need."""
        return end

    def handle_starttag(self, tag: str, attrs: list) -> None:
        open_block_tag = self._open[-1][2]
        if tag in IMPLICITLY_CLOSED_BY.get(open_block_tag, ()):
            self.handle_endtag(open_block_tag)
        if tag in IMPLICITLY_CLOSED_BY["a"]:
            self.handle_endtag("a")
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            _, parent_context, block_tag = self._open[-1]
            context = _derive_child_context(parent_context, tag, dict(attrs))
            self._open.append((tag, context, tag if tag in BLOCK_TAGS else block_tag))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if context.is_unread:
            return
        self._parts.append(data)
        if data.strip():
            self._setting, self._after_break = self._setting or context, False
            if context.is_link:
                self._linked += sum(map(len, data.split()))

    def parse_marked_section(self, pos: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. Some versions of the base class fail on it."""
        return self.parse_bogus_comment(pos)

    def end_block(self) -> None:
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, len(words), link_density, self._setting))
        self._parts, self._linked, self._setting = [], 0, None


def _derive_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None]
) -> ElementContext:
    """Derive an element's context from its parent's context, its tag and its attributes.

    Rules are evaluated only where they can apply, since most elements change little or nothing.
    """
    is_skipped, is_link, is_heading, in_article, in_boilerplate, in_comments = parent
    is_block, names = tag in BLOCK_TAGS, {tag}
    is_skipped = is_skipped or tag in SKIPPED_TAGS
    if is_block:
        is_heading = tag in HEADING_TAGS
    if attributes:
        style = (attributes.get("style") or "").replace(" ", "").lower()
        is_skipped = is_skipped or "hidden" in attributes or "display:none" in style
        is_link = is_link or (tag == "a" and "href" in attributes)
        if not attributes.keys().isdisjoint(_NAMING_ATTRIBUTES) and tag not in (
            "html",
            "body",
        ):
            attr_text = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
            names.update(
                map(str.lower, _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", attr_text)))
            )
    is_main = tag == "main" or attributes.get("role") == "main"
    if is_main or not names.isdisjoint(_SECTION_NAMES):
        is_landmark = is_main or tag == "article"
        is_boilerplate = bool(names & BOILERPLATE_NAMES) or (
            "header" in names and not in_article
        )
        block_names = names if is_block else set()
        is_article = is_landmark or (
            bool(block_names & ARTICLE_NAMES) and not is_boilerplate
        )
        is_skipped = is_skipped or (is_boilerplate and not is_block)
        in_article = in_article or is_article
        in_boilerplate = (in_boilerplate and not is_main) or (
            is_boilerplate and not is_landmark
        )
        in_comments = in_comments or bool(block_names & COMMENT_NAMES)
    flags = is_skipped, is_link, is_heading, in_article, in_boilerplate, in_comments
    return parent if flags == parent else ElementContext(*flags)
