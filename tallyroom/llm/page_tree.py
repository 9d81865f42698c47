"""Parse a web page into a tree of block elements and a list of text blocks in reading order."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Container elements, which only group others, and the remaining elements that delimit a text block.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = "address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre summary"
_BLOCK_TAGS = (
    CONTAINER_TAGS | HEADING_TAGS | frozenset(f"{_PROSE_TAGS} table th tr ul".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)

# Maps an open element to the start tags that close it without an explicit end tag.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
) | dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"})

# Boilerplate elements are identified by tag, or by a keyword in their class, id or role.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")
# A character reference with enough digits to risk exceeding Python's integer parsing limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
# Classes that describe the article's subject or the page's state, not the element's role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Class prefixes that distinguish an article header from a site header.
_ARTICLE_MARKERS = ("article", "entry", "post")

# Text in more deeply nested elements is attached to their ancestor at this depth.
MAX_DEPTH = 100

# Up to this many sibling containers with the same label get separate nodes. All other repeated siblings are merged.
MAX_SIBLINGS_APART = 8


@dataclass(eq=False, slots=True)
class Node:
    """An element, or several merged sibling ``elements`` with the same label, such as an article's paragraphs."""

    tag: str
    label: str
    parent: "Node | None" = None
    furniture: bool = False
    elements: int = 1
    children: list["Node"] = field(default_factory=list)
    by_label: dict[str, list["Node"]] = field(default_factory=dict)

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and then its ancestors, up to the root."""
        node = self
        while node:
            yield node
            node = node.parent

    def alike(self) -> list["Node"]:
        """Return this node and its siblings with the same label."""
        return self.parent.by_label[self.label] if self.parent else [self]

    def child(self, tag: str, label: str, is_boilerplate: bool) -> "Node":
        siblings = self.by_label.setdefault(label, [])
        if len(siblings) < (MAX_SIBLINGS_APART if tag in CONTAINER_TAGS else 1):
            siblings.append(Node(tag, label, self, is_boilerplate))
            self.children.append(siblings[-1])
        else:
            siblings[-1].elements += 1
        return siblings[-1]


@dataclass(eq=False, slots=True)
class Block:
    """Whitespace-normalised text between two block boundaries or line breaks, with its link character count."""

    text: str
    link_chars: int
    node: Node


@dataclass(eq=False, slots=True)
class Page:
    root: Node
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML, even if malformed, dropping non-visible text and text that the markup identifies as boilerplate."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return Page(builder.root, _remove_boilerplate_blocks(builder.blocks))


def _remove_boilerplate_blocks(blocks: list[Block]) -> list[Block]:
    """Drop blocks inside boilerplate elements.

    An element that wraps ``<main>``, or the headline and most of the text, is kept as layout regardless of its name.
    """
    boilerplate_ancestors = [
        [node for node in block.node.lineage() if node.furniture] for block in blocks
    ]
    chars_by_node = Counter()
    headline_ancestors = set()
    layout_nodes = set()
    for block, ancestors in zip(blocks, boilerplate_ancestors):
        for node in ancestors:
            chars_by_node[node] += len(block.text)
        if block.node.tag == "h1":
            headline_ancestors.update(ancestors)
        if ancestors:
            layout_nodes.update(
                *(node.lineage() for node in block.node.lineage() if node.tag == "main")
            )
    if not any(
        block.node.tag == "h1" and not ancestors
        for block, ancestors in zip(blocks, boilerplate_ancestors)
    ):
        total_chars = sum(len(block.text) for block in blocks)
        layout_nodes.update(
            node for node in headline_ancestors if 2 * chars_by_node[node] > total_chars
        )
    return [
        block
        for block, ancestors in zip(blocks, boilerplate_ancestors)
        if layout_nodes.issuperset(ancestors)
    ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body", "body")
        self.blocks: list[Block] = []
        self._open = [("body", self.root)]
        self._open_tags = Counter()
        self._words: list[str] = []
        self._in_link, self._link_chars = False, 0
        # The tag of the element whose text is being skipped, and the tags that are open inside it.
        self._skipped = None
        self._within_skipped = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped and (
            self._skipped in _NON_CONTENT_TAGS or tag not in _BLOCK_TAGS
        ):
            self._within_skipped[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, dict(attrs))
        elif tag in ("br", "hr"):
            self._end_text()
        elif tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        elif tag in _NON_CONTENT_TAGS or self._is_inline_furniture(dict(attrs)):
            self._skipped, self._within_skipped = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in dict(attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped and self._within_skipped[tag]:
            self._within_skipped[tag] -= 1
            if not self._within_skipped[self._skipped]:
                self._skipped = None
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._end_text()
            while self._close_block() != tag:
                pass
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._words.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do, because the base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_text()

    def _open_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_text()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self._close_block()
        node = self._open[-1][1]
        if len(self._open) <= MAX_DEPTH:
            names = _get_element_names(attributes)
            in_article = (
                self._open_tags["article"]
                or self._open_tags["main"]
                or names.startswith(_ARTICLE_MARKERS)
            )
            is_site_header = not in_article and (
                tag == "header" or names.lower() in ("header", "site-header")
            )
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS
                or is_site_header
                or _is_hidden(attributes)
                or _has_boilerplate_keyword(names)
            )
            node = node.child(
                tag,
                f"{tag} {_SERIAL_NUMBER_PATTERN.sub('', names)}{'!' * is_boilerplate}".strip(),
                is_boilerplate,
            )
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _close_block(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _is_inline_furniture(self, attributes: dict[str, str | None]) -> bool:
        # Skip the keyword check inside <pre>, where syntax highlighters emit spans with a "comment" class.
        return (
            _is_hidden(attributes)
            or not self._open_tags["pre"]
            and _has_boilerplate_keyword(_get_element_names(attributes))
        )

    def _end_text(self) -> None:
        if text := " ".join("".join(self._words).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._open[-1][1])
            )
        self._words, self._link_chars, self._skipped = [], 0, None


def _get_element_names(attributes: dict[str, str | None]) -> str:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    return " ".join(name for name in names if not name.startswith(_MODIFIER_PREFIXES))


def _has_boilerplate_keyword(names: str) -> bool:
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
