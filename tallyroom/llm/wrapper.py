"""Wrapper induction and article extraction for the pages of a site.

Page trees are incrementally aligned and merged into a wrapper using simple tree matching (Yang, 1991). Each wrapper
slot collects statistics on the text aligned to it. Constant text is classified as template, link-heavy slots as menus,
and the rest as content. The article is the part of the content with the most prose under the headline.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from xxhash import xxh64_intdigest

from tallyroom.llm.page_tree import CONTAINER_TAGS, HEADING_TAGS, Block, Node, Page

# To count as template, a text must fill its slot on these fractions of the slot's pages and of all pages, respectively.
TEMPLATE_SLOT_FRACTION = 0.8
TEMPLATE_SITE_FRACTION = 0.3

# Two pages suffice to classify a constant slot as template. Varying text needs more support to rule out coincidence.
MIN_SUPPORT_PAGES = 5

MENU_LINK_DENSITY = 0.7

# A slot has rotating text if its distinct texts appear on at least this many pages on average.
MIN_ROTATING_OCCURRENCES = 2

# A body is paragraph-based if its <p> children hold more than this many times the text of its text-only <div> children.
PARAGRAPHS_OVER_BOXES = 5

# The text under the headline is the article, unless it scores below this fraction of the page's top prose score.
MIN_HEADED_FRACTION = 0.2


@dataclass(slots=True)
class SlotStats:
    """Slot counts: the ``articles`` that fill it, its distinct texts (``variety``) and their occurrences (``uses``).

    ``texts`` maps each text hash to its occurrence count. Texts too rare on the site to be template may be omitted.
    """

    site_articles: int = 0
    articles: int = 0
    variety: int = 0
    uses: int = 0
    texts: Mapping[int, int] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class Slot:
    """A node in the wrapper tree, with statistics on the page text aligned to it."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    tally: SlotStats = field(default_factory=SlotStats)
    chars: int = 0
    link_chars: int = 0


@dataclass(slots=True)
class Matching:
    """A maximum top-down matching of two trees: its size and the matched child pairs, by index."""

    size: int
    pairs: dict[int, tuple[int, "Matching"]]


def match_trees(node: Node, slot: Slot) -> Matching:
    """Run simple tree matching: pair children with equal labels, in order, maximizing the matched descendants."""
    slot_labels = {child.label for child in slot.children}
    node_children = [
        (idx, child)
        for idx, child in enumerate(node.children)
        if child.label in slot_labels
    ]
    slot_children = [
        (idx, child)
        for idx, child in enumerate(slot.children)
        if child.label in node.by_label
    ]
    child_matchings = {}
    best = [[0] * (len(slot_children) + 1) for _ in range(len(node_children) + 1)]
    for i in reversed(range(len(node_children))):
        for j in reversed(range(len(slot_children))):
            best[i][j] = max(best[i + 1][j], best[i][j + 1])
            if node_children[i][1].label == slot_children[j][1].label:
                child_matchings[i, j] = match_trees(
                    node_children[i][1], slot_children[j][1]
                )
                best[i][j] = max(
                    best[i][j], child_matchings[i, j].size + best[i + 1][j + 1]
                )

    pairs, i, j = {}, 0, 0
    while best[i][j]:
        if (i, j) in child_matchings and best[i][j] == child_matchings[
            i, j
        ].size + best[i + 1][j + 1]:
            pairs[node_children[i][0]] = slot_children[j][0], child_matchings[i, j]
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return Matching(1 + best[0][0], pairs)


class SiteWrapper:
    """The shared structure induced from a set of pages of one site. Duplicate articles are counted once."""

    def __init__(self, pages: Sequence[Page]):
        root = Slot("body")
        self._slot_of: dict[Node, Slot] = {}
        for page in pages:
            self._absorb(page.root, root, match_trees(page.root, root))
        self._pages = list(
            {
                tuple(block.text for block in page.blocks): page for page in pages
            }.values()
        )
        for page in self._pages:
            self._count_chars(page)

        # Deduplicating by headline and body requires a first pass that treats every page as a distinct article.
        self._article_of = {page: i for i, page in enumerate(self._pages)}
        self._learn(self._own_tallies())
        self._article_of = {page: self._identity(page) for page in self._pages}
        if len(set(self._article_of.values())) < len(self._pages):
            self._learn(self._own_tallies())

    def uses(self) -> list[tuple[int, int, int]]:
        """Return the (slot path, text, article) hashes of each text occurrence, for site-wide aggregation."""
        paths = self._paths()
        return [
            (paths[slot], text_hash, article_id)
            for slot, uses in self._uses_by_slot().items()
            for text_hash, article_id in uses
        ]

    def adopt(self, stats_by_path: Mapping[int, SlotStats]) -> None:
        """Replace the statistics from this wrapper's own pages with site-wide statistics keyed by slot path."""
        self._learn(
            {
                slot: stats_by_path[path]
                for slot, path in self._paths().items()
                if path in stats_by_path
            }
        )

    def article(self, page: Page) -> list[str]:
        """Extract the article's text blocks from one of the wrapper's pages."""
        content = self._content(page)
        if not (prose_scores := self._richness(content)):
            return [block.text for block in content]
        headline = self._headline(content, prose_scores)
        body, scope = _find_body_and_scope(headline, prose_scores)
        return [
            block.text
            for block in self._without_insets(
                _select_article_blocks(content, headline, body, scope), body
            )
        ]

    def _identity(self, page: Page) -> int:
        """Fingerprint the headline and the body's own prose, which are stable when surrounding containers change."""
        content, blocks = self._content(page), page.blocks
        if prose_scores := self._richness(content):
            headline = self._headline(content, prose_scores)
            body, _ = _find_body_and_scope(headline, prose_scores)
            blocks = [
                block
                for block in blocks
                if block is headline or _find_prose_container(block.node) is body
            ]
        return _hash_text("\n".join(block.text for block in blocks))

    def _richness(self, content: list[Block]) -> dict[Node, float]:
        """Score each container by its slot's mean prose length, so a short article still outranks a long comment."""
        char_counts = _count_prose_chars_by_container(content)
        return {
            container: self._usual_prose.get(self._slot_of[container], count)
            for container, count in char_counts.items()
        }

    def _headline(
        self, content: list[Block], prose_scores: dict[Node, float]
    ) -> Block | None:
        """Return the <h1> that varies most across the site, or else a heading just before the top-scoring container."""
        top_container = max(prose_scores, key=prose_scores.get)
        start = next(
            i
            for i, block in enumerate(content)
            if top_container in block.node.lineage()
        )
        nearest_first = content[start::-1] + content[start + 1 :]
        if titles := [block for block in nearest_first if block.node.tag == "h1"]:
            return max(
                titles, key=lambda block: self._slot_of[block.node].tally.variety
            )
        return (
            content[start - 1]
            if start and content[start - 1].node.tag in HEADING_TAGS
            else None
        )

    def _without_insets(self, blocks: list[Block], body: Node) -> list[Block]:
        """Filter out ads and comments using structural heuristics.

        An ad rotates through a few texts, or is a text-only <div> among paragraphs. Comments are repeated records
        after the body.
        """
        body_indices = [
            i
            for i, block in enumerate(blocks)
            if _find_prose_container(block.node) is body
        ]
        chars_by_tag = Counter()
        for slot in self._slot_of[body].children:
            chars_by_tag[_get_slot_tag(slot)] += slot.chars
        has_paragraphs = chars_by_tag["p"] > PARAGRAPHS_OVER_BOXES * chars_by_tag["div"]
        body_lineage = set(body.lineage())

        def is_ad_or_comment(index: int, node: Node) -> bool:
            containers = [
                ancestor
                for ancestor in node.lineage()
                if _is_container(ancestor) and ancestor not in body_lineage
            ]
            if not containers or containers[-1] in body.alike() or node.tag == "h1":
                return False
            return (
                _has_rotating_text(self._slot_of[node])
                or (
                    index > body_indices[0]
                    and has_paragraphs
                    and node.tag == "div"
                    and node.parent is body
                    and not node.children
                )
                or (
                    index > body_indices[-1]
                    and any(
                        self._is_record(part)
                        for container in containers
                        for part in (container, *container.children)
                    )
                )
            )

        return [
            block
            for i, block in enumerate(blocks)
            if not is_ad_or_comment(i, block.node)
        ]

    def _is_record(self, node: Node) -> bool:
        """Return whether the node is a repeated container with children, none of which is a section heading."""
        if (
            node.tag == "td"
            or not _is_container(node)
            or any(child.tag in ("h2", "h3") for child in node.children)
        ):
            return False
        slots = [
            slot
            for slot in self._slot_of[node.parent].children
            if slot.label == node.label and slot.children
        ]
        return bool(node.children) and len(slots) * node.elements > 1

    def _absorb(self, node: Node, slot: Slot, matching: Matching) -> None:
        """Map each node in the subtree to a slot. An unmatched node gets a new slot after its previous sibling's."""
        self._slot_of[node] = slot
        merged, next_index = [], 0
        for i, child in enumerate(node.children):
            if i in matching.pairs:
                slot_index, child_matching = matching.pairs[i]
                merged += slot.children[next_index : slot_index + 1]
                next_index = slot_index + 1
            else:
                child_matching = Matching(1, {})
                merged.append(Slot(child.label))
            self._absorb(child, merged[-1], child_matching)
        slot.children = merged + slot.children[next_index:]

    def _count_chars(self, page: Page) -> None:
        for block in page.blocks:
            slot = self._slot_of[block.node]
            slot.chars += len(block.text)
            slot.link_chars += block.link_chars

    def _uses_by_slot(self) -> dict[Slot, set[tuple[int, int]]]:
        uses = defaultdict(set)
        for page, article_id in self._article_of.items():
            for block in page.blocks:
                uses[self._slot_of[block.node]].add(
                    (_hash_text(block.text), article_id)
                )
        return uses

    def _own_tallies(self) -> dict[Slot, SlotStats]:
        site_articles = len(
            {article_id for page, article_id in self._article_of.items() if page.blocks}
        )
        stats_by_slot = {}
        for slot, uses in self._uses_by_slot().items():
            text_counts = Counter(text_hash for text_hash, _ in uses)
            stats_by_slot[slot] = SlotStats(
                site_articles,
                len({article_id for _, article_id in uses}),
                len(text_counts),
                len(uses),
                text_counts,
            )
        return stats_by_slot

    def _learn(self, stats_by_slot: Mapping[Slot, SlotStats]) -> None:
        for slot, stats in stats_by_slot.items():
            slot.tally = stats
        self._template = {
            slot: _find_template_text_hashes(slot)
            for slot in set(self._slot_of.values())
        }

        total_chars, occurrences = Counter(), Counter()
        for page in self._pages:
            for container, char_count in _count_prose_chars_by_container(
                self._content(page)
            ).items():
                total_chars[self._slot_of[container]] += char_count
                occurrences[self._slot_of[container]] += 1
        self._usual_prose = {
            slot: total_chars[slot] / occurrences[slot] for slot in occurrences
        }

    def _paths(self) -> dict[Slot, int]:
        """Key each slot by a hash of its most common path, so an extra container on one page changes no other keys."""
        node_paths = {None: 0}
        path_counts = defaultdict(Counter)
        for node, slot in self._slot_of.items():
            node_paths[node] = _hash_text(
                f"{node_paths[node.parent]} {node.alike().index(node)} {node.label}"
            )
            path_counts[slot][node_paths[node]] += 1
        slot_paths, slots_per_path = {}, Counter()
        for slot in sorted(path_counts, key=lambda slot: -path_counts[slot].total()):
            most_common_path = max(sorted(path_counts[slot]), key=path_counts[slot].get)
            slot_paths[slot] = _hash_text(
                f"{most_common_path} {slots_per_path[most_common_path]}"
            )
            slots_per_path[most_common_path] += 1
        return slot_paths

    def _content(self, page: Page) -> list[Block]:
        def is_content(block: Block) -> bool:
            slot = self._slot_of[block.node]
            is_menu = (
                slot.link_chars > MENU_LINK_DENSITY * slot.chars
                and block.node.tag != "h1"
            )
            # Keep the title and body text of an <article> element, no matter how many articles share them.
            is_article_text = (
                _has_varying_text(slot) or block.node.tag == "h1"
            ) and _find_prose_container(block.node).tag == "article"
            return not is_menu and (
                is_article_text or _hash_text(block.text) not in self._template[slot]
            )

        return list(filter(is_content, page.blocks))


def _hash_text(text: str) -> int:
    """Return a 63-bit hash, which fits in a signed bigint column."""
    return xxh64_intdigest(text.encode(errors="surrogatepass")) >> 1


def _find_template_text_hashes(slot: Slot) -> set[int]:
    stats = slot.tally
    min_support = (
        MIN_SUPPORT_PAGES
        if _has_varying_text(slot) or _get_slot_tag(slot) == "h1"
        else 2
    )
    threshold = max(
        min_support,
        TEMPLATE_SLOT_FRACTION * stats.articles,
        TEMPLATE_SITE_FRACTION * stats.site_articles,
    )
    return {text_hash for text_hash, count in stats.texts.items() if count >= threshold}


def _has_varying_text(slot: Slot) -> bool:
    return slot.tally.uses < slot.tally.articles * slot.tally.variety


def _has_rotating_text(slot: Slot) -> bool:
    return (
        slot.tally.articles >= MIN_SUPPORT_PAGES
        and slot.tally.uses >= MIN_ROTATING_OCCURRENCES * slot.tally.variety
    )


def _get_slot_tag(slot: Slot) -> str:
    return slot.label.partition(" ")[0]


def _is_container(node: Node) -> bool:
    return node.tag in CONTAINER_TAGS or node.tag == "li" and bool(node.children)


def _find_prose_container(node: Node) -> Node:
    """Return the nearest container at or above the node. Repeated text-only containers are treated as paragraphs."""
    while node.parent and not (
        _is_container(node) and (node.children or len(node.alike()) == 1)
    ):
        node = node.parent
    return node


def _count_prose_chars_by_container(content: list[Block]) -> Counter:
    """Count each container's characters outside headings and links, averaged over its elements."""
    char_counts = Counter()
    for block in content:
        if block.node.tag not in HEADING_TAGS:
            container = _find_prose_container(block.node)
            char_counts[container] += (
                len(block.text) - block.link_chars
            ) / container.elements
    return char_counts


def _select_article_blocks(
    content: list[Block], headline: Block | None, body: Node, scope: Node
) -> list[Block]:
    """Return the body's blocks, along with any lead-in and continuation blocks."""
    body = next((node for node in body.lineage() if node.tag == "article"), body)
    # Unnamed sibling containers are layout, whereas sibling sections and named containers are parts of one article.
    include_siblings = body.tag != "article" and (
        body.tag == "section" or body.label != body.tag
    )
    body_nodes = set(body.alike() if include_siblings else [body])
    lineage_in_scope = set(body.lineage()) - set(
        scope.parent.lineage() if scope.parent else ()
    )

    in_body = [not body_nodes.isdisjoint(block.node.lineage()) for block in content]
    body_start = in_body.index(True)
    start = min(content.index(headline), body_start) if headline else body_start
    return [
        block
        for i, block in enumerate(content[start:], start)
        if i < body_start
        or in_body[i]
        or _find_prose_container(block.node) in lineage_in_scope
    ]


def _find_body_and_scope(
    headline: Block | None, prose_scores: dict[Node, float]
) -> tuple[Node, Node]:
    """Return the article body's container and the nearest element that also contains the headline."""
    top_container = max(prose_scores, key=prose_scores.get)
    for scope in headline.node.lineage() if headline else ():
        candidate = max(
            (node for node in prose_scores if scope in node.lineage()),
            key=prose_scores.get,
            default=None,
        )
        if candidate and (
            scope.tag == "article"
            or prose_scores[candidate]
            >= MIN_HEADED_FRACTION * prose_scores[top_container]
        ):
            return candidate, scope
    return top_container, top_container
