"""Wrapper induction: infer a template from a few pages of one host and extract their articles.

Each page's DOM tree is aligned with the template by simple tree matching (Yang, "Identifying
Syntactic Differences Between Two Programs"), and unmatched nodes are inserted as new slots. Text
that is constant in its slot is boilerplate; varying text is content. Since teasers and ads also
vary, the article is the region of slots that contains most of the varying prose.

Texts are counted by slot path, which is stable across all templates of a host.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import cached_property
from operator import attrgetter
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tallyard.llm.dom import HEADING_TAGS, PROSE_TAGS, Block, Node, Page

# Text is boilerplate if it occurs on these shares of the pages that fill its slot and of all pages.
BOILERPLATE_SLOT_SHARE = 0.6
BOILERPLATE_OVERALL_SHARE = 0.25
# Prose surrounded by varying text must occur on more pages to count as boilerplate.
BOILERPLATE_IN_CONTENT_THRESHOLD = 3
# A slot whose texts repeat this often on average holds rotating content, such as ads.
ROTATION_REPEATS = 3
# Minimum share of pages for a rotating text. On a large host, rarer texts recur by chance.
RECURRING_SHARE = 1 / 32
MENU_LINK_SHARE = 0.7

# Weight multipliers for blocks in an article element and in the first container after the headline.
_ARTICLE_BONUS = 2
_HEADLINE_BONUS = 3
# Repeated text in an article element may be the same article served under several URLs.
_BOILERPLATE_ARTICLE_WEIGHT = 0.1

# Tree matching is quadratic, so the children of larger subtrees are matched by label instead.
_MAX_MATCH_DEPTH = 60
_MAX_MATCH_CHILDREN = 40
_MAX_MATCH_NODES = 1000

Alignment = list[tuple[Node, Node, "Alignment"]]
SlotTexts = list[tuple[int, bool, list[tuple[int, int]]]]
# Tuples of (block, path hash, text hash).
_HashedBlocks = list[tuple[Block, int, int]]


def simple_tree_matching(first: Node, second: Node) -> tuple[int, Alignment]:
    """Return the weight and child alignment of the best order-preserving top-down matching.

    Nodes match if they have the same tag, and weigh more if they also have the same names.
    """
    if first.tag != second.tag or first.is_furniture != second.is_furniture:
        return 0, []
    row: list[tuple[int, Alignment]] = [(0, [])] * (len(second.children) + 1)
    for left in first.children:
        prev_row, row = row, [(0, [])]
        for col, right in enumerate(second.children):
            weight, child_pairs = simple_tree_matching(left, right)
            best_skip = (
                row[col] if row[col][0] > prev_row[col + 1][0] else prev_row[col + 1]
            )
            total, pairs = prev_row[col]
            is_better = total + weight > best_skip[0]
            row.append(
                (total + weight, [*pairs, (left, right, child_pairs)])
                if is_better
                else best_skip
            )
    return row[-1][0] + (3 if first.names == second.names else 1), row[-1][1]


class BoilerplateKeys(NamedTuple):
    """Keys of boilerplate texts, counted per page and per article (near-duplicates count once)."""

    by_page: set[int]
    by_article: set[int]


class PageTemplate:
    """A template induced from a set of pages. Pages with identical text count once.

    `boilerplate_keys` covers the whole host. If omitted, boilerplate is detected from these pages
    alone and near-duplicates are not recognised. Tree alignment and slot weights are computed lazily.
    """

    def __init__(
        self, pages: list[Page], boilerplate_keys: BoilerplateKeys | None = None
    ):
        self._pages = pages
        self._blocks = {page: _filter_content_blocks(page) for page in pages}
        self._weighed: tuple[dict[Node, float], set[Node]] | None = None

        by_page, by_article = boilerplate_keys or _detect_boilerplate(self._distinct)
        self._constants = self._blocks_with(by_page)
        # Text inside an article is boilerplate only if other articles also repeat it.
        article_blocks = (
            block for page in pages if self._constants for block in self.story(page)
        )
        boilerplate = self._constants.difference(article_blocks) | self._blocks_with(
            by_article
        )
        if boilerplate != self._constants:
            self._constants, self._weighed = boilerplate, None

    def article(self, page: Page) -> str:
        """Extract the article text from one of the template's pages, one block per line."""
        content_node = self._core(page)
        headline = self._headline(page)
        _, varying_slots = self._weigh_all()
        is_static = self._slot[_get_content_region(content_node)] not in varying_slots
        return "\n".join(
            block.text
            for block in self._region_blocks(page, content_node, headline)
            if block is headline or is_static or self._varies(block)
        )

    def story(self, page: Page) -> list[Block]:
        """Return the blocks of the headline's article or top-weighted region, with boilerplate."""
        headline = self._headline(page)
        h1_blocks = (block for block in self._blocks[page] if block.node.tag == "h1")
        article_nodes = (
            block.node.article for block in ([headline] if headline else h1_blocks)
        )
        content_node = next(filter(None, article_nodes), None) or self._core(page)
        return self._region_blocks(page, content_node, headline)

    def slot_texts(self, page: Page) -> SlotTexts:
        """Return `slot_texts` for one of the template's pages, reusing its cached block hashes."""
        return _group_by_slot(self._hashed[page])

    @cached_property
    def _hashed(self) -> dict[Page, _HashedBlocks]:
        return {
            page: _with_path_hashes(page, blocks)
            for page, blocks in self._blocks.items()
        }

    @cached_property
    def _distinct(self) -> list[Page]:
        by_text = {
            tuple(block.text for block in self._blocks[page]): page
            for page in self._pages
        }
        return list(by_text.values())

    @cached_property
    def _slot(self) -> dict[Node, Node]:
        template = Node("body")
        return dict(
            pair for page in self._pages for pair in self._graft(template, page.root)
        )

    def _blocks_with(self, keys: set[int]) -> set[Block]:
        pages = self._hashed.values() if keys else ()
        return {
            block
            for hashed in pages
            for block, slot, text_hash in hashed
            if slot ^ text_hash in keys
        }

    def _region_blocks(
        self, page: Page, content_node: Node, headline: Block | None
    ) -> list[Block]:
        region = set(_get_content_region(content_node).subtree())
        comment_nodes = self._appendages(page, content_node)
        blocks = [
            block
            for block in self._blocks[page]
            if block is headline or block.node in region
        ]
        while blocks and blocks[-1].node in comment_nodes:
            blocks.pop()
        return blocks

    @staticmethod
    def _graft(template: Node, root: Node) -> Iterator[tuple[Node, Node]]:
        """Yield (node, slot) for every node of a page, inserting missing slots into the template."""
        large_subtrees = _find_large_subtrees(root)
        stack: list[tuple[Node, Node, Alignment | None]] = [(template, root, None)]
        while stack:
            slot, node, alignment = stack.pop()
            yield node, slot
            if not node.children:
                continue
            if node in large_subtrees:
                alignment = [
                    (*pair, None) for pair in _match_children_by_label(slot, node)
                ]
            elif alignment is None:
                alignment = simple_tree_matching(slot, node)[1]
            stack += alignment
            if len(alignment) == len(node.children):
                continue

            matches = {child: child_slot for child_slot, child, _ in alignment}
            slot_groups = {
                None: [],
                **{child_slot: [child_slot] for child_slot in slot.children},
            }
            anchor = None
            for child in node.children:
                if child in matches:
                    anchor = matches[child]
                else:
                    slot_groups[anchor].append(
                        Node(child.tag, child.names, slot, child.is_furniture)
                    )
                    stack.append((slot_groups[anchor][-1], child, []))
            slot.children = [
                child_slot for group in slot_groups.values() for child_slot in group
            ]

    def _varies(self, block: Block) -> bool:
        return block not in self._constants

    def _headline(self, page: Page) -> Block | None:
        """Return the heading that the title starts with, or else the first non-boilerplate h1."""
        headings = [
            block for block in self._blocks[page] if block.node.tag in HEADING_TAGS
        ]
        for block in headings:
            if page.title.startswith(block.text) and (
                self._varies(block) or block.node.article
            ):
                return block
        return next(
            (
                block
                for block in headings
                if block.node.tag == "h1" and self._varies(block)
            ),
            None,
        )

    def _weigh_all(self) -> tuple[dict[Node, float], set[Node]]:
        """Return the weight of each slot and the set of slots that contain varying text."""
        if self._weighed is None:
            self._weighed = defaultdict(float), set()
            for page in self._distinct:
                self._weigh(page, *self._weighed)
        return self._weighed

    def _weigh(
        self, page: Page, slot_weights: dict[Node, float], varying_slots: set[Node]
    ) -> None:
        """Add the weight of the prose directly inside each container to that container's slot."""
        weights: dict[Node, float] = defaultdict(float)
        headline = self._headline(page)
        is_after_headline = False
        lead_container = None
        for block in self._blocks[page]:
            weight = len(block.text) * (1 - block.link_share)
            container = _find_container(block.node)
            in_article = block.node.article is not None
            if self._varies(block):
                _add_with_ancestors(varying_slots, self._slot[block.node])
                weights[container] += weight * (_ARTICLE_BONUS if in_article else 1)
                if (
                    is_after_headline
                    and lead_container is None
                    and container is not block.node
                ):
                    lead_container = container
            elif in_article:
                weights[container] += weight * _BOILERPLATE_ARTICLE_WEIGHT
            is_after_headline |= block is headline
        for container, weight in weights.items():
            bonus = _HEADLINE_BONUS if container is lead_container else 1
            slot_weights[self._slot[container]] += weight * bonus

    def _core(self, page: Page) -> Node:
        """Return the page's main content node: the one whose slot has the highest weight."""
        weights, _ = self._weigh_all()
        return max(page.root.subtree(), key=lambda node: weights[self._slot[node]])

    def _appendages(self, page: Page, content_node: Node) -> set[Node]:
        """Return the nodes in repeated containers that differ from the content, such as comments."""
        content_labels = {ancestor.label for ancestor in content_node.lineage()}
        comment_nodes = set()
        for node in page.root.subtree():
            if node.parent in comment_nodes or (
                node.tag in ("div", "article")
                and len(node.children) > 1
                and node.label not in content_labels
                and self._slot[node].is_repeated()
            ):
                comment_nodes.add(node)
        return comment_nodes


def slot_texts(page: Page) -> SlotTexts:
    """Return (path hash, is_prose, [(text hash, length)]) for each slot that the page fills."""
    return _group_by_slot(_with_path_hashes(page, _filter_content_blocks(page)))


def find_boilerplate_keys(
    slot: int,
    is_prose: bool,
    n_pages: int,
    n_filled: int,
    n_distinct: int,
    n_texts: int,
    n_chars: int,
    recurring: Sequence[Sequence[int]],
) -> list[int]:
    """Return a slot's boilerplate keys from its totals and recurring (hash, size, count) tuples."""
    min_count = max(
        2, BOILERPLATE_SLOT_SHARE * n_filled, BOILERPLATE_OVERALL_SHARE * n_pages
    )
    is_rotating = not is_prose and n_texts >= ROTATION_REPEATS * n_distinct
    is_rotating &= n_filled >= BOILERPLATE_SLOT_SHARE * n_pages
    boilerplate = [
        (text_hash, size, n)
        for text_hash, size, n in recurring
        if is_rotating or n >= min_count
    ]
    if is_prose and len(boilerplate) < n_distinct:
        # Mostly recurring prose indicates near-duplicates of an article, not boilerplate.
        if 2 * sum(size * n for _, size, n in boilerplate) > n_chars:
            return []
        boilerplate = [
            (text_hash, size, n)
            for text_hash, size, n in boilerplate
            if n >= BOILERPLATE_IN_CONTENT_THRESHOLD
        ]
    return [slot ^ text_hash for text_hash, _, _ in boilerplate]


def _detect_boilerplate(pages: list[Page]) -> BoilerplateKeys:
    text_counts = defaultdict(Counter)
    n_filled = Counter()
    for page in pages:
        for slot, is_prose, texts in slot_texts(page):
            text_counts[slot, is_prose].update(texts)
            n_filled[slot] += 1

    keys = set()
    min_count = max(2, RECURRING_SHARE * len(pages))
    for (slot, is_prose), counts in text_counts.items():
        totals = (
            len(counts),
            counts.total(),
            sum(size * n for (_, size), n in counts.items()),
        )
        recurring = [(*text, n) for text, n in counts.items() if n >= min_count]
        keys.update(
            find_boilerplate_keys(
                slot, is_prose, len(pages), n_filled[slot], *totals, recurring
            )
        )
    return BoilerplateKeys(keys, keys)


def _group_by_slot(hashed: _HashedBlocks) -> SlotTexts:
    texts = defaultdict(set)
    for block, slot, text_hash in hashed:
        texts[slot, block.node.tag in PROSE_TAGS].add((text_hash, len(block.text)))
    return [(*slot, sorted(entries)) for slot, entries in texts.items()]


def _with_path_hashes(page: Page, blocks: list[Block]) -> _HashedBlocks:
    """Pair each block with the hash of its tag path, and again with that of its tag-and-name path.

    The first is stable when class names change between pages; the second distinguishes containers.
    """
    path_hashes, hashed = {page.root: (0, 0)}, []
    for block in blocks:
        node, uncached = block.node, []
        while node not in path_hashes:
            uncached.append(node)
            node = node.parent
        tag_hash, label_hash = path_hashes[node]
        for node in reversed(uncached):
            label = " ".join([node.tag, *sorted(node.names)])
            path_hashes[node] = tag_hash, label_hash = _hash_text(
                node.tag, tag_hash
            ), _hash_text(label, label_hash)
        text_hash = _hash_text(block.text)
        hashed.append((block, tag_hash, text_hash))
        if label_hash != tag_hash:
            hashed.append((block, label_hash, text_hash))
    return hashed


def _hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(errors="surrogatepass"), seed) >> 1


def _get_content_region(content_node: Node) -> Node:
    is_section = content_node.is_repeated() and (
        content_node.names or content_node.tag == "section"
    )
    return content_node.article or (content_node.parent if is_section else content_node)


def _find_large_subtrees(root: Node) -> set[Node]:
    """Return the nodes whose subtrees exceed the size limits for tree matching."""
    n_descendants = defaultdict(int)
    depth = defaultdict(int)
    large_subtrees = set()
    for node in reversed(root.subtree()):
        for child in node.children:
            n_descendants[node] += n_descendants[child] + 1
            depth[node] = max(depth[node], depth[child] + 1)
        is_wide = len(node.children) > _MAX_MATCH_CHILDREN
        if (
            is_wide
            or n_descendants[node] > _MAX_MATCH_NODES
            or depth[node] > _MAX_MATCH_DEPTH
        ):
            _add_with_ancestors(large_subtrees, node)
    return large_subtrees


def _match_children_by_label(slot: Node, node: Node) -> list[tuple[Node, Node]]:
    """Match children in order in linear time: first by tag and names, then the rest by tag."""
    matches: dict[Node, Node] = {}
    for key in (attrgetter("label"), attrgetter("tag", "is_furniture")):
        unmatched_slots = defaultdict(deque)
        matched_slots = set(matches.values())
        for child_slot in slot.children:
            if child_slot not in matched_slots:
                unmatched_slots[key(child_slot)].append(child_slot)
        for child in node.children:
            if child not in matches and unmatched_slots[key(child)]:
                matches[child] = unmatched_slots[key(child)].popleft()
    return [(child_slot, child) for child, child_slot in matches.items()]


def _add_with_ancestors(nodes: set[Node], node: Node | None) -> None:
    """Add a node and its ancestors to `nodes`, which must already contain its members' ancestors."""
    while node and node not in nodes:
        nodes.add(node)
        node = node.parent


def _find_container(node: Node) -> Node:
    """Return the nearest non-paragraph element. Repeated text-only divs count as paragraphs."""
    if (
        node.tag == "div"
        and node.n_blocks == 1
        and not node.children
        and node.is_repeated()
    ):
        node = node.parent
    return node.box


def _filter_content_blocks(page: Page) -> list[Block]:
    """Return the page's blocks, excluding link lists and page chrome (nodes with `is_furniture`).

    A node named like page chrome is kept if it contains the main heading and most of the text.
    Menus and other page chrome, however long, do not count towards that text.
    """
    blocks = [block for block in page.blocks if not _is_menu_entry(block)]
    nodes = page.root.subtree()
    non_empty = set()
    main_ancestors = set()
    chrome_nodes = set()
    for block in blocks:
        _add_with_ancestors(non_empty, block.node)
    for node in non_empty:
        if node.tag in ("h1", "main"):
            _add_with_ancestors(main_ancestors, node)
    for node in nodes:
        if node.parent in chrome_nodes or (
            node.is_furniture and node not in main_ancestors
        ):
            chrome_nodes.add(node)

    char_counts = dict.fromkeys(nodes, 0)
    for block in blocks:
        char_counts[block.node] += 0 if block.node in chrome_nodes else len(block.text)
    total_chars = sum(char_counts.values())
    for node in reversed(nodes[1:]):
        char_counts[node.parent] += char_counts[node]

    # In an article's header, keep the headings and drop all other text.
    text_excluded, headings_excluded = set(), set()
    for node in nodes:
        is_chrome = node.is_furniture and (
            node.tag == "header"
            or node not in main_ancestors
            or 2 * char_counts[node] <= total_chars
        )
        if is_chrome or node.parent in text_excluded:
            text_excluded.add(node)
            is_article_header = node.article and "header" in {node.tag, *node.names}
            if (
                is_chrome and not is_article_header
            ) or node.parent in headings_excluded:
                headings_excluded.add(node)
    return [
        block
        for block in blocks
        if block.node
        not in (headings_excluded if block.node.tag in HEADING_TAGS else text_excluded)
    ]


def _is_menu_entry(block: Block) -> bool:
    is_body_text = block.node.tag == "p" or block.node.tag in HEADING_TAGS
    return block.link_share >= MENU_LINK_SHARE and not is_body_text
