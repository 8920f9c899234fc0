"""Parse HTML into a tree of block elements and a list of text blocks in one linear pass."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that commonly repeat in body text. Siblings with the same label are merged into one node.
PROSE_TAGS = HEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre address figure figcaption caption tr thead tbody".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    """div section article main header footer nav aside form fieldset table td th tfoot center
    details summary dialog menu hgroup""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
_IGNORED_TAGS = set(
    "svg template noscript iframe object canvas audio video select button label".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(HEADING_TAGS, PROSE_TAGS) | {"p": _BLOCK_TAGS}

# Boilerplate indicators: tag names, and keywords found in classes, ids and roles.
_BOILERPLATE_TAGS = set("nav header footer aside form dialog menu".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing
    sidebar social sponsor sponsored subscribe widget""".split()
)

_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
# Match the start tag of a raw text element, and its content up to the end tag.
_RAW_START_TAG = r"(?ai:{0})(?![^\s/>])" + _TAG_BODY + ">?"
_RAW_TEXT = r"(?:[^<]++|<(?!/(?i:{0})\b))*+"
_SKIPPED_ELEMENTS = "|".join(
    (_RAW_START_TAG + _RAW_TEXT).format(tag) for tag in ("script", "style", "textarea")
)
# Capture groups: the title text, then the closing slash, name and attributes of any other tag.
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
    | (?=[sStT]) (?: {_SKIPPED_ELEMENTS} | {_RAW_START_TAG.format("title")} ({_RAW_TEXT.format("title")}) )
    | (/?)([A-Za-z][^\s/>]*+)({_TAG_BODY})>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#0*+([0-9]{1,8})?[0-9]*+(?<=[0-9]{9})")
_NO_ATTRIBUTES: tuple[frozenset[str], bool] = frozenset(), False


class Node:
    """A block element. Creating a node appends it to its parent's children.

    `names` holds the words in its class, id and role, and `is_furniture` marks it as boilerplate.
    Among the node and its ancestors, `article` is the nearest article element and `box` is the
    nearest non-prose container.
    """

    __slots__ = "tag names parent is_furniture label article box children by_label n_blocks".split()

    def __init__(
        self,
        tag: str,
        names: frozenset[str] = frozenset(),
        parent: "Node | None" = None,
        is_boilerplate: bool = False,
    ):
        self.tag = tag
        self.names = names
        self.parent = parent
        self.is_furniture = is_boilerplate
        self.label = (tag, names)
        self.article: Node | None = (
            self if tag == "article" else parent and parent.article
        )
        self.box: Node = parent.box if tag in PROSE_TAGS else self
        self.children: list[Node] = []
        self.by_label: dict[tuple[str, frozenset[str]], list[Node]] = {}
        self.n_blocks = 0
        if parent:
            parent.children.append(self)
            parent.by_label.setdefault(self.label, []).append(self)

    def is_repeated(self) -> bool:
        """Return whether a sibling has the same tag and names."""
        return self.parent is not None and len(self.parent.by_label[self.label]) > 1

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, innermost first."""
        node = self
        while node:
            yield node
            node = node.parent

    def subtree(self) -> list["Node"]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes


class Block(NamedTuple):
    """Decoded, whitespace-normalized text between two block boundaries."""

    node: Node
    text: str
    link_share: float


class Page:
    """A leniently parsed HTML page. Unclosed elements end roughly where a browser would end them."""

    def __init__(self, html: str):
        self.root = Node("body")
        self.title = ""
        self.blocks: list[Block] = []
        self._node, self._is_unseen = self.root, False
        # The tag of each open element, with the node and hidden state to restore when it closes.
        self._stack: list[tuple[str, Node, bool]] = []
        self._n_open: defaultdict[str, int] = defaultdict(int)
        self._run: list[str] = []
        self._linked = 0

        token_iters = [iter(_MARKUP_PATTERN.split(html))] * (1 + _MARKUP_PATTERN.groups)
        for text, title, slash, tag, attribute_text in zip_longest(*token_iters):
            if text and not self._is_unseen:
                self._add_text(text)
            if not tag:
                if title and not self.title:
                    self.title = _normalize_whitespace(_decode_entities(title))
            elif (tag := tag.lower()) in _VOID_TAGS:
                if tag in ("br", "hr"):
                    self._end_block()
            elif slash:
                self._close(tag)
            else:
                self._open(tag, attribute_text)
        self._end_block()

    def _open(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and tag in _IMPLICITLY_CLOSED_BY.get(self._node.tag, ()):
            self._close(self._node.tag)
        if tag == "a":
            self._close(tag)
        names, is_hidden = (
            _parse_attributes(attribute_text) if attribute_text else _NO_ATTRIBUTES
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
            names
        )
        parent = self._node
        if is_block:
            if self._run:
                self._end_block()
            matching_siblings = tag in PROSE_TAGS and parent.by_label.get((tag, names))
            self._node = (
                matching_siblings[0]
                if matching_siblings
                else Node(tag, names, parent, is_boilerplate)
            )
        elif tag != "a" and attribute_text.endswith("/"):
            return
        else:
            is_hidden |= is_boilerplate or tag in _IGNORED_TAGS
        self._stack.append((tag, parent, self._is_unseen))
        self._is_unseen = self._is_unseen or is_hidden
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        while self._n_open[tag]:
            closed_tag, parent, self._is_unseen = self._stack.pop()
            self._n_open[closed_tag] -= 1
            if self._run and parent is not self._node:
                self._end_block()
            self._node = parent
            if closed_tag == tag:
                break

    def _add_text(self, text: str) -> None:
        text = _decode_entities(text)
        self._run.append(text)
        if self._n_open["a"]:
            self._linked += len(_normalize_whitespace(text))

    def _end_block(self) -> None:
        if text := _normalize_whitespace("".join(self._run)):
            self.blocks.append(Block(self._node, text, self._linked / len(text)))
            self._node.n_blocks += 1
        self._run, self._linked = [], 0


def _parse_attributes(text: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether it is hidden."""
    words, is_hidden = [], False
    for name, value in _ATTRIBUTE_PATTERN.findall(text):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words += map(str.lower, _WORD_PATTERN.findall(value))
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            is_hidden = True
    return frozenset(words), is_hidden


def _normalize_whitespace(text: str) -> str:
    # Fast path: space is the only printable whitespace character, so most texts can skip the split.
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate overlong numeric references, as Python rejects integers with thousands of digits.
    return unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))
