"""Wrapper induction from a site's pages, using simple tree matching (Yang, 1991).

The wrapper is a tree of slots. Each page is aligned with it, and any missing slots are added.
Text that is constant in a slot across pages is template text. The article is the region
whose slots contain most of the variable text.

For sites with too many pages to align together, :func:`locate_texts` computes a key for each text
on a page, so that occurrences can be counted across the whole site.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import groupby

from tallyhouse.llm.dom import TEXT, Node

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)
_PROSE_TAGS = frozenset(
    {TEXT, *"blockquote dl figure h2 h3 h4 h5 h6 ol p pre ul".split()}
)
#: Semantic tags that mark the main content, most specific first.
_MAIN_CONTENT_TAGS = ("article", "main")
_PROSE, _REPEATED = "#prose", "#repeated"
#: Limits above which same-label siblings are treated as a list rather than layout, and children are aligned as a unit.
_MAX_LIKE_SIBLINGS, _MAX_CHILDREN = 8, 64
#: Share of distinct pages that makes a text constant, and the minimum page count if its slot also has variable text.
CONSTANT_SHARE, PAGES_TO_TELL = 0.9, 5
#: A child with more than this share of its parent's variable text is assumed to contain the article.
_DOMINANT_SHARE = 0.6


@dataclass(eq=False)
class _Slot:
    """A wrapper node, with text statistics from the pages aligned to it."""

    label: tuple
    children: list[_Slot] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    linked_chars: int = 0
    template: set[str] = field(default_factory=set)
    weight: float = 0.0

    def settle(self) -> None:
        """Identify template text, and weight the slot by its remaining non-link characters per page.

        A slot containing only links is treated as a menu, even if its entries vary. Text already
        classified as template keeps that classification.
        """
        char_counts = {text: len(text) * count for text, count in self.texts.items()}
        constant_texts = [
            text
            for text, count in self.texts.items()
            if count >= max(2, CONSTANT_SHARE * self.pages)
        ]
        total_chars = sum(char_counts.values())
        constant_chars = sum(char_counts[text] for text in constant_texts)
        is_conclusive = len(constant_texts) == len(char_counts) or (
            self.pages >= PAGES_TO_TELL and 2 * constant_chars < total_chars
        )
        if is_conclusive:
            self.template.update(constant_texts)
        total_chars -= sum(char_counts.get(text, 0) for text in self.template)
        if not is_conclusive and self.linked_chars >= sum(char_counts.values()):
            self.template.update(char_counts)
        self.weight = max(total_chars - self.linked_chars, 0) / max(self.pages, 1)
        for child in self.children:
            child.settle()


@dataclass(eq=False)
class _PagePart:
    """A part of one page: an element with ``children``, or consecutive ``blocks`` aligned as a unit."""

    label: tuple
    children: list[_PagePart] = field(default_factory=list)
    blocks: list[Node] = field(default_factory=list)
    slot: _Slot | None = None

    def walk(self) -> Iterator[_PagePart]:
        yield self
        for child in self.children:
            yield from child.walk()

    def weight(self) -> float:
        return sum(part.slot.weight for part in self.walk())

    def texts(self) -> list[str]:
        return [block.text for part in self.walk() for block in part.blocks]


def extract_main_blocks(
    trees: Sequence[Node], site: str = "", template_keys: Set[int] = frozenset()
) -> list[list[str]]:
    """Return the article text blocks of each page, given pages from a single site.

    Duplicate pages are counted once. A single page has no template, so extraction relies on its
    markup and text distribution. If ``trees`` is only a subset of the ``site``, ``template_keys``
    holds the :func:`locate_texts` keys of the texts that are constant across the whole site.
    """
    wrapper = _Slot(("body",))
    pages = [_PagePart(wrapper.label, _parts(tree, in_article=False)) for tree in trees]
    seen = set()
    for page in pages:
        content = tuple(page.texts())
        _merge_into_wrapper(wrapper, page, counts=content not in seen)
        seen.add(content)
        if template_keys:
            for path_hash, part in _iter_path_hashes(page, _key(site)):
                part.slot.template.update(
                    block.text
                    for block in part.blocks
                    if _key(path_hash, block.text) in template_keys
                )
    wrapper.settle()
    return [_extract_article(page) for page in pages]


def locate_texts(tree: Node, site: str) -> tuple[list[int], list[int], list[int]]:
    """Return the path hashes, keys and text lengths of a page's distinct (path, text) pairs."""
    page = _PagePart(("body",), _parts(tree, in_article=False))
    texts = dict.fromkeys(
        (path_hash, block.text)
        for path_hash, part in _iter_path_hashes(page, _key(site))
        for block in part.blocks
    )
    keys = [_key(path_hash, text) for path_hash, text in texts]
    return [path_hash for path_hash, _ in texts], keys, [len(text) for _, text in texts]


def _iter_path_hashes(
    part: _PagePart, path_hash: int
) -> Iterator[tuple[int, _PagePart]]:
    """Yield each part with a hash of its path: the labels from the root, each indexed among same-label siblings."""
    yield path_hash, part
    label_counts = Counter()
    for child in part.children:
        tag, *names = child.label
        yield from _iter_path_hashes(
            child, _key(path_hash, tag, *map(sorted, names), label_counts[child.label])
        )
        label_counts[child.label] += 1


def _key(*values: object) -> int:
    """Return a 64-bit hash that is stable across processes."""
    return int.from_bytes(
        blake2b("\n".join(map(str, values)).encode(), digest_size=8).digest(),
        signed=True,
    )


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    """Return whether a node's markup indicates boilerplate, exempting forms and name matches that wrap main content."""
    if node.tag in _BOILERPLATE_TAGS or (node.tag == "header" and not in_article):
        return True
    has_boilerplate_name = node.names & _BOILERPLATE_NAMES or (
        "header" in node.names and not in_article
    )
    return bool(has_boilerplate_name or node.tag == "form") and not any(
        descendant.tag in ("main", "h1") for descendant in node.walk()
    )


def _get_node_label(node: Node) -> tuple:
    return (
        (_PROSE,)
        if node.tag in _PROSE_TAGS and not node.names
        else (node.tag, node.names)
    )


def _iter_content_blocks(nodes: Sequence[Node], in_article: bool) -> Iterator[Node]:
    for node in nodes:
        if node.tag == TEXT:
            yield node
        elif not _is_boilerplate(node, in_article):
            yield from _iter_content_blocks(
                node.children, in_article or node.tag in _MAIN_CONTENT_TAGS
            )


def _parts(parent: Node, in_article: bool) -> list[_PagePart]:
    """Convert a node's children to parts, collapsing prose runs and long lists because their length varies by page."""
    in_article = in_article or parent.tag in _MAIN_CONTENT_TAGS
    parts = []
    for label, group in groupby(
        (node for node in parent.children if not _is_boilerplate(node, in_article)),
        _get_node_label,
    ):
        nodes = list(group)
        if label == (_PROSE,) or len(nodes) > _MAX_LIKE_SIBLINGS:
            parts.append(
                _PagePart(label, blocks=list(_iter_content_blocks(nodes, in_article)))
            )
        else:
            parts += [_PagePart(label, _parts(node, in_article)) for node in nodes]
    parts = [part for part in parts if part.children or part.blocks]
    if len(parts) > _MAX_CHILDREN:
        return [
            _PagePart(
                (_REPEATED,),
                blocks=list(_iter_content_blocks(parent.children, in_article)),
            )
        ]
    return parts


def _match_trees(slot: _Slot, part: _PagePart) -> tuple[int, list[tuple[int, int]]]:
    """Run simple tree matching, returning the maximum order-preserving match count and the matched child indices.

    Text already seen in the slot counts as an extra match, which disambiguates siblings with the same structure.
    """
    scores = [[0] * (len(part.children) + 1) for _ in range(len(slot.children) + 1)]
    for row, slot_child in enumerate(slot.children):
        for column, part_child in enumerate(part.children):
            match_score = (
                scores[row][column] + _match_trees(slot_child, part_child)[0]
                if slot_child.label == part_child.label
                else 0
            )
            scores[row + 1][column + 1] = max(
                match_score, scores[row][column + 1], scores[row + 1][column]
            )
    pairs = []
    row = len(slot.children)
    column = len(part.children)
    while row and column:
        if scores[row][column] == scores[row - 1][column]:
            row -= 1
        elif scores[row][column] == scores[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            pairs.append((row, column))
    return (
        1 + any(block.text in slot.texts for block in part.blocks) + scores[-1][-1],
        pairs,
    )


def _merge_into_wrapper(slot: _Slot, part: _PagePart, counts: bool) -> None:
    """Assign each part to a slot, inserting missing slots, and update slot statistics if ``counts`` is true."""
    matched_slots = {
        column: slot.children[row] for row, column in _match_trees(slot, part)[1]
    }
    part.slot = slot
    if counts:
        slot.pages += 1
        slot.texts.update({block.text for block in part.blocks})
        slot.linked_chars += sum(block.linked_chars for block in part.blocks)
    slot_index = 0
    for column, child in enumerate(part.children):
        if column in matched_slots:
            slot_index = slot.children.index(matched_slots[column], slot_index)
        else:
            slot.children.insert(slot_index, _Slot(child.label))
        _merge_into_wrapper(slot.children[slot_index], child, counts)
        slot_index += 1


def _find_content_region(page: _PagePart) -> _PagePart:
    """Return the article or main element with the most variable text, or else the innermost content container."""
    for tag in _MAIN_CONTENT_TAGS:
        if candidates := [part for part in page.walk() if part.label[0] == tag]:
            return max(candidates, key=_PagePart.weight)
    region = page
    while child := _find_content_child(region):
        region = child
    return region


def _find_content_child(region: _PagePart) -> _PagePart | None:
    """Return the child with both the headline and the longest prose, or else one with most of the variable text."""
    if any(map(_is_headline, region.children)):
        return None
    longest_part = max(region.walk(), key=lambda part: part.slot.weight)
    containers = [
        part
        for part in region.children
        if part.children and part.label[0] not in {"h1", *_PROSE_TAGS}
    ]
    headline_containers = (
        part
        for part in containers
        if longest_part in part.walk() and any(map(_is_headline, part.walk()))
    )
    dominant_containers = (
        part for part in containers if part.weight() > _DOMINANT_SHARE * region.weight()
    )
    return next(headline_containers, None) or next(dominant_containers, None)


def _is_headline(part: _PagePart) -> bool:
    return part.label[0] == "h1" and part.weight() > 0


def _extract_article(page: _PagePart) -> list[str]:
    """Return the content region's text blocks, excluding template text.

    If nothing in the region varies, the pages are duplicates of one article and all text is kept.
    The region's own headline is kept even if constant, since versions of one article share it.
    """
    region = _find_content_region(page)
    if not region.weight():
        return region.texts()
    headline_candidates = (
        region.walk()
        if region.label[0] in _MAIN_CONTENT_TAGS
        else [] if region is page else region.children
    )
    headline_parts = {
        part
        for headline in headline_candidates
        if headline.label[0] == "h1"
        for part in headline.walk()
    }
    blocks = ((part, block.text) for part in region.walk() for block in part.blocks)
    return [
        text
        for part, text in blocks
        if part in headline_parts or text not in part.slot.template
    ]
