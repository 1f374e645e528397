"""Wrapper induction: align the DOM trees of a site's pages to separate template from content.

A wrapper is a tree of *slots*. Each page is aligned with it by simple tree matching (Yang, 1991); matched
nodes fill their slot, and unmatched nodes become new slots. Adjacent siblings of the same shape, such as an
article's paragraphs, share a slot. Text that appears in the same slot on most pages is treated as template.
"""

from collections import Counter
from itertools import groupby
from typing import NamedTuple

from tallyhouse.llm.html_tree import Node

# Longer child lists are aligned in chunks of this size to keep matching linear in the page size.
_MAX_WIDTH = 64


class Slot:
    """A wrapper tree node. ``pages`` counts the pages that fill it, and ``texts`` counts pages per distinct text."""

    __slots__ = (
        "tag",
        "names",
        "children",
        "pages",
        "texts",
        "chars",
        "link_chars",
        "repeats",
    )

    def __init__(self, tag: str, names: frozenset[str]) -> None:
        self.tag = tag
        self.names = names
        self.children = []
        self.texts = Counter()
        self.pages = 0
        self.chars = 0
        self.link_chars = 0
        self.repeats = False


class _Pattern(NamedTuple):
    """The ``nodes`` of one page that share a slot. Patterns with the same structure have the same ``shape`` id."""

    shape: int
    nodes: list[Node]
    children: list["_Pattern"]
    repeats: bool


def _merge_patterns(patterns: list[_Pattern], are_siblings: bool) -> _Pattern:
    if len(patterns) == 1:
        return patterns[0]
    children = [
        _merge_patterns(list(group), False)
        for group in zip(*(pattern.children for pattern in patterns))
    ]
    repeats = are_siblings or any(pattern.repeats for pattern in patterns)
    return _Pattern(
        patterns[0].shape,
        [node for pattern in patterns for node in pattern.nodes],
        children,
        repeats,
    )


def _build_pattern(node: Node, shape_ids: dict[tuple, int]) -> _Pattern:
    child_patterns = [_build_pattern(child, shape_ids) for child in node.children]
    children = [
        _merge_patterns(list(run), True)
        for _, run in groupby(child_patterns, lambda child: child.shape)
    ]
    shape_id = shape_ids.setdefault(
        (node.tag, node.names, *(child.shape for child in children)), len(shape_ids)
    )
    return _Pattern(shape_id, [node], children, False)


class _TreeMatcher:
    """Simple tree matching for one page: finds the maximum-weight matching that preserves parents, order and tags."""

    def __init__(self) -> None:
        self._known = {}

    def weight(self, slot: Slot, pattern: _Pattern) -> int:
        """Return the match weight: one per matched pair, plus bonuses for equal and overlapping names."""
        node = pattern.nodes[0]
        if slot.tag != node.tag:
            return 0
        node_weight = (
            1
            + 2 * (slot.names == node.names)
            + 4 * (not slot.names.isdisjoint(node.names))
        )
        return (
            node_weight + self.children(slot, pattern)[0]
            if pattern.children
            else node_weight
        )

    def children(self, slot: Slot, pattern: _Pattern) -> tuple[int, dict[int, int]]:
        """Return the weight of the best child alignment and a mapping from pattern child index to slot child index."""
        if (slot, pattern.shape) not in self._known:
            total_weight, matches = 0, {}
            for start in range(
                0, min(len(slot.children), len(pattern.children)), _MAX_WIDTH
            ):
                chunk = slice(start, start + _MAX_WIDTH)
                weight, chunk_matches = self._align(
                    slot.children[chunk], pattern.children[chunk]
                )
                total_weight += weight
                matches |= {
                    start + pattern_index: start + slot_index
                    for pattern_index, slot_index in chunk_matches
                }
            self._known[slot, pattern.shape] = total_weight, matches
        return self._known[slot, pattern.shape]

    def _align(
        self, slots: list[Slot], patterns: list[_Pattern]
    ) -> tuple[int, list[tuple[int, int]]]:
        scores = [[0] * (len(patterns) + 1)]
        for slot in slots:
            prev_row, row = scores[-1], [0]
            for column, pattern in enumerate(patterns):
                row.append(
                    max(
                        row[-1],
                        prev_row[column + 1],
                        prev_row[column] + self.weight(slot, pattern),
                    )
                )
            scores.append(row)
        matches = []
        row = len(slots)
        column = len(patterns)
        while scores[row][column]:
            if scores[row][column] == scores[row - 1][column]:
                row -= 1
            elif scores[row][column] == scores[row][column - 1]:
                column -= 1
            else:
                row, column = row - 1, column - 1
                matches.append((column, row))
        return scores[-1][-1], matches


def _fill_slot(
    slot: Slot, pattern: _Pattern, matcher: _TreeMatcher, slot_by_node: dict[Node, Slot]
) -> tuple[int, int]:
    """Merge a pattern into its slot and return the subtree's total and link character counts."""
    chars = sum(len(node.text) for node in pattern.nodes)
    link_chars = sum(node.link_chars for node in pattern.nodes)
    if pattern.children:
        matches = matcher.children(slot, pattern)[1]
        existing = slot.children
        merged = []
        cursor = 0
        for index, child in enumerate(pattern.children):
            if index in matches:
                merged += existing[cursor : matches[index] + 1]
                cursor = matches[index] + 1
            else:
                merged.append(Slot(child.nodes[0].tag, child.nodes[0].names))
            child_counts = _fill_slot(merged[-1], child, matcher, slot_by_node)
            chars = chars + child_counts[0]
            link_chars = link_chars + child_counts[1]
        slot.children = merged + existing[cursor:]
    else:
        slot.texts.update({node.text for node in pattern.nodes})
    slot.pages, slot.chars, slot.link_chars = (
        slot.pages + 1,
        slot.chars + chars,
        slot.link_chars + link_chars,
    )
    slot.repeats |= pattern.repeats
    slot_by_node |= dict.fromkeys(pattern.nodes, slot)
    return chars, link_chars


def induce_wrapper(pages: list[Node]) -> dict[Node, Slot]:
    """Align all pages into one wrapper and return a mapping from each node to its slot."""
    root, slot_by_node = Slot("body", frozenset()), {}
    for page in pages:
        _fill_slot(root, _build_pattern(page, {}), _TreeMatcher(), slot_by_node)
    return slot_by_node
