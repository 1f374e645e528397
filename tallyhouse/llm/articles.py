"""Select the variable wrapper slot that contains the article.

Menus, ads and comments also vary between pages, so the article is taken to be the slot with the most variable
prose across all pages, excluding links and anything the markup identifies as boilerplate.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import takewhile

from tallyhouse.llm.furniture import is_boilerplate
from tallyhouse.llm.html_tree import HEADINGS, TEXT, Node
from tallyhouse.llm.wrappers import Slot, induce_wrapper

# Elements whose text counts toward the prose score of the enclosing container.
_PROSE_TAGS = HEADINGS | frozenset(
    [TEXT, *"blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()]
)

# Score multipliers for prose under a variable title and inside an article element.
_TITLE_BONUS, _ARTICLE_BONUS = 4, 5
# A slot is a menu if its link density exceeds this threshold.
_MENU_LINK_DENSITY = 0.7
# Text is constant if it appears in its slot on at least two pages and at least this fraction of the slot's pages.
_CONSTANT_TEXT_RATIO = 0.6
# Articles can share lines by chance, so a line is template only if it appears in several and in nearly all of them.
_INNER_TEMPLATE_RATIO = 0.9
_INNER_TEMPLATE_PAGES = 4


def _get_text_blocks(nodes: list[Node]) -> list[Node]:
    return [
        descendant
        for node in nodes
        for descendant in node.walk()
        if descendant.tag == TEXT
    ]


class _Page:
    """A page's tree with boilerplate and menus pruned. ``prose`` scores the text directly in each container."""

    def __init__(self, root: Node, slots: dict[Node, Slot]) -> None:
        self.root = root
        self._slots = slots
        self._parents = {}
        self._chars = root.chars()
        self._prune(root, in_article=False)
        self.prose = Counter()
        self._weigh(root, root, 1, self._is_constant)
        if not self.prose:
            # Fall back to all text: nothing varies if the site's other pages contain the same article.
            self._weigh(root, root, 1, lambda block: False)

    def _is_menu(self, node: Node) -> bool:
        slot = self._slots[node]
        is_text_element = node.tag in (TEXT, "p") or node.tag in HEADINGS
        if (
            is_text_element
            or node.tag in ("li", "td")
            or slot.link_chars <= _MENU_LINK_DENSITY * slot.chars
        ):
            return False
        return not any(
            descendant.tag in ("h1", "article", "main") for descendant in node.walk()
        )

    def _prune(self, node: Node, in_article: bool) -> None:
        in_article = in_article or node.tag in ("article", "main")
        content_nodes = (
            child
            for child in node.children
            if not is_boilerplate(child, in_article, self._chars)
        )
        node.children = [child for child in content_nodes if not self._is_menu(child)]
        for child in node.children:
            self._parents[child] = node
            if child.children:
                self._prune(child, in_article)

    def _is_constant(self, block: Node) -> bool:
        slot = self._slots[block]
        return slot.texts[block.text] >= max(2, _CONSTANT_TEXT_RATIO * slot.pages)

    def _is_title(self, node: Node) -> bool:
        return node.tag == "h1" and not all(
            self._is_constant(block) for block in _get_text_blocks([node])
        )

    def _weigh(
        self,
        node: Node,
        container: Node,
        bonus: int,
        is_template: Callable[[Node], bool],
    ) -> None:
        """Accumulate prose scores for a subtree. Text in an article element counts even if other pages repeat it."""
        if node.tag not in _PROSE_TAGS:
            container = node
            bonus = _ARTICLE_BONUS if node.tag == "article" else bonus
        for child in node.children:
            if child.tag != TEXT:
                self._weigh(child, container, bonus, is_template)
            elif bonus > 1 or not is_template(child):
                self.prose[container] += bonus * (
                    1 + len(child.text) - child.link_chars
                )
        if node in self.prose and any(map(self._is_title, node.children)):
            self.prose[node] *= _TITLE_BONUS

    def _ancestry(self, node: Node | None) -> Iterator[Node]:
        while node:
            yield node
            node = self._parents.get(node)

    def _whole_of(self, container: Node) -> list[Node]:
        """Return all elements that make up an article, given its largest container."""
        ancestors = list(self._ancestry(container))
        if article_nodes := [node for node in ancestors if node.tag == "article"]:
            return article_nodes[:1]
        # Expand a repeated section to its parent. Skip table cells, which are unrelated in a layout table.
        for level in (1, 0):
            if (
                level + 1 < len(ancestors)
                and self._slots[ancestors[level]].repeats
                and ancestors[level].tag != "td"
            ):
                return [ancestors[level + 1]]
        siblings = ancestors[1].children if container.names else [container]
        return [
            node
            for node in siblings
            if (node.tag, node.names) == (container.tag, container.names)
        ]

    def article_blocks(self, votes: Counter) -> list[Node]:
        """Return the text blocks of the container whose slot has the most ``votes``, prepending any separate title."""
        if not self.prose:
            return []
        parts = self._whole_of(
            max(
                self.prose,
                key=lambda node: (votes[self._slots[node]], self.prose[node]),
            )
        )
        if any(node.tag == "h1" for part in parts for node in part.walk()):
            return _get_text_blocks(parts)
        preceding_nodes = takewhile(lambda node: node is not parts[0], self.root.walk())
        titles = [
            node
            for node in preceding_nodes
            if self._is_title(node) and node not in self._ancestry(parts[0])
        ]
        return _get_text_blocks(titles[-1:] + parts)


def _find_inner_template(
    articles: list[list[Node]], slots: dict[Node, Slot]
) -> set[tuple[Slot, str]]:
    """Find template blocks inside articles, such as subscription prompts. Duplicate articles count once."""
    distinct = {
        max((block.text for block in blocks), key=len): blocks
        for blocks in articles
        if blocks
    }
    counts = Counter(
        key
        for blocks in distinct.values()
        for key in {(slots[block], block.text) for block in blocks}
    )
    min_pages = max(_INNER_TEMPLATE_PAGES, _INNER_TEMPLATE_RATIO * len(distinct))
    template = {key for key, page_count in counts.items() if page_count >= min_pages}
    shared_chars, total_chars = (
        sum(counts[slot, text] * len(text) for slot, text in keys)
        for keys in (template, counts)
    )
    # Articles that share most of their text are near-duplicates, so the shared text is not template.
    return template if 2 * shared_chars < total_chars else set()


def extract_article_texts(roots: list[Node]) -> list[str]:
    """Return the main text of each page of a site: its article blocks in document order, joined by spaces."""
    slots = induce_wrapper(roots)
    pages = [_Page(root, slots) for root in roots]
    votes = Counter()
    for page in pages:
        # Each page splits one vote by score. Only a slot's top container counts, so comments do not accumulate.
        total = page.prose.total()
        votes.update(
            {
                slots[node]: score / total
                for node, score in reversed(page.prose.most_common())
            }
        )
    articles = [page.article_blocks(votes) for page in pages]
    template = _find_inner_template(articles, slots)
    return [
        " ".join(
            block.text for block in blocks if (slots[block], block.text) not in template
        )
        for blocks in articles
    ]
