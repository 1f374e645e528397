"""Lenient HTML parser that builds a tree of block-level elements with text blocks as leaves."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose content is not rendered as body text, and block-level elements that break the text flow.
_NON_CONTENT_TAGS = frozenset(
    "script style title noscript template svg iframe object select textarea button canvas".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
# For elements with optional end tags: start tag -> (open tags it closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes like "has-sidebar" or "tag-social" describe a property of an element rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(has|no|not|with|without|category|tag)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# As in browsers, elements nested deeper than this are flattened. Their text is preserved.
_MAX_DEPTH = 128


class Node:
    """An element with its class, id and role tokens in ``names``, or a ``text`` block with its link character count."""

    __slots__ = ("tag", "names", "children", "text", "link_chars")

    def __init__(
        self,
        tag: str,
        names: frozenset[str] = frozenset(),
        text: str = "",
        link_chars: int = 0,
    ) -> None:
        self.tag = tag
        self.names = names
        self.children = []
        self.text = text
        self.link_chars = link_chars

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def chars(self) -> int:
        """Return the total text length of this node and its descendants."""
        return sum(len(node.text) for node in self.walk())


def _extract_name_tokens(attributes: list[tuple[str, str | None]]) -> frozenset[str]:
    tokens = []
    for name, value in attributes:
        if name in ("class", "id", "role"):
            tokens += _NAME_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", value or "")
            )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            tokens.append("hidden")
    return frozenset(map(str.lower, tokens))


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("body")
        self._open = [self.root]
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._unshown, self._flattened = [], 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._open[-1].children.append(
                Node(TEXT, text=text, link_chars=min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _close(self, tags: set[str], scope_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
                self._in_link = False
            if depth == len(self._open) or self._open[depth].tag in scope_tags:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _NON_CONTENT_TAGS or (
            self._unshown and tag in _BLOCK_TAGS and len(self._unshown) < _MAX_DEPTH
        ):
            self._unshown.append(tag)
        elif self._unshown:
            return
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if self._open[-1].tag == "p" or (
                self._open[-1].tag in HEADINGS and tag != "div"
            ):
                self._open.pop()
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if len(self._open) < _MAX_DEPTH:
                self._open[-1].children.append(
                    node := Node(tag, _extract_name_tokens(attrs))
                )
                self._open.append(node)
            else:
                self._flattened += 1
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unshown:
            while self._unshown.pop() != tag:
                pass
        elif self._unshown and not any(node.tag == tag for node in self._open):
            return
        elif tag in _BLOCK_TAGS:
            # Closing an element also closes any unclosed non-content elements inside it.
            self._unshown.clear()
            self.end_block()
            if self._flattened:
                self._flattened -= 1
            else:
                self._close({tag})
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do, instead of failing on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> Node:
    """Parse a page into a tree, decoding character references and collapsing whitespace within each text block."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    builder.end_block()
    return builder.root
