"""Markup-based detection of page boilerplate such as menus, ads, notices and comment sections."""

import re

from tallyhouse.llm.html_tree import HEADINGS, Node

# Tags, class/id/role tokens and headings that commonly mark content outside the main article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_COMMENT_SECTION_NAMES = frozenset(
    "comment comments commentlist discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_NAMES = _COMMENT_SECTION_NAMES | frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog foot footer gdpr header hidden login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?i)(\d+ |readers?'? |leave a )?(comments?|reply|replies)[\W\d]*"
)


def _get_boilerplate_markers(node: Node) -> frozenset[str]:
    markers = (_BOILERPLATE_NAMES & node.names) | (_BOILERPLATE_TAGS & {node.tag})
    if (
        node.children
        and (first_child := node.children[0]).tag in HEADINGS
        and first_child.tag != "h1"
    ):
        if any(
            _COMMENT_HEADING_PATTERN.fullmatch(block.text)
            for block in first_child.children
        ):
            return markers | {"comments"}
    return markers


def is_boilerplate(node: Node, in_article: bool, page_chars: int) -> bool:
    """Return whether the element is marked as boilerplate and does not contain the main article or its title."""
    if not (markers := _get_boilerplate_markers(node)):
        return False
    subtree_tags = {descendant.tag for descendant in node.walk()}
    if markers == {"header"} and in_article and not HEADINGS.isdisjoint(subtree_tags):
        return False
    if node.tag in _BOILERPLATE_TAGS and node.tag != "form":
        return True
    # A form, or an element with a class like "sidebar-layout", may wrap the whole page.
    if "main" in subtree_tags or subtree_tags >= {"article", "h1"}:
        return False
    has_article = "h1" in subtree_tags or (
        "article" in subtree_tags and markers.isdisjoint(_COMMENT_SECTION_NAMES)
    )
    return not (has_article and 2 * node.chars() > page_chars)
