"""An AVL tree that supports popping the smallest key greater than or equal to a bound."""

from typing import NamedTuple

Key = tuple[int, ...]


class _Node(NamedTuple):
    left: "_Node | None"
    key: Key
    right: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    """Join two trees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: Key) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(node: _Node | None, bound: Key) -> tuple[Key | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < bound:
        ceiling, right = _pop_ceiling(node.right, bound)
        return ceiling, _rebalance(node.left, node.key, right) if ceiling else node
    ceiling, left = _pop_ceiling(node.left, bound)
    if ceiling:
        return ceiling, _rebalance(left, node.key, node.right)
    successor, right = _pop_ceiling(node.right, bound)
    return node.key, _rebalance(left, successor, right) if successor else left


class BalancedTree:
    """A sorted collection of tuples. Each operation takes logarithmic time."""

    def __init__(self) -> None:
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Key) -> None:
        self._root = _insert(self._root, key)

    def pop_ceiling(self, bound: Key) -> Key | None:
        """Remove and return the smallest key greater than or equal to ``bound``, if there is one."""
        ceiling, self._root = _pop_ceiling(self._root, bound)
        return ceiling
