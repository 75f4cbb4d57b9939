"""A sorted set backed by an AVL tree, used to find the best-fit shard in logarithmic time."""

from __future__ import annotations

from typing import NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: tuple
    right: _Node | None
    height: int


class BalancedTree:
    """A sorted set of tuples."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, key: tuple) -> None:
        """Insert a key, which must not already be present."""
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: tuple) -> tuple | None:
        """Remove and return the smallest key >= ``lower_bound``, or None if there is none."""
        self._root, key = _pop(self._root, lower_bound)
        return key


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop(node: _Node | None, lower_bound: tuple) -> tuple[_Node | None, tuple | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        right, found = _pop(node.right, lower_bound)
        return (_rebalance(node.left, node.key, right) if found else node), found
    left, found = _pop(node.left, lower_bound)
    if found:
        return _rebalance(left, node.key, node.right), found
    right, successor = _pop(node.right, lower_bound)
    return (
        _rebalance(node.left, successor, right) if successor else node.left
    ), node.key
