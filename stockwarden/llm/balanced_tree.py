"""AVL tree with a pop-ceiling operation, used to select bins in best-fit packing."""

from typing import NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: tuple
    right: "_Node | None"
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating when the difference is two."""
    if _height(left) > _height(right) + 1:
        outer, pivot_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot_key, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(
    node: _Node | None, lower_bound: tuple
) -> tuple[_Node | None, tuple | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        right, ceiling_key = _pop_ceiling(node.right, lower_bound)
        return _rebalance(node.left, node.key, right), ceiling_key
    left, ceiling_key = _pop_ceiling(node.left, lower_bound)
    if ceiling_key is not None:
        return _rebalance(left, node.key, node.right), ceiling_key
    right, successor = _pop_ceiling(node.right, node.key)
    return (left if successor is None else _rebalance(left, successor, right)), node.key


class BalancedTree:
    """An ordered set of tuples with O(log n) insertion and removal."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, key: tuple) -> None:
        """Add a key."""
        self._root = _insert(self._root, key)

    def pop_ceiling(self, lower_bound: tuple) -> tuple | None:
        """Remove and return the smallest key that is at least `lower_bound`, or None if there is no such key."""
        self._root, ceiling_key = _pop_ceiling(self._root, lower_bound)
        return ceiling_key
