"""An ordered set implemented as an immutable AVL tree. The empty tree is ``None``."""

from typing import NamedTuple


class Tree(NamedTuple):
    key: tuple
    left: "Tree | None"
    right: "Tree | None"
    height: int


def ceiling(tree: Tree | None, key: tuple) -> tuple | None:
    """Return the smallest key greater than or equal to ``key``, or ``None`` if there is none."""
    candidate = None
    while tree:
        candidate, tree = (
            (tree.key, tree.left) if tree.key >= key else (candidate, tree.right)
        )
    return candidate


def insert(tree: Tree | None, key: tuple) -> Tree:
    """Return a new tree with ``key`` inserted."""
    if not tree:
        return _make_node(key, None, None)
    if key < tree.key:
        return _rebalance(tree.key, insert(tree.left, key), tree.right)
    return _rebalance(tree.key, tree.left, insert(tree.right, key))


def remove(tree: Tree, key: tuple) -> Tree | None:
    """Return a new tree with ``key`` removed. The key must be present."""
    if key < tree.key:
        return _rebalance(tree.key, remove(tree.left, key), tree.right)
    if key > tree.key:
        return _rebalance(tree.key, tree.left, remove(tree.right, key))
    if not tree.right:
        return tree.left
    successor = ceiling(tree.right, key)
    return _rebalance(successor, tree.left, remove(tree.right, successor))


def _height(tree: Tree | None) -> int:
    return tree.height if tree else 0


def _make_node(key: tuple, left: Tree | None, right: Tree | None) -> Tree:
    return Tree(key, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(key: tuple, left: Tree | None, right: Tree | None) -> Tree:
    if _height(left) > _height(right) + 1:
        needs_double_rotation = _height(left.right) > _height(left.left)
        return _rotate_right(
            _make_node(
                key, _rotate_left(left) if needs_double_rotation else left, right
            )
        )
    if _height(right) > _height(left) + 1:
        needs_double_rotation = _height(right.left) > _height(right.right)
        return _rotate_left(
            _make_node(
                key, left, _rotate_right(right) if needs_double_rotation else right
            )
        )
    return _make_node(key, left, right)


def _rotate_right(tree: Tree) -> Tree:
    return _make_node(
        tree.left.key, tree.left.left, _make_node(tree.key, tree.left.right, tree.right)
    )


def _rotate_left(tree: Tree) -> Tree:
    return _make_node(
        tree.right.key,
        _make_node(tree.key, tree.left, tree.right.left),
        tree.right.right,
    )
