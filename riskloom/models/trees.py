"""Access to MLlib regression tree nodes, which the Python API does not expose."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.wrapper import JavaModel


class Split(NamedTuple):
    """An internal node that splits on the feature at index ``place``. Leaves are stored as plain predictions."""

    place: int
    threshold: float
    at_most: Split | float
    above: Split | float


Tree = Split | float


def read_trees(ensemble: JavaModel) -> list[Tree]:
    """Extract the trees from a random forest or gradient-boosted model fitted on continuous features."""
    return [_read_node(tree.rootNode()) for tree in ensemble._java_obj.trees()]


def iter_nodes(tree: Tree) -> Iterator[Tree]:
    """Yield all nodes in pre-order, which matches MLlib's leaf numbering."""
    yield tree
    if isinstance(tree, Split):
        yield from iter_nodes(tree.at_most)
        yield from iter_nodes(tree.above)


def min_leaf_size(ensemble: JavaModel) -> int:
    """Return the minimum unweighted training row count across all leaves."""
    return min(
        _subtree_min_leaf_size(tree.rootNode()) for tree in ensemble._java_obj.trees()
    )


def _subtree_min_leaf_size(node: JavaObject) -> int:
    if node.numDescendants() == 0:
        return node.impurityStats().rawCount()
    return min(
        _subtree_min_leaf_size(node.leftChild()),
        _subtree_min_leaf_size(node.rightChild()),
    )


def _read_node(node: JavaObject) -> Tree:
    if node.numDescendants() == 0:
        return node.prediction()
    split = node.split()
    return Split(
        split.featureIndex(),
        split.threshold(),
        _read_node(node.leftChild()),
        _read_node(node.rightChild()),
    )
