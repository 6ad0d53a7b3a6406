"""An array-backed balanced k-d tree, and the chi-square bound used to terminate a search."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoundingBoxes:
    """Axis-aligned bounding boxes, stored as lower and upper corners with one row per box."""

    lows: np.ndarray
    highs: np.ndarray

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the minimum squared distance from each point (rows) to each box (columns)."""
        axis_distances = np.maximum(
            self.lows - points[:, None], points[:, None] - self.highs
        ).clip(0)
        return np.einsum("ijk,ijk->ij", axis_distances, axis_distances)


class KdTree:
    """A k-d tree built by median splits on the highest-variance axis until no leaf exceeds ``leaf_size`` points.

    ``leaves`` holds one row of point indices per leaf, padded with -1. ``boxes`` holds each leaf's bounding box.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self._splits: list[tuple[np.ndarray, np.ndarray]] = []
        nodes = [np.arange(len(points))]
        while max(map(len, nodes)) > max(2, leaf_size):
            axes = [points[node].var(axis=0).argmax() for node in nodes]
            sorted_nodes = [
                node[np.argsort(points[node, axis])]
                for node, axis in zip(nodes, axes, strict=True)
            ]
            nodes = [
                child for node in sorted_nodes for child in np.array_split(node, 2)
            ]
            self._splits.append(
                (
                    np.array(axes),
                    points[[right_child[0] for right_child in nodes[1::2]], axes],
                )
            )
        self.leaves = np.array(
            [
                np.pad(node, (0, len(nodes[0]) - len(node)), constant_values=-1)
                for node in nodes
            ]
        )
        self.boxes = BoundingBoxes(
            np.array([points[node].min(axis=0, initial=np.inf) for node in nodes]),
            np.array([points[node].max(axis=0, initial=-np.inf) for node in nodes]),
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the leaf index for each point."""
        nodes = np.zeros(len(points), np.int32)
        for axes, split_values in self._splits:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= split_values[nodes]
            )
        return nodes


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, by bisection on the CDF's series expansion."""

    def cdf(value: float) -> float:
        shapes = dof / 2 + np.arange(int(value) + 100)
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high
