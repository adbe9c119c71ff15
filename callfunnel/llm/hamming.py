"""Links between 64-bit fingerprints that differ in a few bits."""

from __future__ import annotations

import numpy as np

LEAF = 2048


class VantageTree:
    """Fingerprints split again and again by their distance from a vantage point.

    A search leaves out a branch when the triangle inequality shows that nothing in it can be
    near enough, and looks on both sides when the searched ball crosses the boundary.
    """

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.size = len(points)
        self.points: np.ndarray | None = points
        if len(points) <= leaf:
            return
        vantage = points[len(points) // 2]
        away = np.bitwise_count(points ^ vantage)
        boundary = int(np.partition(away, len(away) // 2)[len(away) // 2])
        inner = away < boundary
        if not inner.any():
            return
        self.vantage, self.boundary, self.points = vantage, boundary, None
        self.inside = VantageTree(points[inner], leaf)
        self.outside = VantageTree(points[~inner], leaf)

    def take(self, point: np.uint64, radius: int) -> np.ndarray:
        """Remove and return the fingerprints within ``radius`` bits of ``point``."""
        if not self.size:
            return np.empty(0, "uint64")
        if self.points is not None:
            near = np.bitwise_count(self.points ^ point) <= radius
            found = self.points[near]
            if len(found):
                self.points = self.points[~near]
        else:
            away = int(np.bitwise_count(self.vantage ^ point))
            sides = [self.inside] if away - radius < self.boundary else []
            sides += [self.outside] if away + radius >= self.boundary else []
            found = np.concatenate([side.take(point, radius) for side in sides])
        self.size -= len(found)
        return found


def spanning_links(points: np.ndarray, radius: int, leaf: int = LEAF
                   ) -> list[tuple[int, int]]:
    """Links that join distinct fingerprints just as all pairs within ``radius`` would.

    Every fingerprint leaves the tree once found, so there are fewer links than fingerprints.
    """
    tree, links = VantageTree(points, leaf), []
    for start in points:
        if not len(tree.take(start, 0)):
            continue
        open_points = [start]
        while open_points and tree.size:
            point = open_points.pop()
            found = tree.take(point, radius)
            links += [(int(point), int(other)) for other in found]
            open_points += list(found)
    return links
