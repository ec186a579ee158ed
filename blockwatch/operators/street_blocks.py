"""Blocks of nearby street edges, for street tables that are too large for every task.

The plane is halved again and again, at the median of an outline of the streets, until a block holds about
as many edges as a task can search at once.  The outline is a bounded sample of the edges, halved further until
a few edges are left, and these give each point an upper bound: no nearest street is farther.  A point is
looked up in the blocks that reach into this distance, mostly in one.  So the work for a point doesn't follow
the number of streets, and as every edge is in a block, the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from .street_cells import SLACK, distances

NEAR_EDGES = 8  # of the outline, that bound the distance of a point


@dataclass
class StreetBlocks:
    """``2 ** depth`` blocks, halved at the medians of the edges ``outline`` (rows of ``ax, ay, bx, by``)."""

    outline: np.ndarray
    depth: int
    halves: list[np.ndarray] = field(init=False)  # by level: where each part is halved, by x and y in turn
    first: np.ndarray = field(init=False)  # edge of the outline in each of its smallest parts
    boxes: list[np.ndarray] = field(init=False)  # by level: rows of x0, y0, x1, y1

    def __post_init__(self):
        middle, part, self.halves = (self.outline[:, :2] + self.outline[:, 2:]) / 2, np.zeros(len(self.outline), np.int64), []
        for level in range(max(self.depth, (len(middle) // NEAR_EDGES).bit_length())):
            value = middle[:, level % 2]
            order = np.lexsort((value, part))
            first, end = (np.searchsorted(part[order], np.arange(1 << level), side) for side in ("left", "right"))
            self.halves.append(value[order[np.minimum((first + end) // 2, len(order) - 1)]])
            part = 2 * part + (value >= self.halves[-1][part])
        order = np.argsort(part, kind="stable")
        self.outline, self.first = self.outline[order], np.searchsorted(part[order], np.arange(1 << len(self.halves)))

    def block_of(self, edges: np.ndarray) -> np.ndarray:
        """The block of each edge, by its middle."""
        return self._part((edges[:, :2] + edges[:, 2:]) / 2, self.depth)

    def _part(self, places: np.ndarray, depth: int) -> np.ndarray:
        part = np.zeros(len(places), np.int64)
        for level, half in enumerate(self.halves[:depth]):
            part = 2 * part + (places[:, level % 2] >= half[part])
        return part

    def set_boxes(self, block: np.ndarray, box: np.ndarray) -> None:
        """Tell the bounds of the edges in each block; blocks that aren't named are empty."""
        level = np.tile([np.inf, np.inf, -np.inf, -np.inf], (1 << self.depth, 1))
        level[block] = box
        self.boxes = [level]
        while len(level) > 1:
            level = np.hstack([np.minimum(level[::2, :2], level[1::2, :2]), np.maximum(level[::2, 2:], level[1::2, 2:])])
            self.boxes.insert(0, level)

    def near(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Blocks that may hold a nearest edge, and the point that each belongs to, in order of points."""
        first = self.first[self._part(np.stack([x, y], axis=1), len(self.halves))]
        bound = np.full(len(x), np.inf)
        for k in range(NEAR_EDGES):
            bound = np.minimum(bound, distances(x, y, self.outline[np.minimum(first + k, len(self.outline) - 1)]) + SLACK)
        point, part = np.arange(len(x)), np.zeros(len(x), np.int64)
        for level in self.boxes[1:]:
            point, part = np.repeat(point, 2), (2 * part[:, None] + [0, 1]).reshape(-1)
            x0, y0, x1, y1 = level[part].T
            px, py = x[point], y[point]
            inside = np.hypot(np.maximum(np.maximum(x0 - px, px - x1), 0), np.maximum(np.maximum(y0 - py, py - y1), 0)) <= bound[point]
            point, part = point[inside], part[inside]
        return part, point
