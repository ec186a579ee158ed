"""Nearest street edges of many points at once, for street tables that fit in every task.

The plane is cut into square cells that follow the street density: a cell is split in four until few edges
can be the nearest one anywhere in it.  If the centre of a cell is ``d`` metres from its nearest edge and its
corners are ``h`` metres from the centre, an edge that is nearest to some point of the cell is at most
``d + 2h`` from the centre, so the edges within that distance are all that the cell needs.  Cells are kept in
the order of their place codes (interleaved coordinates), and one binary search finds the cell of a point.

Cells far from all streets, and points outside the covered square, have no list.  Their points go down a
pyramid of bounding boxes: a box stays while its least distance isn't above the greatest one of another box.

Both ways are exact, and there is no limit on the distance.

If the points are known beforehand, cells are only made where the points are, and only as small as pays for their
number: splitting a cell costs about as much as looking up a few points among all its edges.
"""

from __future__ import annotations

from dataclasses import InitVar, dataclass, field

import numpy as np

CELL_EDGES = 12  # a cell with more candidate edges is split
CELL_POINTS = 8  # a cell known to hold fewer points isn't
LEAST_SIDE = 1.0  # metres; smaller cells are never split, however many streets meet there
FAR_SIDES = 4.0  # a cell this many times its side from the nearest street has no list
BOX_EDGES = 32  # edges or boxes in each box of the pyramid
FAR_POINTS = 1_000  # that go down the pyramid together
SLACK = 1e-3  # metres added to all bounds, so that ties and rounding lose nothing
BITS = 26  # of each coordinate in a place code


def distances(x: np.ndarray, y: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Distances from points to edges (rows of ``ax, ay, bx, by``), pair by pair."""
    ax, ay, bx, by = edges.T
    dx, dy = bx - ax, by - ay
    square = dx * dx + dy * dy
    along = np.divide((x - ax) * dx + (y - ay) * dy, square, out=np.zeros_like(square), where=square > 0)
    along = np.clip(along, 0.0, 1.0)
    return np.hypot(x - (ax + along * dx), y - (ay + along * dy))


def place_codes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whole coordinates below ``2 ** BITS`` with their bits interleaved."""
    code = np.zeros(len(x), np.int64)
    for bit in range(BITS):
        code |= (x >> bit & 1) << 2 * bit | (y >> bit & 1) << 2 * bit + 1
    return code


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several ranges one after another, and the range that each belongs to."""
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner], owner


@dataclass
class StreetCells:
    """Cells and boxes over ``edges``; ``street`` numbers the street of each edge.

    ``expected`` are the points (rows of x, y) to be looked up, if known; others are still found, but slowly.
    """

    edges: np.ndarray
    street: np.ndarray
    expected: InitVar[np.ndarray | None] = None
    origin: np.ndarray = field(init=False)
    side: float = field(init=False)
    codes: np.ndarray = field(init=False)  # first place code of each cell
    first: np.ndarray = field(init=False)  # of its candidates in ``listed``
    count: np.ndarray = field(init=False)  # 0 for cells without a list
    listed: np.ndarray = field(init=False)
    boxes: list[np.ndarray] = field(init=False)  # levels from the top: rows of x0, y0, x1, y1

    def __post_init__(self, expected: np.ndarray | None):
        middle = (self.edges[:, :2] + self.edges[:, 2:]) / 2
        low = self.edges.reshape(-1, 2).min(axis=0)
        extent = float((self.edges.reshape(-1, 2).max(axis=0) - low).max())
        self.origin, self.side = low - SLACK, 2.0 ** np.ceil(np.log2(max(extent, 1.0) + 2 * SLACK))
        unit = self.side / (1 << BITS)
        order = np.argsort(place_codes(*((middle - self.origin) // unit).astype(np.int64).T), kind="stable")
        self.edges, self.street = np.ascontiguousarray(self.edges[order]), self.street[order]
        self._build_cells(None if expected is None else np.sort(self._places(*expected.T)[0]))
        self._build_boxes()

    def _places(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place codes of points, and whether they are in the covered square; if not, the code is 0."""
        place = (np.stack([x, y], axis=1) - self.origin) / (self.side / (1 << BITS))
        inside = ((place >= 0) & (place < 1 << BITS)).all(axis=1)
        return place_codes(*np.where(inside[:, None], place, 0).astype(np.int64).T), inside

    def _build_cells(self, expected: np.ndarray | None) -> None:
        cells = np.zeros((1, 2), np.int64)
        listed, count = np.arange(len(self.edges)), np.array([len(self.edges)])
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for level in range(1, BITS + 1):
            size = self.side / (1 << level)
            # Four children of each cell, each with the candidates of its parent.
            child = np.repeat(cells * 2, 4, axis=0) + np.tile([[0, 0], [1, 0], [0, 1], [1, 1]], (len(cells), 1))
            first, count = np.repeat(np.cumsum(count) - count, 4), np.repeat(count, 4)
            codes, many = place_codes(child[:, 0], child[:, 1]) << 2 * (BITS - level), True
            if expected is not None:
                points = np.searchsorted(expected, codes + (1 << 2 * (BITS - level))) - np.searchsorted(expected, codes)
                used = points > 0
                done.append((codes[~used], np.zeros(np.count_nonzero(~used), np.int64), listed[:0]))
                child, first, count, codes, many = child[used], first[used], count[used], codes[used], points[used] >= CELL_POINTS
                if not len(child):
                    break
            at, owner = spread(first, count)
            centre = self.origin + (child + 0.5) * size
            apart = distances(centre[owner, 0], centre[owner, 1], self.edges[listed[at]])
            nearest = np.minimum.reduceat(apart, np.flatnonzero(np.diff(owner, prepend=-1)))
            near = apart <= nearest[owner] + size * np.sqrt(2.0) + SLACK
            listed, owner = listed[at[near]], owner[near]
            count = np.bincount(owner, minlength=len(child))
            crowded = (count > CELL_EDGES) & (size > LEAST_SIDE) & many
            far = crowded & (nearest > FAR_SIDES * size)
            split = crowded & ~far
            done.append((codes[~split], np.where(far, 0, count)[~split], listed[(~crowded)[owner]]))
            cells, count, listed = child[split], count[split], listed[split[owner]]
            if not len(cells):
                break
        codes, counts = (np.concatenate([d[k] for d in done]) for k in (0, 1))
        order = np.argsort(codes)
        first = np.cumsum(counts) - counts
        self.codes, self.first, self.count = codes[order], first[order], counts[order]
        self.listed = np.concatenate([d[2] for d in done]).astype(np.int32)

    def _build_boxes(self) -> None:
        ends = self.edges.reshape(-1, 2, 2)
        level = np.hstack([ends.min(axis=1), ends.max(axis=1)])
        self.boxes = []
        while len(level) > 1 or not self.boxes:
            starts = np.arange(0, len(level), BOX_EDGES)
            level = np.hstack([np.minimum.reduceat(level[:, :2], starts), np.maximum.reduceat(level[:, 2:], starts)])
            self.boxes.insert(0, level)

    def _from_boxes(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges that may be the nearest one of points anywhere, and the point that each belongs to, in order of points."""
        rows, owner = np.tile(np.arange(len(self.boxes[0])), len(x)), np.repeat(np.arange(len(x)), len(self.boxes[0]))
        for level, below in zip(self.boxes, [*map(len, self.boxes[1:]), len(self.edges)]):
            (x0, y0, x1, y1), px, py = level[rows].T, x[owner], y[owner]
            least = np.hypot(np.maximum(np.maximum(x0 - px, px - x1), 0), np.maximum(np.maximum(y0 - py, py - y1), 0))
            most = np.hypot(np.maximum(px - x0, x1 - px), np.maximum(py - y0, y1 - py))
            kept = least <= np.minimum.reduceat(most, np.flatnonzero(np.diff(owner, prepend=-1)))[owner] + SLACK
            rows = (rows[kept][:, None] * BOX_EDGES + np.arange(BOX_EDGES)).reshape(-1)
            owner = np.repeat(owner[kept], BOX_EDGES)[rows < below]
            rows = rows[rows < below]
        return rows, owner

    def candidates(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges that may be nearest, and the point that each belongs to, in order of points."""
        code, inside = self._places(x, y)
        cell = np.searchsorted(self.codes, code, side="right") - 1
        count = np.where(inside, self.count[cell], 0)
        at, owner = spread(self.first[cell], count)
        edge = self.listed[at]
        if len(far := np.flatnonzero(count == 0)):
            edges, owners = [edge], [owner]
            for start in range(0, len(far), FAR_POINTS):
                some = far[start : start + FAR_POINTS]
                found, point = self._from_boxes(x[some], y[some])
                edges.append(found)
                owners.append(some[point])
            edge, owner = np.concatenate(edges), np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            edge, owner = edge[order], owner[order]
        return edge, owner

    def nearest(self, x: np.ndarray, y: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All equally near streets of each point: rows of point, street and distance, in that order."""
        edge, owner = self.candidates(x, y)
        apart = distances(x[owner], y[owner], self.edges[edge])
        best = np.minimum.reduceat(apart, np.searchsorted(owner, np.arange(len(x)))) if len(x) else apart
        tied = np.flatnonzero(apart <= best[owner] + tolerance)
        point, street, apart = owner[tied], self.street[edge[tied]], apart[tied]
        order = np.lexsort((apart, street, point))
        point, street, apart = point[order], street[order], apart[order]
        new = np.ones(len(point), bool)
        new[1:] = (np.diff(point) != 0) | (np.diff(street) != 0)
        return point[new], street[new], apart[new]
