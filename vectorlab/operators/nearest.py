"""The nearest of many centers, exactly and without measuring every distance.

Distances are sums of squared differences accumulated left to right, which is the order the
native ``squared_distance`` expression uses, and ties go to the lowest cluster id in both.
"""

from __future__ import annotations

import numpy as np

# From this number of centers on, searching an index beats measuring every distance.
INDEXED_CENTERS = 512
# Points searched together, and distances held at once.
BLOCK_ROWS = 4096
BLOCK_DISTANCES = 1 << 20
# From this number of centers on, a matrix product beats measuring every distance.
MULTIPLIED_CENTERS = 4
# More than the rounding error of distances from a matrix product, for each coordinate.
PRODUCT_ROUNDING = 4e-15
# Far more than the rounding error of a computed distance, relative to its size.
ROUNDING = 1e-9


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each row's nearest center (ties: lowest index).

    A matrix product tells roughly how far all centers are. Only where two of them are too close
    to call, within the product's rounding error, is every distance measured.
    """
    n, d = points.shape
    if len(centers) < MULTIPLIED_CENTERS or d == 0:
        return _measured(points, centers)
    best, best_sq = np.zeros(n, dtype=np.int32), np.zeros(n)
    with np.errstate(all="ignore"):  # what overflows is measured
        sizes = (centers * centers).sum(axis=1)
        for at in range(0, n, BLOCK_ROWS):
            some = points[at : at + BLOCK_ROWS]
            rough = some @ (-2 * centers.T) + sizes
            found = rough.argmin(axis=1)
            slack = PRODUCT_ROUNDING * (d + 8) * ((some * some).sum(axis=1) + sizes.max())
            limit = rough[np.arange(len(some)), found] + slack
            unsure = np.flatnonzero(np.count_nonzero(rough <= limit[:, None], axis=1) != 1)
            diff = some - centers[found]
            sq = np.zeros(len(some))
            for column in (diff * diff).T:
                sq += column
            if len(unsure):
                found[unsure], sq[unsure] = _measured(some[unsure], centers)
            best[at : at + BLOCK_ROWS], best_sq[at : at + BLOCK_ROWS] = found, sq
    return best, best_sq


def _measured(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``nearest`` returns, by measuring every distance."""
    n = points.shape[0]
    best = np.zeros(n, dtype=np.int32)
    best_sq = np.full(n, np.inf)
    for j in range(centers.shape[0]):
        diff = points - centers[j]
        sq = np.cumsum(diff * diff, axis=1)[:, -1] if points.shape[1] else np.zeros(n)
        closer = sq < best_sq
        best[closer] = j
        best_sq[closer] = sq[closer]
    return best, best_sq


class CenterIndex:
    """Finds what ``nearest`` finds, in cells of centers around a few of them.

    No center of a cell is nearer to a point than the distance to the middle of the cell less
    the cell's radius. So cells for which that is more than the best distance so far are left
    out. With fewer than ``INDEXED_CENTERS`` centers there are no cells.
    """

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        self.cells: list[np.ndarray] = []
        k = len(centers)
        if k < INDEXED_CENTERS:
            return
        middles = np.unique(centers[np.linspace(0, k - 1, int(k**0.5)).astype(int)], axis=0)
        near, sq = nearest(centers, middles)
        order = np.argsort(near, kind="stable")  # ids ascend within a cell
        used, starts = np.unique(near[order], return_index=True)
        self.cells = np.split(order, starts[1:])
        self.middles = middles[used]
        self.radii = np.sqrt(np.maximum.reduceat(sq[order], starts))

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each row's nearest center (ties: lowest index)."""
        if not self.cells:
            return nearest(points, self.centers)
        best = np.zeros(len(points), dtype=np.int32)
        best_sq = np.full(len(points), np.inf)
        for at in range(0, len(points), BLOCK_ROWS):
            block = slice(at, at + BLOCK_ROWS)
            self._search(points[block], best[block], best_sq[block])
        return best, best_sq

    def _search(self, points: np.ndarray, best: np.ndarray, best_sq: np.ndarray) -> None:
        apart = np.sqrt([((points - middle) ** 2).sum(axis=1) for middle in self.middles])
        home = apart.argmin(axis=0)
        for c in np.unique(home):
            self._compare(points, np.flatnonzero(home == c), self.cells[c], best, best_sq)
        for c, cell in enumerate(self.cells):
            slack = ROUNDING * (apart[c] + self.radii[c])
            too_far = apart[c] - self.radii[c] - slack > np.sqrt(best_sq)
            self._compare(points, np.flatnonzero(~too_far & (home != c)), cell, best, best_sq)

    def _compare(self, points, rows, cell, best, best_sq) -> None:
        """Measure the distances from some rows to all centers of a cell and keep the nearest."""
        centers = self.centers[cell]
        step = max(1, BLOCK_DISTANCES // len(cell))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            sq = np.zeros((len(some), len(cell)))
            for t in range(points.shape[1]):
                diff = points[some, t, None] - centers[None, :, t]
                sq += diff * diff
            first = sq.argmin(axis=1)
            found, found_sq = cell[first], sq[np.arange(len(some)), first]
            closer = (found_sq < best_sq[some]) | ((found_sq == best_sq[some]) & (found < best[some]))
            best[some[closer]] = found[closer]
            best_sq[some[closer]] = found_sq[closer]
