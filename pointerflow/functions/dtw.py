"""Dynamic time warping kernels, vectorised across a batch of trajectories.

``D[0][0] = 0``, the other borders are infinite, and
``D[i][j] = |p_i - t_j| + min(D[i-1][j], D[i][j-1], D[i-1][j-1])`` with the
Euclidean point distance; the score is ``D[n][m]`` (not divided by length).

The recurrence is evaluated one anti-diagonal at a time: every step is a
NumPy operation over all cells of the diagonal and all trajectories of a
block, so Python overhead is paid per diagonal, not per pair or cell.  Each
cell performs exactly the textbook floating-point operations, so the
scores are bit-for-bit those of a plain nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Trajectories scored together, so that the working arrays stay in cache.
BLOCK = 1024
# Diagonals between checks whether trajectories can be given up.
GIVE_UP_EVERY = 16
# Boxes around the pieces of a template.
PIECES = 16
# Largest coordinate whose distances are first computed in single precision.
MAX_ROUGH = 1e9


def normalise(xs: np.ndarray, ys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre each row on its mean and scale so the largest absolute value is 100.

    ``xs`` and ``ys`` have shape ``(batch, n)``.  Returns ``(px, py, extent)``
    where ``extent`` is the largest absolute centred coordinate of each row;
    rows with zero extent become all zeros.
    """
    xs = xs.astype(np.float64)
    ys = ys.astype(np.float64)
    n = xs.shape[1]
    cx = xs - (xs.sum(axis=1) / n)[:, None]
    cy = ys - (ys.sum(axis=1) / n)[:, None]
    extent = np.maximum(np.abs(cx).max(axis=1), np.abs(cy).max(axis=1))
    safe = np.where(extent > 0, extent, 1.0)
    px = np.where(extent[:, None] > 0, cx / safe[:, None] * 100.0, 0.0)
    py = np.where(extent[:, None] > 0, cy / safe[:, None] * 100.0, 0.0)
    return px, py, extent


def dtw_against(pxt: np.ndarray, pyt: np.ndarray, tx: np.ndarray, ty: np.ndarray,
                bound: np.ndarray | None = None) -> np.ndarray:
    """Exact DTW of a batch of trajectories against one template, by anti-diagonals.

    ``pxt``, ``pyt``: ``(n, batch)`` (point ``i`` of every trajectory in row
    ``i``); ``tx``, ``ty``: ``(m,)``.  Cells on one anti-diagonal
    ``i + j = d`` depend only on the two previous diagonals, so each
    diagonal is one vector step over all its cells and all trajectories.
    All arrays have the same precision.  Diagonal ``d`` is stored by ``i``: ``A_d[i] = D[i][d - i]``.  Work
    arrays are allocated once and reused for every diagonal.

    Every warping path crosses one of two neighbouring diagonals.  Once both
    exceed a trajectory's ``bound``, its distance does too: it is given up,
    and the result may be infinite instead.
    """
    n, batch = pxt.shape
    m = len(tx)
    found, rows = np.full(batch, np.inf), np.arange(batch)
    before2 = np.full((n + 1, batch), np.inf, pxt.dtype)   # diagonal d - 2
    before1 = np.full((n + 1, batch), np.inf, pxt.dtype)   # diagonal d - 1
    cur = np.empty_like(before1)
    before2[0] = 0.0                            # D[0][0]
    cost_buf, dy_buf, best_buf = np.empty((3, min(n, m), batch), pxt.dtype)
    for d in range(2, n + m + 1):
        if bound is not None and d % GIVE_UP_EVERY == 0:
            near = np.minimum(before1.min(axis=0), before2.min(axis=0)) <= bound[rows]
            if near.mean() < 0.75:
                rows = rows[near]
                if not len(rows):
                    return found
                pxt, pyt, before2, before1 = (np.ascontiguousarray(a[:, near]) for a in (pxt, pyt, before2, before1))
                cur = np.empty_like(before1)
                cost_buf, dy_buf, best_buf = np.empty((3, min(n, m), len(rows)), pxt.dtype)
        lo, hi = max(1, d - m), min(n, d - 1)   # rows with a cell on this diagonal
        k = hi - lo + 1
        # template points j - 1 = d - i - 1 for i = lo..hi, in that order
        jx = tx[d - hi - 1: d - lo][::-1, None]
        jy = ty[d - hi - 1: d - lo][::-1, None]
        cost, dy, best = cost_buf[:k], dy_buf[:k], best_buf[:k]
        np.subtract(pxt[lo - 1:hi], jx, out=cost)
        np.multiply(cost, cost, out=cost)
        np.subtract(pyt[lo - 1:hi], jy, out=dy)
        np.multiply(dy, dy, out=dy)
        np.add(cost, dy, out=cost)
        np.sqrt(cost, out=cost)                                      # |p_i - t_j|
        np.minimum(before1[lo - 1:hi], before1[lo:hi + 1], out=best)  # D[i-1][j], D[i][j-1]
        np.minimum(best, before2[lo - 1:hi], out=best)               # D[i-1][j-1]
        np.add(cost, best, out=cur[lo:hi + 1])
        cur[:lo] = np.inf
        cur[hi + 1:] = np.inf
        before2, before1, cur = before1, cur, before2
    found[rows] = before1[n]
    return found


def boxes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest coordinates (``(2, pieces)``) of consecutive pieces of a template."""
    pieces = np.array_split(points, min(PIECES, len(points)))
    return np.array([p.min(axis=0) for p in pieces]).T, np.array([p.max(axis=0) for p in pieces]).T


def at_least(pxt: np.ndarray, pyt: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A lower bound of the DTW distance of each trajectory to a template within boxes.

    Every point is warped onto some template point, so it costs at least its
    distance to the nearest box.
    """
    nearest = np.full(pxt.shape, np.inf, pxt.dtype)
    dx, dy = np.empty((2, *pxt.shape), pxt.dtype)
    for (x0, y0), (x1, y1) in zip(low.T, high.T):
        np.subtract(pxt, np.clip(pxt, x0, x1, out=dx), out=dx)
        np.subtract(pyt, np.clip(pyt, y0, y1, out=dy), out=dy)
        np.multiply(dx, dx, out=dx)
        np.multiply(dy, dy, out=dy)
        np.minimum(nearest, np.add(dx, dy, out=dx), out=nearest)
    return np.sqrt(nearest).sum(axis=0, dtype=np.float64)


class TemplateSet:
    """A fixed, ordered set of templates.

    ``compared`` counts the pairs of trajectory and template whose distance
    was computed, rather than ruled out by its lower bound.
    """

    def __init__(self, names: Sequence[str], points: Sequence[np.ndarray]):
        if len(names) != len(points) or not names:
            raise ValueError("a template set needs one point array per name, and at least one")
        self.names = list(names)
        self.points = [np.asarray(p, dtype=np.float64).reshape(-1, 2) for p in points]
        for name, p in zip(self.names, self.points):
            if len(p) == 0:
                raise ValueError(f"template {name!r} has no points")
        self._boxes = [boxes(p) for p in self.points]
        self.compared = 0

    def normalised(self) -> TemplateSet:
        """The same templates, each centred and scaled like a trajectory."""
        pts = []
        for p in self.points:
            px, py, _ = normalise(p[None, :, 0], p[None, :, 1])
            pts.append(np.stack([px[0], py[0]], axis=1))
        return TemplateSet(self.names, pts)

    def score(self, px: np.ndarray, py: np.ndarray, limit: float = np.inf, nearest_only: bool = False) -> np.ndarray:
        """Distances ``(batch, len(names))`` of normalised trajectories to every template.

        Distances above ``limit`` may be infinite instead, and so may those
        above the smallest if only the nearest template is wanted.
        """
        out = np.full((px.shape[0], len(self.names)), np.inf)
        bounded = nearest_only or limit < np.inf
        block = 2 * BLOCK if bounded else BLOCK  # single precision takes half the room
        for s in range(0, px.shape[0], block):
            pxt, pyt = np.ascontiguousarray(px[s:s + block].T), np.ascontiguousarray(py[s:s + block].T)
            if bounded:
                wanted = self._within_reach(pxt, pyt, limit, nearest_only)
            else:
                wanted = np.ones((pxt.shape[1], len(self.names)), bool)
                self.compared += wanted.size
            for t, points in enumerate(self.points):
                near = np.flatnonzero(wanted[:, t])
                if len(near):
                    out[s + near, t] = dtw_against(pxt[:, near], pyt[:, near], points[:, 0], points[:, 1])
        return out

    def _within_reach(self, pxt: np.ndarray, pyt: np.ndarray, limit: float, nearest_only: bool) -> np.ndarray:
        """Mark the pairs ``(batch, len(names))`` whose exact distance may be wanted.

        Distances are first computed in single precision, which takes about
        half the time, and count with the largest error that this can make.
        Short templates come first: they cost least, and rule out others.
        """
        largest = max(np.abs(pxt).max(), np.abs(pyt).max(), *(np.abs(p).max() for p in self.points))
        kind = np.float32 if largest <= MAX_ROUGH else np.float64
        pxt, pyt = pxt.astype(kind), pyt.astype(kind)
        least = np.full((pxt.shape[1], len(self.names)), np.inf)
        bound = np.full(pxt.shape[1], float(limit))
        for t in sorted(range(len(self.names)), key=lambda t: len(self.points[t])):
            points = self.points[t].astype(kind)
            # A path has fewer steps than this. Each adds the rounding of a point distance and of the sum so far.
            rounding = (len(pxt) + len(points)) * float(np.finfo(kind).eps)
            fixed = rounding * 16 * largest
            reach = bound * (1 + rounding) + fixed
            near = np.arange(len(bound))
            if reach.min() < np.inf:
                near = np.flatnonzero(at_least(pxt, pyt, *(b.astype(kind) for b in self._boxes[t])) <= reach)
            self.compared += len(near)
            if len(near):
                rough = dtw_against(pxt[:, near], pyt[:, near], points[:, 0], points[:, 1], reach[near])
                least[near, t] = rough * (1 - rounding) - fixed
                if nearest_only:
                    bound[near] = np.minimum(bound[near], rough * (1 + rounding) + fixed)
        return least <= bound[:, None]


def dtw_table(pxt: np.ndarray, pyt: np.ndarray, tx: np.ndarray, ty: np.ndarray) -> np.ndarray:
    """The whole DTW table of a batch against one template, by anti-diagonals.

    Returns ``A`` of shape ``(n + m + 1, n + 1, batch)`` with
    ``A[d, i] = D[i][d - i]``.
    """
    n, batch = pxt.shape
    m = len(tx)
    table = np.full((n + m + 1, n + 1, batch), np.inf)
    table[0, 0] = 0.0
    for d in range(2, n + m + 1):
        lo, hi = max(1, d - m), min(n, d - 1)
        jx = tx[d - hi - 1: d - lo][::-1, None]
        jy = ty[d - hi - 1: d - lo][::-1, None]
        dx = pxt[lo - 1:hi] - jx
        dy = pyt[lo - 1:hi] - jy
        cost = np.sqrt(dx * dx + dy * dy)
        best = np.minimum(table[d - 1, lo - 1:hi], table[d - 1, lo:hi + 1])
        np.minimum(best, table[d - 2, lo - 1:hi], out=best)
        table[d, lo:hi + 1] = cost + best
    return table


def warping_paths(table: np.ndarray, n: int, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Optimal warping path of every row of a DTW table, traced back from ``(n, m)``.

    Returns two ``(steps, batch)`` arrays of 0-based ``i`` and ``j`` along
    each path, from the end; finished rows repeat ``(0, 0)``.  On equal
    cost the diagonal step is preferred, then the step along ``i``.
    """
    batch = table.shape[2]
    cols = np.arange(batch)
    i = np.full(batch, n)
    j = np.full(batch, m)
    path_i, path_j = [i - 1], [j - 1]
    while True:
        active = (i > 1) | (j > 1)
        if not active.any():
            break
        diag = np.where((i > 1) & (j > 1), table[i + j - 2, np.maximum(i - 1, 0), cols], np.inf)
        up = np.where(i > 1, table[i + j - 1, np.maximum(i - 1, 0), cols], np.inf)
        left = np.where(j > 1, table[i + j - 1, i, cols], np.inf)
        take_diag = (diag <= up) & (diag <= left)
        take_up = ~take_diag & (up <= left)
        ni = np.where(take_diag | take_up, i - 1, i)
        nj = np.where(take_diag | ~take_up, j - 1, j)
        i = np.where(active, ni, i)
        j = np.where(active, nj, j)
        path_i.append(i - 1)
        path_j.append(j - 1)
    return np.array(path_i), np.array(path_j)


def _halve(v: np.ndarray) -> np.ndarray:
    """Average neighbouring pairs along axis 0 (an odd last element is kept as it is)."""
    n = v.shape[0]
    even = (v[0:n - 1:2] + v[1:n:2]) / 2.0
    return np.concatenate([even, v[n - 1:n]]) if n % 2 else even


def banded_table(pxt: np.ndarray, pyt: np.ndarray, tx: np.ndarray, ty: np.ndarray,
                 first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each trajectory's DTW table within its own band.

    ``first`` and ``last`` (``(n, batch)``) are the template points, counted
    from 0, that each point may be warped onto; neither decreases along a
    trajectory.  An anti-diagonal ``s = i + j`` then crosses a few
    consecutive rows, from ``starts[s]`` on.  Returns ``(table, starts)``
    with ``table[s, 1 + i - starts[s]]`` for the cell ``(i, j)``, between
    infinite borders.
    """
    n, batch = pxt.shape
    m = len(tx)
    points, each = np.arange(n)[:, None], np.arange(batch)
    steps = np.zeros((2, n + m, batch), dtype=np.int32)
    steps[0, points + last + 1, each] = 1
    steps[1, points + first, each] = 1
    starts, ends = steps.cumsum(axis=1, dtype=np.int32)[:, :-1]
    width = int((ends - starts).max())
    table = np.empty((n + m - 1, width + 2, batch))
    table[:, 0] = table[:, -1] = np.inf
    flat_x, flat_y, down = pxt.ravel(), pyt.ravel(), np.arange(width)[:, None]
    moved = np.zeros(batch, dtype=bool)
    for s in range(n + m - 1):
        i = starts[s] + down
        at = i * batch + each
        j = s - i
        dx = flat_x.take(at, mode="clip")
        dx -= tx.take(j, mode="clip")
        dy = flat_y.take(at, mode="clip")
        dy -= ty.take(j, mode="clip")
        dx *= dx
        dy *= dy
        dx += dy
        cost = np.sqrt(dx, out=dx)
        if s > 0:
            moved_before, moved = moved, starts[s] > starts[s - 1]  # by one row at most
            beside = np.minimum(table[s - 1, :-1], table[s - 1, 1:])
            best = np.where(moved, beside[1:], beside[:-1])
            if s > 1:
                corner = table[s - 2]
                np.minimum(best, np.where(moved & moved_before, corner[2:], np.where(
                    moved | moved_before, corner[1:-1], corner[:-2])), out=best)
            cost += best
        cost[i >= ends[s]] = np.inf
        table[s, 1:-1] = cost
    return table, starts


def band_around_path(table: np.ndarray, starts: np.ndarray, n: int, m: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """``first`` and ``last`` template points within ``radius`` cells of the best path through a banded table.

    On equal cost the path takes the diagonal step, then the step along ``i``.
    """
    batch = table.shape[2]
    each = np.arange(batch)
    edge = table.shape[1] - 1
    i, j = np.full(batch, n - 1), np.full(batch, m - 1)
    first, last = np.full((n, batch), m - 1), np.zeros((n, batch), dtype=np.int64)
    last[n - 1] = m - 1

    def cell(i: np.ndarray, s: np.ndarray) -> np.ndarray:
        s = np.maximum(s, 0)
        return table[s, np.clip(1 + i - starts[s, each], 0, edge), each]

    while True:
        first[i, each] = j
        last[i, each] = np.maximum(last[i, each], j)
        if not (i + j).any():
            break
        corner = np.where((i > 0) & (j > 0), cell(i - 1, i + j - 2), np.inf)
        up = np.where(i > 0, cell(i - 1, i + j - 1), np.inf)
        left = np.where(j > 0, cell(i, i + j - 1), np.inf)
        diagonal = (corner <= up) & (corner <= left)
        along = ~diagonal & (up <= left)
        active = i + j > 0
        i, j = i - (active & (diagonal | along)), j - (active & ~along)
    rows = np.arange(n)
    return (np.maximum(first[np.maximum(rows - radius, 0)] - radius, 0),
            np.minimum(last[np.minimum(rows + radius, n - 1)] + radius, m - 1))


def _refined(pxt, pyt, tx, ty, radius):
    """The banded table of this level, within the band that the coarser level leaves."""
    n, m = pxt.shape[0], len(tx)
    if n <= radius + 2 or m <= radius + 2:
        first, last = np.zeros(pxt.shape, dtype=np.int64), np.full(pxt.shape, m - 1)
    else:
        coarse = _refined(_halve(pxt), _halve(pyt), _halve(tx), _halve(ty), radius)
        first, last = band_around_path(*coarse, (n + 1) // 2, (m + 1) // 2, radius)
        half = np.arange(n) // 2
        first, last = 2 * first[half], np.minimum(2 * last[half] + 1, m - 1)
    return banded_table(pxt, pyt, tx, ty, first, last)


def coarse_to_fine_dtw(pxt: np.ndarray, pyt: np.ndarray, tx: np.ndarray, ty: np.ndarray,
                       radius: int = 1) -> np.ndarray:
    """Approximate DTW by refining a coarse warping path (an upper bound of the exact distance).

    Both sequences are halved (averaging neighbouring points) until one
    has at most ``radius + 2`` points.  The path found at a coarse level,
    widened by ``radius`` cells and projected onto the next finer level,
    bounds the search there, level by level back to full resolution.  Only
    cells within these bounds are computed.
    ``pxt``, ``pyt``: ``(n, batch)``; ``tx``, ``ty``: ``(m,)``.
    """
    table, starts = _refined(pxt, pyt, tx, ty, radius)
    return table[-1, len(pxt) - starts[-1], np.arange(pxt.shape[1])]


def align_to(pxt: np.ndarray, pyt: np.ndarray, tx: np.ndarray, ty: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align each trajectory to one template along its optimal warping path.

    Returns ``(sum_x, sum_y, count)``, each ``(batch, m)``: for every
    template point, the sum of the trajectory points warped onto it and
    their number.
    """
    n, m = pxt.shape[0], len(tx)
    batch = pxt.shape[1]
    pi, pj = warping_paths(dtw_table(pxt, pyt, tx, ty), n, m)
    # keep each path cell once (finished rows repeat their first cell)
    first = np.ones_like(pi, dtype=bool)
    first[1:] = (pi[1:] != pi[:-1]) | (pj[1:] != pj[:-1])
    cols = np.broadcast_to(np.arange(batch), pi.shape)
    sum_x = np.zeros((batch, m))
    sum_y = np.zeros((batch, m))
    count = np.zeros((batch, m))
    np.add.at(sum_x, (cols[first], pj[first]), pxt[pi[first], cols[first]])
    np.add.at(sum_y, (cols[first], pj[first]), pyt[pi[first], cols[first]])
    np.add.at(count, (cols[first], pj[first]), 1.0)
    return sum_x, sum_y, count


def resample(xs: np.ndarray, length: int) -> np.ndarray:
    """Linear resampling of a sequence to ``length`` evenly spaced points."""
    if len(xs) == 1:
        return np.full(length, float(xs[0]))
    pos = np.linspace(0, len(xs) - 1, length)
    return np.interp(pos, np.arange(len(xs)), xs.astype(np.float64))
