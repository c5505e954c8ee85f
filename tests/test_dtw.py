import numpy as np
from hypothesis import given, settings as hsettings
from hypothesis import strategies as st

from pointerflow.functions import dtw
from pointerflow.functions.dtw import TemplateSet, banded_table, normalise
from pointerflow.sources.templates import default_template_set


def dtw_pair(p: np.ndarray, t: np.ndarray) -> float:
    """Exact DTW of two point sequences (shape ``(n, 2)`` and ``(m, 2)``), by nested loops."""
    n, m = len(p), len(t)
    d = np.full((n + 1, m + 1), np.inf)
    d[0, 0] = 0.0
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            dx = p[i - 1, 0] - t[j - 1, 0]
            dy = p[i - 1, 1] - t[j - 1, 1]
            c = np.sqrt(dx * dx + dy * dy)
            d[i, j] = c + min(d[i - 1, j], d[i, j - 1], d[i - 1, j - 1])
    return float(d[n, m])


def test_default_templates_shapes():
    t = default_template_set()
    assert t.names == ["circle", "square", "zigzag"]
    assert [len(p) for p in t.points] == [50, 100, 12]
    assert np.allclose(t.points[0][0], [100, 0]) and np.allclose(t.points[0][-1], [100, 0])
    assert np.allclose(t.points[1][-1], [0, 4])
    assert np.allclose(t.points[2][:4], [[0, 0], [12.5, 100], [25, 0], [25, 0]])


def test_normalise_example_and_motionless():
    px, py, ext = normalise(np.array([[0, 4, 2]]), np.array([[0, 0, 3]]))
    assert np.allclose(px, [[-100, 100, 0]]) and np.allclose(py, [[-50, -50, 100]]) and ext[0] == 2
    px, py, ext = normalise(np.full((1, 50), 7), np.full((1, 50), 3))
    assert not px.any() and not py.any() and ext[0] == 0


def test_known_distances():
    t = default_template_set()
    zeros = np.zeros((1, 50))
    d = t.score(zeros, zeros)[0]
    assert d[0] == 5000.0 and round(d[2], 4) == 858.3799
    assert dtw_pair(np.array([[0, 0], [3, 4], [6, 8]], float), np.array([[0, 0], [6, 8]], float)) == 5.0
    one = TemplateSet(["dot"], [np.array([[20.0, 0.0]])])
    assert one.score(zeros, zeros)[0, 0] == 1000.0


def test_vectorised_scores_equal_nested_loops():
    rng = np.random.default_rng(11)
    tset = TemplateSet(["a", "b", "c", "d"], [rng.normal(size=(m, 2)) * 60 for m in (1, 2, 12, 87)])
    xs = rng.integers(-500, 2500, (30, 50))
    ys = rng.integers(-500, 1500, (30, 50))
    px, py, _ = normalise(xs, ys)
    got = tset.score(px, py)
    for r in range(30):
        p = np.stack([px[r], py[r]], 1)
        assert list(got[r]) == [dtw_pair(p, tp) for tp in tset.points]


coords = st.lists(st.tuples(st.integers(-300, 300), st.integers(-300, 300)), min_size=1, max_size=12)


@hsettings(max_examples=40, deadline=None)
@given(a=coords, b=coords)
def test_dtw_is_zero_on_itself_and_symmetric(a, b):
    pa, pb = np.array(a, float), np.array(b, float)
    assert dtw_pair(pa, pa) == 0.0
    assert abs(dtw_pair(pa, pb) - dtw_pair(pb, pa)) < 1e-9
    ta = TemplateSet(["a"], [pa])
    assert ta.score(pb[None, :, 0], pb[None, :, 1])[0, 0] == dtw_pair(pb, pa)


@hsettings(max_examples=40, deadline=None)
@given(pts=st.lists(st.tuples(st.integers(-2000, 2000), st.integers(-2000, 2000)), min_size=5, max_size=5),
       dx=st.integers(-1000, 1000), dy=st.integers(-1000, 1000), k=st.integers(1, 7))
def test_normalise_ignores_translation_and_scale(pts, dx, dy, k):
    a = np.array(pts)
    px, py, _ = normalise(a[None, :, 0], a[None, :, 1])
    qx, qy, _ = normalise((a[:, 0] * k + dx)[None], (a[:, 1] * k + dy)[None])
    assert np.allclose(px, qx) and np.allclose(py, qy)
    m = max(np.abs(px).max(), np.abs(py).max())
    assert m == 0 or abs(m - 100) < 1e-9


def test_distances_that_matter_are_exact_and_others_are_skipped():
    """Made-up strokes against 40 templates: bounds leave the nearest template and close ones as they are."""
    rng = np.random.default_rng(8)
    walks = np.cumsum(rng.standard_normal((340, 50, 2)), axis=1)
    px, py, _ = normalise(walks[..., 0], walks[..., 1])
    names = [f"t{i}" for i in range(40)]
    plain, limited, nearest = (TemplateSet(names, list(np.stack([px[:40], py[:40]], axis=2))) for _ in range(3))
    exact = plain.score(px, py)
    below = limited.score(px, py, limit=1000)
    assert np.array_equal(below[exact <= 1000], exact[exact <= 1000]) and (below[exact > 1000] > 1000).all()
    best = nearest.score(px, py, nearest_only=True)
    assert np.array_equal(best.argmin(axis=1), exact.argmin(axis=1)) and np.array_equal(best.min(axis=1), exact.min(axis=1))
    skipped = [plain.compared - t.compared for t in (limited, nearest)]
    assert plain.compared == 340 * 40 and min(skipped) > 500


def test_short_templates_rule_out_long_ones():
    """Motionless strokes lie nearest to the short template, listed last, which leaves the long one unseen."""
    far, near = np.full((400, 2), 90.0), np.array([[1.0, 0.0]])
    tset = TemplateSet(["far", "near"], [far, near])
    best = tset.score(np.zeros((20, 50)), np.zeros((20, 50)), nearest_only=True)
    assert (best.argmin(axis=1) == 1).all() and (best[:, 1] == 50).all() and tset.compared == 20


def test_only_distances_that_matter_are_computed_in_double_precision(monkeypatch):
    """Made-up strokes: single precision rules out templates, even if they differ by less than its rounding."""
    rng = np.random.default_rng(5)
    walks = np.cumsum(rng.standard_normal((300, 50, 2)), axis=1)
    px, py, _ = normalise(walks[..., 0], walks[..., 1])
    shapes = np.stack([px[:12], py[:12]], axis=2)
    tset = TemplateSet([f"t{i}" for i in range(24)], [*(shapes + 1e-9), *shapes])
    exact = tset.score(px, py)
    pairs = {np.float32: 0, np.float64: 0}
    compute = dtw.dtw_against

    def counted(pxt, *rest):
        pairs[pxt.dtype.type] += pxt.shape[1]
        return compute(pxt, *rest)

    monkeypatch.setattr(dtw, "dtw_against", counted)
    for limit in (1000, np.inf):
        best = tset.score(px, py, limit=limit, nearest_only=True)
        found = exact.min(axis=1) <= limit
        assert np.array_equal(best.min(axis=1)[found], exact.min(axis=1)[found])
        assert np.array_equal(best.argmin(axis=1)[found], exact.argmin(axis=1)[found])
    assert 0 < pairs[np.float64] < 300 * 5 < pairs[np.float32]


def test_a_band_costs_its_own_cells_only():
    rng = np.random.default_rng(4)
    px, py = rng.normal(size=(2, 50, 30)) * 60
    t = rng.normal(size=(100, 2)) * 60
    first = np.repeat((2 * np.arange(50) - 2).clip(0)[:, None], 30, axis=1)
    table, _ = banded_table(px, py, t[:, 0], t[:, 1], first, np.minimum(first + 5, 99))
    assert table.shape[1] <= 6
