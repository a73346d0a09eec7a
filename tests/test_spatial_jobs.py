"""Hull and union jobs on the table folders, checked independently of how they are computed.

* A hull is right when every listed corner is an input location, turns strictly left, and every
  input location lies on the inner side of every hull edge.
* Union vertices are right when they equal the brute-force test of every point of the grid
  spanned by all rectangle edge coordinates.
"""

import os

import numpy as np
import pandas as pd
import pytest

from plinth.plans import spatial_jobs

FOLDERS = ["sf0.001", "odd"]


def _folder(root, name):
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {name}")
    return path


def _valid_points(path):
    p = pd.read_parquet(os.path.join(path, "points.parquet"))
    return p[np.isfinite(p.x) & np.isfinite(p.y)]


def _zones(path):
    z = pd.read_parquet(os.path.join(path, "zones.parquet"))
    z = z[np.isfinite(z.x1) & np.isfinite(z.y1) & np.isfinite(z.x2) & np.isfinite(z.y2)]
    return pd.DataFrame({"zone_id": z.zone_id, "xmin": np.minimum(z.x1, z.x2), "ymin": np.minimum(z.y1, z.y2),
                         "xmax": np.maximum(z.x1, z.x2), "ymax": np.maximum(z.y1, z.y2)})


def _windows(path):
    w = pd.read_parquet(os.path.join(path, "query_windows.parquet"))
    return pd.DataFrame({"window_id": w.window_id, "xmin": np.minimum(w.x1, w.x2), "ymin": np.minimum(w.y1, w.y2),
                         "xmax": np.maximum(w.x1, w.x2), "ymax": np.maximum(w.y1, w.y2)})


def _check_hull(corners: np.ndarray, pts: np.ndarray):
    locs = {tuple(r) for r in np.unique(pts, axis=0).tolist()}
    assert {tuple(c) for c in corners.tolist()} <= locs
    if len(locs) == 1:
        assert len(corners) == 1
        return
    if len(corners) == 2:
        (ax, ay), (bx, by) = corners
        cr = (bx - ax) * (pts[:, 1] - ay) - (by - ay) * (pts[:, 0] - ax)
        assert (cr == 0).all()
        lo, hi = sorted([tuple(c) for c in corners.tolist()])
        assert min(locs) == lo and max(locs) == hi
        return
    # order the corners counter-clockwise around their centroid
    c = corners.mean(axis=0)
    order = np.argsort(np.arctan2(corners[:, 1] - c[1], corners[:, 0] - c[0]))
    h = corners[order]
    m = len(h)
    for i in range(m):
        a, b, nxt = h[i - 1], h[i], h[(i + 1) % m]
        assert (b[0] - a[0]) * (nxt[1] - a[1]) - (b[1] - a[1]) * (nxt[0] - a[0]) > 0
        cr = (nxt[0] - b[0]) * (pts[:, 1] - b[1]) - (nxt[1] - b[1]) * (pts[:, 0] - b[0])
        assert (cr >= 0).all()


def _brute_union(r: pd.DataFrame) -> set:
    r = r[(r.xmax > r.xmin) & (r.ymax > r.ymin)]
    if r.empty:
        return set()
    xs = np.unique(np.concatenate([r.xmin, r.xmax]))
    ys = np.unique(np.concatenate([r.ymin, r.ymax]))
    gx, gy = np.meshgrid(xs, ys, indexing="ij")
    gx, gy = gx.ravel(), gy.ravel()
    out = set()
    x0, y0, x1, y1 = (r[c].to_numpy()[None, :] for c in ("xmin", "ymin", "xmax", "ymax"))
    for s in range(0, len(gx), 2000):
        px, py = gx[s:s + 2000, None], gy[s:s + 2000, None]
        ne = ((x0 <= px) & (px < x1) & (y0 <= py) & (py < y1)).any(1)
        nw = ((x0 < px) & (px <= x1) & (y0 <= py) & (py < y1)).any(1)
        se = ((x0 <= px) & (px < x1) & (y0 < py) & (py <= y1)).any(1)
        sw = ((x0 < px) & (px <= x1) & (y0 < py) & (py <= y1)).any(1)
        hit = (ne.astype(int) + sw) != (nw.astype(int) + se)
        out |= set(zip(px[hit, 0].tolist(), py[hit, 0].tolist()))
    return out


def _inside(pts: pd.DataFrame, r) -> np.ndarray:
    m = (pts.x >= r.xmin) & (pts.x <= r.xmax) & (pts.y >= r.ymin) & (pts.y <= r.ymax)
    return pts[m][["x", "y"]].to_numpy()


@pytest.mark.parametrize("folder", FOLDERS)
def test_convex_hull_job(spark, data_root, folder):
    path = _folder(data_root, folder)
    got = np.array([(r.x, r.y) for r in spatial_jobs.convex_hull(spark, path).collect()])
    _check_hull(got, _valid_points(path)[["x", "y"]].to_numpy())


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_convex_hull_job(spark, data_root, folder):
    path = _folder(data_root, folder)
    got = pd.DataFrame([r.asDict() for r in spatial_jobs.window_convex_hull(spark, path).collect()])
    pts = _valid_points(path)
    for w in _windows(path).itertuples():
        inside = _inside(pts, w)
        mine = got[got.window_id == w.window_id][["x", "y"]].to_numpy() if len(got) else np.empty((0, 2))
        if len(inside) == 0:
            assert len(mine) == 0
        else:
            _check_hull(mine, inside)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hull_per_zone_job(spark, data_root, folder):
    path = _folder(data_root, folder)
    got = pd.DataFrame([r.asDict() for r in spatial_jobs.hull_per_zone(spark, path).collect()])
    pts = _valid_points(path)
    for z in _zones(path).itertuples():
        inside = _inside(pts, z)
        mine = got[got.zone_id == z.zone_id][["x", "y"]].to_numpy() if len(got) else np.empty((0, 2))
        if len(inside) == 0:
            assert len(mine) == 0
        else:
            _check_hull(mine, inside)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rectangle_union_vertices_job(spark, data_root, folder):
    path = _folder(data_root, folder)
    got = {(r.x, r.y) for r in spatial_jobs.rectangle_union_vertices(spark, path).collect()}
    assert got == _brute_union(_zones(path))


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_zone_union_vertices_job(spark, data_root, folder):
    path = _folder(data_root, folder)
    rows = spatial_jobs.window_zone_union_vertices(spark, path).collect()
    zones = _zones(path)
    for w in _windows(path).itertuples():
        inside = zones[(zones.xmin >= w.xmin) & (zones.xmax <= w.xmax) & (zones.ymin >= w.ymin) & (zones.ymax <= w.ymax)]
        got = {(r.x, r.y) for r in rows if r.window_id == w.window_id}
        assert got == _brute_union(inside)
