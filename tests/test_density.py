"""DBSCAN against a plain-Python reference on invented points (two blobs, a chain, noise)."""

import numpy as np

from gearbox.operators.density import dbscan


def _reference(pts, eps, min_pts):
    n = len(pts)
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    nb = [np.nonzero(d[i] <= eps)[0] for i in range(n)]
    core = {i for i in range(n) if len(nb[i]) >= min_pts}
    label = {}
    for c in sorted(core):
        if c in label:
            continue
        stack, comp = [c], set()
        while stack:
            u = stack.pop()
            if u in comp:
                continue
            comp.add(u)
            stack.extend(v for v in nb[u] if v in core and v not in comp)
        m = min(comp)
        for u in comp:
            label[u] = m
    for i in range(n):
        if i not in core:
            ls = [label[j] for j in nb[i] if j in core]
            label[i] = min(ls) if ls else None
    return label, core


def test_dbscan_matches_reference(spark):
    rng = np.random.default_rng(4)
    a = rng.normal([0, 0], 0.3, (60, 2))
    b = rng.normal([5, 5], 0.3, (60, 2))
    chain = np.array([[10 + 0.4 * i, 0.0] for i in range(15)])
    noise = rng.uniform(-10, -5, (10, 2))
    pts = np.vstack([a, b, chain, noise])
    df = spark.createDataFrame([(i, float(p[0]), float(p[1])) for i, p in enumerate(pts)], "id long, x double, y double")
    got = {r.id: (r.cluster, r.is_core) for r in dbscan(df, 0.5, 4).collect()}
    want, core = _reference(pts, 0.5, 4)
    assert {i: c for i, (c, _) in got.items()} == want
    assert {i for i, (_, k) in got.items() if k} == core
