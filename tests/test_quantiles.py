"""Distributed exact quantiles against a brute-force computation."""

from __future__ import annotations

import math
import random

import pytest

from churnscope.operators.quantiles import column_quantiles, exact_quantiles


def brute(values, q):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    pos = q * (len(xs) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(xs) - 1)
    f = pos - lo
    return xs[lo] if f == 0 else (1 - f) * xs[lo] + f * xs[hi]


def test_grouped_and_global_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rng.choice(["a", "b", "c"])
        v = rng.choice([None, float(i % 17), round(rng.random() * 1000, 2)])
        rows.append((g, v))
    rows += [("single", 4.0), ("only_null", None), ("pair", 1.0), ("pair", 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(qs))]
           for r in exact_quantiles(df, "x", qs, ["g"], partitions=6).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert "only_null" not in got
    for g, vals in groups.items():
        if g == "only_null":
            continue
        for q, value in zip(qs, got[g]):
            assert value == pytest.approx(brute(vals, q), rel=1e-12, abs=1e-12), (g, q)
    glob = exact_quantiles(df, "x", [0.5], partitions=4).first()["q0"]
    assert glob == pytest.approx(brute([v for _, v in rows], 0.5))


def test_rejects_quantile_outside_unit_interval(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(ValueError):
        exact_quantiles(df, "x", [1.5])


def test_quantiles_of_several_columns(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, float(rng.randint(0, 40)), round(rng.random() * 50, 2)]),
             float(i % 5), None) for i in range(2000)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = column_quantiles(df, ["a", "b", "c"], [0.25, 0.5, 0.75])
    assert got["c"] == [None, None, None]
    for at, col in enumerate(("a", "b")):
        for q, value in zip((0.25, 0.5, 0.75), got[col]):
            assert value == pytest.approx(brute([r[at] for r in rows], q), rel=1e-12)
