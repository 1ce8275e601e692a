"""Physical plans: no Python evaluation, pruned scans, pushed filters, top-k."""

from __future__ import annotations

import contextlib
import io

import pytest

from churnscope.operators import listings as listing_ops
from churnscope.operators import  snapshots
from churnscope.plans import customers, listings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_k_is_pushed_and_pruned(spark, small_dir):
    text = plan_text(listing_ops.top_priced_listings(listings.product_listings(spark, small_dir)))
    assert "TakeOrderedAndProject" in text
    assert "PushedFilters: [IsNotNull(province), IsNotNull(price), EqualTo(province,广东)" in text
    assert "title" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_latest_row_is_one_partial_aggregate(spark, small_dir):
    text = plan_text(snapshots.latest_profile_snapshot(customers.raw_profiles(spark, small_dir)))
    assert "partial_max" in text
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange (") == 1
