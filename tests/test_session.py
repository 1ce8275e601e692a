"""Workspace and checkpoint resolution, dataset tags and write stamps."""

from __future__ import annotations

import os
import tempfile

from churnscope.session import (WORKSPACE_CONF, checkpoint_dir, dataset_tag, run_stamp,
                                workspace)


def test_workspace_follows_the_session_settings(spark):
    assert checkpoint_dir(spark)
    ckpt = spark.conf.get("spark.checkpoint.dir")
    assert workspace(spark) == ckpt.rstrip("/") + "/churnscope"
    chosen = tempfile.mkdtemp(prefix="workspace-test-")
    spark.conf.set(WORKSPACE_CONF, chosen)
    try:
        assert workspace(spark) == chosen
    finally:
        spark.conf.unset(WORKSPACE_CONF)
    assert workspace(spark) == ckpt.rstrip("/") + "/churnscope"


def test_tags_and_stamps():
    here = tempfile.mkdtemp(prefix="tag-test-")
    assert dataset_tag(here) == dataset_tag(here + "/")
    assert dataset_tag(here) == dataset_tag(os.path.relpath(here))
    assert dataset_tag(here) != dataset_tag(here + "x")
    stamps = {run_stamp() for _ in range(200)}
    assert len(stamps) == 200
