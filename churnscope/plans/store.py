"""Shared, materialised intermediate tables of a session.

Many reports start from the same cleaned profile table, and every model
report from the same fitted models.  ``materialize`` builds such an input once
per session and input folder, writes it under the workspace, and afterwards
hands out the written copy.  The key includes the size and modification time
of each input file, on any storage, so changed inputs are rebuilt.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import SparkSession

from churnscope.session import app_id, dataset_tag
from churnscope.sources.tables import table_version

_memo: dict[tuple, dict] = {}
_lock = threading.Lock()


def materialize(spark: SparkSession, data_dir: str, key: str, tables: list[str],
                build: Callable[[], dict]) -> dict:
    """Return the artefacts of ``build()`` for this input, building them once."""
    memo_key = (app_id(spark), dataset_tag(data_dir), key,
                tuple(table_version(spark, data_dir, name) for name in tables))
    with _lock:
        hit = _memo.get(memo_key)
    if hit is not None:
        return hit
    result = build()
    with _lock:
        _memo[memo_key] = result
    return result
