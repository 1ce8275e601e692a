"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from churnscope.session import checkpoint_dir


def stored(table: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    What follows no longer depends on the executors that computed it.
    """
    path = f"{checkpoint_dir(table.sparkSession)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
