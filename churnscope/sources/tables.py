"""Parquet table access and report publishing.

``read_table`` reads one named table of an input folder with its declared
schema, so a job never depends on inference and Catalyst can prune columns and
push filters into the scan.  ``publish`` writes a result under the workspace
and hands back the written copy, which cuts the lineage of long jobs and
survives the loss of executors.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.schema import TABLE_SCHEMAS
from churnscope.session import dataset_tag, run_stamp, workspace


def _file_system(spark: SparkSession, path: str) -> tuple:
    """Spark's own file system for a path, so any store that Spark reads is reached."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), location


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``name.parquet`` or ``name/``."""
    base = data_dir.rstrip("/")
    system, location = _file_system(spark, f"{base}/{name}")
    return f"{base}/{name}" if system.exists(location) else f"{base}/{name}.parquet"


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Names, sizes and modification times of a table's files; changes when the table does."""
    system, location = _file_system(spark, table_path(spark, data_dir, name))
    if not system.exists(location):
        return ()
    files, found = system.listFiles(location, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Treat floating NaN as missing, as the reports' means and medians expect."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
                        .alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables get their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    df = reader.parquet(table_path(spark, data_dir, name))
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder holding every output derived from ``data_dir``."""
    return f"{workspace(spark)}/{dataset_tag(data_dir)}"


def publish(spark: SparkSession, df: DataFrame, data_dir: str, name: str,
            fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new version of report ``name`` and return the written rows.

    Each call writes a fresh folder, so readers of an earlier version are never
    disturbed and nothing is deleted; ``read_current`` finds the newest.
    """
    path = f"{output_root(spark, data_dir)}/{name}/{run_stamp()}"
    df.write.format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def publish_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fresh folder for output ``name`` that no earlier write used."""
    return f"{output_root(spark, data_dir)}/{name}/{run_stamp()}"


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version folder in ``path``, whichever session wrote it."""
    system, location = _file_system(spark, path)
    if not system.exists(location):
        return None
    for version in sorted((s.getPath().toString() for s in system.listStatus(location)), reverse=True):
        if system.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{version}/_SUCCESS")):
            return version
    return None


def current_version(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Folder of the newest complete version of output ``name``."""
    return newest_version(spark, f"{output_root(spark, data_dir)}/{name}")


def make_current(spark: SparkSession, staged: str, path: str) -> None:
    """Move a folder that this run wrote and checked to where readers look for versions."""
    system, location = _file_system(spark, path)
    system.mkdirs(location.getParent())
    if not system.rename(spark._jvm.org.apache.hadoop.fs.Path(staged), location):
        raise OSError(f"could not move {staged} to {path}")


def read_current(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a table written by ``publish``."""
    path = current_version(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"{name} was never written for {data_dir}")
    return spark.read.format(fmt).load(path)


# Independent outputs of one job are written this many at a time, each as its
# own Spark job on the shared session.
PUBLISH_PARALLELISM = 4


def publish_all(spark: SparkSession, data_dir: str,
                outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish several independent results concurrently; returns the written copies."""
    with ThreadPoolExecutor(max_workers=PUBLISH_PARALLELISM) as pool:
        futures = {name: pool.submit(publish, spark, df, data_dir, name)
                   for name, df in outputs.items()}
        return {name: f.result() for name, f in futures.items()}
