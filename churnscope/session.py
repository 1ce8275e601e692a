"""Session settings and the shared workspace folder.

Jobs write their report tables, cleaned tables, models and streaming
checkpoints below one workspace folder.  On a cluster that folder must be
shared storage, so it is taken from the session: ``churnscope.workspace`` if
set, else a ``churnscope`` folder inside ``spark.checkpoint.dir``.  Only a
local-mode session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKSPACE_CONF = "churnscope.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"

_lock = threading.Lock()
_local_dirs: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "churnscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at runtime; skew-join
    splitting handles hot keys.  Arrow speeds up the few pandas exchanges.
    Streaming state (one row per customer for the profile snapshot) lives in
    RocksDB rather than on the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def app_id(spark: SparkSession) -> str:
    """Identifier of the running application."""
    sc = _context(spark)
    return sc.applicationId if sc is not None else spark.conf.get("spark.app.id", "session")


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set only when it is unset.

    ``DataFrame.checkpoint()`` needs it.  A local session without one gets a
    temporary folder; a cluster session without one is a configuration error.
    """
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf and sc is not None:
        conf = sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} (or {WORKSPACE_CONF}) to a shared folder")
        with _lock:
            key = app_id(spark)
            conf = _local_dirs.get(key)
            if conf is None:
                conf = tempfile.mkdtemp(prefix="churnscope-ckpt-")
                _local_dirs[key] = conf
    if sc is not None:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    return conf


def workspace(spark: SparkSession) -> str:
    """Root folder for every table, model and checkpoint the jobs write.

    Follows the settings, not the folder that Spark makes anew in each session
    for its own checkpoints, so later sessions find saved models and streams.
    """
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/churnscope"


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so datasets never share outputs."""
    norm = data_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def run_stamp() -> str:
    """A fresh folder name for one write, sorting by time; nothing is overwritten."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:10]}"
