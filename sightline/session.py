"""Settings read from the caller's Spark session.

The library never creates a session of its own.  Work folders live under the
shared checkpoint directory the cluster names in ``spark.checkpoint.dir`` so
that any executor can read what another wrote, and a lost executor's work can
be recomputed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024

_UNITS = {"": 1, "b": 1, "k": 1024, "kb": 1024, "m": 1024 ** 2, "mb": 1024 ** 2,
          "g": 1024 ** 3, "gb": 1024 ** 3, "t": 1024 ** 4, "tb": 1024 ** 4}


def parse_bytes(text: str) -> int:
    """``"10MB"``, ``"10485760b"`` or ``"-1"`` as a number of bytes."""
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", str(text))
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"not a size: {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def broadcast_budget(spark: SparkSession) -> int:
    """Largest table, in bytes, that a join may broadcast (-1: never)."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    return DEFAULT_BROADCAST_BYTES if value is None else parse_bytes(value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from the session.

    ``SparkContext.setCheckpointDir`` wins; otherwise ``spark.checkpoint.dir``
    is applied.  Without either, a folder in the session's warehouse is used,
    on a cluster and on a single machine alike.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if not configured:
        # The warehouse is a place that all executors share already.
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/sightline-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


_made: list[str] = []


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint directory.

    It stays until :func:`remove_work_dirs`, because results are read from it lazily.
    """
    base = checkpoint_dir(spark).rstrip("/")
    _made.append(f"{base}/sightline-{purpose}-{uuid.uuid4().hex[:12]}")
    return _made[-1]


def remove_work_dirs(spark: SparkSession) -> int:
    """Delete the work folders that this process made; returns how many there were.

    Call it when the results of earlier jobs have been written or are no longer needed.
    """
    hadoop, count = spark._jvm.org.apache.hadoop.fs, 0
    while _made:
        path = hadoop.Path(_made.pop())
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        count += bool(files.delete(path, True))
    return count
