"""Where jobs keep lineage cuts and written tables.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``. Jobs that
publish a table or run a stream write below the same shared folder, the one
the session names in ``spark.checkpoint.dir``, at a path that stays the same
from session to session: a rerun replaces the table, a restarted stream
resumes. A local session without the setting (tests, a laptop) gets a fresh
folder, which no later session finds.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_local_roots: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, without Spark's own subfolder.

    On a cluster the folder must be configured: a machine-local temporary
    folder would not survive the loss of an executor. Only a local-mode session
    without the setting gets a new temporary folder, one for each application.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    if sc.applicationId not in _local_roots:
        _local_roots[sc.applicationId] = tempfile.mkdtemp(prefix="gatehouse-checkpoint-")
    return _local_roots[sc.applicationId]


def shared_dir(spark: SparkSession) -> str:
    """The folder Spark checkpoints into, set on the context if it was unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))
    return sc.getCheckpointDir()


def source_tag(source: str) -> str:
    """A short digest of an input path. A plain local path is made absolute, a URI is taken as it is."""
    whole = source if ":" in source.split("/", 1)[0] else os.path.abspath(source)
    return hashlib.sha1(whole.encode()).hexdigest()[:12]


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A lasting folder below the shared folder for a table a job writes.

    With ``source`` (the input the table is derived from) the folder name
    carries a digest of it, so tables built from different inputs never
    overwrite each other while one of them is still being read.
    """
    if source is not None:
        name = f"{name}-{source_tag(source)}"
    return posixpath.join(shared_root(spark), "tables", name)
