"""Where jobs keep persisted state: a shared folder named by the session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Folder for persisted tables and stream checkpoints.

    Order: an explicit path, then ``spark.checkpoint.dir`` (the shared folder
    a cluster names), and only for a local-mode session a fresh temporary
    folder.  A cluster session with neither is refused rather than writing to
    an executor's local disk.
    """
    if explicit:
        return explicit
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared
    master = spark.sparkContext.master
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="landverdict-")
    raise ValueError("set spark.checkpoint.dir to a shared folder for persisted job state")


def fresh_folder(root: str, name: str) -> str:
    """A new, unique sub-folder name under ``root`` (created by the writer)."""
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
