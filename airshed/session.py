"""Session helpers shared by every job.

Jobs never change cluster-wide settings. They pin the SQL session time zone to
UTC, because every timestamp in this domain is UTC and the calendar parts
(date, hour, weekday) must not depend on where the driver runs, and they find
their scratch space under the checkpoint folder that the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Interpret and render all timestamps in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Prefers the folder the SparkContext already uses for ``checkpoint()`` and
    falls back to the ``spark.checkpoint.dir`` setting. Raises when neither is
    set: a job must never fall back to a machine-local folder on a cluster.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's outputs and stream state, the same for every application.

    Spark gives each application a folder of its own inside the configured
    checkpoint folder. State that must outlive an application stands beside it.
    """
    configured = checkpoint_root(spark).rsplit("/", 1)[0]
    return "/".join([configured, "airshed", *parts])


def source_tag(path: str) -> str:
    """A short stable tag for an input location, so state of different inputs never mixes."""
    norm = os.path.abspath(path) if "://" not in path else path
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def new_version() -> str:
    """A unique, sortable name for a freshly written copy of a table."""
    import time

    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
