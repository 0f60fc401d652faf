"""Session helpers: checkpoint location and a default local session."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session and applied to the SparkContext.
    When it is unset, a local-mode session (where the machine's disk is the
    only storage) gets a fresh folder of its own; a cluster session must name
    a shared folder, so an error is raised instead.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="landledger-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def local_session(app: str = "landledger", cores: str = "*") -> SparkSession:
    """A local session configured like the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
