"""Session helpers: a local session for tests and scripts, and the shared work folder.

Jobs that must survive lost executors cut lineage or keep state in files.  Those
files live under the folder that the cluster names in ``spark.checkpoint.dir``
(or the one set with ``SparkContext.setCheckpointDir``).  Only a local-mode
session, whose single process sees one disk, may do without the setting.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "shelfwise", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with the settings the jobs are tuned for (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` first, then the folder given to
    ``SparkContext.setCheckpointDir``.  When neither is set, a local-mode
    session gets a fresh temporary folder; on a cluster this raises, because
    executors do not see each other's local folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running stateful jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"
