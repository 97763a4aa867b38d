"""Where jobs keep intermediate and output tables.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is a shared file system every executor can reach. Only a
local-mode session without a configured folder gets a fresh temporary one, as
in tests; on a cluster the folder must be configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only when the
    session runs in local mode and has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchlab-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/pitchlab/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
