"""Session helpers: where jobs write, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default row bound for a side that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write their outputs and checkpoints under.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one
    gets a fresh temporary folder, so that tests and notebooks run unchanged; on a
    cluster a missing setting is an error, never a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="tableworks-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tableworks/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast; an error if it has more than ``max_rows`` rows."""
    rows = df.count()
    if rows > max_rows:
        raise ValueError(f"{rows} rows are too many to send to every task (at most {max_rows}); use a shuffle join instead")
    return F.broadcast(df)
