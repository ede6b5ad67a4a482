"""Where jobs keep their working files.

Jobs write intermediate tables and models under the shared folder the
cluster names in ``spark.checkpoint.dir``, so every executor can read them
and a lost executor never takes data with it.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is set and Spark runs in local mode, where the only executor
    is this machine, a fresh local folder is made and set; on a cluster an
    unset folder is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="ratingflow-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return str(path).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ratingflow/{label}-{uuid.uuid4().hex[:12]}"


def model_store(spark: SparkSession) -> str:
    """The folder of models that later runs reuse: under the configured shared folder itself, not the part of it that one session has."""
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or shared_dir(spark)).rstrip('/')}/ratingflow/models"
