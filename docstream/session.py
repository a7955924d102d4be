"""Session settings and the shared scratch folder.

Jobs that write intermediate tables put them under the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach. When a session has
no checkpoint folder (a local run or a test), one is created and set here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "docstream") -> SparkSession:
    """A session for local runs and tests: AQE on, UI off, UTC session time."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = configured or tempfile.mkdtemp(prefix="docstream-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def limit_text_batches(spark: SparkSession) -> None:
    """Have Spark hand rows to Python in batches of a few MB, unless the session sets a limit itself.

    Batches are otherwise limited by 10,000 rows, which is tens of MB of texts or more. Each task
    holds several copies of a batch, in Python and outside the JVM's heap.
    """
    if BATCH_LIMIT not in spark.conf.getAll:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
