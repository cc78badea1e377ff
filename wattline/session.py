"""Session helpers: a local session for tests and scripts, and shared locations.

On a cluster the session comes from the platform; the library never overrides
its settings.  Jobs that store tables or keep streaming checkpoints read the
shared folder named by ``spark.checkpoint.dir`` (or ``spark.wattline.outputDir`` when
the user names an explicit output root).
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark import SparkConf
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.wattline.outputDir"
# Rows that a task groups or sorts at once; their hash table takes a few hundred bytes each.
TASK_ROWS = 200_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "wattline") -> SparkSession:
    """A session for scripts and tests: few shuffle partitions, AQE on, no UI.

    The master and ``spark.checkpoint.dir`` are those that Spark is started with;
    only where there are none it runs locally, with a fresh temporary folder.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
    )
    given = SparkConf()  # what spark-submit, the environment and Spark's defaults say
    if not given.contains("spark.master"):
        builder = builder.master(f"local[{cores}]")
    if not given.contains("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="wattline-ckpt-"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark


def materialize(df):
    """Computes ``df`` once into the shared checkpoint folder and cuts its lineage.

    Used where one intermediate (such as the clean readings) feeds several
    branches of a plan: without it every branch would rescan and re-shuffle the
    input.  A reliable checkpoint survives the loss of executors.  Without a
    configured checkpoint folder the frame is returned unchanged.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            return df
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def task_count(rows) -> int:
    """Number of tasks that hold about TASK_ROWS of ``rows`` each, whatever their number.

    For rows as stored, whose files tell how many they are.  With as many partitions a
    task's memory stays the same when the table grows.
    """
    return rows.count() // TASK_ROWS + 2


def shared_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``spark.wattline.outputDir``, else under ``spark.checkpoint.dir``."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or spark.wattline.outputDir"
        )
    return ckpt.rstrip("/") + "/wattline"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable output folder for one job over one input folder.

    The same job over the same input always lands in the same folder, so a rerun
    overwrites its own outputs and a restarted stream finds its checkpoint.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{job}/{tag}"
