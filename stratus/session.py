"""SparkSession settings the jobs rely on.

Every job works in UTC: the feeds carry UTC or zoned times and the warehouse
keys days and hours by their UTC calendar value.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings applied to sessions built here. Shuffle partitions and split size
#: are defaults for a single machine; a cluster passes its own through ``conf``.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stratus", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; day and hour keys depend on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare(spark: SparkSession) -> None:
    """Make a session ready for the jobs: UTC time, and a checkpoint folder.

    ``spark.checkpoint.dir`` is read from the session. Only when it is unset
    and Spark runs in local mode (one machine, as in tests) is a fresh
    folder under the system temporary directory used; on a cluster the
    setting must name shared storage and its absence is an error.
    """
    ensure_utc(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    else:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for "
                           "checkpoints and written tables")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables or stream checkpoints keep them under this folder,
    which on a cluster is shared storage. It must be set by whoever starts
    the session.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(SparkContext.setCheckpointDir) before running table-writing jobs")
    return path.rstrip("/")
