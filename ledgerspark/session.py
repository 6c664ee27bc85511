"""Session helpers: a configured SparkSession and the shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. Days are cut in UTC, so the session zone must be UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
#: Names the folder of appended ledger runs that ingestion and reports share.
LEDGER_SETTING = "spark.ledgerspark.ledger"


def build_session(master: str = "local[*]", app_name: str = "ledgerspark", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the job settings; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session.

    Days are cut in UTC. The folders of users and uploads are listed by a few tasks for each core; by default each
    folder gets a task, up to 10,000, which takes longer than to read the files. Small files share a task: opening one
    counts as reading 256 KB, not 4 MB, since every task prepares the text rules anew.

    The text rules make long generated code. The JVM never compiles a method above 8,000 bytes and interprets it for
    every row, so from that size on each operator gets code of its own, in short methods.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.files.openCostInBytes", str(256 * 1024))
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach; jobs write models, ledger
    snapshots and stream checkpoints below it. It is read from the session, and only set
    here (to a folder under /tmp) when a local session has none, as in tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not root:
        root = f"/tmp/ledgerspark-checkpoints-{uuid.uuid4().hex[:8]}"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ledger_folder(spark: SparkSession) -> str:
    """Where batch jobs append transactions: the folder that ``spark.ledgerspark.ledger`` names, else a new one for this run.

    Reports read the folder of this setting together with the stored table.
    """
    return spark.conf.get(LEDGER_SETTING, None) or fresh_folder(spark, "ledger")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint root, one per run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
