"""Spark session settings and the shared storage folder.

Stored tables, checkpoints and streaming state live under the folder that
the cluster names in ``spark.checkpoint.dir``: every executor and the
driver can reach it, so a job that loses an executor, or is restarted,
finds its earlier output there.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on; a cluster's own settings take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Spark removes a checkpoint's files once nothing refers to the checkpointed relation.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "emporium", shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so
    that a shuffle partition holds roughly 100-200 MB.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra_conf or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (a laptop or a test), a
    fresh folder is created for this session and registered as its
    checkpoint folder. On a cluster an unset folder is an error: a folder
    local to one machine would not survive the loss of that machine.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    local = tempfile.mkdtemp(prefix="emporium-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def store_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder for the stored tables of ``job`` run over the exports in ``data_dir``.

    Different export folders never share stored tables; the same folder and
    job always map to the same place, so a rerun replaces its own output.
    """
    # A URI means the same from every working directory.
    src = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(src.encode()).hexdigest()[:10]
    slug = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(src))
    return f"{shared_dir(spark)}/emporium/{slug}-{tag}/{job}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For a relation that a plan reads several times: every later read scans
    the stored rows instead of recomputing the joins behind them, and a lost
    executor recomputes nothing before this point.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
