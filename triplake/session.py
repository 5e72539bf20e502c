"""Where jobs keep intermediate tables.

Jobs that stage data (a lake built for one run, a stream's progress, a cut in a long lineage) write
under the shared folder the cluster names in ``spark.checkpoint.dir``, so any executor can read what
another wrote and a lost executor costs only a recomputation. Only a local session without that
setting gets a fresh temporary folder, which is then set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a new local folder only in local mode."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="triplake-")
    if sc is not None:
        sc.setCheckpointDir(base)
        return sc.getCheckpointDir().rstrip("/")
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def work_dir(spark: SparkSession, name: str = "run") -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cluster_conf(input_bytes: int, partition_bytes: int = 256 * 1024 ** 2, min_partitions: int = 200) -> dict:
    """Session settings sized for reading ``input_bytes`` of Parquet on a cluster.

    Shuffle partitions are sized so each holds about ``partition_bytes`` before adaptive execution
    coalesces small ones; adaptive execution also splits skewed join partitions and turns joins
    whose measured side is small into broadcasts. Streams keep their key state in RocksDB, on local
    disk of each executor, instead of executor memory.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
