"""Session settings and the shared working folder.

Jobs that cut lineage, stage stream inputs or write intermediate tables do so
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a private temporary folder; on a
cluster the setting is required, because a machine-local folder is not
visible to executors and is lost with them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "cardwatch", master: str | None = None,
                  shuffle_partitions: int | None = None, partition_mb: int = 256,
                  rocksdb_state: bool = True) -> SparkSession:
    """A session with the settings the jobs expect.

    UTC time zone; adaptive execution with partition coalescing and skew
    splitting, aiming at ``partition_mb`` per shuffle partition and per input
    split, so a large ``shuffle_partitions`` (thousands on a big cluster) is
    coalesced down at run time on small inputs; window state of the streaming
    jobs in RocksDB, which spills to local disk and checkpoints incrementally
    instead of holding all open windows on the JVM heap.
    """
    size = f"{partition_mb}m"
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.files.maxPartitionBytes", size)
               .config("spark.ui.enabled", "false"))
    if rocksdb_state:
        builder = (builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
                   .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                           "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All times in the data model are UTC; pin the session time zone accordingly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cardwatch-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ship_with_tasks(*modules: object) -> None:
    """Pickle the functions of ``modules`` by value when Spark ships them to Python workers.

    Code that runs inside tasks (``mapInArrow`` and pandas functions) then
    travels with the task itself, so executors need no installed copy of this
    package and always run the same version as the driver.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
