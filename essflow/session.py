"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day boundaries and adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoint files go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "essflow") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("ESSFLOW_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


_LOCAL_CHECKPOINT_DIRS: dict[int, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its own; a
    cluster must name a shared folder, since executors may be lost at any time.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = _LOCAL_CHECKPOINT_DIRS.get(id(sc)) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="essflow-checkpoints-")
        _LOCAL_CHECKPOINT_DIRS[id(sc)] = configured
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def computed_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder for the branches that read it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/essflow-runs/{job}-{uuid.uuid4().hex[:12]}"


# Target bytes of one shuffle partition and of one input split.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
INPUT_SPLIT_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of stored tables.

    Shuffle partitions are sized so each holds about 256 MB before adaptive execution
    coalesces small ones, never fewer than three waves of tasks; skewed partitions are
    split at runtime, and broadcast joins are left to runtime sizes.
    """
    partitions = max(3 * total_cores, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        **{k: v for k, v in DEFAULT_CONF.items()},
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(INPUT_SPLIT_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(SHUFFLE_PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``essflow`` importable by the Python workers of this session's executors.

    Arrow-batched tasks (the protobuf codecs) run library functions on executors. When
    the package is not installed there, a zip of it is added with ``addPyFile`` once
    per SparkContext.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="essflow-py-"), "essflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("essflow", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
