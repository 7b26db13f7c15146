"""SparkSession setup and helpers for writing intermediate results to shared storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow but expensive to process, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single job has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_spark_session(
    name: str = "ballast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Configure cluster sizing via `settings` or spark-submit."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    temp_dir = tempfile.mkdtemp(prefix="ballast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory, for jobs with no explicit output path."""
    return f"{get_shared_dir(spark).rstrip('/')}/ballast-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialise_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet, which uses far less storage than a checkpoint."""
    return rows.sparkSession.read.schema(rows.schema).parquet(_write_scratch(rows))


def _write_scratch(rows: DataFrame) -> str:
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return path
