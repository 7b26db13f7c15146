"""Run a resumable pipeline of checkpointed stages."""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ballast.llm.tables import temporary_tables
from ballast.session import new_scratch_path

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def _resolve_hadoop_path(spark: SparkSession, location):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _version(table: DataFrame) -> list[tuple]:
    """Return the URI, size and modification time of each input file of `table`."""
    spark, files = table.sparkSession, []
    for uri in sorted(table.inputFiles()):
        fs, path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
        status = fs.getFileStatus(path)
        files.append((uri, status.getLen(), status.getModificationTime()))
    return files


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    fs, pattern = _resolve_hadoop_path(spark, f"{stage_dir}/*/_SUCCESS")
    markers = fs.globStatus(pattern) or []
    return next((marker.getPath().getParent().toString() for marker in markers), None)


def run_stages(
    df: DataFrame,
    stages: Sequence[Stage],
    work_dir: str | None = None,
    also_read: Sequence[DataFrame] = (),
) -> DataFrame:
    """Run the named `stages` on the file-backed `df`, checkpointing each one in `work_dir`.

    A checkpoint is keyed by the stage names so far and the metadata of the input files, including
    those of `also_read`. Stages with a completed checkpoint are skipped. Changed input therefore
    triggers a rerun, but changed code or parameters need a new directory or stage name. Each
    attempt writes to its own directory, and a stage's temporary tables are deleted when it ends.
    """
    spark = df.sparkSession
    work_dir = work_dir or new_scratch_path(spark)
    lineage = [*map(_version, [df, *also_read])]
    for name, stage in stages:
        lineage.append(name)
        stage_dir = f"{work_dir}/{name}-{hashlib.sha256(repr(lineage).encode()).hexdigest()[:16]}"
        if not (output_path := _find_completed_attempt(spark, stage_dir)):
            output_path = f"{stage_dir}/{uuid.uuid4().hex}"
            with temporary_tables():
                stage(df).write.parquet(output_path)
        df = spark.read.parquet(output_path)
    return df
