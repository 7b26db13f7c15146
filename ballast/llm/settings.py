"""Default Spark session settings for the corpus operators. Only entry points apply them."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CORPUS_SETTINGS = {
    # Each Arrow batch is copied several times off-heap. A value above this limit is not split.
    MAX_BATCH_BYTES_KEY: str(2 << 20),
    # Delete a job's shuffle files when it ends instead of waiting for garbage collection.
    SHUFFLE_CLEANUP_KEY: "true",
}


def entry_point(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `job` to apply any `CORPUS_SETTINGS` not already set on the session.

    `job` must take the session as its first argument. The batch size stays set afterwards because
    the returned DataFrame is evaluated lazily.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        unset_keys = [
            key for key in CORPUS_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, CORPUS_SETTINGS[key])
        try:
            return job(spark, *args, **kwargs)
        finally:
            if SHUFFLE_CLEANUP_KEY in unset_keys:
                spark.conf.unset(SHUFFLE_CLEANUP_KEY)

    return wrapper
