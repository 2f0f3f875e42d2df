"""SparkSession setup with recommended settings for the jobs. None of them is required for correctness."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs rerun the same stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from ``spark-submit`` or ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("lexitally").config(map=conf).getOrCreate()
    _apply_defaults(spark, machine_settings(spark))
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode.

    With Spark's default of 200 partitions, state store overhead dominates streaming jobs.
    """
    return (
        {_SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        if is_single_machine(spark)
        else {}
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages whose cost AQE cannot estimate from input size."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings without overriding any that the user has set."""
    applied_keys = _apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
