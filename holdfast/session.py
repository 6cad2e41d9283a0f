"""Spark session setup for the CLI. Every job can also run on a caller-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from holdfast.settings import Settings

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE size shuffle partitions and handle skewed join keys using runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    app_name: str = "holdfast",
    settings: Settings | None = None,
    *,
    hive: bool = False,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit`` or ``options``.

    With ``hive``, published tables are registered in the cluster's metastore and persist across sessions.
    """
    settings = settings or Settings.from_environment()
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_OPTIONS, **settings.s3_options(), **(options or {})}
    )
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session options, without overriding any that are already set."""
    unset_options = {
        name: value
        for name, value in options.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in unset_options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in unset_options:
            spark.conf.unset(name)
