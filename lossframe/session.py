"""SparkSession setup for the CLI and local development. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    # Let Spark delete checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Let the similar scans of a wide table's column groups reuse one compiled codegen class.
    "spark.sql.codegen.useIdInClassName": False,
    # Capturing the Python call site adds milliseconds to every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def build_session(
    master: str | None = None, overrides: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession, leaving the master and resources to spark-submit unless they are specified."""
    builder = SparkSession.builder.appName("lossframe")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(overrides or {})}).getOrCreate()
