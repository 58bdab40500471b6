"""Versioned CSV exports, where each new export replaces the previous one."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.files import FreshFolder, delete_if_owned
from tallyloom.sources.manifests import latest_version, publish_manifest, read_manifest

log = logging.getLogger(__name__)

# Escape quotes by doubling them and disable trimming, so that values round-trip unchanged.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, root: str) -> str:
    """Write CSV files with headers, publish them as the current export, and return their folder.

    The previous export stays current until the new one is complete, and is then deleted if this
    run wrote it. An export from another run is never deleted; a warning logs its path instead.
    """
    spark = df.sparkSession
    version = latest_version(spark, root)
    previous_path = current_export(spark, root) if version else None
    folder = FreshFolder(spark, root, f"export-{version + 1}")
    df.write.options(**CSV_WRITE_OPTIONS).csv(folder.path)
    publish_manifest(spark, root, version + 1, {"folder": folder.name})
    if previous_path and not delete_if_owned(spark, previous_path):
        log.warning("The export in %s is superseded and can be deleted.", previous_path)
    return folder.path


def current_export(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest complete export."""
    manifest = read_manifest(spark, root, latest_version(spark, root))
    return f"{root.rstrip('/')}/{manifest['folder']}"
