"""Versioned manifests for atomically replacing old data files with new ones.

Data is always written to new folders, which readers ignore until a manifest references them. An
interrupted job therefore has no visible effect and needs no cleanup before a restart.
"""

import json

from pyspark.sql import SparkSession

from tallyloom.errors import ConcurrentWriteError, WarehouseNotFoundError
from tallyloom.sources.files import Location

# Cache the latest version seen under each root, so that a long history is listed only once.
_last_seen_versions: dict[str, int] = {}


def latest_version(spark: SparkSession, root: str) -> int:
    """Return the latest manifest version, or 0 if there is none."""
    version = _last_seen_versions.get(root, 0)
    if not version or not _manifest_location(spark, root, version).exists():
        filename = Location(spark, f"{root}/_versions/*.json").last_match()
        version = int(filename.removesuffix(".json")) if filename else 0
    while version and _manifest_location(spark, root, version + 1).exists():
        version += 1
    _last_seen_versions[root] = version
    return version


def read_manifest(spark: SparkSession, root: str, version: int) -> dict:
    location = _manifest_location(spark, root, version)
    if not location.exists():
        message_prefix = f"Version {version} has not" if version else "Nothing has"
        raise WarehouseNotFoundError(f"{message_prefix} been published at {root}.")
    return json.loads(location.read_text())


def publish_manifest(
    spark: SparkSession, root: str, version: int, content: dict
) -> None:
    if not _manifest_location(spark, root, version).create_text(
        json.dumps(content, indent=1)
    ):
        raise ConcurrentWriteError(
            f"Another job published version {version} of {root} first."
        )


def _manifest_location(spark: SparkSession, root: str, version: int) -> Location:
    return Location(spark, f"{root}/_versions/{version:012d}.json")
