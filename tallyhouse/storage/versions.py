"""Immutable, numbered version folders that become visible only once committed.

This makes all stored tables crash-safe: new data goes to a new version, which readers ignore
until its commit marker exists. Nothing is overwritten or deleted. Assumes a single writer at a time.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyhouse.storage import files

_COMMIT_MARKER = "_COMPLETE"
_MANIFEST = "_manifest.json"


class Version(NamedTuple):
    """A version folder, named ``version=<number>`` or ``version=<number>_<label>``."""

    number: int
    label: str
    folder: str


def list_all_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List all versions in the folder, including uncommitted ones, newest first."""
    versions = []
    for partition_value, path in files.partitions(spark, folder, "version").items():
        number, _, label = partition_value.partition("_")
        versions.append(Version(int(number), label, path))
    return sorted(versions, reverse=True)


def iter_complete_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Iterate over the committed versions, newest first."""
    return (
        version
        for version in list_all_versions(spark, folder)
        if files.exists(spark, files.join_path(version.folder, _COMMIT_MARKER))
    )


def latest(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(iter_complete_versions(spark, folder), None)


@contextmanager
def adding(spark: SparkSession, folder: str, label: str = "") -> Iterator[str]:
    """Yield the path of a new version and commit it if the block exits without an error."""
    next_number = 1 + max(
        (version.number for version in list_all_versions(spark, folder)), default=0
    )
    path = files.join_path(
        folder, f"version={next_number:06}" + (f"_{label}" if label else "")
    )
    yield path
    files.create_empty_file(spark, files.join_path(path, _COMMIT_MARKER))


def write_manifest(spark: SparkSession, folder: str, manifest: Mapping) -> None:
    """Write table metadata to an uncommitted version's folder. It becomes visible together with the data."""
    files.write_text(spark, files.join_path(folder, _MANIFEST), json.dumps(manifest))


def read_manifest(spark: SparkSession, version: Version | None) -> dict:
    """Return the version's manifest, or an empty dict if ``version`` is ``None``."""
    return (
        json.loads(files.read_text(spark, files.join_path(version.folder, _MANIFEST)))
        if version
        else {}
    )
