"""Versioned outputs with atomic commits.

Each run writes to a new directory (``<path>/v000001``, ``<path>/v000002``, ...) and commits it by
adding a manifest. The highest committed version is the current output. As a result, a failed job
leaves the previous version readable, a job can read the output it is replacing, and nothing is ever
deleted. Concurrent writers to the same path are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from riskloom.sources import filesystem

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_VERSION_NAME = re.compile(r"v[0-9]{6,}")


@dataclass(frozen=True)
class Version:
    """A committed version of an output, with its manifest metadata in ``facts``."""

    path: str
    name: str
    facts: dict[str, Any]

    @property
    def folder(self) -> str:
        return f"{self.path}/{self.name}"

    @property
    def parts(self) -> list[str]:
        """The names of the versions this one depends on, oldest first, followed by its own."""
        return [*self.facts.get("builds_on", []), self.name]


@contextmanager
def new_version(spark: SparkSession, path: str, **metadata: Any) -> Iterator[str]:
    """Yield the directory path for a new version and commit it if the block exits without an error."""
    names = _version_names(spark, path)
    folder = f"{path}/v{_parse_version_number(names[-1]) + 1 if names else 1:06d}"
    yield folder
    filesystem.write_text(spark, f"{folder}/{_MANIFEST}", json.dumps(metadata))
    log.info("published %s", folder)


def current_version(spark: SparkSession, path: str) -> Version | None:
    for name in reversed(_version_names(spark, path)):
        manifest_path = f"{path}/{name}/{_MANIFEST}"
        if filesystem.exists(spark, manifest_path):
            return Version(
                path, name, json.loads(filesystem.read_text(spark, manifest_path))
            )
    return None


def require_version(spark: SparkSession, path: str) -> Version:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"{path} holds no finished output")
    return version


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the current version's directory if ``path`` is a versioned output, otherwise ``path`` itself."""
    if not _version_names(spark, path):
        return path
    version = require_version(spark, path)
    if len(version.parts) > 1:
        raise ValueError(
            f"{path} is stored as several changes; use read_table, or compact_table first"
        )
    return version.folder


def is_up_to_date(spark: SparkSession, path: str, input_fingerprint: str) -> bool:
    """Return whether a current version exists and was built from inputs with the given fingerprint."""
    version = current_version(spark, path)
    return version is not None and version.facts.get("inputs") == input_fingerprint


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List older version directories that the current version does not reference, for a retention job to delete."""
    version = require_version(spark, path)
    older_names = (
        name
        for name in _version_names(spark, path)
        if _parse_version_number(name) < _parse_version_number(version.name)
    )
    return [f"{path}/{name}" for name in older_names if name not in version.parts]


def _version_names(spark: SparkSession, path: str) -> list[str]:
    return sorted(
        filter(_VERSION_NAME.fullmatch, filesystem.list_names(spark, path)),
        key=_parse_version_number,
    )


def _parse_version_number(name: str) -> int:
    return int(name[1:])
