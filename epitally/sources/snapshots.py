"""Versioned snapshots that are committed atomically, so readers and restarted jobs never see a partial write."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from epitally.sources import folders
from epitally.sources.outputs import OutputFolder

_VERSION_PATTERN = re.compile(r"v[0-9]{8}")
_COMMIT_MARKER = "_COMMITTED"

# Retain the previous version as well, since readers may still be using it.
_RETAINED_VERSIONS = 2


class Snapshots:
    """Numbered version directories under one root. The highest one with a commit marker is current.

    Concurrent writers are not supported. A writer deletes only the expired versions that it wrote itself.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._written: list[folders.WorkFolder] = []

    def current(self) -> OutputFolder | None:
        """Return the latest committed version, or None if there is none."""
        for name in reversed(self._version_names()):
            if folders.exists(self.spark, f"{self.root}/{name}/{_COMMIT_MARKER}"):
                return OutputFolder(self.spark, f"{self.root}/{name}")
        return None

    def require_current(self) -> OutputFolder:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been committed at {self.root} yet")
        return version

    @contextmanager
    def next_version(self) -> Iterator[OutputFolder]:
        """Yield an empty directory for the next version, and commit it only if the block succeeds."""
        next_number = (
            max((int(name[1:]) for name in self._version_names()), default=0) + 1
        )
        version = folders.WorkFolder(self.spark, self.root, f"v{next_number:08d}")
        yield OutputFolder(self.spark, version.path)
        folders.create_marker(self.spark, f"{version.path}/{_COMMIT_MARKER}")
        self._written.append(version)
        if len(self._written) > _RETAINED_VERSIONS:
            self._written.pop(0).remove()

    def _version_names(self) -> list[str]:
        return [
            name
            for name in folders.list_child_names(self.spark, self.root)
            if _VERSION_PATTERN.fullmatch(name)
        ]
