"""Versioned job outputs with atomic commits, so readers never see partial writes."""

import logging
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wagelens.sources import storage

log = logging.getLogger(__name__)

_COMMIT_MARKER_DIR = "_published"


class VersionedOutput:
    """A single-writer output location with one numbered directory per version.

    A job writes to a new directory and then creates an empty commit marker with the same name.
    Directories without a marker are ignored, so the previous version stays current if a run fails.
    Nothing is renamed, overwritten or deleted, which also makes this safe on object stores.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location
        self._names = storage.list_names(
            spark, posixpath.join(location, _COMMIT_MARKER_DIR)
        )

    def published(self) -> list[tuple[str, str]]:
        """Return the label and path of every committed version, oldest first."""
        return [
            (n.split("-", 2)[2], posixpath.join(self._location, n)) for n in self._names
        ]

    def current(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        return posixpath.join(self._location, self._names[-1]) if self._names else None

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[str]:
        """Yield a new output path and commit it as the current version if the block succeeds."""
        version = int(self._names[-1].partition("-")[0]) + 1 if self._names else 1
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}-{label}"
        yield posixpath.join(self._location, name)
        storage.write_text(
            self._spark, posixpath.join(self._location, _COMMIT_MARKER_DIR, name), ""
        )
        self._names.append(name)
        log.info("published %s", self.current())


def resolve_input_path(spark: SparkSession, location: str, subpath: str = "") -> str:
    """Return ``subpath`` under the latest committed version, or ``location`` itself if it is unversioned."""
    current_dir = VersionedOutput(spark, location).current()
    return posixpath.join(current_dir, subpath) if current_dir else location
