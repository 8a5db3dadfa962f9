"""Immutable data directories with a commit log, for safe retries and replacements on plain files.

Each write goes to a new directory `<label>/<version>-<attempt>` and becomes visible once the manifest
`_commits/<version>` lists it alongside the earlier writes that are still active. Data is never
overwritten or deleted, so readers never see a partial write. Concurrent writers to a path are not supported.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from stridelake.sources.files import Folder

_log = logging.getLogger(__name__)

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9]\w*")
_ATTEMPT_PATTERN = re.compile(r"(\d+)-[0-9a-f]+")


class Part(NamedTuple):
    """The relative path and size in bytes of a committed write or one of its partitions."""

    name: str
    size: int

    @property
    def partition(self) -> str:
        """The partition directory name, or an empty string if the part is unpartitioned."""
        return "".join(self.name.split("/")[2:])


class PartStore:
    """Tracks the parts under a path. Resolving them takes only a few lookups, even after many commits."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._commits = Folder(spark, f"{self._folder.path}/_commits")
        self._known_version = 0

    def path(self, part: Part) -> str:
        return f"{self._folder.path}/{part.name}"

    def version(self) -> int:
        """Return the latest commit version, using exponential search to avoid listing the commit log."""
        step = 1
        while step:
            if self._commits.has(str(self._known_version + step)):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version

    def current(self) -> list[Part]:
        """Return the active parts as of the latest commit, newest first."""
        return self._listed_in(self.version())

    def labelled(self, label: str) -> list[Part] | None:
        """Return the parts committed under `label`, including replaced ones, or None if it was never committed."""
        for attempt, version in self._attempts(label).items():
            if parts := [
                part
                for part in self._committed_in(version)
                if f"{part.name}/".startswith(f"{attempt}/")
            ]:
                return [part for part in parts if part.size]
        return None

    def unused(self) -> list[str]:
        """Return the paths of replaced parts and failed attempts, which a retention policy may expire."""
        latest_version = self.version()
        active = {part.name for part in self._listed_in(latest_version)}
        active_parents = {name.rpartition("/")[0] for name in active}
        label_attempts = (
            self._attempts(label)
            for label in filter(_LABEL_PATTERN.fullmatch, self._folder.names())
        )
        finished = [
            name
            for attempts in label_attempts
            for name, version in attempts.items()
            if version <= latest_version
        ]
        folders = (
            self._partitions(name) if name in active_parents else [name]
            for name in finished
        )
        return sorted(
            f"{self._folder.path}/{name}"
            for names in folders
            for name in names
            if name not in active
        )

    @contextmanager
    def writing(
        self, label: str, replaces: Collection[Part] = (), partitioned: bool = False
    ) -> Iterator[str]:
        """Yield a new output path and commit it if the block exits without an error.

        With `partitioned`, each partition directory becomes a part that can be replaced independently.
        """
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label consists of letters, digits and inner underscores, not {label!r}."
            )
        version = self.version() + 1
        replaced = set(replaces)
        retained = [
            part for part in self._listed_in(version - 1) if part not in replaced
        ]
        attempt = f"{label}/{version}-{uuid.uuid4().hex[:12]}"
        yield f"{self._folder.path}/{attempt}"
        parts = [
            Part(name, self._folder.size(name))
            for name in (self._partitions(attempt) if partitioned else [attempt])
        ]
        # If the write produced no partitions, commit an empty placeholder part to record its label.
        self._commits.write_text(
            str(version), json.dumps([*(parts or [Part(attempt, 0)]), *retained])
        )
        _log.info(
            "Stored %d bytes in %s/%s.",
            sum(part.size for part in parts),
            self._folder.path,
            attempt,
        )

    def _partitions(self, attempt: str) -> list[str]:
        return [
            f"{attempt}/{name}" for name in self._folder.names(attempt) if "=" in name
        ]

    def _attempts(self, label: str) -> dict[str, int]:
        """Map each attempt directory under `label` to its target commit version."""
        matches = filter(
            None, map(_ATTEMPT_PATTERN.fullmatch, self._folder.names(label))
        )
        return {f"{label}/{match[0]}": int(match[1]) for match in matches}

    def _listed_in(self, version: int) -> list[Part]:
        return [part for part in self._committed_in(version) if part.size]

    def _committed_in(self, version: int) -> list[Part]:
        if not self._commits.has(str(version)):
            return []
        return [
            Part(*entry) for entry in json.loads(self._commits.read_text(str(version)))
        ]
