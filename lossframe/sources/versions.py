"""Versioned outputs with atomic commits.

Every run writes to a new directory and adds a commit marker on completion. Readers see only committed versions,
so an interrupted run leaves the previous output in place and a rerun supersedes it without deleting anything.
Only one job should write to a given root at a time.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession

from lossframe import runtime
from lossframe.sources import files

_MARKER_DIR = "_published"

_log = logging.getLogger(__name__)


class Version(NamedTuple):
    number: int
    label: str
    token: str
    path: str


class VersionStore:
    """Manages the version directories ``v<number>.<label>.<token>`` under one root.

    A version is committed by the marker file ``_published/<number>/<directory name>``. Version numbers are
    contiguous, so finding the latest takes at most a few dozen lookups and never lists the full history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._seen: Version | None = None

    def get(self, number: int) -> Version | None:
        for marker in files.glob(self.spark, f"{self.root}/{_MARKER_DIR}/{number}/v*"):
            name = marker.rpartition("/")[2]
            _, label, token = name.split(".")
            return Version(number, label, token, f"{self.root}/{name}")
        return None

    def published(self, after: int = 0) -> list[Version]:
        """Return the published versions numbered above ``after``, oldest first."""
        return list(takewhile(bool, map(self.get, count(after + 1))))

    def latest(self) -> Version | None:
        """Find the latest version by exponential search, starting from the last version this instance has seen."""
        step, is_doubling = 1, True
        while step:
            version = self.get(self._last_number() + step)
            self._seen, is_doubling = (
                version or self._seen,
                is_doubling and version is not None,
            )
            step = 2 * step if is_doubling else step // 2
        return self._seen

    @contextmanager
    def publish(self, label: str = "full") -> Iterator[str]:
        """Yield a new version directory to write to, and commit it unless the block raises."""
        self.latest()
        number = self._last_number() + 1
        name = f"v{number:06d}.{label}.{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        files.write_text(self.spark, f"{self.root}/{_MARKER_DIR}/{number}/{name}", "")
        _log.info("Published %s/%s", self.root, name)

    def made_from(
        self, cache_key: object, build_fn: Callable[[str], object]
    ) -> Version:
        """Return the latest version if it matches ``cache_key``, otherwise publish a new one with ``build_fn``.

        ``cache_key`` is any object whose ``repr`` identifies the input and the settings.
        """
        label = hashlib.sha256(repr(cache_key).encode()).hexdigest()[:12]
        if (latest := self.latest()) and latest.label == label:
            _log.info("Keeping %s, which is up to date", latest.path)
            return latest
        with self.publish(label) as version_dir:
            build_fn(version_dir)
        return Version(
            self._last_number() + 1, label, version_dir.rpartition(".")[2], version_dir
        )

    def _last_number(self) -> int:
        return self._seen.number if self._seen else 0


def resolve_output_root(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the root path of output ``name``: under ``output_dir`` if given, otherwise a new shared temp path."""
    return f"{output_dir}/{name}" if output_dir else runtime.new_temp_path(spark, name)


def publish(
    spark: SparkSession, output_dir: str | None, name: str
) -> AbstractContextManager[str]:
    """Return a context manager that yields the directory for the next version of a job's output."""
    return VersionStore(spark, resolve_output_root(spark, output_dir, name)).publish()
