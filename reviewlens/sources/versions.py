"""Versioned output folders with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failure in between
leaves nothing to read. Here every write goes to a new subfolder and becomes visible only once its
commit marker exists. Nothing is deleted: ``superseded`` lists what a retention policy may remove.

Markers are stored in numbered pages, and readers list only the pages that hold live versions, so
a long-running stream does not list its entire history on every micro-batch.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from reviewlens.sources import files

MARKERS_PER_PAGE = 4096
_MARKER_DIR = "_published"
_VERSION_NAME_PATTERN = re.compile(r"v(?P<last>\d+)-from(?P<first>\d+)-\w+")


class Version(NamedTuple):
    """A committed subfolder that covers the writes numbered ``first`` to ``last``."""

    first: int
    last: int
    path: str


class VersionedFolder:
    """An output folder that is updated atomically. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commit(self, write_fn: Callable[[str], object], first: int, last: int) -> str:
        """Call ``write_fn`` on a new subfolder and commit it as writes ``first`` to ``last``."""
        name = f"v{last:06d}-from{first:06d}-{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.path}/{name}")
        files.create_marker(
            self.spark, f"{self._page_path(last // MARKERS_PER_PAGE)}/{name}"
        )
        return f"{self.path}/{name}"

    def replace(self, write_fn: Callable[[str], object]) -> str:
        """Commit a version that supersedes all earlier ones, and return its path."""
        return self.commit(write_fn, 0, self.next_number())

    def live(self) -> list[Version]:
        """Return the versions in the current snapshot, newest first."""
        return list(self._newest_first())

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next((version.path for version in self._newest_first()), None)

    def next_number(self) -> int:
        """Return the last committed write number plus one, or 0 if nothing is committed."""
        return next((version.last + 1 for version in self._newest_first()), 0)

    def superseded(self) -> list[str]:
        """Return the paths of committed versions that new readers no longer use."""
        committed = set(self._committed(lambda page: True))
        return sorted(version.path for version in committed - set(self.live()))

    def _newest_first(self) -> Iterator[Version]:
        covered_from = math.inf
        for version in self._committed(
            lambda page: page * MARKERS_PER_PAGE < covered_from
        ):
            if version.last < covered_from:
                covered_from = version.first
                yield version

    def _committed(self, page_filter: Callable[[int], bool]) -> Iterator[Version]:
        """Yield committed versions, newest first, filtering and listing marker pages lazily."""
        root_names = files.child_names(self.spark, self._page_path(0))
        pages = sorted([0, *map(int, filter(str.isdecimal, root_names))], reverse=True)
        for page in filter(page_filter, pages):
            names = (
                files.child_names(self.spark, self._page_path(page))
                if page
                else root_names
            )
            versions = (
                Version(
                    int(match["first"]), int(match["last"]), f"{self.path}/{match[0]}"
                )
                for match in map(_VERSION_NAME_PATTERN.fullmatch, names)
                if match
            )
            yield from sorted(versions, key=lambda v: (-v.last, v.first, v.path))

    def _page_path(self, page: int) -> str:
        """Return a page's path. Page 0 is the marker root, so a short history needs one listing."""
        return (
            f"{self.path}/{_MARKER_DIR}/{page}"
            if page
            else f"{self.path}/{_MARKER_DIR}"
        )
