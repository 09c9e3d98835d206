"""Commit log that uses marker files to track which output versions of a recurring job are complete.

A job writes all of its tables to directories named by version number, then writes one marker. Readers
only use committed versions, so they never see partial writes, and a retry reuses the uncommitted number.
Each log supports a single writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import SparkSession

from darlake.errors import MissingInputError
from darlake.sources import storage


class CommitScope(StrEnum):
    """Whether a commit contains a full snapshot, incremental changes or no state."""

    FULL = "full"
    CHANGES = "changes"
    NOTHING = "nothing"


@dataclass(frozen=True)
class Commit:
    """A committed version. Its idempotency ``key`` is empty unless the write may be replayed."""

    number: int
    extent: CommitScope
    key: str


@dataclass(frozen=True)
class CommitHistory:
    """The commits present when the log was read, in version order."""

    commits: tuple[Commit, ...]

    def next_number(self) -> int:
        """Return the next version number, starting at 1."""
        return self.commits[-1].number + 1 if self.commits else 1

    def number_of(self, key: str) -> int | None:
        """Return the version committed under an idempotency key, if any, so that replays can be skipped."""
        return next(
            (
                commit.number
                for commit in reversed(self.commits)
                if key and commit.key == key
            ),
            None,
        )

    def live(self) -> list[int]:
        """Return the versions that make up the current state: the latest full snapshot and subsequent changes."""
        versions: list[int] = []
        for commit in reversed(self.commits):
            if commit.extent is not CommitScope.NOTHING:
                versions.append(commit.number)
            if commit.extent is CommitScope.FULL:
                break
        return versions[::-1]


class CommitLog:
    """Reads and writes the commit markers under ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = f"{root}/_commits"

    def read(self) -> CommitHistory:
        """Load the commit history with a single directory listing."""
        markers = (
            name.split("_", 2) for name in storage.list_dir(self._spark, self._folder)
        )
        return CommitHistory(
            tuple(
                Commit(int(version), CommitScope(scope), key)
                for version, scope, key in markers
            )
        )

    def commit(self, version: int, scope: CommitScope, key: str = "") -> None:
        """Commit a version by writing its marker file."""
        storage.create_marker(
            self._spark, f"{self._folder}/{version:010d}_{scope}_{key}"
        )


class VersionedTables:
    """A versioned directory of tables. Readers always see a consistent snapshot of a single version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._log = CommitLog(spark, root)

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        if not (versions := self._log.read().live()):
            raise MissingInputError(f"Nothing has been published in {self._root}.")
        return self._folder(versions[-1])

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the directory for the next version and commit it if the block exits without an error."""
        version = self._log.read().next_number()
        yield self._folder(version)
        self._log.commit(version, CommitScope.FULL)

    def _folder(self, version: int) -> str:
        return f"{self._root}/edition-{version:06d}"
