"""Atomic, idempotent writes on a plain file system.

Every write goes to a new versioned subdirectory and becomes visible only once
its commit marker exists::

    report/000001-3fa9c1d2/            superseded
    report/000001-3fa9c1d2.committed
    report/000002-77b0e4aa/            interrupted write; never read
    report/000002-c81d09f3/            current
    report/000002-c81d09f3.committed

Nothing is overwritten, so an interrupted job leaves the previous version readable.
Concurrency control is optimistic: just before creating its marker, a writer claims
its version number by exclusively creating a claim file. If two writers start from
the same version, the slower one fails.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfscope.storage import filesystem

_MARKER_PATTERN = re.compile(
    r"(?P<folder>(?P<number>\d+)-[0-9a-f]{8}(?:-(?P<label>[\w.-]+))?)\.committed"
)
_CLAIM_PATTERN = re.compile(r"_(?P<number>\d+)\.claim")
_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)-[0-9a-f]{8}(?:-[\w.-]+)?(?<!\.committed)"
)
# Marker file content for a commit that supersedes all earlier commits.
_REPLACES = "replaces"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to the same path first."""


@dataclass(frozen=True, order=True)
class Commit:
    """A committed write."""

    number: int
    path: str
    label: str | None


class CommitFolder:
    """A directory of commits, ordered from oldest to newest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own: set[Commit] = set()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return self._commits_among(filesystem.list_names(self.spark, self.path))

    def current(self) -> Commit:
        """Return the latest commit."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return commits[-1]

    def unfinished(self) -> list[str]:
        """Return the names of the subdirectories that have no commit marker."""
        names = set(filesystem.list_names(self.spark, self.path))
        return sorted(
            name
            for name in names
            if _FOLDER_PATTERN.fullmatch(name) and f"{name}.committed" not in names
        )

    def commit(
        self,
        write: Callable[[str], None],
        label: str | None = None,
        replaces: bool = False,
    ) -> Commit:
        """Call ``write`` on a new directory and commit it. With ``replaces``, it supersedes all earlier commits.

        ``label`` is an idempotency key: reusing it skips the write and returns the existing commit.
        """
        if label is not None and not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-' only: {label!r}"
            )
        names = filesystem.list_names(self.spark, self.path)
        existing_commits = self._commits_among(names)
        for commit in existing_commits:
            if label is not None and commit.label == label:
                return commit
        # A writer interrupted between creating its claim and its marker still consumes a version number.
        claimed_versions = [
            int(claim["number"])
            for claim in map(_CLAIM_PATTERN.fullmatch, names)
            if claim
        ]
        version = (
            max([0, *claimed_versions, *(commit.number for commit in existing_commits)])
            + 1
        )
        folder = filesystem.join(
            self.path,
            "-".join(filter(None, [f"{version:06d}", uuid.uuid4().hex[:8], label])),
        )
        write(folder)
        claim_acquired = filesystem.claim(
            self.spark, filesystem.join(self.path, f"_{version:06d}.claim")
        )
        if not claim_acquired or self.commits() != existing_commits:
            raise ConcurrentWriteError(
                f"Another job wrote to {self.path} meanwhile, so {folder} was not published"
            )
        filesystem.create_file(
            self.spark, f"{folder}.committed", _REPLACES if replaces else ""
        )
        self._own.add(new_commit := Commit(version, folder, label))
        return new_commit

    def release(self, retained_commits: Sequence[Commit]) -> None:
        """Delete the directories committed by this instance, except ``retained_commits``. Commit markers are kept."""
        for commit in self._own.difference(retained_commits):
            filesystem.delete_owned_path(self.spark, commit.path)
            self._own.remove(commit)

    def superseded(self, keep: int = 1) -> list[str]:
        """Return the directories, committed or abandoned, that are superseded by the latest ``keep`` versions.

        The result is empty unless the latest commit replaces the others, so batches of an append-only table are never listed.
        """
        if keep < 1:
            raise ValueError("At least the current version must be kept")
        names = filesystem.list_names(self.spark, self.path)
        retained_commits = self._commits_among(names)[-keep:]
        if (
            not retained_commits
            or filesystem.read_first_bytes(
                self.spark, f"{retained_commits[-1].path}.committed", len(_REPLACES)
            )
            != _REPLACES.encode()
        ):
            return []
        folder_matches = filter(None, map(_FOLDER_PATTERN.fullmatch, names))
        candidates = [
            match[0]
            for match in folder_matches
            if int(match["number"]) <= retained_commits[-1].number
        ]
        return sorted(
            {filesystem.join(self.path, name) for name in candidates}
            - {commit.path for commit in retained_commits}
        )

    def _commits_among(self, names: Sequence[str]) -> list[Commit]:
        return sorted(
            Commit(
                int(marker["number"]),
                filesystem.join(self.path, marker["folder"]),
                marker["label"],
            )
            for marker in filter(None, map(_MARKER_PATTERN.fullmatch, names))
        )
